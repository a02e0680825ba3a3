"""Track the data files written by the current run, which are the only files the library may delete."""

from collections.abc import Iterable

from tablehaul.errors import StorageError
from tablehaul.storage.folders import DataFile, Folder


class OwnedFileTracker:
    """Tracks files in memory by path, size and modification time. Ownership does not survive a restart."""

    def __init__(self) -> None:
        self._files: set[DataFile] = set()

    def claim(self, folder: Folder) -> None:
        """Register a folder's data files as owned. It must have contained no unowned files before the write."""
        self._files.update(folder.data_files())

    def only_own(self, folder: Folder) -> list[DataFile]:
        """List the data files under a folder. Raises ``StorageError`` if any were not written by this run."""
        files = folder.data_files()
        if unowned_files := [file for file in files if file not in self._files]:
            raise StorageError(
                f"{folder} holds {len(unowned_files)} data files of an earlier run or another tool, such as {unowned_files[0].uri}. "
                "They are never removed for you: clear that folder, or export to another place"
            )
        return files

    def remove(self, files: Iterable[DataFile]) -> None:
        """Delete owned files one at a time. Raises ``KeyError`` for an unowned file."""
        for file in files:
            self._files.remove(file)
            file.place.delete_file()


OWN_FILES = OwnedFileTracker()

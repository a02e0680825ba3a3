"""Exception types raised by the library."""


class TransferError(Exception):
    """A transfer step was rejected or could not be completed."""


class JobFileError(TransferError):
    """A job file is invalid. ``problems`` lists all validation errors."""

    def __init__(self, problems: list[str]):
        super().__init__("invalid job file: " + "; ".join(problems))
        self.problems = problems


class SchemaError(TransferError):
    """Columns are missing, unknown or of an incompatible type."""


class StorageError(TransferError):
    """A folder or table is not in the state that the step requires."""

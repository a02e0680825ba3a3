"""Fixtures for the corpus operators."""

import pytest

from tablehaul.llm import frames
from tablehaul.storage.folders import Folder


@pytest.fixture
def without_broadcast(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def scratch_folders(monkeypatch) -> dict[str, Folder]:
    """Record the latest scratch folder allocated to an operator for each purpose."""
    folders = {}
    original_scratch_folder = frames.scratch_folder

    def scratch_folder_spy(spark, purpose):
        folders[purpose] = original_scratch_folder(spark, purpose)
        return folders[purpose]

    monkeypatch.setattr(frames, "scratch_folder", scratch_folder_spy)
    return folders

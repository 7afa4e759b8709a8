"""Fault injection helpers that fail a job at a chosen commit."""

from collections.abc import Container, Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from candlemill.files import HadoopFileSystem


@contextmanager
def failing_commits(table: str, numbers: Container[int]) -> Iterator[None]:
    """Fail the given commits (1-based) to `table` after their data files are written."""
    original_write_json = HadoopFileSystem.write_json
    commit_counter = count(1)

    def write_or_fail(fs, path, content):
        if f"/{table}/manifests/" in path and next(commit_counter) in numbers:
            raise OSError("storage is away")
        original_write_json(fs, path, content)

    with patch.object(HadoopFileSystem, "write_json", write_or_fail):
        yield


@contextmanager
def stopped_at(table: str, commit: int = 1) -> Iterator[None]:
    """Fail commits to `table` from number `commit` onward, and assert that the block raises the injected error."""
    with failing_commits(table, range(commit, commit + 100)), pytest.raises(
        Exception, match="storage is away"
    ):
        yield

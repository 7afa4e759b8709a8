"""A small, versioned JSON document with atomic updates."""

from collections.abc import Iterator
from datetime import timedelta
from typing import Any

from candlemill.files import HadoopFileSystem


class Journal:
    """A document stored as one numbered file per version in `folder`. The highest version is current."""

    def __init__(self, fs: HadoopFileSystem, folder: str):
        self._files = fs
        self._folder = folder
        self._number = 0
        self._content: dict[str, Any] = {}

    def read(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and its content, using exponential search to avoid a directory listing."""
        version, step = self._number, 1
        while step:
            if self._files.exists(self._path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._number:
            self._number, self._content = version, self._files.read_json(
                self._path(version)
            )
        return self._number, self._content

    def recent(self, lookback: timedelta) -> Iterator[dict[str, Any]]:
        """Yield the content of every version that was current during the `lookback` period, newest first."""
        latest_version, _ = self.read()
        for version in range(latest_version, 0, -1):
            yield self._files.read_json(self._path(version))
            if self._files.age(self._path(version)) >= lookback:
                return

    def write(self, base_version: int, content: dict[str, Any]) -> None:
        """Commit the version after `base_version`, failing if a concurrent writer has already committed it."""
        self._files.write_json(self._path(base_version + 1), content)
        self._number, self._content = base_version + 1, content

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

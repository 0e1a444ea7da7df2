"""Folder operations and atomic output commits on any Hadoop-compatible file system.

Jobs never overwrite. Each run writes a new versioned subfolder and adds a commit marker once all files
are written, so an interrupted run leaves the previous output intact and readers never see partial results.
"""

import json
import re
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from itertools import count, takewhile
from typing import Any

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat `path` literally."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


class Folder:
    """Hadoop FileSystem wrapper for metadata operations that the DataFrame reader and writer do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._system = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._system.exists(self._root)

    def holds(self, name: str) -> bool:
        return self._system.exists(self._hadoop_path(self._root, name))

    def mounted_path(self) -> str | None:
        """Return the absolute local file system path, or None if the folder is in HDFS or an object store."""
        uri = self._system.makeQualified(self._root).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def n_bytes(self) -> int:
        """Return the size in bytes of the file at this path, or of all files under it."""
        return self._system.getContentSummary(self._root).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match `pattern`."""
        matches = self._system.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in matches or ())

    def write_json(self, name: str, document: Mapping[str, Any]) -> None:
        """Write a small JSON file, such as a manifest. Fails if the file already exists."""
        content = json.dumps(document, ensure_ascii=False, indent=2).encode()
        with closing(
            self._system.create(self._hadoop_path(self._root, name), False)
        ) as stream:
            stream.write(content)

    def read_json(self, name: str) -> dict[str, Any]:
        with closing(self._system.open(self._hadoop_path(self._root, name))) as stream:
            return json.loads(stream.readAllBytes())

    def make_temporary(self) -> None:
        """Create the folder and delete it on exit. Fails if it already exists, to avoid deleting unrelated files."""
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._root)
        self._system.deleteOnExit(self._root)


class CommitLog:
    """Tracks the committed versions of an output location as subfolders. Assumes a single writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def paths(self) -> dict[int, str]:
        """Return the committed paths keyed by ascending version. Empty if the location does not exist."""
        folders = (
            marker.removesuffix(f"/{_COMMIT_MARKER}")
            for marker in self._folder.glob(f"v[0-9]*-*/{_COMMIT_MARKER}")
        )
        return {int(path.rsplit("/v", 1)[1].split("-")[0]): path for path in folders}

    def find(self, version: int) -> str | None:
        """Return the path of `version`, or None if it is not committed. Looks it up by name to avoid a directory listing."""
        attempts = takewhile(self._folder.holds, _iter_attempt_names(version))
        committed_names = (
            name for name in attempts if self._folder.holds(f"{name}/{_COMMIT_MARKER}")
        )
        return next((f"{self._folder.path}/{name}" for name in committed_names), None)

    def latest(self) -> str:
        """Return the path of the latest committed version."""
        committed_paths = self.paths()
        if not committed_paths:
            raise FileNotFoundError(
                f"Nothing has been committed in {self._folder.path}"
            )
        return committed_paths[max(committed_paths)]

    @contextmanager
    def commit(self, version: int | None = None) -> Iterator[str]:
        """Yield a new output path for `version` (the next version by default) and commit it on success."""
        if version is None:
            version = max(self.paths(), default=0) + 1
        name = next(
            name
            for name in _iter_attempt_names(version)
            if not self._folder.holds(name)
        )
        yield f"{self._folder.path}/{name}"
        self._folder.write_json(
            f"{name}/{_COMMIT_MARKER}", {"committed_at": datetime.now(UTC).isoformat()}
        )


def _iter_attempt_names(version: int) -> Iterator[str]:
    """Generate a subfolder name per attempt. An interrupted run leaves its subfolder, so a retry needs a new name."""
    return (f"v{version:010d}-{attempt}" for attempt in count())

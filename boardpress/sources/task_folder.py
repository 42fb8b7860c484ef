"""Open, list and replace files in a folder from within a Spark task."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from boardpress.sources.large_files import OpenFile
from boardpress.sources.paths import qualify_path

# File systems that PyArrow can open without Spark's Hadoop configuration.
_SCHEMES = ("abfs", "abfss", "file", "gs", "hdfs", "s3", "s3a")
_ESCAPED_FOLDER = ".escaped"
# A file stored under its path hash has a sidecar file with this suffix containing the original path.
_NAME_SUFFIX = ".name"
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.draft")
_MAX_NAME_BYTES = 255
_MAX_PATH_BYTES = 1024
_WRITE_BUFFER_BYTES = 64 << 10


def tasks_can_open(spark: SparkSession, folder: str) -> bool:
    """Return whether ``TaskFolder`` supports the folder's file system. Mount tables, for example, are unsupported."""
    return qualify_path(spark, folder).partition(":")[0] in _SCHEMES


def is_safe_path(path: str) -> bool:
    """Return whether an untrusted path can be used as is, without path traversal or aliasing another path."""
    segments = path.split("/")
    return (
        all(
            segment not in ("", ".", "..") and len(segment.encode()) <= _MAX_NAME_BYTES
            for segment in segments
        )
        and segments[0] != _ESCAPED_FOLDER
        and not _TEMP_FILE_PATTERN.fullmatch(segments[0])
        and "\0" not in path
        and len(path.encode()) <= _MAX_PATH_BYTES
    )


class TaskFolder:
    """Executor-side access to the files in a folder.

    Paths come from input data. If a path would point outside the folder, alias another path, be rejected by
    the file system or conflict with another path (e.g. ``a`` and ``a/b``), the file is stored under its path hash.
    """

    def __init__(self, uri: str):
        scheme, _, location = uri.partition(":")
        if scheme == "file":
            self.files = fs.LocalFileSystem()
            self.root = "/" + location.lstrip("/")
        else:
            scheme = "s3" if scheme == "s3a" else scheme
            self.files, self.root = fs.FileSystem.from_uri(
                f"{scheme}:{quote(location, '/:@')}"
            )

    @contextmanager
    def open(self, path: str) -> Iterator[OpenFile | None]:
        """Open the file at ``path``, yielding ``None`` if it does not exist."""
        candidate_paths = filter(None, [self._plain(path), self._escaped(path)])
        if info := next(
            (
                info
                for info in map(self.files.get_file_info, candidate_paths)
                if info.is_file
            ),
            None,
        ):
            with self.files.open_input_file(info.path) as stream:
                yield OpenFile(stream, info.size, info.mtime)
        else:
            yield None

    def put(self, path: str, chunks: Iterable[bytes | pa.Buffer]) -> None:
        """Write to a temporary file and rename it, so readers never see a partial write."""
        temp_path = f"{self.root}/.{uuid.uuid4().hex}.draft"
        self.files.create_dir(self.root)
        stream = self.files.open_output_stream(temp_path, None, _WRITE_BUFFER_BYTES)
        try:
            with stream:
                for chunk in chunks:
                    stream.write(chunk)
            if not self._move_unless_clashing(temp_path, self._plain(path)):
                self.files.create_dir(f"{self.root}/{_ESCAPED_FOLDER}")
                with self.files.open_output_stream(
                    self._escaped(path) + _NAME_SUFFIX, None
                ) as sidecar:
                    sidecar.write(path.encode())
                self.files.move(temp_path, self._escaped(path))
        except Exception:
            self.files.delete_file(temp_path)
            raise

    def entries(self, path: str, recursive: bool) -> Iterator[dict[str, Any]]:
        """Yield ``path`` and ``is_folder`` for each entry in a subfolder."""
        selector = fs.FileSelector(
            f"{self.root}/{path}".rstrip("/"), allow_not_found=True, recursive=recursive
        )
        for info in self.files.get_file_info(selector):
            rel_path = info.path[len(self.root) + 1 :]
            if rel_path.startswith(f"{_ESCAPED_FOLDER}/"):
                if rel_path.endswith(_NAME_SUFFIX):
                    with self.files.open_input_file(info.path) as sidecar:
                        yield {"path": sidecar.read().decode(), "is_folder": False}
            elif info.type in (
                fs.FileType.File,
                fs.FileType.Directory,
            ) and not _TEMP_FILE_PATTERN.fullmatch(rel_path):
                yield {"path": rel_path, "is_folder": not info.is_file}

    def _plain(self, path: str) -> str | None:
        return f"{self.root}/{path}" if is_safe_path(path) else None

    def _escaped(self, path: str) -> str:
        return (
            f"{self.root}/{_ESCAPED_FOLDER}/{hashlib.sha256(path.encode()).hexdigest()}"
        )

    def _move_unless_clashing(self, temp_path: str, dest_path: str | None) -> bool:
        """Detect path conflicts by attempting the move, which also covers files from earlier runs and other tasks."""
        if dest_path is None or self._is_folder(dest_path):
            return False
        try:
            self.files.create_dir(posixpath.dirname(dest_path))
            self.files.move(temp_path, dest_path)
        except OSError:
            parents = (
                dest_path[: slash.start()]
                for slash in re.compile("/").finditer(dest_path, len(self.root) + 1)
            )
            if any(
                self.files.get_file_info(parent).is_file for parent in parents
            ) or self._is_folder(dest_path):
                return False
            raise
        return True

    def _is_folder(self, full_path: str) -> bool:
        return self.files.get_file_info(full_path).type == fs.FileType.Directory

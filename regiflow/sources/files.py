"""Open files of a shared store inside Python tasks, as a stream that can seek."""

from __future__ import annotations

import os

from pyarrow import fs

# Schemes that only Hadoop uses for a store that others know by another name.
_HADOOP_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def file_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path inside it."""
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), os.path.abspath(path)
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{_HADOOP_SCHEMES.get(scheme, scheme)}:{rest}")


def tasks_can_open(path: str) -> bool:
    """Whether :func:`file_store` knows the store of ``path`` here; other stores are open to Spark's own readers only."""
    try:
        file_store(path)
    except (ValueError, NotImplementedError, OSError):
        return False
    return True

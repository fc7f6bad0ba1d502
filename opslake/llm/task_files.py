"""Helpers for writing files directly from tasks to a folder shared by all executors."""

import os
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow filesystem (local, HDFS, S3 or GCS) and the path within it."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def draft_file(system: FileSystem, folder: str) -> Iterator[str]:
    """Yield a unique hidden temporary path in `folder`, deleting any file left there on exit."""
    path = f"{folder}/.{uuid4().hex}"
    try:
        yield path
    finally:
        with suppress(FileNotFoundError):
            system.delete_file(path)


def open_for_overwrite(system: FileSystem, path: str) -> BinaryIO:
    """Open a temporary file for overwriting. The new content must be at least as long as the old.

    Files on a local or mounted filesystem are not truncated, which avoids reallocating their pages.
    """
    if isinstance(system, LocalFileSystem):
        return open(path, "r+b" if os.path.exists(path) else "wb")
    return system.open_output_stream(path)

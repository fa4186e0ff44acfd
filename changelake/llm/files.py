"""Byte streams that tasks open themselves, on any file system that pyarrow knows."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI as Spark writes it, and the path within it."""
    if re.match("file:/", path) or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def open_for_reading(path: str):
    store, at = locate(path)
    return store.open_input_file(at)


def open_for_writing(path: str):
    store, at = locate(path)
    store.create_dir(at.rpartition("/")[0], recursive=True)
    return store.open_output_stream(at, compression=None)


def new_name(folder: str, suffix: str) -> str:
    """A path under ``folder`` that no other task attempt uses."""
    return f"{folder.rstrip('/')}/part-{uuid.uuid4().hex}{suffix}"

"""Binary files in shared storage, written and read by Spark tasks.

Paths are URIs that pyarrow can open (``file://``, ``hdfs://``, ``s3://``, ``gs://``) or
absolute local paths. Every attempt of a task writes under a name of its own; a table of the
finished files, committed by Spark, tells readers which ones count. A lost or repeated task
therefore leaves at most an unused file.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def create(folder: str, prefix: str, suffix: str):
    """``(path, stream)`` of a new file under ``folder``."""
    path = f"{folder}/{prefix}-{uuid.uuid4().hex}{suffix}"
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(inner, compression=None)


def open_file(path: str):
    """A file opened for reads at any offset."""
    store, inner = fs.FileSystem.from_uri(path)
    return store.open_input_file(inner)


def read_range(file, offset: int, length: int) -> bytes:
    """``length`` bytes at ``offset`` of an opened file."""
    file.seek(offset)
    return file.read(length)

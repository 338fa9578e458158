"""Files that tasks write to and read from the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """A file under a name of its own, so that a repeated task never touches another's file.

    Readers go by the rows that successful tasks return, so files of lost tasks are ignored.
    """
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


def open_file(uri: str) -> pa.NativeFile:
    """A file for reads at any place in it."""
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_file(path)

"""Raw files of token ids in the shared folder, written and read inside tasks."""

from __future__ import annotations

import uuid

from pyarrow.fs import FileSystem, FileType


def new_file(folder: str, name: str):
    """An output stream to a new file of ``folder``, and the file's path.

    Every attempt of a task writes a file of its own; only the files that the task's committed
    rows name count, so repeated or lost attempts do no harm.
    """
    path = f"{folder}/{name}-{uuid.uuid4().hex}.ids"
    system, inner = FileSystem.from_uri(folder)
    if system.get_file_info(inner).type == FileType.NotFound:
        system.create_dir(inner, recursive=True)
    return system.open_output_stream(inner + path[len(folder):]), path


def open_file(path: str):
    """A random-access reader of the file at ``path``."""
    system, inner = FileSystem.from_uri(path)
    return system.open_input_file(inner)

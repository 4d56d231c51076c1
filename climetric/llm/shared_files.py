"""Files that tasks write to, and read from, storage shared by all executors.

A task writes under a fresh name and reports the name in its output rows. The
table of those rows, written by Spark, is the index of the files: a file of a
task that was lost or ran twice is in no index and so is never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:"):].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def create(folder: str, suffix: str):
    """A new file under ``folder``: its path and a stream to write it."""
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"
    system, place = _opened(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return path, system.open_output_stream(place, compression=None)


def reader(path: str):
    """A stream over a file's own bytes, from its start, whatever its name says."""
    system, place = _opened(path)
    return system.open_input_stream(place, compression=None)


def random_access(path: str):
    """A file whose parts can be read in any order."""
    system, place = _opened(path)
    return system.open_input_file(place)

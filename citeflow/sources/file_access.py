"""Opening files inside tasks, as streams, by the paths that Spark lists."""

from __future__ import annotations

import gzip
import io
import re

from pyarrow import fs


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path in it.

    Local and shared folders, hdfs://, s3:// (also s3a:// and s3n://) and gs://
    paths can be opened."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def open_unpacked(path: str) -> io.BufferedIOBase:
    """The file's bytes as a stream, unpacked while they are read if its name ends in .gz."""
    store, name = file_system(path)
    raw = store.open_input_stream(name, compression=None, buffer_size=1 << 20)
    return gzip.open(raw) if name.endswith(".gz") else io.BufferedReader(raw, 1 << 20)

"""Binary files of the shared folders, opened inside tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI (file, hdfs, s3, gs) and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))

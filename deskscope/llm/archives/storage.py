"""Resolve Spark paths to PyArrow filesystems for use in Python workers."""

from __future__ import annotations

import re

from pyarrow import fs


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return ``(filesystem, path)`` for a locally mounted, HDFS or object store location."""
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

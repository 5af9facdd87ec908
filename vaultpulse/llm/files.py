"""PyArrow file system access to Spark paths, for non-tabular files."""

from __future__ import annotations

import pyarrow.fs


def resolve_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a scheme-qualified Spark directory URI to a PyArrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), f"/{path.lstrip('/')}"
    return pyarrow.fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)

"""Intermediate tables and task-written files under the shared checkpoint folder."""

from __future__ import annotations

from pyarrow import fs

from switchboard.session import materialize

__all__ = ["materialize", "shared_files"]


def shared_files(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path in it, for use inside tasks."""
    return fs.FileSystem.from_uri(uri)

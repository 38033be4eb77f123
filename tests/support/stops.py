"""Fault injection: fail a job after a table's new files are written but before they are committed."""

from __future__ import annotations

from itertools import count
from unittest.mock import patch

from zonewise.sources.files import Folder


class Stopped(Exception):
    pass


def fail_on_write(table: str, after: int = 0):
    """Return a context manager that makes writes to ``table`` fail once ``after`` writes have succeeded."""
    original_publish = Folder.publish_text
    write_counter = count()

    def publish_or_fail(folder, *args, **kwargs):
        if folder.path.endswith(f"/{table}") and next(write_counter) >= after:
            raise Stopped(f"stopped while writing {table}")
        original_publish(folder, *args, **kwargs)

    return patch.object(Folder, "publish_text", publish_or_fail)

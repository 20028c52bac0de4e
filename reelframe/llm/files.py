"""Binary files in the folder that executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_BYTES = 32 << 20


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path within it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_file(folder: str, suffix: str) -> str:
    """A name in ``folder`` that no other task or attempt uses, with the folder made if it is missing."""
    system, path = filesystem(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def spread(rows: DataFrame, files: DataFrame, size: Column, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Rows that name what to read, in one task for every ``task_bytes`` of ``files``.

    Such rows are tiny, so without a stated number of tasks adaptive execution would merge them all into one.
    """
    total = files.agg(F.sum(size)).first()[0] or 0
    return rows.repartition(-(-total // task_bytes) or 1)

"""Column expressions for parsing relative file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    regexp_replace,
    split,
    substring_index,
    transform,
)

from cointide.functions import ColumnOrName


def file_name(path: ColumnOrName) -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def file_stem(path: ColumnOrName) -> Column:
    """Return the file name without its ``.csv`` extension."""
    return regexp_replace(file_name(path), r"\.csv\z", "")


def enclosing_folders(path: ColumnOrName) -> Column:
    """Return all ancestor directories, e.g. ``a`` and ``a/b`` for ``a/b/c.csv``."""
    segments = split(path, "/")
    folders = F.slice(segments, 1, array_size(segments) - 1)
    return transform(
        folders, lambda _, depth: array_join(F.slice(segments, 1, depth + 1), "/")
    )

"""Raw files stored as table rows, as an alternative to ``FileTree``.

Reading a directory tree takes a request per file, which is slow for millions of small files. Storing them as rows of
a Parquet table allows bulk reads.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    get,
    lit,
    octet_length,
    substr,
    when,
)

from cointide.functions.csv_text import split_non_empty_lines
from cointide.operators.columns import compute_once
from cointide.operators.joins import broadcast_if_small

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


class FileArchive:
    """A file source backed by a table with a unique ``file_path`` and the contents in ``file_text``."""

    def __init__(self, files: DataFrame):
        self.spark = files.sparkSession
        self._files = files

    def paths(self) -> DataFrame:
        return self._files.select("file_path")

    def heads(self, selected_paths: DataFrame | None = None) -> DataFrame:
        """Return each file's size, ``first_line``, ``second_line`` and ``body``.

        If given, ``selected_paths`` holds the distinct paths to read.
        """
        files = (
            self._files
            if selected_paths is None
            else self._files.join(
                broadcast_if_small(selected_paths), "file_path", "semi"
            )
        )
        text = col("file_text")
        text_without_bom = when(
            text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))
        ).otherwise(text)
        head_lines = [
            get("body", 0).alias("first_line"),
            get("body", 1).alias("second_line"),
        ]
        parsed = compute_once(
            files,
            n_bytes=octet_length(text),
            body=split_non_empty_lines(text_without_bom),
        )
        return parsed.select("file_path", "n_bytes", *head_lines, "body")

    def lines(self, heads: DataFrame, skip: int = 0) -> DataFrame:
        """Explode ``heads`` to one row per non-empty ``line`` after each file's first ``skip``, dropping ``body``."""
        return heads.withColumn(
            "line", explode(F.slice("body", skip + 1, array_size("body")))
        ).drop("body")

    def outlines(self) -> DataFrame:
        """Return each file's size, first two lines and non-empty line count (``n_lines``)."""
        return self.heads().withColumn("n_lines", array_size("body")).drop("body")

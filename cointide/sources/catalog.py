"""Detect each raw file's layout from its first two lines before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cointide.functions.csv_text import (
    field_at,
    has_column_names,
    header_names,
    split_raw_fields,
)
from cointide.sources.file_archive import FileArchive
from cointide.sources.file_tree import FileTree
from cointide.sources.interest_files import TERM_GEO_PATTERN
from cointide.sources.price_files import CLOSE_HEADER, DATE_HEADER, SYMBOL_HEADER

RANK_HEADER = "Rank"


def build_catalog(files: FileTree | FileArchive) -> DataFrame:
    """Return the layout, data row count and size in bytes of every file."""
    header = header_names("first_line")
    layout = (
        when(col("first_line").isNull(), "empty")
        .when(
            has_column_names(header, DATE_HEADER, CLOSE_HEADER, SYMBOL_HEADER),
            "history",
        )
        .when(has_column_names(header, DATE_HEADER, CLOSE_HEADER), "prices")
        .when(has_column_names(header, RANK_HEADER, SYMBOL_HEADER), "leaderboard")
        .when(
            field_at(split_raw_fields("second_line"), 1).rlike(TERM_GEO_PATTERN),
            "interest",
        )
        .otherwise("unknown")
    )
    n_header_lines = when(col("layout") == "interest", 2).when(
        ~col("layout").isin("empty", "unknown"), 1
    )
    file_summaries = files.outlines().withColumn("layout", layout)
    return file_summaries.select(
        "file_path",
        "layout",
        (col("n_lines") - n_header_lines).cast("bigint").alias("n_rows"),
        col("n_bytes").cast("bigint"),
    )

"""Read price CSV files. Columns are resolved by name from each file's header, so layouts can differ between files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, lit, nullif

from cointide.functions.csv_text import (
    field_at,
    has_column_names,
    header_names,
    split_raw_fields,
)
from cointide.functions.paths import file_stem
from cointide.operators.columns import compute_once, tag_symbol
from cointide.operators.prices import clean_quotes
from cointide.sources.file_archive import FileArchive
from cointide.sources.file_tree import FileTree, LoadedFiles, find_skipped_files

PRICE_FILE_GLOB = "*.csv"

# Price file header names. Date and Close are required; Symbol is optional.
DATE_HEADER = "Date"
CLOSE_HEADER = "Close"
SYMBOL_HEADER = "Symbol"


def detect_price_layouts(heads: DataFrame) -> DataFrame:
    """Return the files whose first line has ``Date`` and ``Close`` columns, with their column positions."""
    header = header_names("first_line")
    position_columns = {
        "date_at": DATE_HEADER,
        "close_at": CLOSE_HEADER,
        "symbol_at": SYMBOL_HEADER,
    }
    return heads.filter(has_column_names(header, DATE_HEADER, CLOSE_HEADER)).select(
        "file_path",
        "body",
        file_stem("file_path").alias("stem"),
        *[
            (array_position(header, name) - 1).cast("int").alias(column)
            for column, name in position_columns.items()
        ],
    )


def price_lines(files: FileTree | FileArchive, layouts: DataFrame) -> DataFrame:
    """Extract ``symbol``, ``date_text`` and ``close_text`` per data line. The symbol defaults to the file stem."""
    return compute_once(
        files.lines(layouts, skip=1), fields=split_raw_fields("line")
    ).select(
        "file_path",
        coalesce(nullif(field_at("fields", "symbol_at"), lit("")), "stem").alias(
            "symbol"
        ),
        field_at("fields", "date_at").alias("date_text"),
        field_at("fields", "close_at").alias("close_text"),
    )


def read_price_files(
    spark: SparkSession,
    root: str,
    name_glob: str = PRICE_FILE_GLOB,
    symbol: str | None = None,
    time_format: str | None = None,
    missing_ok: bool = False,
) -> LoadedFiles:
    """Read the deduplicated quotes of each price file under ``root``, with their ``file_path``.

    If given, ``symbol`` overrides the symbols from the files.
    """
    tree = FileTree(spark, root, name_glob, missing_ok)
    heads = tree.heads()
    layouts = detect_price_layouts(heads)
    raw = price_lines(tree, layouts)
    quotes = clean_quotes(
        tag_symbol(raw, symbol) if symbol else raw, ["file_path", "symbol"], time_format
    )
    return LoadedFiles(quotes, find_skipped_files(heads, layouts, "no_date_and_close"))

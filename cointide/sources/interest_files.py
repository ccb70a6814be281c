"""Read search-interest exports: a preamble, a header like ``Month,TERM: (GEO)``, then one month and value per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

from cointide.functions.csv_text import field_at, split_raw_fields
from cointide.operators.columns import compute_once
from cointide.operators.interest import parse_interest_rows
from cointide.sources.file_archive import FileArchive
from cointide.sources.file_tree import FileTree, LoadedFiles, find_skipped_files

INTEREST_FILE_GLOB = "timeline*.csv"
TERM_GEO_PATTERN = r"(?s)^(.*): \((.*)\)\z"


def detect_interest_layouts(heads: DataFrame) -> DataFrame:
    """Select files whose second line has at least two fields, and extract ``term`` and ``geo`` from that line."""
    title = col("title")
    has_geo = title.rlike(TERM_GEO_PATTERN)
    term_geo_columns = {
        "term": when(has_geo, regexp_extract(title, TERM_GEO_PATTERN, 1)).otherwise(
            title
        ),
        "geo": when(has_geo, regexp_extract(title, TERM_GEO_PATTERN, 2)),
    }
    with_title = compute_once(heads, title=field_at(split_raw_fields("second_line"), 1))
    return (
        with_title.filter(title.isNotNull())
        .withColumns(term_geo_columns)
        .select("file_path", *term_geo_columns, "body")
    )


def interest_lines(files: FileTree | FileArchive, layouts: DataFrame) -> DataFrame:
    """Extract ``period_text`` and ``interest_text`` by position from each line after the preamble and header."""
    text_columns = [
        field_at("fields", 0).alias("period_text"),
        field_at("fields", 1).alias("interest_text"),
    ]
    parsed = compute_once(files.lines(layouts, skip=2), fields=split_raw_fields("line"))
    return parsed.select("file_path", "term", "geo", *text_columns)


def read_interest_files(
    spark: SparkSession,
    root: str,
    name_glob: str = INTEREST_FILE_GLOB,
    missing_ok: bool = False,
) -> LoadedFiles:
    """Read every export under ``root`` into one typed row per data line, keeping duplicates and malformed lines."""
    tree = FileTree(spark, root, name_glob, missing_ok)
    heads = tree.heads()
    layouts = detect_interest_layouts(heads)
    return LoadedFiles(
        parse_interest_rows(interest_lines(tree, layouts)),
        find_skipped_files(heads, layouts, "no_header"),
    )

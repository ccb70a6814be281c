"""Input table schemas and reader, plus helpers for creating small in-memory DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "price_rows": (
        "symbol string, date_text string, open_text string, high_text string, low_text string, close_text string, "
        "volume_text string, currency string, loaded_at timestamp_ntz"
    ),
    "coin_history": (
        "sno bigint, coin_name string, symbol string, closed_at timestamp_ntz, high_price double, low_price double, "
        "open_price double, close_price double, volume double, market_cap double"
    ),
    "search_interest": "term string, period_text string, interest_text string, exported_at timestamp_ntz",
    "studies": "study_id bigint, symbol string, term string",
    "investor_shares": "panel_id bigint, trait string, grp string, yr int, pct double",
    "leaderboard": (
        "board_rank bigint, coin_name string, symbol string, price_usd double, market_cap_text string, "
        "volume_24h_text string, volume_share_text string, change_24h_text string, change_7d_text string, "
        "has_dataset boolean"
    ),
    "data_files": "file_path string, file_text string, modified_at timestamp_ntz",
    "file_runs": (
        "run_id bigint, symbol string, price_dir string, price_file string, interest_dir string, interest_file string"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``<name>.parquet`` file or directory with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from Python rows. Converting via Arrow yields a local relation that needs no Spark tasks."""
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema, as a placeholder for a missing input."""
    return literal_table(spark, [], schema)

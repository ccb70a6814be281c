"""Write result tables. Each is a named subfolder of the output folder and is overwritten on every write."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cointide.session import new_scratch_path
from cointide.sources.storage import HadoopPath

# Standard CSV quoting, preserving whitespace and line breaks in string values.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Name prefixes of the entries that Spark writes to a table's folder, excluding partition folders.
TABLE_ENTRY_PREFIXES = ("part-", ".part-", "_", "._", ".spark-staging-")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new scratch path under the shared folder."""
    return str(out_dir).rstrip("/") if out_dir else new_scratch_path(spark, "results")


def save_table(
    df: DataFrame, out_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to ``out_dir/name`` and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = f"{resolve_output_folder(spark, out_dir)}/{name}"
    _create_overwrite_writer(df, path, partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def save_csv(
    df: DataFrame, out_dir: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as CSV with headers to ``out_dir/name`` and return a DataFrame that reads it back."""
    path = f"{resolve_output_folder(df.sparkSession, out_dir)}/{name}"
    _create_overwrite_writer(df, path, partition_by).options(**CSV_OPTIONS).csv(
        path, quoteAll=True
    )
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read CSV files, failing if a header or value does not match ``schema``. Empty strings are read as null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.options(**CSV_OPTIONS).schema(schema)
    return reader.csv(
        path, multiLine=True, enforceSchema=False, mode="FAILFAST"
    ).select(*schema.names)


def _create_overwrite_writer(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrameWriter:
    """Return a writer that overwrites the whole table, after checking that ``path`` holds only previous table output.

    Rows are rebalanced by the partition columns; otherwise every task would write a file to every partition folder.
    """
    allowed_prefixes = (
        *TABLE_ENTRY_PREFIXES,
        *[f"{column}=" for column in partition_by],
    )
    for entry in HadoopPath(df.sparkSession, path).entries():
        if not entry.startswith(allowed_prefixes):
            raise FileExistsError(
                f"{path} holds {entry!r}, which is not part of a result table."
            )
    df = df.hint("rebalance", *partition_by) if partition_by else df
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )

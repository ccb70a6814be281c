"""Streaming ingestion of price files from a watched directory tree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from cointide.functions.dates import day_of
from cointide.operators.prices import QUOTE_KEY, parse_closes
from cointide.session import checkpoint
from cointide.sources.file_tree import FileTree
from cointide.sources.price_files import (
    PRICE_FILE_GLOB,
    detect_price_layouts,
    price_lines,
)
from cointide.sources.sinks import save_table
from cointide.sources.storage import HadoopPath
from cointide.sources.tables import empty_table
from cointide.streaming.job import StreamJob

LOG_SCHEMA = "file_path string, n_lines bigint, n_rejected bigint, n_prices bigint, first_date date, last_date date"


def build_price_files_job(
    spark: SparkSession, root: str, folder: str, time_format: str | None = None
) -> StreamJob:
    """Build a job that ingests each price file under ``root`` once into ``file_prices``, with stats in ``file_log``.

    Each micro-batch overwrites its own partition of both tables, so retries are idempotent. Files must arrive
    atomically, for example by rename. The job's result is the ingestion log.
    """
    tree = FileTree(spark, root, PRICE_FILE_GLOB)

    def apply_batch(new_files: DataFrame, batch_id: int) -> None:
        layouts = detect_price_layouts(tree.heads(new_files))
        if layouts.isEmpty():
            return
        parsed = parse_closes(price_lines(tree, layouts), time_format)
        trade_date = when(col("close_price").isNotNull(), day_of("quoted_at"))
        counts = checkpoint(
            parsed.groupBy("file_path", *QUOTE_KEY)
            .count()
            .withColumn("trade_date", trade_date)
        )
        save_table(
            counts.dropna(subset=["trade_date"]).drop("count"),
            f"{folder}/file_prices",
            f"batch_id={batch_id}",
        )
        log = (
            layouts.select("file_path")
            .join(_build_log_entries(counts), "file_path", "left")
            .fillna(0)
        )
        save_table(log, f"{folder}/file_log", f"batch_id={batch_id}")

    def read_log() -> DataFrame:
        if not HadoopPath(spark, f"{folder}/file_log").exists():
            return empty_table(spark, LOG_SCHEMA)
        return (
            spark.read.schema(LOG_SCHEMA).parquet(f"{folder}/file_log").drop("batch_id")
        )

    return StreamJob(tree.arriving_paths(), folder, apply_batch, read_log)


def _build_log_entries(counts: DataFrame) -> DataFrame:
    """Aggregate line counts and the trade date range for each file."""
    return counts.groupBy("file_path").agg(
        F.sum("count").alias("n_lines"),
        F.sum(when(col("trade_date").isNull(), col("count"))).alias("n_rejected"),
        count("trade_date").alias("n_prices"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )

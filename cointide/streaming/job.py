"""Landing directory stream reader and streaming job runner."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cointide.sources.tables import SCHEMAS

MAX_BYTES_PER_BATCH = 256 * 1024**3


def get_file_stream_options(max_bytes_per_batch: int) -> dict[str, str]:
    """Return file source options. The default ``maxFileAge`` would skip files over a week older than the latest."""
    return {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(max_bytes_per_batch),
        "maxFileAge": "100000d",
    }


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files under ``landing_dir``, oldest first, using the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).options(
        **get_file_stream_options(max_bytes_per_batch)
    )
    return reader.parquet(str(landing_dir))


@dataclass(frozen=True)
class StreamJob:
    """A streaming job defined by a source stream, a ``foreachBatch`` handler and a reader for the current result.

    The checkpoint is stored alongside the tables in ``folder``, so a job recreated on the same directory resumes
    from it. Each job needs its own directory.
    """

    stream: DataFrame
    folder: str
    apply_batch: Callable[[DataFrame, int], object]
    result: Callable[[], DataFrame]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``1 minute``), or with ``availableNow`` if omitted."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.stream.writeStream.foreachBatch(self.apply_batch).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", f"{self.folder}/_progress").start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()

"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

from cointide.operators.joins import KEY_SLICES, MIN_ROWS_PER_SALT, salted_join
from cointide.session import new_scratch_path

WORD = r"[^\x20\x09-\x0D]+"
COLUMN_TYPES = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
}
DOCUMENT_KEY = ["doc_key", "text_key"]
NO_ID = 2**63 - 1
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table and cast known columns to their expected types, even if they are all null."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.withColumns(
        {
            name: col(name).cast(dtype)
            for name, dtype in COLUMN_TYPES.items()
            if name in docs.columns
        }
    )


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD)), lit(0)).cast("long")


def document_key() -> list[Column]:
    """Return a composite key that identifies and orders documents even when IDs are null or shared across texts."""
    doc_key = coalesce(col("doc_id").cast("long"), lit(NO_ID))
    return [doc_key.alias("doc_key"), xxhash64("text").alias("text_key")]


def pack_rows(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing columns of the same name and appending the rest."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )


def with_struct_fields(docs: DataFrame, results: Column) -> DataFrame:
    """Add each field of the struct ``results`` as a column."""
    rows = pack_rows(docs, results.alias("results"))
    return unpack_rows(
        rows,
        **{
            name: col("results")[name] for name in rows.schema["results"].dataType.names
        },
    )


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared scratch directory, so the result survives executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning and provides size statistics. Upstream
    shuffle files are cleaned up immediately, so a multi-step job only needs disk space for its largest step.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "corpus")
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_cleanup)
    return spark.read.schema(rows.schema).parquet(path)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], min_rows: int = 1, **aggregates: Column
) -> DataFrame:
    """Add the group's ``n_rows`` and ``aggregates`` to each row, dropping groups smaller than ``min_rows``.

    Unlike a window aggregate, this avoids shuffling a whole group to one task. Materialize ``rows``: it is read twice.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = (
        rows.groupBy(*keys)
        .agg(count("*").alias("n_rows"), *agg_exprs)
        .filter(col("n_rows") >= min_rows)
    )
    return salted_join_by_counts(rows.drop("n_rows", *aggregates), store(groups), keys)


def salted_join_by_counts(
    rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to the materialized ``groups``, using its per-key row counts (``n_rows``) to salt hot keys.

    A hot key must account for more than ``1 / KEY_SLICES`` of the rows, which bounds the size of the broadcast list.
    """
    rows_per_salt = greatest(
        groups.select(F.sum("n_rows")).scalar() / KEY_SLICES, lit(MIN_ROWS_PER_SALT)
    )
    n_salts = ceil(col("n_rows") / rows_per_salt).cast("int").alias("n_salts")
    hot_keys = groups.select(*keys, n_salts).filter(col("n_salts") > 1)
    salt_columns = [name for name in rows.columns if name != "row"]
    return salted_join(
        rows, groups, keys, salt_columns, how, hot_keys, may_broadcast=True
    )

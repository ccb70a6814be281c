"""Joins and row expansions that handle data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
)

KEY_SLICES = 4096
MIN_ROWS_PER_SALT = 100
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = MIN_ROWS_PER_SALT
) -> DataFrame:
    """Find keys with more than ``min_rows`` rows and over 1/4096 of ``df``, with their salt count in ``n_salts``.

    Fewer than 4096 keys can exceed that threshold, so the result is safe to broadcast regardless of input size.
    """
    n_rows = df.select(count("*")).scalar()
    rows_per_salt = greatest(n_rows / KEY_SLICES, lit(min_rows))
    key_counts = df.groupBy(*keys).count()
    n_salts = ceil(col("count") / rows_per_salt).cast("int")
    return key_counts.select(*keys, n_salts.alias("n_salts")).filter(col("n_salts") > 1)


def salted_join(
    many: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
    fans_out: bool = False,
    may_broadcast: bool = False,
) -> DataFrame:
    """Perform an inner or left equi-join, salting the hot keys of ``many`` to split them across tasks.

    Rows with a hot key are salted by the hash of ``spread_by``, and only that key's ``lookup`` rows are replicated,
    once per salt. ``hot`` is a ``find_hot_keys`` result over a subset of the join keys, for when skew can be measured
    on a cheaper table than ``many``. ``fans_out`` distributes the result across all shuffle partitions regardless of
    input size; set it if ``lookup`` has many rows per key, or to keep recently exploded rows distributed.

    By default, only the hot keys are broadcast. ``may_broadcast`` lets Spark choose the join strategy, for stored
    tables whose file sizes give a reliable size estimate.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how}.")
    hot = broadcast(find_hot_keys(many, on) if hot is None else hot)
    hot_key_cols = [name for name in hot.columns if name != "n_salts"]
    n_salts = coalesce("n_salts", lit(1))
    salted = many.join(hot, hot_key_cols, "left").withColumn(
        "salt", pmod(F.hash(*spread_by), n_salts)
    )
    replicated = lookup.join(hot, hot_key_cols, "left").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    left = salted.drop("n_salts")
    right = replicated.drop("n_salts")
    if fans_out:
        left = repartition_rows(left, *on, "salt")
        right = repartition_rows(right, *on, "salt")
    join_keys = [*on, "salt"]
    joined = (
        left.join(right, join_keys, how)
        if may_broadcast
        else sort_merge_join(left, right, join_keys, how)
    )
    return joined.drop("salt")


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge equi-join of two tables that both grow with the input, so neither has to fit in memory.

    By default, Spark broadcasts a side that it estimates to be small. The estimate uses compressed file sizes and
    ignores rows generated at runtime, so a table with millions of rows can be estimated at a few megabytes.
    """
    return left.join(right.hint("merge"), list(on), how)


def repartition_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions, by ``keys`` or round-robin, before an explode or expensive step.

    Spark sizes tasks by their input, so it would process a small table in one task regardless of the downstream cost.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def repeat_rows(df: DataFrame, count_col: str, step: int = 10_000) -> DataFrame:
    """Repeat each row by the count in ``count_col``, distributing large counts across tasks in chunks of ``step``."""
    return explode_repeat_counts(
        repartition_rows(split_repeat_counts(df, count_col, step)), count_col
    )


def split_repeat_counts(df: DataFrame, count_col: str, step: int) -> DataFrame:
    """Split each row into chunks numbered by ``portion``, with counts of at most ``step`` that sum to the original."""
    chunks = df.withColumn(
        "portion", explode(sequence(lit(0), floor((col(count_col) - 1) / step)))
    )
    return chunks.withColumn(
        count_col, least(col(count_col) - col("portion") * step, lit(step)).cast("int")
    )


def explode_repeat_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Explode the chunks from ``split_repeat_counts`` into individual rows."""
    return df.withColumn("portion", explode(array_repeat("portion", count_col))).drop(
        count_col, "portion"
    )


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = MAX_BROADCAST_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add a broadcast hint to a stored table if its measured row count and variable-width bytes are within limits."""
    variable_width_cols = [
        name
        for name, dtype in df.dtypes
        if dtype in ("string", "binary") or dtype.endswith(">")
    ]
    size_exprs = [
        F.sum(octet_length(col(name).cast("string"))) for name in variable_width_cols
    ]
    n_rows, *n_bytes = df.agg(count("*"), *size_exprs).first()
    return (
        broadcast(df)
        if n_rows <= max_rows and sum(filter(None, n_bytes)) <= max_bytes
        else df
    )

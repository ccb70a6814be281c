"""Mixing sources to target weights, with each source's token budget filled by subset-sum."""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    bool_or,
    broadcast,
    coalesce,
    col,
    create_map,
    explode,
    first,
    greatest,
    least,
    lit,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cointide.llm.corpus import (
    salted_join_by_counts,
    pack_rows,
    store,
    unpack_rows,
    word_count,
)
from cointide.operators.joins import MAX_BROADCAST_ROWS, repeat_rows
from cointide.settings import SEED

MAX_EPOCHS = 3
LENGTH_CLASS = ["source_key", "size"]
SLICE_BITS = 8
KNAPSACK_RESERVES = (1 << 11, 1 << 14, 1 << 17, 1 << 20)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
    size_fn: Callable[[Column], Column] = word_count,
) -> DataFrame:
    """Compute how many copies of each document go into a mix of ``budget_share`` times the corpus's token count.

    ``weights`` has ``source`` and ``weight`` columns. Each source's target is capped at ``max_epochs`` times its size,
    and the excess is redistributed by weight. A source is repeated for as many full epochs as fit, and a sample of it
    fills the remainder.

    Returns all rows and columns plus ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (size times
    copies). A null source is treated as its own source, sources without a positive weight get no copies, and null texts
    have size 0. Duplicate rows are separate documents, and some may get one more copy than the others. The result is
    deterministic for the same rows and seed, regardless of partitioning. Texts are never truncated, whatever their
    length. Empty input returns an empty DataFrame.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "A mix needs a budget_share of 0 or more and max_epochs of 1 or more."
        )
    rows = pack_rows(
        docs,
        xxhash64("source").alias("source_key"),
        coalesce(size_fn(col("text")).cast("long"), lit(0)).alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    sample_hashes = store(rows.drop("row"))
    length_counts = store(
        sample_hashes.groupBy(*LENGTH_CLASS).agg(F.count("*").alias("n_rows"))
    )
    quotas = store(
        _compute_quotas(
            length_counts.join(
                _compute_token_targets(
                    length_counts, weights, budget_share, max_epochs
                ),
                "source_key",
            ),
            seed,
        )
    )
    length_classes = store(
        quotas.join(_find_sampling_cutoffs(sample_hashes, quotas), LENGTH_CLASS, "left")
    )

    n_classes, has_split_ties = length_classes.agg(
        F.count("*"), bool_or(col("n_tied") > col("n_wanted"))
    ).first()
    if n_classes <= MAX_BROADCAST_ROWS:
        rows = rows.join(broadcast(length_classes), LENGTH_CLASS, "left")
    else:
        rows = salted_join_by_counts(rows, length_classes, LENGTH_CLASS, "left")
    rows = rows.withColumn(
        "drawn", coalesce(col("draw") <= col("last_draw"), lit(False))
    )
    if has_split_ties:
        rows = _break_ties(rows)
    copies = (col("epochs") + col("drawn").cast("int")).cast("int")
    metric_cols = {name: col(name) for name in ("size", "source_size", "target")}
    return unpack_rows(rows, **metric_cols, copies=copies, taken=copies * col("size"))


def mix_sources(docs: DataFrame, weights: DataFrame, **plan_kwargs) -> DataFrame:
    """Build the mix by emitting each row of ``docs``, unchanged, as many times as ``plan_mix`` assigns with ``plan_kwargs``."""
    mix_plan = plan_mix(
        pack_rows(docs, col("doc_id"), col("text"), col("source")),
        weights,
        **plan_kwargs,
    )
    return unpack_rows(mix_plan.select("row", explode(array_repeat(lit(0), "copies"))))


def assign_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the distinct sources in code-point order, nulls last.

    Sources are ranked within range partitions to avoid sorting them all in a single task.
    """
    order = col("source").asc_nulls_last()
    partitioned = docs.select("source").distinct().repartitionByRange(order)
    sources = store(partitioned.withColumn("part", spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    partition_offsets = broadcast(
        sources.groupBy("part").count().select("part", offset.alias("n_before"))
    )
    source_idx = (
        col("n_before")
        + row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = array(*(lit(float(weight)) for weight in cycle))[
        (source_idx % len(cycle)).cast("int")
    ]
    return sources.join(partition_offsets, "part").select(
        "source", weight.alias("weight")
    )


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each size to select for the closest token total to ``budget`` that can be found.

    All of the budget except a reserve is allocated proportionally, preserving the source's length distribution, and a
    bounded knapsack fills the remainder. The reserve grows until the budget is met exactly; a budget within the largest
    reserve can be solved entirely by the knapsack.
    """
    best = np.zeros_like(counts)
    for reserve in KNAPSACK_RESERVES:
        allocation = _allocate_proportionally(
            sizes, counts, max(budget - reserve, 0), rng
        )
        allocation += _bounded_knapsack(
            sizes, counts - allocation, budget - int(allocation @ sizes), rng
        )
        best = min(
            best, allocation, key=lambda candidate: abs(budget - int(candidate @ sizes))
        )
        if best @ sizes == budget or reserve >= budget:
            break
    return best


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Allocate the same fraction of each size with stochastic rounding; shorter sizes absorb the error from longer ones."""
    allocation = np.zeros_like(counts)
    remaining_tokens = int(sizes @ counts)
    for i in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        size, count = int(sizes[i]), int(counts[i])
        allocation[i] = min(
            int(count * budget / remaining_tokens + rng.random()), count, budget // size
        )
        budget = budget - int(allocation[i]) * size
        remaining_tokens = remaining_tokens - count * size
    return allocation


def _bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the allocation within ``counts`` whose total is closest to ``budget``, preferring the lower total on ties.

    Each count is split into bundles of 1, 2, 4, ... documents. ``last_bundle[t]`` is the bundle that first made the
    total ``t`` reachable, which is enough to reconstruct the allocation by backtracking.
    """
    limit, bundles = 2 * budget + 1, []
    reachable = np.arange(limit) == 0
    last_bundle = np.zeros(limit, np.int32)
    for i in rng.permutation(np.flatnonzero((sizes > 0) & (sizes < limit))):
        remaining = min(counts[i], (limit - 1) // sizes[i])
        n = 1
        while remaining and not reachable[budget]:
            n = min(n, remaining)
            tokens = n * sizes[i]
            totals = tokens + np.flatnonzero(reachable[:-tokens] & ~reachable[tokens:])
            reachable[totals], last_bundle[totals] = True, len(bundles)
            bundles.append((i, n))
            remaining, n = remaining - n, 2 * n
    totals = np.flatnonzero(reachable)
    allocation = np.zeros_like(counts)
    total = totals[np.argmin(np.abs(totals - budget))]
    while total:
        i, n = bundles[last_bundle[total]]
        allocation[i] += n
        total -= n * sizes[i]
    return allocation


def _compute_token_targets(
    length_counts: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's token ``target`` by water-filling.

    The tokens per unit of weight increase until the sources below their cap absorb the remaining budget.
    """
    sizes = length_counts.groupBy("source_key").agg(
        F.sum(col("size") * col("n_rows")).alias("source_size")
    )
    valid_weights = weights.where((col("weight") > 0) & (col("weight") < float("inf")))
    source_key = xxhash64("source").alias("source_key")
    source_weights = valid_weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = store(
        sizes.join(source_weights, "source_key", "left").fillna({"weight": 0.0})
    )
    cap = col("source_size") * max_epochs
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = cap < weight * level
        remaining_budget = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source_key", "source_size", least(weight * level, cap).alias("target")
            )
        level = next_level


def _compute_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Add each source's number of full ``epochs`` and each length's ``quota`` of documents that get one extra copy.

    Each group has one row per distinct length in a source, so it has fewer than sqrt(2 * source tokens) rows.
    """

    def assign_quotas(source_pdf: pd.DataFrame) -> pd.DataFrame:
        source_pdf = source_pdf.sort_values("size")
        epochs, budget = divmod(
            round(source_pdf["target"].iloc[0]),
            max(int(source_pdf["source_size"].iloc[0]), 1),
        )
        rng = np.random.default_rng(
            [seed % 2**64, int(source_pdf["source_key"].iloc[0]) % 2**64]
        )
        quota = fit_budget(
            source_pdf["size"].to_numpy(), source_pdf["n_rows"].to_numpy(), budget, rng
        )
        return source_pdf.assign(epochs=epochs, quota=quota)

    return length_counts.groupBy("source_key").applyInPandas(
        assign_quotas, f"{length_counts.schema.toDDL()}, epochs long, quota long"
    )


def _find_sampling_cutoffs(sample_hashes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Find the hash cutoff that fills each length class's quota; ``n_wanted`` of the ``n_tied`` rows at it are needed.

    Uses radix selection: counts locate the cutoff in one of 256 coarse buckets (``slice``), then in one of that bucket's
    256 fine buckets (``sliver``). Only the hashes in that fine bucket are sorted.
    """

    def find_cutoff(histogram: DataFrame, order_col: str) -> DataFrame:
        n_before = _count_before(order_col)
        return histogram.withColumn("quota", col("quota") - n_before).where(
            col("quota").between(1, col("count"))
        )

    bucketed = sample_hashes.withColumn(
        "sliver", shiftright("draw", 64 - 2 * SLICE_BITS)
    )
    fine_counts = (
        bucketed.groupBy(*LENGTH_CLASS, "sliver")
        .count()
        .withColumn("slice", shiftright("sliver", SLICE_BITS))
    )
    coarse_counts = fine_counts.groupBy(*LENGTH_CLASS, "slice").agg(
        F.sum("count").alias("count")
    )
    positive_quotas = quotas.where(col("quota") > 0).select(*LENGTH_CLASS, "quota")
    coarse_cutoffs = find_cutoff(
        coarse_counts.join(positive_quotas, LENGTH_CLASS), "slice"
    )
    fine_cutoffs = find_cutoff(
        fine_counts.join(coarse_cutoffs.drop("count"), [*LENGTH_CLASS, "slice"]),
        "sliver",
    )
    candidates = bucketed.join(
        fine_cutoffs.drop("count", "slice"), [*LENGTH_CLASS, "sliver"]
    )
    cutoffs = find_cutoff(
        candidates.groupBy(*LENGTH_CLASS, "quota", "draw").count(), "draw"
    )
    return cutoffs.withColumnsRenamed(
        {"draw": "last_draw", "count": "n_tied", "quota": "n_wanted"}
    )


def _break_ties(df: DataFrame) -> DataFrame:
    """Break ties among duplicate rows at their class's cutoff, marking only as many ``drawn`` as the quota allows.

    Identical rows are collapsed to a count and then expanded again, so this scales to any number of ties.
    """
    is_tied = col("draw").eqNullSafe(col("last_draw")) & (
        col("n_tied") > col("n_wanted")
    )
    by_content = df.where(is_tied).groupBy(
        *LENGTH_CLASS, xxhash64(col("row").cast("string")).alias("content")
    )
    row_counts = by_content.agg(
        first(struct(*df.drop("drawn").columns)).alias("one"),
        F.count("*").alias("count"),
    )
    n_drawn = least(
        "count", greatest(col("one.n_wanted") - _count_before("content"), lit(0))
    )
    outcome_counts = create_map(
        lit(True), "n_drawn", lit(False), col("count") - col("n_drawn")
    )
    resolved = row_counts.withColumn("n_drawn", n_drawn).select(
        "one.*", explode(outcome_counts).alias("drawn", "times")
    )
    return df.where(~is_tied).unionByName(
        repeat_rows(resolved.where(col("times") > 0), "times")
    )


def _count_before(order: str) -> Column:
    return F.sum("count").over(Window.partitionBy(*LENGTH_CLASS).orderBy(order)) - col(
        "count"
    )

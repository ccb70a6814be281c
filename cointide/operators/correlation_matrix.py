"""The correlation matrix of daily returns among the top-ranked coins.

A self-join of the returns would produce one row per coin pair and day. Instead, each calendar year is pivoted into a
small day-by-coin matrix to compute the co-moments of all pairs; Spark then merges the yearly results. Values are
centred before multiplying, as raw sums of squares suffer catastrophic cancellation for nearly constant returns.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    dayofyear,
    lit,
    nanvl,
    sqrt,
    try_divide,
    when,
)

from cointide.operators.returns import MIN_SHARED_DAYS

MAX_COINS = 1000
PER_COIN_STATS = ("mean", "squares", "low", "high")
YEAR_SUMS_SCHEMA = (
    "symbol_a string, symbol_b string, n_days bigint, products double, "
    + ", ".join(f"{name}_{side} double" for side in "ab" for name in PER_COIN_STATS)
)


def filter_top_ranked(df: DataFrame, leaderboard: DataFrame, top_n: int) -> DataFrame:
    """Filter to the ``top_n`` highest-ranked coins on the leaderboard."""
    if top_n > MAX_COINS:
        raise ValueError(
            f"A matrix is for at most {MAX_COINS} coins; search for similar coins to cover them all."
        )
    top_symbols = leaderboard.orderBy("board_rank").limit(top_n).select("symbol")
    return df.join(broadcast(top_symbols), "symbol", "semi")


def correlation_matrix(
    returns: DataFrame, min_days: int = MIN_SHARED_DAYS
) -> DataFrame:
    """Correlate each pair of coins in a ``filter_top_ranked`` result over the days on which both have a return."""
    n_days = F.sum("n_days")
    pair_window = Window.partitionBy("symbol_a", "symbol_b")

    def mean_offset(yearly_mean: Column) -> Column:
        return yearly_mean - F.sum(yearly_mean * col("n_days")).over(
            pair_window
        ) / n_days.over(pair_window)

    def co_moment(yearly_sum_col: str, left: str, right: str) -> Column:
        return F.sum(
            col(yearly_sum_col)
            + col("n_days") * col(f"offset_{left}") * col(f"offset_{right}")
        )

    denominator = sqrt(
        co_moment("squares_a", "a", "a") * co_moment("squares_b", "b", "b")
    )
    both_vary = (F.min("low_a") < F.max("high_a")) & (F.min("low_b") < F.max("high_b"))
    correlation = nanvl(
        try_divide(co_moment("products", "a", "b"), denominator), lit(None)
    )
    return (
        returns.select(
            "symbol",
            F.year("trade_date").alias("yr"),
            dayofyear("trade_date").alias("day"),
            "log_return",
        )
        .groupBy("yr")
        .applyInPandas(_pairwise_sums, YEAR_SUMS_SCHEMA)
        .withColumns(
            {f"offset_{side}": mean_offset(col(f"mean_{side}")) for side in "ab"}
        )
        .groupBy("symbol_a", "symbol_b")
        .agg(n_days.alias("n_days"), when(both_vary, correlation).alias("correlation"))
        .where(col("n_days") >= min_days)
    )


def _pairwise_sums(year: pd.DataFrame) -> pd.DataFrame:
    """Compute means, ranges and centred sums for each coin pair over its overlapping days in one year."""
    pivoted = year.pivot(index="day", columns="symbol", values="log_return").sort_index(
        axis="columns"
    )
    values = pivoted.fillna(0.0).to_numpy()
    has_return = pivoted.notna().to_numpy()
    pair_frames = []
    for a, symbol in enumerate(pivoted.columns):
        b_indices = (
            a + 1 + np.flatnonzero(has_return[has_return[:, a], a + 1 :].any(axis=0))
        )
        overlap = has_return[:, b_indices] & has_return[:, [a]]
        stats = {
            "symbol_a": symbol,
            "symbol_b": pivoted.columns[b_indices],
            "n_days": overlap.sum(axis=0),
        }
        centred = {}
        for side, returns in {
            "a": values[:, [a]] * overlap,
            "b": values[:, b_indices] * overlap,
        }.items():
            stats[f"mean_{side}"] = returns.sum(axis=0) / stats["n_days"]
            centred[side] = (returns - stats[f"mean_{side}"]) * overlap
            stats[f"squares_{side}"] = (centred[side] ** 2).sum(axis=0)
            stats[f"low_{side}"] = returns.min(axis=0, where=overlap, initial=np.inf)
            stats[f"high_{side}"] = returns.max(axis=0, where=overlap, initial=-np.inf)
        pair_frames.append(
            pd.DataFrame(
                stats | {"products": (centred["a"] * centred["b"]).sum(axis=0)}
            )
        )
    return pd.concat(pair_frames)

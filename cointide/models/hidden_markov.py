"""Detect persistent regimes with a Gaussian hidden Markov model of each study's monthly price change and interest.

Unlike k-means, which labels each month independently, the HMM also accounts for adjacent months through learnt
transition probabilities. It is fitted with the Baum-Welch algorithm (Rabiner, 1989): tasks run the forward-backward
pass over their studies, and each iteration returns only a few dozen sums per partition to the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    tanh,
    var_pop,
)

from cointide.functions.dates import month_index
from cointide.functions.labels import regime_name
from cointide.models.training import aggregate_batches, training_layout
from cointide.settings import REGIME_NAMES
from cointide.sources.tables import literal_table

OBSERVATION_COLUMNS = ("change", "level")
STUDIES_PER_PARTITION = 2000

# Variance floor that stops a state from collapsing onto constant observations, such as those of a pegged coin.
MIN_VARIANCE = 0.02**2
# Additive smoothing for expected counts, so that no state or transition has zero probability.
PSEUDO_COUNT = 1e-3


class SufficientStats(NamedTuple):
    """Expected counts and sums from the E-step, additive across sequences."""

    log_likelihood: np.ndarray
    starts: np.ndarray
    moves: np.ndarray
    visits: np.ndarray
    sums: np.ndarray
    squares: np.ndarray


@dataclass(frozen=True)
class RegimeChain:
    """Initial and transition probabilities, and per-state means and variances of the ``OBSERVATION_COLUMNS``."""

    start: np.ndarray
    transitions: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    def infer(
        self, observations: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, SufficientStats]:
        """Run the forward-backward pass and return each month's state posteriors and the sufficient statistics.

        ``is_start`` marks the first month of each sequence. Each time step is vectorised across all sequences and
        rescaled to prevent underflow.
        """
        squared_z_scores = (observations[:, None, :] - self.means) ** 2 / self.variances
        log_density = -0.5 * (
            squared_z_scores + np.log(2 * np.pi * self.variances)
        ).sum(axis=2)
        max_log_density = log_density.max(axis=1, keepdims=True)
        density = np.exp(log_density - max_log_density)

        start_idx = np.flatnonzero(is_start)
        lengths = np.diff(start_idx, append=len(is_start))
        idx_by_step = [
            start_idx[lengths > step] + step for step in range(lengths.max())
        ]
        forward = np.empty_like(density)
        scale = np.empty_like(max_log_density)
        for step, idx in enumerate(idx_by_step):
            joint = density[idx] * (
                forward[idx - 1] @ self.transitions if step else self.start
            )
            scale[idx] = joint.sum(axis=1, keepdims=True)
            forward[idx] = joint / scale[idx]

        backward = np.ones_like(density)
        transition_counts = np.zeros_like(self.transitions)
        for idx in idx_by_step[:0:-1]:
            weighted_backward = density[idx] * backward[idx] / scale[idx]
            backward[idx - 1] = weighted_backward @ self.transitions.T
            transition_counts += self.transitions * (
                forward[idx - 1].T @ weighted_backward
            )

        posteriors = forward * backward
        return posteriors, SufficientStats(
            log_likelihood=(np.log(scale) + max_log_density).sum(axis=0),
            starts=posteriors[start_idx].sum(axis=0),
            moves=transition_counts,
            visits=posteriors.sum(axis=0),
            sums=posteriors.T @ observations,
            squares=posteriors.T @ observations**2,
        )

    def updated(self, stats: SufficientStats) -> "RegimeChain":
        """Return a chain with parameters re-estimated from the sufficient statistics (the M-step)."""
        start_counts = stats.starts + PSEUDO_COUNT
        transition_counts = stats.moves + PSEUDO_COUNT
        state_counts = stats.visits[:, None] + PSEUDO_COUNT
        means = (stats.sums + PSEUDO_COUNT * self.means) / state_counts
        second_moments = (stats.squares + PSEUDO_COUNT * self.means**2) / state_counts
        variances = np.maximum(second_moments - means**2, MIN_VARIANCE)
        return RegimeChain(
            start_counts / start_counts.sum(),
            transition_counts / transition_counts.sum(axis=1, keepdims=True),
            means,
            variances,
        )

    def in_order(self) -> "RegimeChain":
        """Return an equivalent chain with states sorted by ascending mean interest, then price change."""
        order = np.lexsort(self.means.T)
        transitions = self.transitions[np.ix_(order, order)]
        return RegimeChain(
            self.start[order], transitions, self.means[order], self.variances[order]
        )


def build_study_sequences(months: DataFrame) -> DataFrame:
    """Return one row per study with a sorted array of its months that have a non-null price change.

    The change is mapped to (-1, 1) with tanh and interest is scaled and clipped to [0, 1], so that an outlier month
    does not get its own regime.
    """
    month_struct = struct(
        month_index("month_start").alias("month_no"),
        "month_start",
        "pct_change",
        "interest",
        tanh("pct_change").alias("change"),
        greatest(lit(0.0), least(col("interest") / 100, lit(1.0))).alias("level"),
    )
    valid_months = months.dropna(subset=["pct_change"])
    return valid_months.groupBy("study_id").agg(
        sort_array(collect_list(month_struct)).alias("months")
    )


def fit_chain(
    sequences: DataFrame,
    n_states: int = len(REGIME_NAMES),
    max_iter: int = 30,
    tolerance: float = 1e-3,
) -> RegimeChain:
    """Fit a chain to the output of ``build_study_sequences``.

    Stops when the log-likelihood per month improves by less than ``tolerance``, or after ``max_iter`` iterations.
    """
    with training_layout(sequences, ["study_id"], STUDIES_PER_PARTITION) as sequences:
        chain, log_lik = _initial_chain(sequences, n_states), -np.inf
        for _ in range(max_iter):
            totals = aggregate_batches(
                sequences, partial(_compute_sufficient_stats, chain)
            )
            if not totals:
                break
            stats = SufficientStats(*totals)
            chain, prev_log_lik, log_lik = (
                chain.updated(stats),
                log_lik,
                stats.log_likelihood[0] / stats.visits.sum(),
            )
            if log_lik - prev_log_lik < tolerance:
                break
    return chain.in_order()


def label_sequences(
    sequences: DataFrame, chain: RegimeChain, names: Sequence[str] = REGIME_NAMES
) -> DataFrame:
    """Return one row per study and month with the most likely regime and a ``p_NAME`` probability for each regime."""
    if len(names) != len(chain.start):
        raise ValueError(
            f"The chain has {len(chain.start)} states, but {len(names)} names were given."
        )
    passthrough_cols = {
        "month_start": "date",
        "pct_change": "double",
        "interest": "double",
    }
    columns = {
        "study_id": "bigint",
        **passthrough_cols,
        "cluster": "int",
        **{f"p_{name}": "double" for name in names},
    }

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors, _ = chain.infer(*_extract_observations(batch))
            study_ids = np.repeat(
                batch["study_id"].to_numpy(), batch["months"].value_lengths()
            )
            month_cols = [
                batch["months"].flatten().field(name) for name in passthrough_cols
            ]
            labels = posteriors.argmax(axis=1).astype(np.int32)
            yield pa.record_batch(
                [study_ids, *month_cols, labels, *posteriors.T], list(columns)
            )

    labelled = sequences.mapInArrow(
        label_batches, ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    )
    regime = regime_name("cluster", names).alias("regime")
    return labelled.select(
        "study_id",
        *passthrough_cols,
        "cluster",
        regime,
        *[f"p_{name}" for name in names],
    )


def describe_chain(
    spark: SparkSession, chain: RegimeChain, names: Sequence[str] = REGIME_NAMES
) -> DataFrame:
    """Return each regime's typical price change, mean interest, expected duration and transition probabilities."""
    rows = [
        (
            state,
            name,
            np.arctanh(np.clip(change, -0.999, 0.999)),
            100 * level,
            1 / (1 - p_next[state]),
            p_next.tolist(),
        )
        for state, (name, (change, level), p_next) in enumerate(
            zip(names, chain.means, chain.transitions)
        )
    ]
    schema = (
        "cluster int, regime string, typical_change double, mean_interest double, "
        "expected_months double, p_next array<double>"
    )
    return literal_table(spark, rows, schema)


def _initial_chain(sequences: DataFrame, n_states: int) -> RegimeChain:
    """Initialise a chain deterministically.

    States have high self-transition probabilities, and their means are evenly spaced over the bulk of the interest
    distribution.
    """
    moments = (
        sequences.select(inline("months"))
        .agg(
            array(
                *[coalesce(avg(name), lit(0.0)) for name in OBSERVATION_COLUMNS]
            ).alias("means"),
            array(
                *[
                    greatest(var_pop(name), lit(MIN_VARIANCE))
                    for name in OBSERVATION_COLUMNS
                ]
            ).alias("variances"),
        )
        .first()
    )
    means = np.tile(moments.means, (n_states, 1))
    variances = np.tile(moments.variances, (n_states, 1))
    means[:, 1] += np.linspace(-1, 1.5, n_states) * np.sqrt(variances[:, 1])
    variances[:, 1] /= n_states
    uniform = np.full(n_states, 1 / n_states)
    return RegimeChain(
        uniform, 0.8 * np.eye(n_states) + 0.2 * uniform, means, variances
    )


def _compute_sufficient_stats(
    chain: RegimeChain, batch: pa.RecordBatch
) -> SufficientStats:
    return chain.infer(*_extract_observations(batch))[1]


def _extract_observations(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's observations and a mask of sequence starts (a study's first month, or the first after a gap)."""
    months = batch["months"].flatten()
    study_idx = np.repeat(np.arange(batch.num_rows), batch["months"].value_lengths())
    is_start = np.r_[
        True,
        (np.diff(study_idx) != 0) | (np.diff(months.field("month_no").to_numpy()) != 1),
    ]
    return (
        np.column_stack(
            [months.field(name).to_numpy() for name in OBSERVATION_COLUMNS]
        ),
        is_start,
    )

import itertools
from datetime import date

import numpy as np
import pytest

from cointide.models.hidden_markov import (
    RegimeChain,
    fit_chain,
    label_sequences,
    build_study_sequences,
)
from cointide.plans.inputs import Inputs
from cointide.plans.regimes import sequential_regimes
from cointide.settings import REGIME_NAMES
from cointide.sources.tables import literal_table
from tests.clustering import to_matrix
from tests.support import assert_rows

NAMES = ("calm", "lively", "wild")
TRUE_CHAIN = RegimeChain(
    start=np.array([0.5, 0.3, 0.2]),
    transitions=np.array([[0.9, 0.08, 0.02], [0.05, 0.9, 0.05], [0.02, 0.08, 0.9]]),
    means=np.array([[-0.05, 0.25], [0.0, 0.45], [0.1, 0.7]]),
    variances=np.full((3, 2), 0.08**2),
)


def make_sequences(spark, records):
    """Build packed sequences from (study ID, month index, observation) tuples."""
    rows = [
        (
            study_id,
            date(2000 + n // 12, 1 + n % 12, 1),
            np.arctanh(obs[0]),
            100 * obs[1],
        )
        for study_id, n, obs in records
    ]
    schema = "study_id bigint, month_start date, pct_change double, interest double"
    return build_study_sequences(literal_table(spark, rows, schema))


def enumerate_paths(chain, observations):
    """Compute state posteriors, expected transition counts and the likelihood by enumerating all state paths."""
    deviations = (observations[:, None] - chain.means) ** 2 / chain.variances
    emissions = (np.exp(-deviations / 2) / np.sqrt(2 * np.pi * chain.variances)).prod(
        axis=2
    )
    state_weights = np.zeros_like(emissions)
    transition_weights = np.zeros((3, 3))
    steps = np.arange(len(observations))
    for path in map(np.array, itertools.product(range(3), repeat=len(observations))):
        weight = (
            chain.start[path[0]]
            * chain.transitions[path[:-1], path[1:]].prod()
            * emissions[steps, path].prod()
        )
        state_weights[steps, path] += weight
        np.add.at(transition_weights, (path[:-1], path[1:]), weight)
    likelihood = state_weights[0].sum()
    return state_weights / likelihood, transition_weights / likelihood, likelihood


def test_inference_matches_brute_force_and_restarts_after_gap(spark):
    observations = np.random.default_rng(1).uniform([-0.1, 0.2], [0.1, 0.8], (10, 2))
    study_month_keys = [(1, n) for n in (0, 1, 2, 3, 4, 6)] + [
        (2, n) for n in (7, 8, 9, 10)
    ]
    posteriors, transition_counts, likelihoods = zip(
        *[
            enumerate_paths(TRUE_CHAIN, segment)
            for segment in np.split(observations, [5, 6])
        ]
    )

    sequences = make_sequences(
        spark, [(*key, obs) for key, obs in zip(study_month_keys, observations)]
    )
    labelled = sorted(
        label_sequences(sequences.coalesce(1), TRUE_CHAIN, NAMES).collect()
    )
    assert to_matrix(labelled, [f"p_{name}" for name in NAMES]) == pytest.approx(
        np.vstack(posteriors)
    )

    _, sufficient_stats = TRUE_CHAIN.infer(
        observations, np.isin(np.arange(10), [0, 5, 6])
    )
    assert sufficient_stats.moves == pytest.approx(sum(transition_counts))
    assert sufficient_stats.log_likelihood == pytest.approx(np.log(likelihoods).sum())


def test_recovers_true_regimes_on_held_out_studies(spark):
    rng = np.random.default_rng(2)
    records = []
    true_states = []
    for study_id in range(120):
        state = rng.choice(3, p=TRUE_CHAIN.start)
        for month in range(48):
            records.append((study_id, month, rng.normal(TRUE_CHAIN.means[state], 0.08)))
            true_states.append(state)
            state = rng.choice(3, p=TRUE_CHAIN.transitions[state])
    n_train = 90 * 48
    chain = fit_chain(make_sequences(spark, records[:n_train]), n_states=3)
    assert chain.transitions == pytest.approx(TRUE_CHAIN.transitions, abs=0.04)

    labelled = sorted(
        label_sequences(
            make_sequences(spark, records[n_train:]), chain, NAMES
        ).collect()
    )
    accuracy = np.mean(
        [
            row.cluster == state
            for row, state in zip(labelled, true_states[n_train:], strict=True)
        ]
    )
    nearest_mean_states = [
        ((TRUE_CHAIN.means - obs) ** 2).sum(axis=1).argmin()
        for _, _, obs in records[n_train:]
    ]
    assert (
        accuracy > 0.95
        and accuracy
        > np.mean(np.array(nearest_mean_states) == true_states[n_train:]) + 0.03
    )


def test_every_month_with_price_change_has_regime_probabilities(
    spark, odd_dir, tmp_path
):
    rows = sequential_regimes(spark, odd_dir, tmp_path).collect()
    study_months = (
        Inputs(spark, odd_dir)
        .study_months()
        .select("study_id", "month_start", "pct_change", "interest")
    )
    assert_rows([row[:4] for row in rows], study_months.dropna())
    probabilities = to_matrix(rows, [f"p_{name}" for name in REGIME_NAMES])
    assert probabilities.sum(axis=1) == pytest.approx(1) and (probabilities >= 0).all()
    assert [row.regime for row in rows] == [
        REGIME_NAMES[state] for state in probabilities.argmax(axis=1)
    ]
    state_summaries = sorted(spark.read.parquet(f"{tmp_path}/regime_chain").collect())
    assert [row.mean_interest for row in state_summaries] == sorted(
        row.mean_interest for row in state_summaries
    )

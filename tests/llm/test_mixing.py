import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cointide.llm import mixing
from cointide.llm.corpus import read_documents
from cointide.llm.jobs import source_mix
from cointide.llm.mixing import assign_cyclic_weights, fit_budget, mix_sources, plan_mix
from cointide.sources.tables import literal_table
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    with_clashing_columns,
    split_into_words,
)
from tests.support import assert_rows


def weights(spark, **by_source):
    return literal_table(spark, by_source.items(), "source string, weight double")


def sum_taken_by_source(mix_plan):
    return mix_plan.groupBy("source", "source_size", "target").agg(F.sum("taken"))


@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 6), min_size=1, max_size=6),
    st.floats(0, 1),
)
def test_fit_budget_finds_nearest_reachable_total(counts_by_size, fraction):
    sizes = np.array(list(counts_by_size))
    counts = np.array(list(counts_by_size.values()))
    budget, reachable = int(fraction * (sizes @ counts)), {0}
    for size in np.repeat(sizes, counts):
        reachable |= {total + size for total in reachable}
    selected_counts = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
    assert abs(selected_counts @ sizes - budget) == min(
        abs(total - budget) for total in reachable
    )


def test_fit_budget_meets_large_budget_exactly_and_samples_lengths_proportionally():
    sizes = np.arange(1, 20_001)
    counts = 10**10 // sizes**2 + 1
    budget = int(sizes @ counts) * 3 // 10
    selected_counts = fit_budget(sizes, counts, budget, np.random.default_rng(0))
    assert selected_counts @ sizes == budget
    assert np.allclose(
        selected_counts.reshape(10, -1).sum(axis=1)
        / counts.reshape(10, -1).sum(axis=1),
        0.3,
        atol=0.01,
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 2, "b": 10, "c": 48, "d": 20, "e": 20}
    rows = [
        (n, "word", None, source) for n, source in enumerate(Counter(sizes).elements())
    ]
    mix_plan = plan_mix(
        documents(spark, rows), weights(spark, a=5, b=2, c=1, d=1, unknown=9)
    )
    expected = [
        ("a", 2, 6.0, 6),
        ("b", 10, 30.0, 30),
        ("c", 48, 32.0, 32),
        ("d", 20, 32.0, 32),
        ("e", 20, 0.0, 0),
    ]
    assert_rows(sum_taken_by_source(mix_plan), expected)


def test_job_meets_every_source_target(spark, sample_dir):
    mix_plan = source_mix(spark, sample_dir)
    assert mix_plan.dtypes[:5] == [
        ("doc_id", "bigint"),
        ("size", "bigint"),
        ("source_size", "bigint"),
        ("target", "double"),
        ("taken", "bigint"),
    ]
    sizes = {
        row.doc_id: len(split_into_words(row.text))
        for row in read_documents(spark, sample_dir).collect()
    }
    rows = mix_plan.collect()
    source_totals = sum_taken_by_source(mix_plan).collect()
    assert_rows([(row.doc_id, row.size) for row in rows], sizes.items())
    assert all(
        row.taken == row.copies * row.size and 0 <= row.copies <= 3 for row in rows
    )
    assert sum(row.target for row in source_totals) == pytest.approx(
        sum(sizes.values())
    )
    assert all(
        sampled_size == pytest.approx(target, rel=0.03)
        for _, _, target, sampled_size in source_totals
    )


def test_mix_depends_on_seed_but_not_on_partitioning_or_join_strategy(
    spark, monkeypatch
):
    rng = random.Random(1)
    docs = documents(
        spark,
        [(n, "w " * rng.randint(1, 9), None, "ab"[n % 3 == 0]) for n in range(600)],
    )

    def collect_copy_counts(docs, seed):
        return sorted(
            plan_mix(docs, weights(spark, a=1, b=1), seed=seed)
            .select("doc_id", "copies")
            .collect()
        )

    baseline = collect_copy_counts(docs, 1)
    monkeypatch.setattr(mixing, "MAX_BROADCAST_ROWS", 0)
    assert (
        collect_copy_counts(docs.repartition(7), 1)
        == baseline
        != collect_copy_counts(docs, 2)
    )


def test_splits_duplicate_row_groups_to_meet_target(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "x y", None, "a")] * 30 + [(None, "z", None, None)] * 10)
    )
    mixed = mix_sources(docs, assign_cyclic_weights(docs, (5, 2))).collect()
    assert Counter(row[:4] for row in mixed) == {
        (1, "x y", None, "a"): 25,
        (None, "z", None, None): 20,
    }
    assert_input_columns_preserved(mixed)


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", None, source) for source in ["b", None, "é", "B", "", "b"]]
    )
    assert_rows(
        assign_cyclic_weights(docs, (5, 2, 1)),
        [("", 5.0), ("B", 2.0), ("b", 1.0), ("é", 5.0), (None, 2.0)],
    )


def test_handles_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "w " * 300_000]
    rows = [(n, text, None, "ab"[n < 3]) for n, text in enumerate(texts)]
    mix_plan = plan_mix(
        with_clashing_columns(documents(spark, rows)), weights(spark, a=1, b=1)
    ).collect()
    sizes = [len(split_into_words(text)) for text in texts]
    assert_rows(
        [(row.doc_id, row.size, row.taken) for row in mix_plan],
        [(n, size, size) for n, size in enumerate(sizes)],
    )
    assert {row.target for row in mix_plan if row.source == "b"} == {0.0}
    assert_input_columns_preserved(mix_plan, replaced=["size"])


def test_handles_empty_input(spark):
    assert plan_mix(documents(spark, []), weights(spark, a=1)).collect() == []

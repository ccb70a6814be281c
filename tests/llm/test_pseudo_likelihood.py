import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from cointide.llm.jobs import likelihood_scores
from cointide.llm.pseudo_likelihood import (
    UNSEEN_SHARE,
    UNSEEN_WORDS,
    build_head_vocabulary,
    fit_masked_model,
    score_documents,
)
from cointide.llm.window_network import WindowNetwork
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    make_numbered_docs,
    generate_text,
    with_clashing_columns,
    split_into_words,
)

TINY = WindowNetwork(reach=1, n_inputs=8, embedding_size=3, hidden_size=4, branching=3)


def paired_words(seed: int, n_pairs: int = 100) -> str:
    """Generate "openN closeN" pairs in which each word is predictable only from the other word in its pair."""
    return " ".join(
        f"open{n} close{n}" for n in random.Random(seed).choices(range(20), k=n_pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = with_clashing_columns(
        make_numbered_docs(spark, [*map(paired_words, range(1500)), *EDGE_CASE_TEXTS])
    ).coalesce(2)
    return fit_masked_model(docs, epochs=2, head_words=1 << 14)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.5, len(TINY.initial_weights(np.ones(9), 0)))
    contexts = rng.integers(0, 8, (30, 2))
    leaves = rng.integers(0, 9, 30)

    def loss(weights):
        return -TINY.log_probabilities(weights, contexts, leaves).mean()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(weights))
    ]
    assert TINY.gradient(weights, contexts, leaves) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_word_type_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    head, leaf_counts = build_head_vocabulary(
        np.arange(150), rng.poisson(1.0, 150), 50 * 0.1, 0.1, TINY
    )
    entries, _ = head.look_up(np.arange(200, dtype=np.uint64), TINY)
    weights = TINY.initial_weights(leaf_counts, 0)
    log_probs = TINY.log_probabilities(
        weights + rng.normal(0, 0.5, len(weights)),
        np.tile([3, 5], (200, 1)),
        entries["leaf"],
    )
    assert np.exp(log_probs + entries["log_share"]).sum() == pytest.approx(1)


def test_partial_hash_collision_does_not_affect_unseen_word_score(spark):
    word_by_bucket = {}
    for unseen in map("word{}".format, range(100_000)):
        if (
            frequent := word_by_bucket.setdefault(
                xxhash.xxh3_64_intdigest(unseen.encode()) % 2**20, unseen
            )
        ) != unseen:
            break
    untrained_model = fit_masked_model(
        make_numbered_docs(spark, [f"{frequent} " * 100]), epochs=0
    )
    scores = collect_by_id(
        score_documents(
            make_numbered_docs(spark, [frequent, unseen, "other"]), untrained_model
        )
    )
    assert (
        scores[0].log_likelihood
        > scores[1].log_likelihood
        == pytest.approx(scores[2].log_likelihood)
    )


@pytest.mark.parametrize("head_words", [0, 20])
def test_tail_words_are_scored_by_exact_counts(spark, head_words):
    texts = [generate_text(n, 200) for n in range(30)]
    counts = Counter(word for text in texts for word in text.split())
    untrained_model = fit_masked_model(
        make_numbered_docs(spark, texts), TINY, epochs=0, head_words=head_words
    )
    assert (
        len(untrained_model.head.words)
        == len(counts) - untrained_model.tail.count()
        <= head_words
    )
    smoothing = UNSEEN_SHARE * counts.total() / (len(counts) + UNSEEN_WORDS)
    total = (1 + UNSEEN_SHARE) * counts.total()
    scored = score_documents(
        documents(spark, [*enumerate(texts), (0, texts[0]), (0, "never seen")]),
        untrained_model,
    )
    rows = scored.collect()
    assert len(rows) == 32
    for row in rows:
        expected = sum(
            math.log((counts[word] + smoothing) / total) for word in row.text.split()
        )
        assert row.log_likelihood == pytest.approx(expected, abs=1e-3)


def test_predicts_held_out_words_from_bidirectional_context(spark, model):
    text = paired_words(-1)
    shuffled = " ".join(random.Random(0).sample(text.split(), 200))
    scores = collect_by_id(
        score_documents(
            make_numbered_docs(spark, [text, shuffled, "never seen " * 100]), model
        )
    )
    # With one-sided context, half the words would have 20 equally likely values, giving a perplexity of sqrt(20).
    assert scores[0].pseudo_perplexity < 0.5 * math.sqrt(20)
    assert 40 < scores[1].pseudo_perplexity < scores[2].pseudo_perplexity


def test_log_likelihood_sums_over_individually_masked_words(spark, model):
    texts = [paired_words(-2, 4), "open1", *EDGE_CASE_TEXTS[3:]]
    for doc_id, row in collect_by_id(
        score_documents(make_numbered_docs(spark, texts).coalesce(1), model)
    ).items():
        hashes = np.array(
            [
                xxhash.xxh3_64_intdigest(word.encode())
                for word in split_into_words(texts[doc_id])
            ],
            np.uint64,
        )
        entries, _ = model.head.look_up(hashes, model.network)
        inputs = [0, 0, *(entry["input"] for entry in entries), 0, 0]
        total = 0.0
        for i, entry in enumerate(entries):
            context = np.array([inputs[i : i + 2] + inputs[i + 3 : i + 5]])
            total += (
                model.network.log_probabilities(
                    model.weights, context, np.array([entry["leaf"]])
                )[0]
                + entry["log_share"]
            )
        assert row.log_likelihood == pytest.approx(total, abs=1e-3)


def test_handles_edge_case_rows_and_long_texts(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:3]),
        (3, paired_words(-3, 150_000)),
        (None, "open1 close1"),
        (None, "open1 close1"),
    ]
    scored = score_documents(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    metrics = [
        (
            row.n_tokens,
            row.log_likelihood,
            row.mean_log_likelihood,
            row.pseudo_perplexity,
        )
        for row in scored
    ]
    assert metrics[:3] == [(0, 0.0, None, None)] * 3
    assert metrics[3][0] == 300_000 and metrics[3][1] == pytest.approx(
        300_000 * metrics[3][2]
    )
    assert metrics[4] == pytest.approx(metrics[5])
    assert_input_columns_preserved(scored, replaced=["n_tokens"])


def test_empty_training_set_produces_uniform_model(spark):
    uniform_model = fit_masked_model(documents(spark, []))
    assert score_documents(documents(spark, []), uniform_model).collect() == []
    assert score_documents(
        make_numbered_docs(spark, ["any words"]), uniform_model
    ).first().pseudo_perplexity == pytest.approx(UNSEEN_WORDS, rel=1e-3)


def test_job_scores_all_documents_deterministically(spark, sample_dir):
    first_run, second_run = (
        sorted(likelihood_scores(spark, sample_dir).collect()) for _ in range(2)
    )
    assert (
        first_run == second_run
        and len(first_run) == 200
        and all(row.log_likelihood < 0 for row in first_run)
    )

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cointide.llm.corpus import read_documents
from cointide.llm.jobs import predicted_languages
from cointide.llm.language_id import (
    N_CODE_POINTS,
    _sample_per_language,
    drop_unidentified,
    fit_language_models,
    identify_languages,
    fit_kneser_ney,
    log_probabilities,
    encode_symbols,
)
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    make_numbered_docs,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (n, generate_text(n, 20 + n, language), language)
        for n in range(60)
        for language in ("ka", "br")
    ]
    return fit_language_models(
        with_clashing_columns(
            documents(spark, [*rows, (1, None, "xx"), (2, "7", "yy"), (3, "a", None)])
        )
    )


def reference_probability(counts: Counter, ngram: tuple) -> float:
    if not ngram:
        return 1 / N_CODE_POINTS
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n_singletons, n_doubletons = (list(counts.values()).count(n) for n in (1, 2))
    discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * lower_order_prob
        )
        / sum(successor_counts)
        if successor_counts
        else lower_order_prob
    )


def test_kneser_ney_probabilities_match_reference_and_sum_to_one():
    text = list(map(ord, "abracadabra barbara cab"))
    counts = Counter(zip(text, text[1:], text[2:]))
    model = fit_kneser_ney(
        np.array(list(counts), np.uint32), np.array(list(counts.values()))
    )
    assert (model["gram_keys"][1:] > model["gram_keys"][:-1]).all()
    for context in ("ab", "ra", "zb", "zz"):
        ngrams = [tuple(map(ord, context + symbol)) for symbol in "abcdr z"]
        probs = np.exp2(log_probabilities(np.array(ngrams, np.uint32), [model])[0])
        assert probs == pytest.approx(
            [reference_probability(counts, ngram) for ngram in ngrams], rel=1e-5
        )
        assert probs[:-1].sum() + probs[-1] * (N_CODE_POINTS - 6) == pytest.approx(1)


def test_encode_symbols_keeps_only_letters_and_word_boundaries():
    symbols, starts, has_letter = encode_symbols(
        [b" Ab, 12 \xc3\x89!", b"", b"3"], order=2
    )
    assert "".join(map(chr, symbols)) == "\0\0ab é \0\0\0\0"
    assert (starts.tolist(), has_letter.tolist()) == (
        [0, 7, 9, 11],
        [True, False, False],
    )


def test_job_is_accurate_on_held_out_docs_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_documents(spark, sample_dir)
    labels = collect_by_id(docs)
    predicted = collect_by_id(predicted_languages(spark, sample_dir))
    held_out = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    assert sorted(
        doc_id for doc_id, row in predicted.items() if row.held_out
    ) == sorted(held_out)
    assert sum(
        predicted[doc_id].lang_pred == labels[doc_id].lang for doc_id in held_out
    ) >= 0.95 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predicted.values())

    relabelled = docs.withColumn(
        "lang", when(col("doc_id").isin(held_out), "xx").otherwise(col("lang"))
    )
    relabelled.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(predicted_languages(spark, str(tmp_path)), predicted.values())


def test_rejects_only_unknown_languages(spark, models):
    languages = [language for language in ("ka", "br", "el", "ru") for _ in range(40)]
    texts = [
        generate_text(("new", n), 3 + n % 40 * 5, language)
        for n, language in enumerate(languages)
    ]
    for doc_id, row in collect_by_id(
        identify_languages(make_numbered_docs(spark, texts), models)
    ).items():
        assert row.lang_pred in ("ka", "br") and row.rejected == (
            row.lang_pred != languages[doc_id]
        )


def test_margin_is_calibrated_to_false_rejection_rate(spark):
    train_df = documents(spark, [(n, generate_text(n, 40), "ka") for n in range(500)])
    test_df = make_numbered_docs(
        spark, [generate_text(("new", n), 40) for n in range(500)]
    )
    strict_rate, lenient_rate = (
        identify_languages(test_df, fit_language_models(train_df, false_rejection=rate))
        .filter("rejected")
        .count()
        / 500
        for rate in (0.2, 0.005)
    )
    assert 0.1 < strict_rate < 0.3 and lenient_rate < 0.02


def test_long_text_is_scored_without_truncation(spark, models):
    text = f"{generate_text(1, 60_000, 'ka')} {generate_text(2, 200_000, 'br')}"
    row = identify_languages(make_numbered_docs(spark, [text]), models).first()
    assert (row.lang_pred, row.n_scored) == ("br", len(text) + 1)


def test_handles_edge_case_rows(spark, models):
    rows = identify_languages(
        with_clashing_columns(
            documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "one")] * 2)
        ),
        models,
    ).collect()
    assert len(rows) == 2 * len(set(rows)) == 2 * (len(EDGE_CASE_TEXTS) + 1)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred in ("ka", "br")
                and 0.5 <= row.score <= 1
                and math.isfinite(row.cross_entropy)
            )
        else:
            assert (row.lang_pred, row.score, row.cross_entropy, row.rejected) == (
                "und",
                0,
                None,
                True,
            )
    assert_input_columns_preserved(rows, replaced=["score"])


def test_drop_unidentified_keeps_existing_labels_and_fills_nulls(spark, models):
    rows = [
        (1, generate_text(1, 30), None),
        (2, generate_text(2, 30), "own"),
        (3, generate_text(3, 30, "ru"), "ka"),
        (4, None, "ka"),
    ]
    result = drop_unidentified(
        with_clashing_columns(documents(spark, rows)), models
    ).collect()
    assert_rows([(row.doc_id, row.lang) for row in result], [(1, "ka"), (2, "own")])
    assert_input_columns_preserved(result)


def test_fits_duplicate_only_languages_and_breaks_ties_by_language_order(spark):
    rows = [(n, "same words", language) for n in range(300) for language in "ba"]
    tied_models = fit_language_models(documents(spark, rows), docs_per_language=1)
    row = identify_languages(make_numbered_docs(spark, ["same"]), tied_models).first()
    assert (tied_models.languages, row.lang_pred, row.score, row.rejected) == (
        ["a", "b"],
        "a",
        0.5,
        False,
    )


def test_duplicate_texts_do_not_shrink_training_sample(spark):
    texts = [
        *(generate_text(n, 10) for n in range(100)),
        *[generate_text(0, 10)] * 2000,
    ]
    sample = _sample_per_language(
        documents(spark, [(n, text, "ka") for n, text in enumerate(texts)]), 50, seed=0
    )
    assert len({row.text for row in sample.collect()}) == 50


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_models = fit_language_models(documents(spark, []))
    result = identify_languages(
        make_numbered_docs(spark, ["words", "1"]), empty_models
    ).select("lang_pred", "score", "rejected")
    assert_rows(result, [("und", 0.0, False), ("und", 0.0, True)])
    assert identify_languages(documents(spark, []), empty_models).collect() == []

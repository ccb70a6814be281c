import base64
import math
import random
from collections import Counter

import pytest
import sentencepiece

from cointide.llm.corpus import read_documents
from cointide.llm.fertility import (
    BASE_COUNT_COLUMNS,
    evaluate_quality,
    main_script,
    compute_text_metrics,
)
from cointide.llm.jobs import FERTILITY_VOCABULARIES, PIECE_MODEL, quality_verdicts
from cointide.llm.vocabularies import VocabularyFile
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_numbered_docs,
    generate_text,
    with_clashing_columns,
    split_into_words,
)
from tests.support import assert_rows


def reference_base_rules(text: str | None) -> tuple:
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
    )
    return (*counts, n_repeat, len(words) < 10 or 100 * n_repeat > 20 * len(words))


def test_job_matches_reference_counts_and_keeps_good_documents(spark, sample_dir):
    results = collect_by_id(quality_verdicts(spark, sample_dir))
    docs = read_documents(spark, sample_dir).collect()
    assert_rows(
        [row[:7] for row in results.values()],
        [(row.doc_id, *reference_base_rules(row.text)) for row in docs],
    )
    assert not any(row.kept for row in results.values() if row.base_failed)
    good = [
        results[row.doc_id]
        for row in spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
        if row.quality
    ]
    assert all(row.kept or row.base_failed for row in good)


def test_handles_edge_cases_long_texts_and_repetition_threshold(spark):
    at_threshold = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 150_000),
        "x" * 1_200_000,
        "x #1\n \nx #1\n \nx #1 \nx #1",
        at_threshold,
        at_threshold.replace(" 0", ""),
        "a b c d e",
    ]
    rows = [*enumerate(texts), (None, at_threshold), (None, at_threshold)]
    result_df = evaluate_quality(
        with_clashing_columns(documents(spark, rows)).drop("lang"), [PIECE_MODEL]
    )
    expected = [
        (doc_id, *reference_base_rules(text), not reference_base_rules(text)[-1])
        for doc_id, text in rows
    ]
    assert_rows(
        result_df.select("doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept"), expected
    )
    assert [reference_base_rules(text)[-1] for text in texts[-3:-1]] == [False, True]


def test_token_metrics_match_sentencepiece(spark):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_proto=VocabularyFile.read(PIECE_MODEL).content
    )
    texts = ["the cat and the dog 𓀀", None, generate_text(1, 400, "ru"), "a"]
    for i, row in collect_by_id(
        compute_text_metrics(make_numbered_docs(spark, texts), [PIECE_MODEL])
    ).items():
        actual, tokens = (
            row.chars_per_token,
            row.fallback_share,
            row.token_entropy,
        ), tokenizer.encode(texts[i] or "")
        windows = [tokens[start : start + 256] for start in range(0, len(tokens), 256)]
        bits = sum(
            n * math.log2(len(window) / n)
            for window in windows
            for n in Counter(window).values()
        )
        max_bits = sum(len(window) * math.log2(len(window)) for window in windows)
        if tokens:
            n_fallbacks = sum(map(tokenizer.is_byte, tokens))
            assert actual == pytest.approx(
                (
                    row.word_chars / len(tokens),
                    n_fallbacks / len(tokens),
                    bits / max_bits if max_bits else 1,
                )
            )
        else:
            assert actual == (None, None, None)


def test_applies_quality_thresholds_per_language(spark):
    # The low-quality texts are synthetic.
    rng = random.Random(1)
    noisy_texts = {
        "chars_per_token": " ".join(
            base64.b64encode(rng.randbytes(9)).decode() for _ in range(200)
        ),
        "fallback_share": " ".join(
            word + chr(rng.randrange(0x1F300, 0x1F5FF))
            for word in generate_text(1, 200, "br").split()
        ),
        "token_entropy": " ".join(
            rng.choices(
                ["wolf", "stag", "und", "zug", "ling", "brum", "dreck", "pfad"], k=200
            )
        ),
    }
    clean = [
        (n, generate_text((n, language), 60 + 5 * n, language), language)
        for n in range(30)
        for language in ("br", "ru")
    ]
    unlabelled = [
        (50, generate_text(50, 200, "ru"), None),
        (51, generate_text(51, 200, "ru"), "rare"),
    ]
    rows = [
        *clean,
        *unlabelled,
        *((100 + n, text, "br") for n, text in enumerate(noisy_texts.values())),
    ]
    results = evaluate_quality(
        documents(spark, [*rows, (103, noisy_texts["fallback_share"], None)]),
        FERTILITY_VOCABULARIES,
    ).collect()
    assert all(
        row.kept == (row.doc_id < 100) and not row.base_failed for row in results
    )
    expected_reasons = [*noisy_texts, "fallback_share"]
    assert all(
        expected_reasons[row.doc_id - 100] in row.out_of_band
        for row in results
        if not row.kept
    )


def test_main_script_returns_most_frequent_script():
    scripts = [
        main_script(text.encode())
        for text in ("", "12 €", "été", "мир да ok", "漢字 a")
    ]
    assert scripts == ["LATIN", "LATIN", "LATIN", "CYRILLIC", "CJK"]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), [PIECE_MODEL]).collect() == []

import os
from dataclasses import astuple

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, sha2, trim, unhex
from tokenizers import Tokenizer

from cointide.llm.corpus import read_documents
from cointide.llm.jobs import COUNTING_VOCABULARY, PIECE_MODEL, token_counts
from cointide.llm.token_counts import count_tokens, make_token_counter
from cointide.llm.vocabularies import VocabularyFile
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_docs,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows, list_data_files

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u180e\u2003\u200b\u3000'!.1é漢😀",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def make_reference_token_counter(name: str):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def count():
    return make_reference_token_counter(COUNTING_VOCABULARY)


@pytest.fixture(scope="module")
def count_by_words():
    return make_token_counter(*astuple(VocabularyFile.read(COUNTING_VOCABULARY)))


@settings(max_examples=1500)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map("".join)
)
def test_per_word_token_count_matches_full_text_count(count, count_by_words, text):
    assert count_by_words(text) == count(text)


def test_token_counts_match_reference_tokenizer(spark, sample_dir, count):
    texts = {
        row.doc_id: row.text for row in read_documents(spark, sample_dir).collect()
    }
    expected = [
        (doc_id, len(text.encode()), count(text), count(text) > 1024, False)
        for doc_id, text in texts.items()
    ]
    assert_rows(token_counts(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "name", [COUNTING_VOCABULARY, PIECE_MODEL, "word_bpe_49k.json"]
)
def test_count_tokens_handles_edge_cases_and_long_texts(spark, tmp_path, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]),
        (3, "one"),
        (3, "other"),
        (None, "one"),
        (None, "none"),
    ]
    result = count_tokens(
        with_clashing_columns(documents(spark, rows)), name, str(tmp_path)
    )
    reference_count = make_reference_token_counter(name)
    assert_rows(
        result,
        [
            (doc_id, len((text or "").encode()), reference_count(text), False)
            for doc_id, text in rows
        ],
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def get_cache_hits(texts, name=COUNTING_VOCABULARY):
        return [
            row.cached
            for row in sorted(
                count_tokens(
                    make_numbered_docs(spark, texts), name, str(tmp_path)
                ).collect()
            )
        ]

    assert get_cache_hits(["a b", "a b", "c", None, ""]) == [False] * 5
    assert get_cache_hits(["c", "d", "d", None]) == [True, False, False, True]
    assert spark.read.parquet(str(tmp_path)).count() == 4
    cache_files = list_data_files(tmp_path)
    assert (
        get_cache_hits(["d", "a b"]) == [True, True]
        and list_data_files(tmp_path) == cache_files
    )
    assert get_cache_hits(["d"], PIECE_MODEL) == [False]


def test_cache_hits_use_stored_count_despite_duplicate_entries(spark, tmp_path):
    cache_entries = spark.range(2).select(
        unhex(sha2(lit("text"), 256)).alias("digest"),
        lit(99).cast("long").alias("n_tokens"),
    )
    cache_entries.write.parquet(
        f"{tmp_path}/tokenizer={VocabularyFile.read(COUNTING_VOCABULARY).digest()}"
    )
    result = count_tokens(
        make_numbered_docs(spark, [" text ", "new"]),
        COUNTING_VOCABULARY,
        str(tmp_path),
        normalise=trim,
    )
    assert_rows(result, [(0, 4, 99, True), (1, 3, 1, False)])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(
            make_numbered_docs(spark, []), COUNTING_VOCABULARY, str(tmp_path)
        ).collect()
        == []
    )

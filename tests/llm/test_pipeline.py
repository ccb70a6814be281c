from collections import Counter

import pytest

import corpus_pipeline
from cointide.llm.corpus import store
from cointide.llm.jobs import PIECE_MODEL
from cointide.llm.pieces import decode_pieces
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    replace_words,
    generate_text,
    with_clashing_columns,
)

RUN = "\n".join(generate_text(("line", n), 12) for n in range(3))
LONG_TEXT = generate_text("long", 30_000)
CLEAN_DOCS = [
    (
        n,
        generate_text(n, 40 + n, ["ka", "br"][n % 2]),
        ["ka", "br"][n % 2],
        "abc"[n % 3],
    )
    for n in range(60)
]
DIRTY_DOCS = [
    (100, f"{RUN}\n{generate_text(100, 30)}", "ka", "a"),
    (101, f"{generate_text(101, 30)}\n{RUN}", "ka", "b"),
    (102, RUN, "ka", "b"),
    (103, LONG_TEXT, "ka", "a"),
    (104, replace_words(LONG_TEXT, 5), "ka", "c"),
    *[(105, generate_text(105, 30), None, None)] * 2,
    (None, generate_text(106, 30, "br"), "br", None),
]
UNREADABLE = [
    (200, generate_text(200, 50, "ru"), None, "a"),
    *((201 + n, text, "ka", "a") for n, text in enumerate(EDGE_CASE_TEXTS[:3])),
]


def with_lengths(docs):
    return docs.selectExpr("*", "bigint(length(text)) AS n_chars")


@pytest.fixture(scope="module")
def stages(spark):
    """Return the input DataFrame and each stage's output, keyed by name."""
    results = {
        "input": with_clashing_columns(
            with_lengths(documents(spark, [*CLEAN_DOCS, *DIRTY_DOCS, *UNREADABLE]))
        )
    }
    for name, stage in corpus_pipeline.STAGES:
        results[name] = store(stage(spark, list(results.values())[-1], ""))
    return results


def get_dropped_ids(before_df, after_df):
    return Counter(row.doc_id for row in before_df.collect()) - Counter(
        row.doc_id for row in after_df.collect()
    )


def test_all_stages_except_last_preserve_input_schema(stages):
    *upstream_dfs, final_df = stages.values()
    assert all(df.dtypes == stages["input"].dtypes for df in upstream_dfs)
    assert_input_columns_preserved(final_df.collect(), replaced=["n_tokens"])


def test_each_filter_drops_only_expected_docs(stages):
    assert get_dropped_ids(stages["input"], stages["language_id"]) == Counter(
        row[0] for row in UNREADABLE
    )
    assert get_dropped_ids(stages["language_id"], stages["line_dedup"]) == {102: 1}
    assert get_dropped_ids(stages["line_dedup"], stages["simhash_dedup"]) == {
        104: 1,
        105: 1,
    }


def test_line_removal_updates_text_and_n_chars(stages):
    row = stages["simhash_dedup"].filter("doc_id = 101").first()
    assert (row.text, row.n_chars) == (
        generate_text(101, 30),
        len(generate_text(101, 30)),
    )


def test_upsamples_small_sources_and_encodes_every_copy(stages):
    copy_counts = Counter(
        (row.doc_id, row.source, row.text) for row in stages["source_mix"].collect()
    )
    assert {
        copies for (_, source, _), copies in copy_counts.items() if source != "a"
    } == {3}
    decoded = decode_pieces(stages["sentencepiece"], PIECE_MODEL)
    assert (
        Counter((row.doc_id, row.source, row.text) for row in decoded.collect())
        == copy_counts
    )


def test_handles_empty_input(spark, tmp_path):
    with_lengths(documents(spark, [])).write.parquet(f"{tmp_path}/documents.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "token_ids" in result.columns

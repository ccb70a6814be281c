import random
import statistics
from collections import Counter
from itertools import combinations

import pytest

from cointide.llm import minhash
from cointide.llm.batches import WordHashes
from cointide.llm.corpus import read_documents
from cointide.llm.jobs import deduplicated_passages
from cointide.llm.minhash import TILE_WORDS, MinHash, find_verified_edges
from cointide.llm.paragraph_dedup import remove_repeated_passages
from cointide.sources.tables import literal_table
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    collect_by_id,
    documents,
    replace_words,
    make_numbered_docs,
    generate_text,
    reference_components,
    with_clashing_columns,
    split_into_words,
)
from tests.support import assert_rows


def jaccard(left: str, right: str) -> float:
    left_shingles, right_shingles = (
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
        for words in (left.split(), right.split())
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def brute_force_components(texts: list[str], threshold: float = 0.8) -> dict[int, int]:
    pairs = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if jaccard(texts[a], texts[b]) >= threshold
    ]
    return reference_components(range(len(texts)), pairs)


def find_components_in_hot_bucket(
    spark, texts: list[str], most_copied: int | None = None
) -> dict[int, int]:
    load = TILE_WORDS // 20
    members = [
        (7, load * len(texts), node, text, load, 1 + (node == most_copied))
        for node, text in enumerate(texts)
    ]
    schema = (
        "bucket long, bucket_load long, node long, text string, load int, n_copies long"
    )
    edges = find_verified_edges(
        literal_table(spark, members, schema), MinHash()
    ).collect()
    return reference_components(range(len(texts)), edges)


def make_templated_text(text_id: int, n_unique_words: int) -> str:
    """Build a text with 40 shared template shingles plus one shingle per unique word."""
    return " ".join(
        [*map(str, range(44)), *(f"{text_id}/{i}" for i in range(n_unique_words))]
    )


@pytest.mark.parametrize(
    ("threshold", "recall"), [(0.8, 0.995), (0.5, 0.99), (0.95, 0.9999), (1.0, 0.9)]
)
def test_banding_meets_target_recall(threshold, recall):
    n_bands, n_rows = MinHash(threshold, recall=recall).banding()
    assert 1 - (1 - threshold**n_rows) ** n_bands >= recall and n_bands * n_rows <= 32


def test_collision_rate_at_threshold_matches_expected_probability():
    words = WordHashes(
        [
            text.encode()
            for n in range(2000)
            for text in (generate_text(n, 49), replace_words(generate_text(n, 49), 20))
        ]
    )
    buckets = MinHash().buckets(words, words.bounds[:-1], words.bounds[1:])
    assert (buckets[::2] == buckets[1::2]).mean() == pytest.approx(
        0.8 ** MinHash().banding()[1], abs=0.02
    )
    assert (buckets[::2] == buckets[1::2]).any(axis=1).mean() > 0.99
    assert not (buckets[2::2] == buckets[1:-1:2]).any()


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        MinHash(0.1, recall=0.999, max_hashes=4).banding()


def test_similarity_threshold_is_inclusive():
    text = " ".join(map(str, range(49)))
    texts = [text, replace_words(text, 20), replace_words(text, 20, 21)]
    assert [jaccard(text, other) >= 0.8 for other in texts[1:]] == [
        True,
        False,
    ] and jaccard(*texts[:2]) == 0.8
    assert MinHash().similar_pairs([text.encode() for text in texts]).tolist() == [
        [0, 1],
        [1, 2],
    ]
    assert (
        MinHash().similar_pairs([text.encode() for text in texts[::2]]).tolist() == []
    )


def test_removed_paragraphs_match_brute_force_components(spark):
    rng, texts = random.Random(1), []
    for cluster_id in range(25):
        text = generate_text(cluster_id, rng.randint(40, 120))
        for step in range(rng.randint(1, 5)):
            texts.append(text)
            text = replace_words(
                text, *rng.sample(range(5, 35), rng.randint(1, 2)), word=f"edit{step}"
            )
    rng.shuffle(texts)
    roots = brute_force_components(texts)
    result = collect_by_id(
        remove_repeated_passages(make_numbered_docs(spark, texts).repartition(3))
    )
    assert {doc_id for doc_id, row in result.items() if row.text == ""} == {
        doc_id for doc_id, root in roots.items() if root != doc_id
    }
    assert any(
        jaccard(texts[doc_id], texts[root]) < 0.8 for doc_id, root in roots.items()
    )


def test_removes_exact_span_of_duplicate_passage_at_any_offset(spark):
    texts, expected = [], []
    for passage_id in range(12):
        passage = generate_text(("passage", passage_id), 50 + 7 * passage_id)
        for copy in range(3):
            prefix = (
                f"{generate_text((passage_id, copy), 9 * passage_id + 1)} left{copy}"
            )
            suffix = f"right{copy} {generate_text((copy, -passage_id - 1), 200)}"
            inserted = passage.replace(" ", "\n", 12) if copy == 2 else passage
            texts.append(f"{prefix} {inserted} {suffix}")
            expected.append(f"{prefix} {suffix}" if copy else texts[-1])
    result = collect_by_id(remove_repeated_passages(make_numbered_docs(spark, texts)))
    assert [result[doc_id].text for doc_id in range(len(texts))] == expected
    assert (result[1].n_removed_words, list(map(tuple, result[1].removed_spans))) == (
        50,
        [(2, 52)],
    )


def test_removes_duplicates_within_a_line_and_short_duplicate_paragraphs(spark):
    passage = generate_text("passage", 51)
    five_words = generate_text("five", 5)
    four_words = generate_text("four", 4)
    twenty_words = generate_text("twenty", 20)
    original = f"{five_words}\n{four_words}\n{twenty_words}"
    expected_by_text = {
        f"a {passage} b {passage} c": f"a {passage} b c",
        original: original,
        f"{five_words}\n{four_words}": four_words,
        f"{twenty_words} d": "",
    }
    result = remove_repeated_passages(make_numbered_docs(spark, expected_by_text))
    assert_rows(result.select("doc_id", "text"), enumerate(expected_by_text.values()))


def test_job_trims_every_long_duplicate_and_preserves_unique_text(spark, sample_dir):
    result = collect_by_id(deduplicated_passages(spark, sample_dir))
    first_doc_by_window = {}
    shingle_counts = Counter()
    short_paragraphs = set()
    n_docs_with_other_removals = 0
    for doc_id, text in sorted(
        read_documents(spark, sample_dir).select("doc_id", "text").collect()
    ):
        words, removed = split_into_words(text), {
            i for span in result[doc_id].removed_spans for i in range(*span)
        }
        assert split_into_words(result[doc_id].text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        for i in range(len(words) - 49):
            if (
                first_doc_by_window.setdefault(tuple(words[i : i + 50]), doc_id)
                != doc_id
            ):
                assert len(removed.intersection(range(i, i + 50))) >= 25
        shingle_counts.update(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        for start, stop in result[doc_id].removed_spans:
            assert (
                statistics.mean(
                    shingle_counts[tuple(words[i : i + 5])] > 1
                    for i in range(start, stop - 4)
                )
                > 0.6
            )
        short_duplicate_positions, start = set(), 0
        for paragraph in (tuple(split_into_words(line)) for line in text.split("\n")):
            if paragraph in short_paragraphs:
                short_duplicate_positions.update(range(start, start + len(paragraph)))
            if 5 <= len(paragraph) < 25:
                short_paragraphs.add(paragraph)
            start += len(paragraph)
        assert short_duplicate_positions <= removed and result[
            doc_id
        ].n_removed_words == len(removed)
        n_docs_with_other_removals += removed != short_duplicate_positions
    assert 0 < n_docs_with_other_removals < len(result) / 3


def test_hot_bucket_components_match_brute_force(spark):
    rng, texts = random.Random(2), []
    for cluster_id in range(3):
        text = generate_text(cluster_id, 60)
        texts += [
            text,
            *(
                replace_words(text, *rng.sample(range(0, 60, 6), rng.randint(1, 3)))
                for _ in range(40)
            ),
        ]
    texts = list(dict.fromkeys(texts))
    assert find_components_in_hot_bucket(
        spark, texts, most_copied=0
    ) == brute_force_components(texts)


@pytest.mark.parametrize(
    ("special", "n_components"), [([], 100), ([5, 5], 101), ([0], 1)]
)
def test_clusters_templated_texts_without_all_pairs_comparison(
    spark, monkeypatch, special, n_components
):
    """Pairs with six unique words each are just below the threshold, five exactly at it; the bare template matches all."""
    comparisons = []
    plan_comparisons = minhash._meetings
    monkeypatch.setattr(
        minhash,
        "_meetings",
        lambda hot_buckets: comparisons.append(plan_comparisons(hot_buckets))
        or comparisons[0],
    )
    texts = [
        make_templated_text(text_id, n_unique_words)
        for text_id, n_unique_words in enumerate([*special, *[6] * 100])
    ]
    roots = find_components_in_hot_bucket(spark, texts)
    assert (
        roots == brute_force_components(texts)
        and len(set(roots.values())) == n_components
    )
    assert comparisons[0].isEmpty()


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = generate_text("long", 100_000)
    duplicate_text = generate_text("twice", 30)
    repeated_paragraph = generate_text("inner", 30)
    short_text = generate_text("short", 24)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, duplicate_text),
        (20, duplicate_text),
        (21, long_text),
        (22, short_text),
    ]
    suffix = " ".join(long_text.split()[-60:])
    expected_by_row = {
        (None, f"top\n{duplicate_text}\nend"): "top\nend",
        (
            25,
            f"{repeated_paragraph}\nx\n{repeated_paragraph}",
        ): f"{repeated_paragraph}\nx",
        (26, f"! {suffix}"): "!",
    }
    expected_by_row |= {(23, short_text): "", (24, "la " * 300): " ".join(["la"] * 25)}
    same_id_rows = [(27, f"{generate_text('tied', 40)}\n{end}") for end in "ab"]
    result = remove_repeated_passages(
        with_clashing_columns(
            documents(spark, [*unchanged_rows, *expected_by_row, *same_id_rows])
        )
    ).collect()
    expected = [
        *unchanged_rows,
        *((doc_id, text) for (doc_id, _), text in expected_by_row.items()),
    ]
    assert_rows([row[:2] for row in result if row.doc_id != 27], expected)
    assert sorted(row.n_removed_words for row in result if row.doc_id == 27) == [0, 40]
    assert_input_columns_preserved(result)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    assert_rows(
        remove_repeated_passages(make_numbered_docs(spark, texts)).select(
            "doc_id", "text"
        ),
        enumerate(texts),
    )

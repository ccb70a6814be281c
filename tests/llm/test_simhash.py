import random
from itertools import combinations

import pytest
import xxhash

from cointide.llm.components import find_connected_components
from cointide.llm.corpus import read_documents
from cointide.llm.jobs import near_duplicate_groups
from cointide.llm.simhash import (
    find_hamming_edges,
    build_covering_masks,
    drop_near_duplicates,
    group_by_simhash,
)
from cointide.sources.tables import literal_table
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    replace_words,
    make_numbered_docs,
    generate_text,
    reference_components,
    with_clashing_columns,
    split_into_words,
)
from tests.support import assert_rows


def fingerprint_of(text: str | None) -> int:
    words = split_into_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(hash_bits)] for column in zip(*hash_bits)
        ),
        2,
    )


def brute_force_groups(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    distances = {
        (a, b): ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        for a, b in combinations(fingerprints, 2)
    }
    return reference_components(
        fingerprints,
        [pair for pair, distance in distances.items() if distance <= max_distance],
    )


def test_near_duplicate_groups_match_brute_force(spark, sample_dir):
    fingerprints = {
        row.doc_id: fingerprint_of(row.text)
        for row in read_documents(spark, sample_dir).collect()
    }
    groups = brute_force_groups(fingerprints)
    result = near_duplicate_groups(spark, sample_dir).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_rows(
        result,
        [(doc_id, f"{fp:016x}", groups[doc_id]) for doc_id, fp in fingerprints.items()],
    )
    assert len(set(groups.values())) < len(groups)


def test_simhash_handles_edge_cases_bit_ties_and_long_texts(spark):
    long_text = generate_text("long", 70_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "four words tie bits",
        long_text,
        replace_words(long_text, 69_999),
        long_text[: len(long_text) // 2],
    ]
    fingerprints = dict(enumerate(map(fingerprint_of, texts)))
    groups = brute_force_groups(fingerprints)
    result = group_by_simhash(
        with_clashing_columns(make_numbered_docs(spark, texts))
    ).collect()
    expected = [(doc_id, fp, groups[doc_id]) for doc_id, fp in fingerprints.items()]
    assert_rows(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result],
        expected,
    )
    assert groups[1] == groups[2] == 0 and groups[len(texts) - 2] == len(texts) - 3


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_masks_cover_hamming_radius_at_every_level(max_distance):
    fixed_mask = 0
    for _ in range(3):
        masks, free_bits = build_covering_masks(fixed_mask, max_distance), [
            1 << bit for bit in range(64) if not fixed_mask >> bit & 1
        ]
        assert all(
            mask & fixed_mask == fixed_mask and -(2**63) <= mask < 2**63
            for mask in masks
        )
        assert all(
            any(not mask & sum(bits) for mask in masks)
            for bits in combinations(free_bits, max_distance)
        )
        fixed_mask = masks[-1]


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(3)
    base_fp = -0x1234_5678_9ABC_DEF0
    fingerprints = {
        base_fp
        ^ sum(1 << bit for bit in rng.sample(range(0, 63, 2), rng.randint(2, 5)))
        for _ in range(400)
    }
    edges = find_hamming_edges(
        literal_table(spark, [(fp,) for fp in fingerprints], "fingerprint long"),
        2,
        bucket_rows=8,
    )
    components = dict(map(tuple, find_connected_components(edges).collect()))
    expected = brute_force_groups({fp: fp for fp in fingerprints})
    assert {fp: components.get(fp, fp) for fp in fingerprints} == expected
    assert 20 < len(set(expected.values())) < 380


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 3000) for seed in "abc")
    rows = [
        (5, a),
        (3, replace_words(a, 7)),
        (3, replace_words(a, 7)),
        (None, a),
        (None, b),
        (None, b),
        (5, c),
        (8, None),
        (9, ""),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated = drop_near_duplicates(docs).collect()
    assert_rows(
        [row[:2] for row in deduplicated],
        [(3, replace_words(a, 7)), (None, b), (5, c), (8, None)],
    )
    assert_input_columns_preserved(deduplicated)
    sizes = group_by_simhash(docs).select("component_id", "component_size").distinct()
    assert_rows(sizes, [(3, 4), (None, 2), (5, 1), (8, 2)])


def test_empty_input_returns_no_rows(spark):
    assert group_by_simhash(make_numbered_docs(spark, [])).collect() == []

import math
import random

import pytest

from cointide.llm import corpus, line_dedup
from cointide.llm.corpus import read_documents
from cointide.llm.jobs import deduplicated_lines
from cointide.llm.line_dedup import compute_line_fingerprints, remove_repeated_lines
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    documents,
    make_numbered_docs,
    get_executed_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows


def brute_force_line_dedup(rows: list[tuple[int, str]], min_run: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_number, line.encode().strip())
            for line_number, line in enumerate(lines)
            if line.encode().strip()
        ]
        word_counts = [
            max(len(line.split()), math.ceil(len(line.decode()) / 20))
            for _, line in non_blank
        ]
        for length in range(1, min_run + 1):
            for start in range(len(non_blank) - length + 1):
                line_numbers, run = zip(*non_blank[start : start + length])
                if run in seen and sum(word_counts[start : start + length]) >= min_run:
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        results.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in removed),
                sorted(removed),
            )
        )
    return results


def test_removes_later_duplicate_runs_and_keeps_short_repeats(spark):
    texts = [
        "a\nb\nc\nd",
        "x\nb\n\n c\r\nd\ny",
        "a\nb\nz\nc\nd",
        "a\nb\nc\nd",
        "p\nq\nr\np\nq\nr\ns",
    ]
    result = remove_repeated_lines(make_numbered_docs(spark, texts)).select(
        "doc_id", "text", "removed_lines"
    )
    expected = [
        (0, texts[0], []),
        (1, "x\ny", [1, 2, 3, 4]),
        (2, texts[2], []),
        (3, "", [0, 1, 2, 3]),
    ]
    assert_rows(result, [*expected, (4, "p\nq\nr\ns", [3, 4, 5])])


def test_removes_one_or_two_line_duplicates_with_at_least_three_words(spark):
    one_line = generate_text(1, 60)
    two_lines = f"{generate_text(2, 9)}\n\n{generate_text(3, 9)}"
    footer = "share this page"
    cjk_text = "漢字かな" * 20
    originals = [
        one_line,
        two_lines,
        f"x\n{footer}\nbye",
        "good day\nsir",
        cjk_text,
        "good day",
    ]
    expected_by_text = {
        one_line: "",
        two_lines: "",
        cjk_text: "",
        f"y\n{footer}\nz": "y\nz",
        f"w\n{footer}\nbye": "w",
        "v\ngood day\nsir": "v",
        "said it twice\nu\nsaid it twice": "said it twice\nu",
    }
    result = remove_repeated_lines(
        make_numbered_docs(spark, [*originals, *expected_by_text])
    )
    assert_rows(
        result.select("doc_id", "text"),
        enumerate([*originals, *expected_by_text.values()]),
    )


@pytest.mark.parametrize("min_run", [1, 2, 5])
def test_winnowing_finds_all_duplicate_runs(spark, min_run):
    rng = random.Random(min_run)
    lines = ["", *map(str, range(3 if min_run == 5 else 40))]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(0, 30)))) for n in range(60)]
    result = remove_repeated_lines(documents(spark, rows).repartition(5), min_run)
    assert_rows(
        result.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(rows, min_run),
    )


def test_job_matches_brute_force_without_python_udfs(spark, sample_dir, monkeypatch):
    plans, original_store = [], corpus.store
    for module in (corpus, line_dedup):
        monkeypatch.setattr(
            module,
            "store",
            lambda df: plans.append(get_executed_plan(df)) or original_store(df),
        )
    result = deduplicated_lines(spark, sample_dir)
    rows = list(
        map(tuple, read_documents(spark, sample_dir).select("doc_id", "text").collect())
    )
    assert_rows(
        result.select("doc_id", "text", "removed_lines"),
        brute_force_line_dedup(rows, 3),
    )
    assert plans and not any(
        keyword in plan
        for plan in [*plans, get_executed_plan(result)]
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_winnowing_fingerprints_a_subset_of_lines(spark):
    text = "\n".join(map(str, range(1000)))
    assert (
        150
        < compute_line_fingerprints(make_numbered_docs(spark, [text]), window=9).count()
        < 250
    )


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = "\n".join(map(str, range(40_000)))
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "a\nb\nc"),
        (20, "a\nb\nc"),
        (21, long_text),
    ]
    rows = [*unchanged_rows, (None, "a\nb\nc\nd"), (22, f"new\n{long_text}\nend")]
    result = remove_repeated_lines(
        with_clashing_columns(documents(spark, rows))
    ).collect()
    assert_rows(
        [row[:2] for row in result], [*unchanged_rows, (None, "d"), (22, "new\nend")]
    )
    assert_input_columns_preserved(result)


def test_keeps_one_copy_of_run_when_texts_share_doc_id(spark):
    result = remove_repeated_lines(
        documents(spark, [(1, "a\nb\nc\nx"), (1, "a\nb\nc\ny")])
    )
    assert sorted(row.removed_lines for row in result.collect()) == [[], [0, 1, 2]]


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_numbered_docs(spark, [])).collect() == []

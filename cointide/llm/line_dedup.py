"""Line-level deduplication by winnowing (Schleimer, Wilkerson and Aiken, 2003), in pure Spark SQL."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from cointide.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    with_group_aggregates,
    pack_rows,
    store,
    unpack_rows,
)
from cointide.operators.joins import broadcast_if_small

MIN_RUN_WORDS = 3
MAX_WORD_CHARS = 20
WHITE_SPACE = " \t\x0b\x0c\r"


def remove_repeated_lines(
    docs: DataFrame, min_run_words: int = MIN_RUN_WORDS
) -> DataFrame:
    """Remove from ``text`` every run of whole lines with at least ``min_run_words`` words that duplicates an earlier run.

    A single line can qualify, and ``min_run_words`` lines always do; only incidental repeats of a word or two are kept.
    A line counts as at least one word per ``MAX_WORD_CHARS`` characters, to support scripts written without spaces.

    Occurrences are ordered by ``doc_id`` and line number, so the first is kept, including within a single text. Texts
    that share an id are ordered by their hash. Leading and trailing whitespace is ignored when comparing lines. Blank
    lines neither count towards a run nor break it, and are removed with the run that contains them.

    Returns all rows and columns plus ``removed_lines`` (zero-based line numbers). Null texts stay null, a text with all
    its lines removed becomes empty, and duplicate rows are not deduplicated against each other.
    """
    line_numbers = explode(sequence("first_line", "last_line")).alias("line")
    duplicates_by_doc = (
        _find_duplicate_runs(docs, min_run_words)
        .select(*DOCUMENT_KEY, line_numbers)
        .groupBy(*DOCUMENT_KEY)
    )
    removed = store(
        duplicates_by_doc.agg(sort_array(collect_set("line")).alias("removed"))
    )

    def drop_removed_lines(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), F.size(lines) - 1), "removed")
        return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

    text = col("row.text")
    return unpack_rows(
        pack_rows(docs, *document_key()).join(
            broadcast_if_small(removed), DOCUMENT_KEY, "left"
        ),
        text=when(col("removed").isNull(), text).otherwise(
            _bind_once(split(text, "\n"), drop_removed_lines)
        ),
        removed_lines=coalesce("removed", array().cast("array<int>")),
    )


def compute_line_fingerprints(
    docs: DataFrame, window: int = MIN_RUN_WORDS
) -> DataFrame:
    """Return the minimum line hash of each sliding window, once per position, with its context lines in ``around``.

    A window has at most ``window`` lines and at least ``window`` words. Identical windows select the same line, so two
    copies of a run with that many words always share a ``fingerprint``.
    """
    if window < 1:
        raise ValueError(f"A run has at least one word, not {window}.")

    def hash_line(line: Column, line_number: Column) -> Column:
        # Limit the split, since words beyond the window size do not affect the result.
        n_parts = F.size(split(line, f"[{WHITE_SPACE}]+", window))
        n_words = least(
            greatest(n_parts, ceil(F.length(line) / MAX_WORD_CHARS)), lit(window)
        ).cast("int")
        return when(
            line != "",
            struct(
                xxhash64(line).alias("hash"),
                line_number.alias("line"),
                n_words.alias("words"),
            ),
        )

    def winnow(lines: Column) -> Column:
        def find_min_hash_index(indices: list[Column]) -> Column:
            candidates = [
                struct(lines[i]["hash"].alias("hash"), i.alias("at")) for i in indices
            ]
            return array_min(array(*candidates))["at"]

        def build_fingerprint(idx: Column) -> Column:
            start = greatest(idx - (window - 1), lit(0))
            context = F.slice(lines, start + 1, idx + window - start)
            return struct(
                lines[idx]["hash"].alias("fingerprint"), context.alias("around")
            )

        return transform(
            array_distinct(_map_line_windows(lines, window, find_min_hash_index)),
            build_fingerprint,
        )

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    return docs.select(*document_key(), "text").select(
        *DOCUMENT_KEY,
        inline(_bind_once(array_compact(transform(trimmed, hash_line)), winnow)),
    )


def _find_duplicate_runs(docs: DataFrame, min_run_words: int) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` of each window of ``min_run_words`` or more words that occurred earlier.

    Positions that share a fingerprint are extended left and right into every valid window, and each window is matched
    with its earliest occurrence. This avoids pairwise comparisons, and overlapping windows cover runs of any length.
    """

    def hash_window(indices: list[Column]) -> Column:
        lines = [col("around")[i] for i in indices]
        hashes = array(*(line["hash"] for line in lines))
        bounds = lines[0]["line"].alias("first_line"), lines[-1]["line"].alias(
            "last_line"
        )
        return when(
            array_min(hashes) == col("fingerprint"),
            struct(xxhash64(hashes).alias("stretch"), *bounds),
        )

    matches = with_group_aggregates(
        store(compute_line_fingerprints(docs, min_run_words)),
        ["fingerprint"],
        min_rows=2,
    )
    windows = _map_line_windows(col("around"), min_run_words, hash_window)
    candidates = store(matches.select(*DOCUMENT_KEY, "fingerprint", inline(windows)))
    position = struct(*DOCUMENT_KEY, "first_line")
    duplicates = with_group_aggregates(
        candidates, ["fingerprint", "stretch"], min_rows=2, earliest=F.min(position)
    )
    return duplicates.filter(position > col("earliest"))


def _map_line_windows(
    lines: Column, size: int, body: Callable[[list[Column]], Column]
) -> Column:
    """Apply ``body`` to the indices of each window of at most ``size`` lines and at least ``size`` words; drop nulls."""

    def map_windows_of_length(length: int) -> Column:
        def map_window(_: Column, start: Column) -> Column:
            indices = [start + offset for offset in range(length)]
            has_enough_words = sum(lines[i]["words"] for i in indices) >= size
            return when(
                start + length <= F.size(lines), when(has_enough_words, body(indices))
            )

        return transform(lines, map_window)

    return array_compact(concat(*map(map_windows_of_length, range(1, size + 1))))


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once; inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]

"""Exact and near-duplicate passage removal using paragraph-level MinHash LSH.

Each line is treated as a paragraph. LSH misses duplicate passages embedded in otherwise dissimilar lines, so
fixed-length excerpts are also extracted by winnowing, which picks start positions by content rather than by line
breaks. Identical paragraphs and excerpts are matched by content hash and do not need LSH.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    lag,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cointide.llm.batches import WordHashes, to_list_array, offsets, iter_text_chunks
from cointide.llm.components import find_connected_components
from cointide.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    salted_join_by_counts,
    with_group_aggregates,
    pack_rows,
    store,
    unpack_rows,
)
from cointide.llm.minhash import MinHash, tile_load, find_verified_edges

MIN_PASSAGE_WORDS = 25

SPAN_KEY = [*DOCUMENT_KEY, "start", "stop"]
UNIT_SCHEMA = "doc_key long, text_key long, start int, stop int, node long, is_excerpt boolean, buckets array<long>"
CLEANED_TEXT_SCHEMA = "text string, removed_spans array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame, minhash: MinHash = MinHash(), min_words: int = MIN_PASSAGE_WORDS
) -> DataFrame:
    """Remove duplicate paragraphs and passages from ``text``, keeping the first occurrence.

    Paragraphs of at least one shingle are linked if they share an LSH bucket and their exact Jaccard similarity meets
    the threshold. Only the first paragraph of each connected component is kept, ordered by ``doc_id`` and position,
    including within a single document. A passage of ``2 * min_words`` words that appears verbatim in an earlier
    document, or earlier in the same one, is detected at any offset and removed as far as it matches its first
    occurrence. Spans shorter than a shingle are never removed.

    Returns all rows and columns, plus ``removed_spans`` (zero-based word ranges, ``stop`` exclusive) and
    ``n_removed_words``. Null text stays null, and fully removed text becomes an empty string. Texts with the same id
    are ordered by hash, and null ids sort last. Identical rows are not deduplicated against each other. Texts are
    never truncated, and empty input returns an empty DataFrame.
    """
    if min_words < minhash.shingle_words:
        raise ValueError("A paragraph needs at least the words of one shingle.")
    texts = docs.select(*document_key(), col("text").alias("text"))
    units = store(
        texts.mapInArrow(
            lambda batches: _extract_units(batches, minhash, min_words), UNIT_SCHEMA
        )
    )
    duplicates = store(_find_exact_duplicates(units))
    candidates, collisions = _find_bucket_collisions(units)
    candidates, originals = _fetch_span_texts(
        texts, candidates, _find_boundary_originals(duplicates, min_words)
    )

    fixed_spans = (
        duplicates.where(~col("at_edge"))
        .select(*SPAN_KEY)
        .union(_find_near_duplicates(candidates, collisions, minhash))
    )
    boundary_spans = salted_join_by_counts(
        duplicates.where("at_edge").select("node", *SPAN_KEY), originals, ["node"]
    )
    by_document = fixed_spans.unionByName(
        boundary_spans, allowMissingColumns=True
    ).groupBy(*DOCUMENT_KEY)
    removals = store(
        by_document.agg(
            collect_set(struct("start", "stop", "lead", "original")).alias("cuts")
        )
    )
    rows = pack_rows(docs, *document_key()).join(removals, DOCUMENT_KEY, "left")

    spans = col("cut.removed_spans")
    return unpack_rows(
        rows.withColumn(
            "cut",
            _remove_spans_udf(
                when(col("cuts").isNotNull(), col("row.text")), col("cuts")
            ),
        ),
        text=coalesce("cut.text", "row.text"),
        removed_spans=spans,
        n_removed_words=aggregate(
            spans,
            lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        ),
    )


def _find_exact_duplicates(units: DataFrame) -> DataFrame:
    """Return exact duplicates of earlier units. Excerpts are ``at_edge`` unless duplicates adjoin both sides."""
    # A span that overlaps its own first occurrence does not count as a duplicate.
    after_first = struct(*DOCUMENT_KEY, "start") >= struct(
        *(f"first.{name}" for name in DOCUMENT_KEY), col("first.stop").alias("start")
    )
    duplicates = (
        _drop_first_occurrences(units.drop("buckets"), "node")
        .where(after_first)
        .drop("n_rows")
    )
    doc_window = Window.partitionBy(*DOCUMENT_KEY, "is_excerpt").orderBy("start")
    is_interior = (lag("stop").over(doc_window) >= col("start")) & (
        F.lead("start").over(doc_window) <= col("stop")
    )
    return duplicates.distinct().withColumn(
        "at_edge", col("is_excerpt") & ~coalesce(is_interior, lit(False))
    )


def _drop_first_occurrences(units: DataFrame, key: str) -> DataFrame:
    span = struct(*SPAN_KEY)
    return with_group_aggregates(units, [key], min_rows=2, first=F.min(span)).where(
        span > col("first")
    )


def _find_bucket_collisions(units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first occurrence of each distinct paragraph with an LSH collision, and the bucket memberships."""
    aggregations = [
        F.min(struct(*SPAN_KEY, "buckets")).alias("first"),
        count("*").alias("n_copies"),
    ]
    deduplicated = units.where(~col("is_excerpt")).groupBy("node").agg(*aggregations)
    paragraphs = store(deduplicated.select("node", "n_copies", "first.*"))
    load = tile_load(col("stop") - col("start")).alias("load")
    entries = paragraphs.select("node", load, explode("buckets").alias("bucket"))
    collisions = store(
        with_group_aggregates(
            entries, ["bucket"], min_rows=2, bucket_load=F.sum("load")
        )
    )
    return (
        paragraphs.drop("buckets").join(collisions.select("node").distinct(), "node"),
        collisions,
    )


def _find_near_duplicates(
    candidates: DataFrame, collisions: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the spans of paragraphs connected to an earlier paragraph by verified edges."""
    members = store(collisions.join(candidates.drop(*SPAN_KEY), "node"))
    components = find_connected_components(find_verified_edges(members, minhash))
    return _drop_first_occurrences(
        store(candidates.select("node", *SPAN_KEY).join(components, "node")), "root"
    ).select(*SPAN_KEY)


def _find_boundary_originals(duplicates: DataFrame, margin: int) -> DataFrame:
    """Return each boundary excerpt's first occurrence, padded by ``margin`` words. ``lead`` is the left padding."""
    first_occurrences = (
        duplicates.where("at_edge")
        .groupBy("node", "first")
        .agg(count("*").alias("n_rows"))
    )
    lead = least("start", lit(margin))
    padded_bounds = {
        "lead": lead,
        "start": col("start") - lead,
        "stop": col("stop") + margin,
    }
    return first_occurrences.select("node", "n_rows", "first.*").withColumns(
        padded_bounds
    )


def _fetch_span_texts(
    texts: DataFrame, paragraphs: DataFrame, originals: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Look up ``text`` for paragraphs and ``original`` for excerpts in a single pass over ``texts``."""
    span_texts = store(
        _with_span_text(
            paragraphs.unionByName(originals, allowMissingColumns=True), texts
        )
    )
    is_paragraph = col("lead").isNull()
    return (
        span_texts.where(is_paragraph).select(*paragraphs.columns, "text"),
        span_texts.where(~is_paragraph).select(
            "node", "n_rows", "lead", col("text").alias("original")
        ),
    )


def _with_span_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Add a ``text`` column with each span's words joined by single spaces."""

    @arrow_udf("array<string>")
    def extract_span_texts(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        span_texts = []
        for text, doc_starts, doc_stops in zip(
            texts.cast(pa.large_binary()), starts.to_pylist(), stops.to_pylist()
        ):
            words = text.as_py().split()
            span_texts += [
                b" ".join(words[start:stop])
                for start, stop in zip(doc_starts, doc_stops)
            ]
        return to_list_array(
            pa.array(span_texts, pa.binary()).view(pa.string()),
            starts.value_lengths().to_numpy(),
        )

    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct(*spans.columns)).alias("places")
    )
    source_docs = texts.join(spans_by_doc, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)
    extracted = source_docs.select(
        "places",
        extract_span_texts("text", "places.start", "places.stop").alias("text"),
    )
    return extracted.select(inline(arrays_zip("places", "text"))).select(
        "places.*", "text"
    )


def _extract_units(
    batches: Iterator[pa.RecordBatch], minhash: MinHash, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of paragraphs and excerpts. ``node`` is the content hash; excerpts have no LSH buckets."""
    for batch in batches:
        for row_offset, texts in iter_text_chunks(batch["text"]):
            words = WordHashes(texts)
            line_offsets = offsets(
                [len(line.split()) for text in texts for line in text.split(b"\n")]
            )
            long_enough = np.diff(line_offsets) >= minhash.shingle_words
            starts, stops = (
                line_offsets[:-1][long_enough],
                line_offsets[1:][long_enough],
            )
            nodes = [
                xxhash.xxh3_64_intdigest(words.hashes[start:stop])
                for start, stop in zip(starts, stops)
            ]
            buckets = minhash.buckets(words, starts, stops)
            excerpt_starts, excerpt_nodes = _winnow_excerpts(words, min_words)

            is_excerpt = np.repeat([False, True], [len(starts), len(excerpt_starts)])
            starts, stops = np.append(starts, excerpt_starts), np.append(
                stops, excerpt_starts + min_words
            )
            doc_indices = words.owners[starts]
            yield pa.record_batch(
                {
                    name: batch[name].take(row_offset + doc_indices)
                    for name in DOCUMENT_KEY
                }
                | {
                    "start": (starts - words.bounds[doc_indices]).astype(np.int32),
                    "stop": (stops - words.bounds[doc_indices]).astype(np.int32),
                    "node": np.append(np.array(nodes, np.uint64), excerpt_nodes).view(
                        np.int64
                    ),
                    "is_excerpt": is_excerpt,
                    "buckets": to_list_array(
                        buckets.ravel(), ~is_excerpt * buckets.shape[1]
                    ),
                }
            )


def _winnow_excerpts(words: WordHashes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of the minimum-hash ``width``-grams in each sliding window of ``width`` hashes.

    Any shared run of ``2 * width - 1`` words therefore yields a common excerpt, and consecutive excerpts leave no gaps.
    """
    hashes, is_complete = words.windows(width)
    hashes = hashes * is_complete
    padding = np.zeros(width - 1, np.uint64)
    rolling_min = _rolling_reduce(
        np.minimum, np.concatenate([padding, hashes, padding]), width
    )
    starts = np.flatnonzero(
        is_complete & (_rolling_reduce(np.maximum, rolling_min, width) == hashes)
    )
    return starts, hashes[starts]


def _rolling_reduce(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Apply ``reducer`` over sliding windows of ``width`` values by repeatedly doubling the window size."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = reducer(values[:-step], values[step:])
        window_size = window_size + step
    return values


def _remove_spans_udf(text: Column, spans: Column) -> Column:
    schema = StructType.fromDDL(CLEANED_TEXT_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def clean_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.cast(pa.large_binary()), spans)
        return pa.array(
            [
                (
                    _remove_spans(text.as_py(), doc_spans.as_py())
                    if doc_spans.is_valid
                    else (None, [])
                )
                for text, doc_spans in rows
            ],
            arrow_type,
        )

    return arrow_udf(clean_texts, schema).asNondeterministic()(text, spans)


def _remove_spans(text: bytes, spans: list[dict]) -> tuple[str, list[tuple[int, int]]]:
    """Return the cleaned text and the merged spans that were removed.

    Of the two whitespace separators around a removed span, the one with more newlines is kept.
    """
    words = text.split()
    is_removed = np.zeros(len(words), bool)
    for span in spans:
        is_removed[slice(*_extend_span(words, **span))] = True
    text_bytes = np.frombuffer(text, np.uint8)
    word_starts, word_ends = _find_true_runs(
        (text_bytes != 32) & ((text_bytes < 9) | (text_bytes > 13))
    ).T
    parts, prev_stop = [], None
    for start, stop in _find_true_runs(~is_removed):
        if prev_stop is not None:
            separators = (
                text[word_ends[prev_stop - 1] : word_starts[prev_stop]],
                text[word_ends[start - 1] : word_starts[start]],
            )
            parts.append(max(separators, key=lambda sep: sep.count(b"\n")))
        parts.append(
            text[
                word_starts[start] if start else 0 : (
                    word_ends[stop - 1] if stop < len(words) else None
                )
            ]
        )
        prev_stop = stop
    return b"".join(parts).decode(errors="replace"), list(
        map(tuple, _find_true_runs(is_removed).tolist())
    )


def _extend_span(
    words: list[bytes], start: int, stop: int, lead: int | None, original: str | None
) -> tuple[int, int]:
    """Extend a span in both directions while the words match the context of its first occurrence."""
    if original is not None:
        original_words = original.encode().split()
        offset = lead - start
        while (
            min(start, start + offset) > 0
            and words[start - 1] == original_words[start + offset - 1]
        ):
            start -= 1
        while (
            stop < min(len(words), len(original_words) - offset)
            and words[stop] == original_words[stop + offset]
        ):
            stop += 1
    return start, stop


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the ``[start, stop)`` indices of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)

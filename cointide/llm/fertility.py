"""Text quality filters based on fertility metrics from public tokenizers.

Garbled, encoded or all-caps text splits into short or byte-fallback tokens, and repetitive text has few distinct
tokens. Normal ranges vary by language, so each text is compared with others of the same language and script.
"""

import re
import unicodedata
from array import array
from collections import Counter
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    greatest,
    lit,
    percentile,
    size,
    sqrt,
    struct,
    when,
    xxhash64,
)

from cointide.llm.batches import (
    BoundedCache,
    WordHashes,
    offsets,
    cache_per_worker,
    make_text_udf,
)
from cointide.llm.corpus import salted_join_by_counts, store
from cointide.llm.vocabularies import VocabularyFile, load_tokenizer

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

ENTROPY_WINDOW = 256
WORD_SLICE_CHARS = 2000
BAND_STDDEVS = 5.0
MIN_GROUP_DOCS = 20
SHORT_TEXT_WORDS = 50
IQR_PER_STDDEV = 1.349

NON_LATIN_PATTERN = re.compile(rb"[\xca-\xff]")
SPACE_AND_CONTINUATION_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


@dataclass(frozen=True)
class ToleranceBand:
    """Minimum tolerance below and above a metric's group median. None leaves that side unbounded."""

    below: float | None
    above: float | None
    wider_for_short_texts: bool = True


TOLERANCE_BANDS = {
    "chars_per_token": ToleranceBand(below=0.35, above=0.9),
    "fallback_share": ToleranceBand(below=None, above=0.05),
    # Tokens rarely repeat in short texts, so their entropy is only biased upward.
    "token_entropy": ToleranceBand(below=0.06, above=None, wider_for_short_texts=False),
}


def evaluate_quality(
    docs: DataFrame,
    vocabulary_paths: Sequence[str],
    n_stddevs: float = BAND_STDDEVS,
    min_group_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return the ``compute_text_metrics`` columns, the ``out_of_band`` metric names and a ``kept`` flag for each row.

    A tolerance band extends ``n_stddevs`` robust standard deviations from the median of the deduplicated texts that
    pass the base rules, and is wider for short texts. Bands are computed per ``lang`` and script. They fall back to
    script alone if ``lang`` is null or has fewer than ``min_group_docs`` texts, and are unbounded if the script also
    has too few. Bounds are inclusive. A row is kept if it passes the base rules and every metric is within its band.

    Texts are never truncated, and null or empty texts are not kept. Rows with null or duplicate IDs are each
    evaluated, other columns are ignored, and empty input produces an empty result.
    """
    metrics = store(
        compute_text_metrics(docs, vocabulary_paths).withColumn(
            "group", xxhash64("script", "lang")
        )
    )
    valid_metrics = (
        metrics.where(~col("base_failed"))
        .select("group", "script", *BASE_COUNT_COLUMNS, *TOLERANCE_BANDS)
        .distinct()
    )
    groups = metrics.groupBy("group", "script").agg(F.count("*").alias("n_rows"))
    for key in ("group", "script"):
        groups = groups.join(
            _compute_quartiles(valid_metrics, key, min_group_docs), key, "left"
        )
    bands = store(
        groups.select(
            "group", "n_rows", coalesce("of_group", "of_script").alias("quartiles")
        )
    )

    out_of_band = array_compact(
        F.array(
            *(
                when(_is_out_of_band(name, n_stddevs), lit(name))
                for name in TOLERANCE_BANDS
            )
        )
    )
    evaluated = salted_join_by_counts(metrics, bands, ["group"]).withColumn(
        "out_of_band", out_of_band
    )
    passes_checks = ~col("base_failed") & (size("out_of_band") == 0)
    return evaluated.drop("group", "n_rows", "quartiles").withColumn(
        "kept", passes_checks
    )


def compute_text_metrics(docs: DataFrame, vocabulary_paths: Sequence[str]) -> DataFrame:
    """Return each row's ``doc_id``, ``lang`` (null if the column is missing), dominant ``script`` and text metrics.

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``#*$%&|<>``).
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once in the text.
    * ``base_failed``: fewer than ten words, or more than 20% of words in repeated 5-grams.
    * ``chars_per_token``, ``fallback_share`` (fraction of byte-fallback tokens) and ``token_entropy`` (normalized
      entropy over windows of up to 256 tokens), each averaged across the vocabularies.

    Null text is treated as empty: it has no words, fails the base rules and has null token metrics.
    """
    if not vocabulary_paths:
        raise ValueError("At least one vocabulary is needed.")
    vocabularies = [astuple(VocabularyFile.read(path)) for path in vocabulary_paths]
    get_scorer = cache_per_worker(docs.sparkSession, vocabularies, _FertilityScorer)

    def compute_chunk_metrics(texts: list[bytes]) -> list:
        words = WordHashes(texts)
        word_chars = np.array(
            [len(text.translate(None, SPACE_AND_CONTINUATION_BYTES)) for text in texts]
        )
        n_symbols = [len(text) - len(text.translate(None, SYMBOLS)) for text in texts]
        counts = [
            words.counts,
            word_chars,
            n_symbols,
            list(map(_count_duplicate_lines, texts)),
            _count_repeated_words(words),
        ]
        return [
            list(map(main_script, texts)),
            *counts,
            *get_scorer().measure(words, word_chars),
        ]

    fields = [
        "script string",
        *(f"{name} long" for name in BASE_COUNT_COLUMNS),
        *(f"{name} double" for name in TOLERANCE_BANDS),
    ]
    language = col("lang") if "lang" in map(str.lower, docs.columns) else lit(None)
    metrics_struct = make_text_udf(compute_chunk_metrics, ", ".join(fields))(
        "text"
    ).alias("measures")
    metrics = docs.select(
        "doc_id", language.cast("string").alias("lang"), metrics_struct
    ).select("doc_id", "lang", "measures.*")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return metrics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


def main_script(text: bytes) -> str:
    """Detect the dominant script from the first word of each letter's Unicode name, defaulting to ``LATIN``."""
    script_counts = Counter({"LATIN": 0})
    if not text.isascii() and NON_LATIN_PATTERN.search(text):
        for character, count in Counter(text.decode(errors="replace")).items():
            if character.isalpha():
                script_counts[unicodedata.name(character, "OTHER").split()[0]] += count
    return max(sorted(script_counts), key=script_counts.get)


class _FertilityScorer:
    """Computes token metrics for all vocabularies at once, offsetting their token IDs into consecutive ranges."""

    def __init__(self, vocabularies: list[tuple[str, bytes]]):
        self.tokenizers = [load_tokenizer(*vocabulary) for vocabulary in vocabularies]
        self.first_ids = offsets(
            [tokenizer.n_ids for tokenizer in self.tokenizers]
        ).tolist()
        self.is_fallback = np.concatenate(
            [tokenizer.fallback_ids() for tokenizer in self.tokenizers]
        )
        self.encoded = BoundedCache(self._encode)

    def measure(
        self, words: WordHashes, word_chars: np.ndarray
    ) -> list[np.ma.MaskedArray]:
        packed_ids = [
            b"".join(map(self.encoded.__getitem__, text)) for text in words.lists
        ]
        tokens = np.frombuffer(b"".join(packed_ids), np.int32)
        bounds = offsets([len(ids) // 4 for ids in packed_ids])
        metrics = []
        for start_id, stop_id in zip(self.first_ids, self.first_ids[1:]):
            positions = np.flatnonzero((tokens >= start_id) & (tokens < stop_id))
            vocab_tokens = tokens[positions]
            counts = np.diff(np.searchsorted(positions, bounds))
            n_fallbacks = np.diff(
                np.searchsorted(positions[self.is_fallback[vocab_tokens]], bounds)
            )
            n_tokens = np.maximum(counts, 1)
            metrics.append(
                [
                    word_chars / n_tokens,
                    n_fallbacks / n_tokens,
                    _window_entropy(vocab_tokens, counts),
                ]
            )
        return [
            np.ma.masked_array(values, words.counts == 0)
            for values in np.mean(metrics, axis=0)
        ]

    def _encode(self, word: bytes) -> bytes:
        """Encode a word as packed token IDs, slicing very long words to avoid a stack overflow in the pre-tokenizer."""
        text, tokens = word.decode(errors="replace"), []
        for start in range(0, len(text), WORD_SLICE_CHARS):
            chunk = text[start : start + WORD_SLICE_CHARS]
            for tokenizer, id_offset in zip(self.tokenizers, self.first_ids):
                tokens += [
                    id_offset + token
                    for token in tokenizer.encode(tokenizer.word_prefix + chunk)
                ]
        return array("i", tokens).tobytes()


def _window_entropy(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each text's windowed token entropy, normalized by its maximum (all tokens in a window distinct)."""
    n_windows = -(-counts // ENTROPY_WINDOW)
    text_indices = np.repeat(np.arange(len(counts)), n_windows)
    window_starts = (
        np.arange(len(text_indices)) - offsets(n_windows)[text_indices]
    ) * ENTROPY_WINDOW
    window_sizes = np.minimum(counts[text_indices] - window_starts, ENTROPY_WINDOW)
    keys, frequencies = np.unique(
        np.repeat(np.arange(len(text_indices)) << 32, window_sizes) | tokens,
        return_counts=True,
    )
    keys = keys[frequencies > 1]
    frequencies = frequencies[frequencies > 1]
    redundant_bits = np.bincount(
        text_indices[keys >> 32], frequencies * np.log2(frequencies), len(counts)
    )
    return 1 - redundant_bits / np.maximum(
        np.bincount(text_indices, window_sizes * np.log2(window_sizes), len(counts)), 1
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: WordHashes) -> np.ndarray:
    hashes, in_bounds = words.windows(REPEAT_WINDOW)
    starts = np.flatnonzero(in_bounds)
    repeated_starts = starts[
        pd.Index(hashes[starts] + words.owners[starts].astype(np.uint64)).duplicated(
            keep=False
        )
    ]
    in_repeated_ngram = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        in_repeated_ngram[repeated_starts + shift] = True
    return np.bincount(words.owners[in_repeated_ngram], minlength=len(words.counts))


def _compute_quartiles(metrics: DataFrame, key: str, min_docs: int) -> DataFrame:
    """Compute exact quartiles per group, rounding metrics to three decimals to keep each group's histogram small."""
    quartiles = struct(
        *(
            percentile(F.round(name, 3), [0.25, 0.5, 0.75]).alias(name)
            for name in TOLERANCE_BANDS
        )
    )
    return metrics.groupBy(key).agg(
        when(F.count("*") >= min_docs, quartiles).alias(f"of_{key}")
    )


def _is_out_of_band(metric: str, n_stddevs: float) -> Column:
    q1, median, q3 = (col("quartiles")[metric][i] for i in range(3))
    deviation = col(metric) - median
    is_outlier = lit(False)
    if TOLERANCE_BANDS[metric].wider_for_short_texts:
        deviation /= sqrt(1 + SHORT_TEXT_WORDS / greatest("n_words", lit(1)))
    for sign, min_tolerance in (
        (-1, TOLERANCE_BANDS[metric].below),
        (1, TOLERANCE_BANDS[metric].above),
    ):
        if min_tolerance is not None:
            is_outlier |= sign * deviation > greatest(
                n_stddevs * (q3 - q1) / IQR_PER_STDDEV, lit(min_tolerance)
            )
    return is_outlier

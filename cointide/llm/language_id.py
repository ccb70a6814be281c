"""Language identification by interpolated Kneser-Ney character models (Chen and Goodman, 1999)."""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    greatest,
    least,
    lit,
    row_number,
    xxhash64,
)

from cointide.llm.batches import (
    combine_hashes,
    to_list_array,
    offsets,
    iter_text_chunks,
    make_text_udf,
)
from cointide.llm.corpus import with_struct_fields, pack_rows, store, unpack_rows
from cointide.settings import SEED

UNDETERMINED = "und"
ORDER = 4
DOCS_PER_LANGUAGE = 2000
MAX_GRAMS = 2_000_000
MAX_LANGUAGES = 500
FALSE_REJECTION_RATE = 0.0005
SHORT_TEXT_CHARS = 60
CALIBRATION_INTERVAL = 5
SYMBOL_BATCH_SIZE = 1 << 20

START, GAP, N_CODE_POINTS = 0, ord(" "), 0x110000
MODEL_ARRAY_TYPES = {
    "gram_keys": "long",
    "log_probs": "float",
    "context_keys": "long",
    "log_backoffs": "float",
}
PREDICTION_SCHEMA = "lang_pred string, score double, cross_entropy double, n_scored long, rejected boolean"


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models, each stored as four arrays sorted by hash, and their rejection thresholds.

    A text is accepted up to ``margins`` bits per character above its language's ``typical`` cross-entropy.
    """

    order: int
    languages: list[str]
    arrays: list[dict[str, np.ndarray]]
    typical: np.ndarray
    margins: np.ndarray

    def predict(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct column with the prediction fields that ``identify_languages`` adds."""
        broadcast_arrays = spark.sparkContext.broadcast(self.arrays)
        languages = np.array(self.languages, object)
        order = self.order
        typical = self.typical
        margins = self.margins

        def predict_batch(texts: list[bytes]) -> list:
            bits, n_scored, has_letter = _total_bits(
                texts, broadcast_arrays.value, order
            )
            if not len(languages):
                return [
                    [UNDETERMINED] * len(texts),
                    np.zeros(len(texts)),
                    [None] * len(texts),
                    n_scored,
                    ~has_letter,
                ]
            lengths = np.maximum(n_scored, 1)
            entropies = bits / lengths
            best_idx = entropies.argmin(axis=0)
            min_entropy = entropies.min(axis=0)
            # Adjacent characters are strongly correlated, so scale the evidence by the square root of the length.
            score = 1 / np.exp2((min_entropy - entropies) * np.sqrt(lengths)).sum(
                axis=0
            )
            is_outlier = min_entropy > typical[best_idx] + margins[best_idx] * np.sqrt(
                1 + SHORT_TEXT_CHARS / lengths
            )
            language = np.where(has_letter, languages[best_idx], UNDETERMINED)
            return [
                language,
                score * has_letter,
                pa.array(min_entropy, mask=~has_letter),
                n_scored,
                is_outlier | ~has_letter,
            ]

        return make_text_udf(predict_batch, PREDICTION_SCHEMA)(text)


def fit_language_models(
    labelled_docs: DataFrame,
    order: int = ORDER,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    max_grams: int = MAX_GRAMS,
    false_rejection: float = FALSE_REJECTION_RATE,
    seed: int = SEED,
) -> LanguageModels:
    """Fit one model per language from ``text`` and ``lang``, skipping rows with no label or no letters.

    Samples at most ``docs_per_language`` distinct, untruncated texts per language. To bound the broadcast size,
    ``max_grams`` is split equally across languages and each keeps its most frequent n-grams. Every fifth text is held
    out to calibrate a threshold with a false rejection rate of about ``false_rejection``; a language with fewer than
    five texts gets no threshold. If a language's held-out scores are all equal, its margin is estimated from the pooled
    scores of all languages, provided those vary.
    """
    sample = store(_sample_per_language(labelled_docs, docs_per_language, seed))
    ngrams_per_language = max_grams // max(sample.where(col("number") == 1).count(), 1)
    is_held_out = col("number") % CALIBRATION_INTERVAL == 0

    def fit_model(ngram_counts: pa.Table) -> pa.Table:
        ngrams = (
            ngram_counts["gram"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, order)
            .astype(np.uint32)
        )
        arrays = fit_kneser_ney(ngrams, ngram_counts["n"].to_numpy())
        return pa.table(
            {"lang": ngram_counts["lang"][:1]}
            | {name: to_list_array(a, [len(a)]) for name, a in arrays.items()}
        )

    counts = sample.where(~is_held_out).mapInArrow(
        partial(_count_ngrams, order), "lang string, gram array<int>, n long"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("n"), "gram"))
    totals = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn("rank", rank)
    )
    schema = ", ".join(
        [
            "lang string",
            *(f"{name} array<{dtype}>" for name, dtype in MODEL_ARRAY_TYPES.items()),
        ]
    )
    table = (
        totals.where(col("rank") <= ngrams_per_language)
        .groupBy("lang")
        .applyInArrow(fit_model, schema)
        .toArrow()
    )
    table = table.sort_by("lang")
    arrays = [
        {name: table[name][i].values.to_numpy() for name in MODEL_ARRAY_TYPES}
        for i in range(len(table))
    ]
    models = LanguageModels(
        order,
        table["lang"].to_pylist(),
        arrays,
        np.zeros(len(table)),
        np.full(len(table), np.inf),
    )
    return _calibrate_thresholds(models, sample.where(is_held_out), false_rejection)


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Label each row with the language whose model gives its full ``text`` the lowest cross-entropy.

    Adds ``lang_pred``, a confidence ``score`` from 0 to 1, ``cross_entropy`` in bits per character over ``n_scored``
    characters, and ``rejected``, which is true if even the best language exceeds its threshold. Ties are broken by
    language name. Null texts and texts without letters are labelled ``und`` with score 0 and rejected. If ``models``
    has no languages, every text is ``und`` but only null texts and texts without letters are rejected. Predictions
    depend only on ``text``, so identical texts get identical results. Existing columns with the same names as the new
    ones are overwritten. Empty input returns an empty DataFrame.
    """
    return with_struct_fields(docs, models.predict(docs.sparkSession, "text"))


def drop_unidentified(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and fill null ``lang`` values with the prediction."""
    rows = pack_rows(
        docs, models.predict(docs.sparkSession, "text").alias("prediction")
    )
    return unpack_rows(
        rows.where(~col("prediction.rejected")),
        lang=coalesce("row.lang", "prediction.lang_pred"),
    )


def encode_symbols(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts as one symbol array, each text's offset in it, and a mask of texts that contain a letter.

    Letters and marks are lowercased, runs of other characters collapse to one ``GAP``, and each text is left-padded
    with ``order`` ``START`` symbols.
    """
    padded = [" " * order + text.decode(errors="replace") + " " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    starts = offsets([len(text) for text in padded])[:-1]
    char_counts = np.bincount(code_points)
    symbol_lookup = np.full(len(char_counts), GAP, np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts):
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            symbol_lookup[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    symbols = symbol_lookup.take(code_points)
    symbols[starts[:, None] + np.arange(order)] = START
    keep_mask = np.concatenate([[True], (symbols[1:] != GAP) | (symbols[:-1] > GAP)])
    new_starts = offsets(np.add.reduceat(keep_mask, starts, dtype=np.int64))
    return (
        symbols[keep_mask],
        new_starts,
        np.logical_or.reduceat(is_letter.take(code_points), starts),
    )


def fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Estimate interpolated log-probabilities for every n-gram order from distinct n-grams and their counts.

    Lower orders use continuation counts, the number of distinct symbols preceding an n-gram. Each context also gets a
    backoff weight for the next lower order, and the lowest order backs off to a uniform distribution over code points.
    """
    levels = []
    while ngrams.shape[1]:
        unique_idx, suffix_ids = np.unique(
            _hash_ngrams(ngrams[:, 1:]), return_index=True, return_inverse=True
        )[1:]
        levels.append((ngrams, counts, suffix_ids))
        ngrams = ngrams[unique_idx, 1:]
        counts = np.bincount(suffix_ids)
    probabilities = np.array([1 / N_CODE_POINTS])
    ngram_entries = []
    context_entries = []
    for ngrams, counts, suffix_ids in reversed(levels):
        n_singletons = np.count_nonzero(counts == 1)
        n_doubletons = np.count_nonzero(counts == 2)
        discount = (n_singletons + 1) / (n_singletons + 2 * n_doubletons + 2)
        context_keys, context_ids = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_ids, counts)
        backoffs = discount * np.bincount(context_ids) / totals
        probabilities = (counts - discount) / totals[context_ids] + backoffs[
            context_ids
        ] * probabilities[suffix_ids]
        ngram_entries.append((_hash_ngrams(ngrams), probabilities))
        context_entries.append((context_keys, backoffs))
    return dict(
        zip(
            MODEL_ARRAY_TYPES,
            [*_build_log_table(ngram_entries), *_build_log_table(context_entries)],
        )
    )


def log_probabilities(
    ngrams: np.ndarray, models: list[dict[str, np.ndarray]]
) -> np.ndarray:
    """Return the log2 probability of each n-gram's last symbol given its context, under each model."""
    log_probs = np.zeros((len(models), len(ngrams)))
    unseen = [np.arange(len(ngrams))] * len(models)
    for start in range(ngrams.shape[1]):
        keys = _hash_ngrams(ngrams[:, start:])
        context_keys = _hash_ngrams(ngrams[:, start:-1])
        for i, model in enumerate(models):
            seen, values = _look_up(
                model["gram_keys"], model["log_probs"], keys[unseen[i]]
            )
            log_probs[i, unseen[i]] += values
            unseen[i] = unseen[i][~seen]
            log_probs[i, unseen[i]] += _look_up(
                model["context_keys"], model["log_backoffs"], context_keys[unseen[i]]
            )[1]
    for i, oov_idx in enumerate(unseen):
        log_probs[i, oov_idx] -= np.log2(N_CODE_POINTS)
    return log_probs


def _sample_per_language(
    labelled_docs: DataFrame, docs_per_language: int, seed: int
) -> DataFrame:
    """Sample and rank each language's distinct texts by lowest seeded hash, prefiltering before any text is shuffled."""
    sample_hash = xxhash64(lit(seed), "text").alias("draw")
    rows = labelled_docs.where(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select("lang", "text", sample_hash)
    fraction = least(2 * docs_per_language / count_distinct("draw"), lit(1))
    hash_cutoff = greatest((2 * fraction - 1) * 2.0**63, F.min("draw")).alias(
        "last_draw"
    )
    language_cutoffs = store(rows.groupBy("lang").agg(hash_cutoff))
    if language_cutoffs.count() > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    candidates = rows.join(broadcast(language_cutoffs), "lang").where(
        col("draw") <= col("last_draw")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw")).alias("number")
    ranked = candidates.dropDuplicates(["lang", "draw"]).select("lang", "text", rank)
    return ranked.where(col("number") <= docs_per_language)


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            chunks = iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            ngram_batches = (
                _iter_distinct_ngrams(encode_symbols(texts, order)[0], order)
                for _, texts in chunks
            )
            for _, ngrams, ngram_ids in chain.from_iterable(ngram_batches):
                ngram_array = to_list_array(
                    ngrams.ravel().astype(np.int32), [order] * len(ngrams)
                )
                yield pa.record_batch(
                    {
                        "lang": [language] * len(ngrams),
                        "gram": ngram_array,
                        "n": np.bincount(ngram_ids),
                    }
                )


def _calibrate_thresholds(
    models: LanguageModels, held_out_docs: DataFrame, false_rejection: float
) -> LanguageModels:
    """Calibrate rejection thresholds on correctly classified held-out texts, which are few enough to collect."""
    scored = identify_languages(held_out_docs, models).where(
        col("lang") == col("lang_pred")
    )
    scored = scored.select("lang", "cross_entropy", "n_scored").toArrow().to_pandas()
    typical = models.typical.copy()
    margins = models.margins.copy()
    medians = scored.groupby("lang")["cross_entropy"].transform("median")
    scored["excess"] = (scored["cross_entropy"] - medians) / np.sqrt(
        1 + SHORT_TEXT_CHARS / scored["n_scored"]
    )
    for language, group in scored.groupby("lang"):
        idx = models.languages.index(language)
        typical[idx] = group["cross_entropy"].median()
        margins[idx] = _estimate_margin(
            (group if group["excess"].max() > 0 else scored)["excess"], false_rejection
        )
    return replace(models, typical=typical, margins=margins)


def _estimate_margin(excess: pd.Series, false_rejection: float) -> float:
    """Estimate the margin above the median that a new text exceeds with probability ``false_rejection``.

    The empirical quantile is biased low when the tail has few samples, so an exponential tail is also fitted to the
    values above the median. Its prediction bound widens as the sample shrinks.
    """
    tail = excess[excess > 0]
    if tail.empty or not false_rejection:
        return np.inf
    bound = tail.sum() * (
        (len(tail) / len(excess) / false_rejection) ** (1 / len(tail)) - 1
    )
    return max(excess.quantile(1 - false_rejection), bound)


def _total_bits(
    texts: list[bytes], models: list[dict[str, np.ndarray]], order: int
) -> tuple[np.ndarray, ...]:
    """Return each text's negative log2 likelihood per model, its symbol count, and whether it contains a letter."""
    symbols, starts, has_letter = encode_symbols(texts, order)
    bits = np.zeros((len(models), len(texts)))
    for positions, ngrams, ngram_ids in _iter_distinct_ngrams(symbols, order):
        bounds = np.searchsorted(positions, starts)
        text_idx = np.flatnonzero(np.diff(bounds))
        for i, log_probs in enumerate(log_probabilities(ngrams, models)):
            bits[i, text_idx] -= np.add.reduceat(
                log_probs.take(ngram_ids), bounds[text_idx]
            )
    return bits, np.diff(starts) - order, has_letter


def _iter_distinct_ngrams(
    symbols: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each batch of symbols, yield the positions to predict, the distinct n-grams, and each position's n-gram id."""
    for start in range(0, len(symbols) - order + 1, SYMBOL_BATCH_SIZE):
        windows = np.lib.stride_tricks.sliding_window_view(
            symbols[start : start + SYMBOL_BATCH_SIZE + order - 1], order
        )
        if len(positions := np.flatnonzero(windows[:, -1] != START)):
            ngram_ids, unique_hashes = pd.factorize(_hash_ngrams(windows)[positions])
            unique_positions = np.empty(len(unique_hashes), np.int64)
            unique_positions[ngram_ids] = positions
            yield positions + (start + order - 1), windows[unique_positions], ngram_ids


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    return (
        combine_hashes(ngrams.T).view(np.int64)
        if ngrams.shape[1]
        else np.zeros(len(ngrams), np.int64)
    )


def _build_log_table(
    entries: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = map(np.concatenate, zip(*entries))
    sort_idx = np.argsort(keys)
    return keys[sort_idx], np.log2(values[sort_idx]).astype(np.float32)


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``query_keys`` found in the sorted ``keys`` and their values, with 0 for missing keys."""
    idx = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    found = keys[idx] == query_keys
    return found, values[idx] * found

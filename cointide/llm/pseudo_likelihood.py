"""Document scoring by masked pseudo-likelihood (Besag, 1975; Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context by a ``WindowNetwork``. The network is trained
on the full corpus, and words are counted by their 64-bit hashes. Only the network and a bounded vocabulary of frequent
words (the head) are broadcast. Counts for the remaining words (the tail) grow with the corpus, so they stay in a
DataFrame and are joined.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    exp,
    inline,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from cointide.llm.batches import (
    WordHashes,
    to_list_array,
    iter_text_chunks,
    make_text_udf,
)
from cointide.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    salted_join_by_counts,
    pack_rows,
    store,
    unpack_rows,
)
from cointide.llm.window_network import Adam, WindowNetwork
from cointide.settings import SEED

HEAD_WORDS = 1 << 16
WORD_BATCH_SIZE = 1 << 22
UNSEEN_WORDS = 1 << 20
UNSEEN_SHARE = 0.02
N_SLICES = 3
BATCH_TOKENS = 4000
LEARNING_RATE = 0.02
FIXED_POINT_SCALE = 1 << 12
LOG_FIXED_POINT_SCALE = 1 << 28
PADDING_INPUT_ID = 0
HEAD_SCORES_SCHEMA = (
    "n_tokens long, head_sum double, word array<long>, n_uses array<int>"
)

WORD_TYPE_DTYPE = np.dtype(
    [("input", np.uint16), ("leaf", np.uint16), ("log_share", np.float32)]
)


@dataclass(frozen=True)
class HeadVocabulary:
    """Lookup table from frequent word hashes (``words``) to ``types``: network ``input``, ``leaf`` and ``log_share``.

    ``log_share`` is the word's log-probability within its leaf. ``types`` has an extra final entry for unseen words.
    """

    words: pd.Index
    types: np.ndarray

    def look_up(
        self, hashes: np.ndarray, network: WindowNetwork
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's entry and the indices of out-of-vocabulary (OOV) words, which are treated as unseen."""
        ranks = self.words.get_indexer(hashes.view(np.int64))
        entries = self.types.take(ranks)
        oov_indices = np.flatnonzero(ranks < 0)
        entries["input"][oov_indices] = _hash_to_shared_inputs(
            hashes[oov_indices], network
        )
        return entries, oov_indices


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model.

    ``tail`` holds the count (``n_rows``) of each ``word`` outside the head. ``smoothing`` is added to every count.
    """

    network: WindowNetwork
    weights: np.ndarray
    head: HeadVocabulary
    tail: DataFrame
    smoothing: float


def fit_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    epochs: int = 1,
    head_words: int = HEAD_WORDS,
    seed: int = SEED,
) -> MaskedModel:
    """Count the words in ``text`` and train a masked language model for ``epochs`` epochs.

    Each epoch processes the corpus in three slices. Each task trains a local copy of the weights on its partition of a
    slice, and the copies are averaged, weighted by token count, before the next slice. Training is deterministic for
    the same rows, partitioning and seed. Null and empty texts are ignored, duplicate rows are counted each time, and
    empty input produces a uniform model.
    """
    partial_counts = docs.select("text").mapInArrow(_count_words, "word long, n long")
    counts = store(partial_counts.groupBy("word").agg(F.sum("n").alias("n_rows")))
    # Safe to collect: a corpus of n tokens has fewer than sqrt(2 n) distinct word frequencies.
    histogram = sorted(counts.groupBy("n_rows").count().collect(), reverse=True)
    frequencies, n_words = np.array(histogram, np.int64).reshape(-1, 2).T
    in_tail = np.cumsum(n_words) > head_words
    in_head = col("n_rows") > int(frequencies[in_tail].max(initial=0))
    smoothing = float(
        UNSEEN_SHARE * max(frequencies @ n_words, 1) / (n_words.sum() + UNSEEN_WORDS)
    )
    tail_count = (frequencies[in_tail] + smoothing) @ n_words[
        in_tail
    ] + smoothing * UNSEEN_WORDS

    head_counts = counts.where(in_head).toArrow()
    head, leaf_counts = build_head_vocabulary(
        head_counts["word"].to_numpy(),
        head_counts["n_rows"].to_numpy(),
        tail_count,
        smoothing,
        network,
    )
    broadcast_head, weights = docs.sparkSession.sparkContext.broadcast(
        head
    ), network.initial_weights(leaf_counts, seed)
    for step in range(epochs * N_SLICES):
        slice_docs = docs.where(
            pmod(xxhash64(lit(seed), "doc_id", "text"), lit(N_SLICES))
            == step % N_SLICES
        )

        def train_partition(
            chunks: Iterator[WordHashes],
            initial_weights: np.ndarray = weights,
            step: int = step,
        ) -> np.ndarray:
            learning_rate = LEARNING_RATE / (1 + step) ** 0.5
            rng = np.random.default_rng([seed % 2**64, step])
            return _compute_weighted_update(
                network,
                broadcast_head.value,
                initial_weights,
                chunks,
                learning_rate,
                rng,
            )

        updates = _sum_partition_vectors(slice_docs, train_partition, len(weights) + 1)
        weights = (
            weights + updates[:-1] / (FIXED_POINT_SCALE * max(updates[-1], 1))
        ).astype(np.float32)
    return MaskedModel(network, weights, head, counts.where(~in_head), smoothing)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add a ``log_likelihood`` column: the sum of the masked-word log-probabilities of ``text``.

    Also adds ``n_tokens``, ``mean_log_likelihood`` and ``pseudo_perplexity`` (lower is more typical). Identical texts
    get the same scores, up to rounding. Null or blank text has zero tokens, a log-likelihood of 0, and a null mean and
    perplexity. Texts are never truncated. Scores depend only on ``text``; existing columns with the output names are
    overwritten. Empty input returns an empty DataFrame.
    """
    network = model.network
    weights = model.weights
    broadcast_head = docs.sparkSession.sparkContext.broadcast(model.head)

    def score_texts(texts: list[bytes]) -> list:
        words = WordHashes(texts)
        examples = _MaskedExamples(words, broadcast_head.value, network)
        log_probs = examples.entries["log_share"].astype(float)
        for start in range(0, len(log_probs), BATCH_TOKENS):
            batch = slice(start, start + BATCH_TOKENS)
            log_probs[batch] += network.log_probabilities(weights, *examples[batch])
        sums = np.bincount(words.owners, log_probs, len(texts)).astype(float)
        return [words.counts, sums, *_term_frequencies(words, examples.outside)]

    scores = make_text_udf(score_texts, HEAD_SCORES_SCHEMA)("text").alias("scores")
    row_id = monotonically_increasing_id().alias("number")
    scored = store(
        docs.select(*document_key(), scores).select(*DOCUMENT_KEY, row_id, "scores.*")
    )
    total = (col("head_sum") + coalesce("gain", lit(0))).alias("total")
    totals = scored.join(_compute_tail_gains(scored, model), "number", "left").select(
        *DOCUMENT_KEY, "n_tokens", total
    )
    mean = try_divide("total", "n_tokens")
    return unpack_rows(
        pack_rows(docs, *document_key()).join(
            store(totals.dropDuplicates(DOCUMENT_KEY)), DOCUMENT_KEY, "left"
        ),
        n_tokens=col("n_tokens"),
        log_likelihood=col("total"),
        mean_log_likelihood=mean,
        pseudo_perplexity=exp(-mean),
    )


def build_head_vocabulary(
    words: np.ndarray,
    counts: np.ndarray,
    tail_count: float,
    smoothing: float,
    network: WindowNetwork,
) -> tuple[HeadVocabulary, np.ndarray]:
    """Return the head vocabulary and the smoothed count of each leaf.

    The most frequent words get a dedicated input id and leaf. The rest share input ids through feature hashing and
    share leaves with words of similar frequency, splitting the leaf's probability in proportion to their counts. The
    last leaf is reserved for tail and unseen words, whose smoothed counts sum to ``tail_count``.
    """
    order = np.lexsort((words, -counts))
    ranks = np.arange(len(words))
    words = words[order]
    smoothed = counts[order] + smoothing
    n_dedicated_leaves = network.n_leaves * 3 // 4
    last_leaf = network.n_leaves - 1
    shared_counts = smoothed[n_dedicated_leaves:]
    shared_leaves = (
        (np.cumsum(shared_counts) - shared_counts)
        / max(shared_counts.sum(), 1e-9)
        * (last_leaf - n_dedicated_leaves)
    )

    types = np.zeros(len(words) + 1, WORD_TYPE_DTYPE)
    shared_inputs = _hash_to_shared_inputs(words.view(np.uint64), network)
    types["input"][:-1] = np.where(
        ranks + 1 < _n_dedicated_inputs(network), ranks + 1, shared_inputs
    )
    types["leaf"] = np.concatenate(
        [
            ranks[:n_dedicated_leaves],
            n_dedicated_leaves + shared_leaves.astype(int),
            [last_leaf],
        ]
    )
    leaf_counts = np.bincount(
        types["leaf"], np.append(smoothed, tail_count), network.n_leaves
    )
    types["log_share"] = np.log(
        np.append(smoothed, smoothing) / leaf_counts[types["leaf"]]
    )
    return HeadVocabulary(pd.Index(words), types), leaf_counts


class _MaskedExamples:
    """Dataset of (context input ids, target leaf) pairs, indexed by word position.

    The context excludes the masked word and never crosses a document boundary.
    """

    def __init__(self, words: WordHashes, head: HeadVocabulary, network: WindowNetwork):
        radius = network.reach
        self.entries, self.outside = head.look_up(words.hashes, network)
        self.places = np.arange(len(self.entries)) + radius * (words.owners + 1)
        self.stream = np.full(
            len(self.entries) + radius * (len(words.counts) + 1),
            PADDING_INPUT_ID,
            np.uint16,
        )
        self.stream[self.places] = self.entries["input"]
        self.shifts = np.concatenate([np.arange(-radius, 0), np.arange(1, radius + 1)])

    def __getitem__(self, indices: slice | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            self.stream.take(self.places[indices, None] + self.shifts),
            self.entries["leaf"][indices],
        )


def _n_dedicated_inputs(network: WindowNetwork) -> int:
    return network.n_inputs * 3 // 4


def _hash_to_shared_inputs(hashes: np.ndarray, network: WindowNetwork) -> np.ndarray:
    first_shared_id = _n_dedicated_inputs(network)
    return first_shared_id + (
        hashes % np.uint64(network.n_inputs - first_shared_id)
    ).astype(np.intp)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts every few million words so that a task never holds its full vocabulary in memory."""

    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            pa.chunked_array(hashes, pa.int64()).value_counts().flatten(), ["word", "n"]
        )

    buffer = []
    for batch in batches:
        for _, texts in iter_text_chunks(batch.column(0)):
            buffer.append(WordHashes(texts).hashes.view(np.int64))
            if sum(map(len, buffer)) >= WORD_BATCH_SIZE:
                yield count_hashes(buffer)
                buffer = []
    if buffer:
        yield count_hashes(buffer)


def _term_frequencies(
    words: WordHashes, indices: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    """Return each document's distinct word hashes and their counts, restricted to the words at ``indices``."""
    codes, unique_hashes = pd.factorize(words.hashes[indices].view(np.int64))
    doc_term_keys, term_counts = np.unique(
        words.owners[indices] * len(unique_hashes) + codes, return_counts=True
    )
    doc_indices, codes = np.divmod(doc_term_keys, max(len(unique_hashes), 1))
    lengths = np.bincount(doc_indices, minlength=len(words.counts))
    return to_list_array(unique_hashes[codes], lengths), to_list_array(
        term_counts.astype(np.int32), lengths
    )


def _compute_tail_gains(scored: DataFrame, model: MaskedModel) -> DataFrame:
    """Compute each document's log-likelihood ``gain`` from using its tail words' actual counts instead of zero.

    Gains are summed in fixed point so that the result is independent of row order.
    """
    term_counts = scored.select("number", inline(arrays_zip("word", "n_uses")))
    gain = rint(log1p(col("n_rows") / model.smoothing) * LOG_FIXED_POINT_SCALE).cast(
        "long"
    ) * col("n_uses")
    return (
        salted_join_by_counts(term_counts, model.tail, ["word"])
        .groupBy("number")
        .agg((F.sum(gain) / LOG_FIXED_POINT_SCALE).alias("gain"))
    )


def _compute_weighted_update(
    network: WindowNetwork,
    head: HeadVocabulary,
    weights: np.ndarray,
    chunks: Iterator[WordHashes],
    learning_rate: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Train for one pass and return the weight delta scaled by the token count, with that count appended.

    The delta is in fixed point so that its sum across tasks is independent of task order.
    """
    optimiser = Adam(weights.copy(), learning_rate)
    n_tokens = 0
    for words in chunks:
        examples = _MaskedExamples(words, head, network)
        shuffled = rng.permutation(len(words.hashes))
        n_batches = -(-len(shuffled) // BATCH_TOKENS)
        for batch_index in range(n_batches):
            optimiser.step(
                network.gradient(
                    optimiser.weights, *examples[shuffled[batch_index::n_batches]]
                )
            )
        n_tokens += len(shuffled)
    return (
        np.append(
            np.rint((optimiser.weights - weights) * FIXED_POINT_SCALE).astype(np.int64),
            1,
        )
        * n_tokens
    )


def _sum_partition_vectors(
    docs: DataFrame,
    partition_fn: Callable[[Iterator[WordHashes]], np.ndarray],
    length: int,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting integer vectors element-wise on the executors."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = partition_fn(
            WordHashes(texts)
            for batch in batches
            for _, texts in iter_text_chunks(batch.column(0))
        )
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices.astype(np.int32), "value": vector[indices]}
        )

    partition_entries = docs.select("text").mapInArrow(
        emit_nonzero_entries, "place int, value long"
    )
    sums = (
        partition_entries.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(length, np.int64)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total

"""Token counting with a digest-keyed cache, so that no text is encoded twice by the same tokenizer."""

import re
from collections.abc import Callable
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
)

from cointide.llm.batches import BoundedCache, cache_per_worker, make_text_udf
from cointide.llm.corpus import document_key, salted_join_by_counts, store
from cointide.llm.vocabularies import VocabularyFile, load_tokenizer
from cointide.operators.joins import broadcast_if_small
from cointide.sources.storage import HadoopPath

CACHE_SCHEMA = "digest binary, n_tokens long"

# A word with its leading whitespace. Python's \s also matches U+001C to U+001F, which are not Unicode whitespace.
SPACED_WORD_PATTERN = re.compile(r"[^\S\x1c-\x1f]*+[\S\x1c-\x1f]+|\s+")


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_dir: str,
    normalise: Callable[[Column], Column] = make_valid_utf8,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether the count was already ``cached``.

    Texts are normalised before hashing and counting; by default this only repairs invalid UTF-8. Null is treated as
    empty. Counts are cached under ``cache_dir``, keyed by the SHA-256 digests of the content and the tokenizer version.
    Only cache misses are encoded, once per distinct text, and appended. The cache stays consistent if a call is
    interrupted, retried or run concurrently with another.

    Texts are never truncated. Rows with a null or duplicate id each get a count. Other columns are ignored, and empty
    input gives empty output.
    """
    spark = docs.sparkSession
    vocabulary = VocabularyFile.read(tokenizer_path)
    cache_path = f"{cache_dir}/tokenizer={vocabulary.digest()}"
    content = coalesce(normalise(col("text")), lit("")).alias("content")
    texts = docs.select("doc_id", *document_key(), content).withColumn(
        "digest", unhex(sha2("content", 256))
    )
    rows = store(
        texts.select(
            "doc_id",
            "doc_key",
            "digest",
            octet_length("content").cast("long").alias("n_bytes"),
        )
    )

    distinct_digests = store(
        rows.groupBy("digest").agg(
            F.min("doc_key").alias("doc_key"), count("*").alias("n_rows")
        )
    )
    cache_lookup = _with_cached_counts(distinct_digests, cache_path)
    misses = cache_lookup.filter(col("n_tokens").isNull()).drop("n_tokens")
    counts = cache_lookup.filter(col("n_tokens").isNotNull()).withColumn(
        "cached", lit(True)
    )
    if not misses.isEmpty():
        # Include doc_key in the join key to avoid skew from shuffling every copy of a text to the same task.
        uncached = texts.join(store(misses), ["doc_key", "digest"]).dropDuplicates(
            ["doc_key", "digest"]
        )
        new_counts = store(
            uncached.select(
                *misses.columns,
                _token_count(spark, vocabulary, "content").alias("n_tokens"),
            )
        )
        new_counts.select("digest", "n_tokens").write.mode("append").parquet(cache_path)
        counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
    return salted_join_by_counts(rows, counts.drop("doc_key"), ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def make_token_counter(library: str, content: bytes) -> Callable[[str], int]:
    """Build a token counter. Most words recur, so counts are cached per word when that gives an exact result."""
    tokenizer = load_tokenizer(library, content)
    count_cache = BoundedCache(lambda text: len(tokenizer.encode(text)))
    if not tokenizer.splits_at_spaces:
        return count_cache.compute
    return lambda text: sum(
        map(count_cache.__getitem__, SPACED_WORD_PATTERN.findall(text))
    )


def _token_count(
    spark: SparkSession, vocabulary: VocabularyFile, text_col: str
) -> Column:
    get_counter = cache_per_worker(
        spark, astuple(vocabulary), lambda args: make_token_counter(*args)
    )
    return make_text_udf(
        lambda texts: [list(map(get_counter(), map(bytes.decode, texts)))], "n long"
    )(text_col)["n"]


def _with_cached_counts(distinct_digests: DataFrame, cache_path: str) -> DataFrame:
    """Add ``n_tokens`` for cache hits, tolerating duplicate entries. Small batches scan the cache without a shuffle."""
    spark = distinct_digests.sparkSession
    if not HadoopPath(spark, cache_path).exists():
        return distinct_digests.withColumn("n_tokens", lit(None).cast("long"))
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path)
    hits = cache.join(
        broadcast_if_small(distinct_digests.select("digest")), "digest", "semi"
    )
    return store(
        distinct_digests.join(
            hits.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")),
            "digest",
            "left",
        )
    )

"""Predefined jobs that each run one operator with its production settings on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, size

from cointide.llm.corpus import read_documents
from cointide.llm.fertility import BASE_COUNT_COLUMNS, evaluate_quality
from cointide.llm.language_id import fit_language_models, identify_languages
from cointide.llm.line_dedup import remove_repeated_lines
from cointide.llm.mixing import assign_cyclic_weights, plan_mix
from cointide.llm.paragraph_dedup import remove_repeated_passages
from cointide.llm.permutation_index import build_index
from cointide.llm.pieces import encode_pieces
from cointide.llm.pseudo_likelihood import fit_masked_model, score_documents
from cointide.llm.simhash import group_by_simhash
from cointide.llm.token_counts import count_tokens
from cointide.session import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_VOCABULARY = "byte_bpe_50k.json"
FERTILITY_VOCABULARIES = (PIECE_MODEL, "byte_bpe_multi_50k.tiktoken")
CONTEXT_TOKENS = 1024
QUERY_EVERY = 100


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes to a corpus-sized mix with source weights 5, 2, 1, 5, ..."""
    docs = read_documents(spark, data_dir).select("doc_id", "text", "source")
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paragraphs and passages, keeping first occurrences, and report the removed spans per document."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir))
    return deduplicated.select("doc_id", "n_removed_words", "removed_spans", "text")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines with three or more words, keeping first occurrences, and report the removed lines."""
    n_removed = size("removed_lines").cast("long").alias("n_removed_lines")
    return remove_repeated_lines(_read_texts(spark, data_dir)).select(
        "doc_id", n_removed, "removed_lines", "text"
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by pseudo-likelihood under a masked model fitted on the full corpus."""
    docs = _read_texts(spark, data_dir)
    return score_documents(docs, fit_masked_model(docs)).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus; the rest is ``held_out`` for evaluation."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1).alias("held_out")
    docs = read_documents(spark, data_dir).select("doc_id", held_out, "text", "lang")
    models = fit_language_models(docs.filter(~col("held_out")))
    return identify_languages(docs.drop("lang"), models).drop("text")


def token_counts(
    spark: SparkSession,
    data_dir: str,
    cache_dir: str | None = None,
    tokenizer_path: str = COUNTING_VOCABULARY,
) -> DataFrame:
    """Count tokens per document and flag those over the 1024-token context. ``cache_dir`` defaults to a fresh cache."""
    counts = count_tokens(
        _read_texts(spark, data_dir),
        tokenizer_path,
        cache_dir or new_scratch_path(spark, "token-counts"),
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "cached")


def encoded_documents(
    spark: SparkSession, data_dir: str, model_path: str = PIECE_MODEL
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return encode_pieces(_read_texts(spark, data_dir), model_path).drop("text")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding itself."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), k=10
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    vocabulary_paths: tuple[str, ...] = FERTILITY_VOCABULARIES,
) -> DataFrame:
    """Return each document's quality filter result with the underlying counts and token metrics."""
    evaluated = evaluate_quality(read_documents(spark, data_dir), vocabulary_paths)
    leading_cols = ["doc_id", *BASE_COUNT_COLUMNS, "base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and its connected component, linking hashes within Hamming distance 2."""
    groups = group_by_simhash(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")

"""Corpus preprocessing pipeline: language identification, deduplication, source mixing and tokenization.

Each stage takes the session, the previous stage's output and the data directory. Its result is materialized to shared
storage before the next stage reads it. Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``.

Every stage processes texts of any length without truncation, accepts nulls in any column, passes through extra columns
regardless of name, and returns empty output for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from cointide.llm.corpus import WORD, pack_rows, read_documents, store, unpack_rows
from cointide.llm.jobs import PIECE_MODEL, SOURCE_WEIGHTS
from cointide.llm.language_id import drop_unidentified, fit_language_models
from cointide.llm.line_dedup import remove_repeated_lines
from cointide.llm.mixing import assign_cyclic_weights, mix_sources
from cointide.llm.pieces import encode_pieces
from cointide.llm.simhash import drop_near_duplicates
from cointide.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters or match none of the languages in ``lang``; impute null ``lang``.

    Duplicate rows are kept or dropped together. If no row has a language, all texts with a letter are kept as ``und``.
    """
    return drop_unidentified(docs, fit_language_models(docs))


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of lines and update ``n_chars``. Drop a document only if this removes all its words.

    Null texts, empty texts and duplicate rows are kept. Each span's first occurrence by id (nulls last) is retained.
    """
    deduped_df = remove_repeated_lines(pack_rows(docs, col("doc_id"), col("text")))
    is_unchanged = size("removed_lines") == 0
    updated_cols = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_cols["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unpack_rows(
        deduped_df.filter(is_unchanged | col("text").rlike(WORD)), **updated_cols
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words form one cluster.

    Duplicate rows are reduced to one. A null id is kept only if its cluster has no non-null id.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three copies each, to match cyclic source weights 5, 2, 1, 5, ... (null source last).

    Duplicate rows count as separate documents. A null or empty text appears once per full epoch of its source.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its SentencePiece token ids. Null and empty texts produce no tokens.

    Duplicate rows are each encoded. Existing ``token_ids``, ``n_tokens`` and ``round_trip`` columns are overwritten.
    """
    return encode_pieces(docs, PIECE_MODEL).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("simhash_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("sentencepiece", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Extra columns pass through; empty input gives empty output."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "out_dir", help="folder for the encoded documents; it must not exist yet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)

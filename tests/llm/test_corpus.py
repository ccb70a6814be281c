import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from cointide.llm import batches
from cointide.llm.components import EDGE_SCHEMA, find_connected_components
from cointide.llm.corpus import (
    SHUFFLE_CLEANUP,
    with_group_aggregates,
    read_documents,
    store,
)
from cointide.sources.tables import literal_table
from tests.llm.documents import reference_components


def test_reads_all_null_columns_with_expected_types(spark, tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1], "text": [None], "lang": [None], "own": [0.5]}),
        tmp_path / "documents.parquet",
    )
    expected_dtypes = [
        ("doc_id", "bigint"),
        ("text", "string"),
        ("lang", "string"),
        ("own", "double"),
    ]
    assert read_documents(spark, tmp_path).dtypes == expected_dtypes


def test_store_writes_to_checkpoint_dir_and_restores_session_conf(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP)
    stored_df = store(spark.range(10).repartition(2))
    assert stored_df.count() == 10
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in stored_df.inputFiles()
    )
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_value


def test_group_aggregates_distribute_skewed_key_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark_setting("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id"))
    )
    hot_key_df = with_group_aggregates(skewed_df, ["key"], min_rows=2, last=F.max("id"))
    counts = (
        hot_key_df.groupBy(spark_partition_id(), "n_rows", "last").count().collect()
    )
    assert {(row.n_rows, row["last"]) for row in counts} == {(10_000, 29_997)}
    assert (
        sum(row["count"] for row in counts) == 10_000
        and max(row["count"] for row in counts) < 2_500
    )


def test_finds_chain_and_star_components_across_partitions(spark, spark_setting):
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_setting("spark.sql.shuffle.partitions", "4")
    rng = random.Random(1)
    chain = rng.sample(range(-500, 0), 80)
    star = range(1, 400)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in star if leaf != 200),
        (2**63 - 1, -(2**63)),
    ]
    roots = find_connected_components(
        literal_table(spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA)
    ).collect()
    assert sorted(map(tuple, roots)) == sorted(
        reference_components({node for edge in edges for node in edge}, edges).items()
    )


def test_chunks_cover_every_text_once(monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 4)
    chunks = list(
        batches.iter_text_chunks(pa.array(["ab", None, "cdefghijk", "", "é", "xy"]))
    )
    assert [text for _, chunk in chunks for text in chunk] == [
        b"ab",
        b"",
        b"cdefghijk",
        b"",
        "é".encode(),
        b"xy",
    ]
    assert [offset for offset, _ in chunks] == [0, 2, 4]
    assert list(batches.iter_text_chunks(pa.array([], pa.string()))) == []


def test_bounded_cache_respects_size_limits_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_ENTRIES", 4)
    cache = batches.BoundedCache(str.upper)
    keys = [*"abcdefgabc", "x" * 1000]
    assert [cache[key] for key in keys] == [key.upper() for key in keys]
    assert len(cache) <= 4 and "x" * 1000 not in cache

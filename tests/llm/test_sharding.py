import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gradestar.llm.queries import document_shards
from gradestar.llm.sharding import assign_shards, write_shards
from gradestar.session import SHUFFLE_PARTITIONS_KEY, session_setting
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_table,
)
from tests.support import assert_same_rows


def assert_balanced(rows: list, num_shards: int) -> None:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    mean_size = sum(row.size for row in rows) / num_shards
    assert sorted(rows_by_shard) == list(range(num_shards))
    for shard_rows in rows_by_shard.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(sum(row.size for row in shard_rows) - mean_size) <= max(
            0.001 * mean_size, *(row.size for row in rows)
        )


@pytest.mark.parametrize("shards", [1, 5])
def test_skewed_keys_produce_sorted_balanced_shards_without_partition_skew(
    spark, shards, capsys
):
    rng = random.Random(3)
    keys = ["https://hot.example/"] * 2_000 + [
        f"https://host.example/{rng.random()}" for _ in range(4_000)
    ]
    rows = [
        (i - 3_000, key, rng.randint(1, 50))
        for i, key in enumerate([*keys, None, "", "é"])
    ]
    input_df = spark.createDataFrame(rows, "id bigint, key string, size int")
    with session_setting(spark, SHUFFLE_PARTITIONS_KEY, 20):
        sharded_df = assign_shards(
            input_df, F.col("key"), F.col("size"), F.col("id"), shards
        )
        sharded_df.explain()
        result = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_balanced(result, shards)
    ordered_rows = [
        tuple(row)[:3] for row in sorted(result, key=lambda row: (row.shard, row.slot))
    ]
    assert ordered_rows == sorted(
        rows, key=lambda row: ((row[1] or "").encode(), row[0])
    )
    assert (
        max(
            sum(row.task == partition_id for row in result)
            for partition_id in range(20)
        )
        < len(rows) / 10
    )


def test_write_shards_preserves_all_rows(spark, output_dir):
    write_shards(make_documents_df(spark, EDGE_CASE_ROWS), output_dir, shards=24)
    written_df = spark.read.parquet(output_dir)
    assert_same_rows(
        written_df.drop("shard", "slot"),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS],
    )
    assert written_df.select("shard", "slot").distinct().count() == len(EDGE_CASE_ROWS)


def test_handles_empty_input_and_null_sizes(spark):
    for rows in ([], [(1, "a"), (2, "b")]):
        sharded_df = assign_shards(
            make_documents_df(spark, rows),
            F.col("text"),
            F.lit(None),
            F.col("doc_id"),
            3,
        )
        assert_same_rows(
            sharded_df.select("doc_id", "shard", "slot"),
            [(doc_id, 0, doc_id - 1) for doc_id, _ in rows],
        )


def test_sample_corpus_shards_are_balanced_and_colocate_duplicates(spark, medium_dir):
    result = document_shards(spark, medium_dir).collect()
    assert_balanced(result, 24)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_table(medium_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([tuple(row)[:4] for row in result], expected)
    assert len({(texts[row.doc_id], row.shard) for row in result}) == len(
        set(texts.values())
    )

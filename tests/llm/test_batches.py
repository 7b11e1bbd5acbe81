"""Tests that texts are passed to Python UDFs in small batches. All texts are synthetic."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gradestar.llm.batches import CHUNK_BYTES, map_text_chunks, apply_text_udf
from gradestar.session import session_setting

SIZES_SCHEMA = "length int, held bigint"


@pytest.mark.parametrize("as_column", [True, False])
def test_chunking_bounds_buffer_size_without_splitting_texts(spark, as_column):
    def compute_sizes(chunk: pa.RecordBatch) -> list:
        texts = chunk["text"]
        return [
            [len(text) for text in texts.to_pylist()],
            [texts.get_total_buffer_size()] * len(texts),
        ]

    def collect_sizes(num_texts: int, text_length: int) -> list:
        docs = spark.range(num_texts, numPartitions=1).selectExpr(
            f"repeat(string(id % 10), {text_length}) AS text"
        )
        with session_setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", "64m"
        ):
            if as_column:
                return [
                    row[0]
                    for row in docs.select(
                        apply_text_udf(compute_sizes, SIZES_SCHEMA)
                    ).collect()
                ]
            return map_text_chunks(docs, compute_sizes, SIZES_SCHEMA).collect()

    rows = collect_sizes(2_000, 10_000)
    assert [row.length for row in rows] == [10_000] * 2_000
    assert max(row.held for row in rows) < 3 * CHUNK_BYTES
    assert [row.length for row in collect_sizes(2, 5 * CHUNK_BYTES)] == [
        5 * CHUNK_BYTES
    ] * 2

"""Run NumPy and Arrow code on whole texts, in chunks of about a megabyte.

A chunk never splits a text, so task memory scales with the chunk size or the longest text, whichever is larger.
This also requires small Arrow batches, which Spark only configures per session. The limit is lowered here and not
restored, because the results are evaluated lazily; it does not affect the output.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradestar.llm.arrays import run_starts, utf8_bytes
from gradestar.llm.corpus import sanitize_text

CHUNK_BYTES = 2**20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 2 * CHUNK_BYTES

# Takes a record batch with a non-null ``text`` column, and returns one array per output column.
ChunkFunction = Callable[[pa.RecordBatch], Sequence]


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def apply_text_udf(
    chunk_func: ChunkFunction,
    schema: str,
    text: Column | str = "text",
    **extra_columns: Column
) -> Column:
    """Apply ``chunk_func`` as an Arrow UDF with the struct type ``schema``. It must return one row per input row."""
    _limit_batch_size(SparkSession.active())
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        record_batches = (pa.RecordBatch.from_struct_array(batch) for batch in batches)
        for result in _process_batches(record_batches, chunk_func, arrow_schema):
            yield result.to_struct_array()

    inputs = F.struct(
        sanitize_text(text).alias("text"),
        *(column.alias(name) for name, column in extra_columns.items())
    )
    return F.arrow_udf(process_chunks, schema)(inputs)


def map_text_chunks(
    rows: DataFrame, chunk_func: ChunkFunction, schema: str
) -> DataFrame:
    """Apply ``chunk_func`` to each chunk using ``mapInArrow``. It may return any number of rows."""
    _limit_batch_size(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _process_batches(batches, chunk_func, arrow_schema)

    return rows.withColumn("text", sanitize_text()).mapInArrow(process_chunks, schema)


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size: the default is 64 MB, and a task keeps several copies outside the JVM heap."""
    current_limit = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(_BATCH_BYTES_CONF_KEY)
        )
    )
    spark.conf.set(_BATCH_BYTES_CONF_KEY, min(current_limit, _MAX_BATCH_BYTES))


def _process_batches(
    batches: Iterable[pa.RecordBatch],
    chunk_func: ChunkFunction,
    arrow_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            _, offsets = utf8_bytes(batch["text"])
            for start, stop in pairwise(
                [*run_starts(offsets[:-1] // CHUNK_BYTES), batch.num_rows]
            ):
                yield pa.record_batch(
                    list(chunk_func(batch.slice(start, stop - start))),
                    schema=arrow_schema,
                )
    # The Python worker is reused across tasks and would otherwise retain its peak memory allocation while idle.
    pa.default_memory_pool().release_unused()

"""Read XLSX workbooks into Spark from a binary table column or a directory of files."""

from collections.abc import Collection, Iterator
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradestar.operators.spreading import repartition_if_small
from gradestar.sources.tables import RATING_WORKBOOKS, file_stream_reader
from gradestar.sources.xlsx import Cells, UnreadableWorkbookError, iter_first_sheet_rows

# Number of title and note rows above the header in a rating workbook.
PREAMBLE_ROWS = 4

# Cell values that are read as null.
NULL_VALUES = (
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_FOLDER_OPTIONS = {
    "pathGlobFilter": "*.[xX][lL][sS][xX]",
    "recursiveFileLookup": "true",
}
_CHUNK_SCHEMA = (
    "chunk_no int, problem string, header_cells array<string>,"
    " rows array<struct<row_no: bigint, cells: array<string>>>"
)
_ROWS_PER_CHUNK = 500
_CHUNKS_PER_BATCH = 32
# Sheets with more cells than this are decoded twice instead of being buffered in memory.
_MAX_BUFFERED_CELLS = 2**20


def read_workbook_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a directory's XLSX files as ``file_id`` (the file path) and ``file_bytes``."""
    return _select_workbook_columns(
        spark.read.format("binaryFile").options(**_FOLDER_OPTIONS).load(folder)
    )


def stream_workbook_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_workbook_folder`, but stream the files as they arrive."""
    reader = file_stream_reader(spark, _FILE_SCHEMA, files_per_batch).format(
        "binaryFile"
    )
    return _select_workbook_columns(reader.options(**_FOLDER_OPTIONS).load(folder))


def read_rating_workbook_files(
    spark: SparkSession, data_dir: str, workbook_dir: str | None = None
) -> DataFrame:
    """Read workbook files from ``workbook_dir`` if given, otherwise from the ``rating_workbooks`` table."""
    return (
        read_workbook_folder(spark, workbook_dir)
        if workbook_dir
        else RATING_WORKBOOKS.read(spark, data_dir)
    )


def read_workbooks(
    files_df: DataFrame,
    skip_rows: int = PREAMBLE_ROWS,
    null_values: Collection[str] = NULL_VALUES,
) -> DataFrame:
    """Decode the data below the header of each file's first sheet into chunks of ``rows``.

    Every chunk includes ``header_cells``, so cells can be matched to headers without a join. Every file produces
    a chunk with ``chunk_no`` 0; for an unreadable file, it has no rows and ``problem`` holds the error message.
    """
    schema = StructType(
        [files_df.schema["file_id"], *StructType.fromDDL(_CHUNK_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)
    header_row = skip_rows + 1
    null_value_set = frozenset(null_values)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            {"file_id": file_id.as_py(), **chunk}
            for batch in batches
            for file_id, content in zip(batch["file_id"], batch["file_bytes"])
            for chunk in iter_sheet_chunks(content.as_py(), header_row, null_value_set)
        )
        for chunk_batch in batched(chunks, _CHUNKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk_batch), arrow_schema)

    # Decoding costs 100x more per byte than shuffling, so even a large input file is worth repartitioning.
    contents_df = repartition_if_small(
        files_df.select("file_id", "file_bytes"), "file_id", megabytes_per_core=512
    )
    return contents_df.mapInArrow(decode_batches, schema)


def iter_sheet_chunks(
    content: bytes | None,
    header_row: int,
    null_values: Collection[str],
    held_cells: int = _MAX_BUFFERED_CELLS,
) -> Iterator[dict]:
    """Yield one file's chunks. The whole sheet is validated first, so a corrupt file is never partially loaded."""
    try:
        header, data_rows = _read_validated_sheet(
            content, header_row, null_values, held_cells
        )
    except UnreadableWorkbookError as error:
        yield {"chunk_no": 0, "problem": str(error), "rows": []}
        return
    row_chunks = batched(data_rows, _ROWS_PER_CHUNK)
    for chunk_no, rows in enumerate(chain([next(row_chunks, ())], row_chunks)):
        yield {"chunk_no": chunk_no, "header_cells": header, "rows": rows}


def _read_validated_sheet(
    content: bytes | None,
    header_row: int,
    null_values: Collection[str],
    held_cells: int,
) -> tuple[Cells | None, Iterator[dict]]:
    """Return the header and data rows, deduplicating by row number and keeping the last occurrence."""
    header = None
    buffered_rows = []
    cell_count = 0
    last_index_by_row_no = {}
    for index, (row_no, cells) in enumerate(
        iter_first_sheet_rows(content, null_values, header_row)
    ):
        last_index_by_row_no[row_no] = index
        cell_count += len(cells)
        if row_no == header_row:
            header = cells
        if cell_count <= held_cells:
            buffered_rows.append((row_no, cells))
    rows = (
        buffered_rows
        if cell_count <= held_cells
        else iter_first_sheet_rows(content, null_values, header_row)
    )
    return header, (
        {"row_no": row_no, "cells": cells}
        for index, (row_no, cells) in enumerate(rows)
        if row_no > header_row and last_index_by_row_no[row_no] == index
    )


def _select_workbook_columns(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.col("path").alias("file_id"), F.col("content").alias("file_bytes")
    )

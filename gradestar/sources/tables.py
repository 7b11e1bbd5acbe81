"""Input tables and their declared schemas.

Each table is stored at ``<data_dir>/<name>.parquet``, as a single Parquet file or a directory of them.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gradestar.files import SharedPath
from gradestar.functions.expressions import quote_identifier
from gradestar.functions.headers import LayoutError, detect_layout


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes files oldest first. By default, each micro-batch reads all new files."""
    # Copied files can keep an old modification time, and Spark would skip those older than a week.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


@dataclass(frozen=True)
class Table:
    """A table definition: its name and the Spark type of each column."""

    name: str
    columns: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quote_identifier(name)} {data_type}"
            for name, data_type in self.columns.items()
        )

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table for a load, raising an error on missing columns that Spark would otherwise read as null."""
        self.stored_columns(spark, data_dir, required=self.columns)
        return self.read(spark, data_dir)

    def stored_columns(
        self, spark: SparkSession, data_dir: str, required: Iterable[str]
    ) -> dict[str, str]:
        """Return the columns and types in the files' merged schema, raising if a required column is missing."""
        path = self.path(data_dir)
        actual_columns = dict(spark.read.parquet(path, mergeSchema=True).dtypes)
        missing = [name for name in required if name not in actual_columns]
        if missing:
            raise LayoutError(f"{path} lacks the columns {missing}")
        return actual_columns

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the table's files as they arrive."""
        reader = file_stream_reader(spark, self.schema, files_per_batch)
        path = self.path(data_dir)
        # The file source only accepts directories and glob patterns, so match a single file with a glob.
        return reader.parquet(
            f"{data_dir}/{{{self.name}.parquet}}"
            if SharedPath(spark, path).is_file()
            else path
        )


RATING_SHEET = Table(
    "rating_sheet",
    {
        "row_ord": "bigint",
        "jurisdiction": "string",
        "report_type": "string",
        "report_date": "string",
        "assessor": "string",
        **{f"io{number}": "string" for number in range(1, 12)},
        **{f"r_{number}": "string" for number in range(1, 41)},
        "remarks": "string",
        "received_at": "timestamp_ntz",
    },
)
CONTINENT_LOOKUP = Table(
    "continent_lookup", {"row_ord": "bigint", "pays": "string", "continent": "string"}
)
SHEET_ROWS = Table(
    "sheet_rows", {"sheet_id": "bigint", "row_no": "bigint", "cells": "array<string>"}
)
RATING_WORKBOOKS = Table(
    "rating_workbooks",
    {
        "file_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
)
LOOKUP_WORKBOOKS = Table(
    "lookup_workbooks",
    {"file_id": "bigint", "file_name": "string", "file_bytes": "binary"},
)
PUBLISHER_PAGES = Table(
    "publisher_pages",
    {
        "page_id": "bigint",
        "url": "string",
        "fetched_at": "timestamp_ntz",
        "html": "string",
    },
)
QUESTION_REQUESTS = Table(
    "question_requests",
    {"request_id": "bigint", "received_at": "timestamp_ntz", "body": "string"},
)
MODEL_REPLIES = Table(
    "model_replies",
    {
        "call_id": "bigint",
        "request_id": "bigint",
        "sent_at": "timestamp_ntz",
        "finished_at": "timestamp_ntz",
        "http_status": "int",
        "failure": "string",
        "body": "string",
    },
)


def read_rating_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the wide rating sheet with all declared columns plus any extra string columns, such as a new metric.

    A column missing from a file is null in that file's rows. Missing date or metric columns only raise an error
    if no file has a date column, or none has a metric column, since a load would then silently publish empty tables.
    """
    actual_columns = RATING_SHEET.stored_columns(
        spark, data_dir, required=("row_ord", "jurisdiction")
    )
    extra_columns = {
        name: "string"
        for name in actual_columns
        if name not in RATING_SHEET.columns and actual_columns[name] == "string"
    }
    columns = RATING_SHEET.columns | extra_columns
    detect_layout(
        [
            name
            for name, data_type in columns.items()
            if name in actual_columns and data_type == "string"
        ]
    )
    return Table(RATING_SHEET.name, columns).read(spark, data_dir)

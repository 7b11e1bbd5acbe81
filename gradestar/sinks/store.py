"""Versioned Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory deletes its contents before the new data is written, so a job that fails midway
leaves readers with no data. Instead, every write goes to a new directory, and a small release manifest, written
last, lists the current directories::

    <root>/<table>/<write id>/part-*.parquet
    <root>/_releases/0000000007.json

Nothing is deleted; directories that the latest release doesn't reference can be cleaned up later.
Only one writer per root is supported at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gradestar.files import SharedPath
from gradestar.operators.joins import split_by_bloom_filter
from gradestar.scratch import new_scratch_path
from gradestar.session import session_setting

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# Target partition size for upserted tables. The partition count is capped to keep the release manifest small.
ROWS_PER_PARTITION = 500_000
_MAX_PARTITIONS = 2**15
# An upsert can add a file to each affected partition. At this many files per partition, it compacts them instead.
_FILES_PER_PART = 8
# Concurrent file writers per task. A task only sorts its rows by partition if it writes more partitions than this.
_MAX_OPEN_FILES = 40
# Partitions compress very well, so with Spark's default split size a few tasks would copy most of the rows.
_COPY_SIZE_PER_TASK = "16m"

_PARTITION_COLUMN = "part"


class TableStore:
    """Manages the tables under a root directory, which defaults to a new path in the shared scratch space."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(SharedPath(spark, root or new_scratch_path(spark, "tables")))
        self._releases = SharedPath(spark, f"{self.root}/_releases")
        self._last_seen = 0

    def current(self) -> "Release":
        """Return the latest committed release, or an empty one if nothing has been published yet."""
        # List the directory only once, since it grows with every streaming micro-batch.
        version = self._last_seen or int(
            (self._releases.last_child("*.json") or "0").removesuffix(".json")
        )
        while self._release_file(version + 1).exists():
            version += 1
        self._last_seen = version
        return (
            Release(self, **json.loads(self._release_file(version).read_text()))
            if version
            else Release(self)
        )

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later releases don't affect the returned DataFrame."""
        return self.current().read(table)

    @contextmanager
    def release(self) -> Iterator["Release"]:
        """Stage writes and commit them atomically if the block exits without an error."""
        staged = self.current()
        yield staged
        manifest = {
            "number": staged.number + 1,
            "tables": staged.tables,
            "batches": staged.batches,
            "notes": staged.notes,
        }
        self._release_file(manifest["number"]).create_text(json.dumps(manifest))

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite one table and return the written rows."""
        with self.release() as release:
            return release.replace(table, rows)

    def write_tables(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite multiple tables in a single release."""
        with self.release() as release:
            release.replace_all(tables)

    def has_applied(self, job: str, batch_id: int) -> bool:
        last_batch_ids = self.current().batches
        return job in last_batch_ids and batch_id <= last_batch_ids[job]

    def apply_once(
        self, job: str, batch_id: int, write_batch: Callable[["Release"], None]
    ) -> bool:
        """Commit a batch idempotently. Return False and skip it if the job already committed it or a later one."""
        if self.has_applied(job, batch_id):
            return False
        with self.release() as release:
            write_batch(release)
            release.batches[job] = batch_id
        return True

    def _release_file(self, version: int) -> SharedPath:
        return self._releases / f"{version:010}.json"


@dataclass
class Release:
    """A store snapshot: each table's schema and directories, each job's last batch ID, and other job metadata."""

    store: TableStore
    number: int = 0
    tables: dict = field(default_factory=dict)
    batches: dict = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def folders(self, table: str) -> list[str]:
        return self._absolute(self._entry(table)["folders"].values())

    def read(
        self, table: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Read the whole table, or only ``partition_ids`` without listing the other directories."""
        return self._read(
            self._filed_under(table, partition_ids).values(), self.schema(table)
        )

    def read_or_empty(
        self,
        table: str,
        schema: StructType | str,
        partition_ids: Collection[int] | None = None,
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table doesn't exist yet, as on a job's first run."""
        return (
            self.read(table, partition_ids) if table in self else self._read([], schema)
        )

    def read_parts_of(self, table: str, rows: DataFrame, key: Column) -> DataFrame:
        """Read the partitions of an upserted table that may contain the keys in ``rows``."""
        partition_spec = self._division(table, key)
        return self.read(
            table,
            (
                _count_rows_per_partition(rows, key, partition_spec["parts"])
                if partition_spec
                else None
            ),
        )

    def take(
        self, table: str, partition_ids: Collection[int] | None = None
    ) -> DataFrame:
        """Remove the given partitions (all by default) from the table and return their rows."""
        removed_df = self.read(table, partition_ids)
        for name in self._filed_under(table, partition_ids):
            del self.tables[table]["folders"][name]
        return removed_df

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the written rows."""
        self.tables.pop(table, None)
        return self.append(table, rows)

    def replace_all(self, tables: dict[str, DataFrame]) -> None:
        """Overwrite multiple tables. They are written concurrently, since most are small."""
        with ThreadPoolExecutor(len(tables)) as pool:
            list(
                pool.map(
                    inheritable_thread_target(self.store.spark)(self.replace),
                    tables,
                    tables.values(),
                )
            )

    def append(
        self, table: str, rows: DataFrame, part: Column | None = None
    ) -> DataFrame:
        """Append rows, optionally partitioned by the integer expression ``part``, and read back only those rows."""
        write_id = uuid.uuid4().hex
        path = f"{self.store.root}/{table}/{write_id}"
        if part is None:
            rows.write.parquet(path)
            folder_names = [write_id]
        else:
            rows.withColumn(_PARTITION_COLUMN, part).write.parquet(
                path, partitionBy=_PARTITION_COLUMN
            )
            folder_names = [
                f"{write_id}/{name}"
                for name in SharedPath(self.store.spark, path).children(
                    f"{_PARTITION_COLUMN}=*"
                )
            ]
        entry = self.tables.setdefault(
            table, {"schema": rows.schema.jsonValue(), "folders": {}}
        )
        if not folder_names and not entry["folders"]:
            # Even an empty table needs a location for the catalog to point to.
            folder_names = [write_id]
        new_folders = {name: f"{table}/{name}" for name in folder_names}
        entry["folders"] |= new_folders
        entry.pop("division", None)
        return self._read(new_folders.values(), rows.schema)

    def upsert(
        self,
        table: str,
        changes_df: DataFrame,
        key: Column,
        merge: MergeFunction,
        part_rows: int = ROWS_PER_PARTITION,
        unpack: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> None:
        """Merge changes into a table, at a cost that scales with the changes rather than the table size.

        The table is hash-partitioned by ``key``, with about ``part_rows`` rows per partition, and affected partitions
        are rewritten. ``merge(existing_df, changes_df)`` receives at least the existing rows whose key matches a
        change, and returns their replacements; the other existing rows are copied without a shuffle. The whole table
        is repartitioned whenever it doubles in size, or if it isn't yet partitioned by this key.

        ``changes_df`` is evaluated more than once. It may be in a compact form, which ``unpack`` expands into table
        rows with the same keys.
        """
        unpacked_df = unpack(changes_df)
        entry = self.tables.setdefault(table, {"folders": {}})
        entry["schema"] = unpacked_df.schema.jsonValue()
        spec = self._division(table, key)
        num_partitions, row_count = (
            (spec["parts"], spec["rows"]) if spec else (1, self.read(table).count())
        )

        affected_partitions = _count_rows_per_partition(
            unpacked_df, key, num_partitions
        )
        target_partitions = min(
            (row_count + sum(affected_partitions.values())) // part_rows + 1,
            _MAX_PARTITIONS,
        )
        if not spec or target_partitions >= 2 * num_partitions:
            num_partitions = target_partitions
            affected_partitions = None
        existing_df = self.take(table, affected_partitions)
        replaced_count = (
            row_count if affected_partitions is None else existing_df.count()
        )
        partition_id = _hash_partition_id(key, num_partitions)
        if num_partitions == 1:
            merged_df = (
                merge(existing_df, unpacked_df) if replaced_count else unpacked_df
            )
        elif not replaced_count:
            merged_df = unpack(
                changes_df.repartitionById(num_partitions, partition_id.cast("int"))
            )
        elif affected_partitions and len(
            existing_df.inputFiles()
        ) < _FILES_PER_PART * len(affected_partitions):
            candidates_df, unchanged_df = split_by_bloom_filter(
                existing_df, changes_df, key
            )
            merged_df = unchanged_df.unionByName(
                merge(candidates_df, unpacked_df).repartition(partition_id)
            )
        else:
            merged_df = merge(existing_df, unpacked_df).repartition(partition_id)
        with (
            session_setting(
                self.store.spark,
                "spark.sql.maxConcurrentOutputFileWriters",
                _MAX_OPEN_FILES,
            ),
            session_setting(
                self.store.spark,
                "spark.sql.files.maxPartitionBytes",
                _COPY_SIZE_PER_TASK,
            ),
        ):
            written_df = self.append(table, merged_df, partition_id)
        entry["division"] = {
            "key": str(key),
            "parts": num_partitions,
            "rows": row_count - replaced_count + written_df.count(),
        }

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise LookupError(
                f"no table {table!r} has been published under {self.store.root}"
            )
        return self.tables[table]

    def _division(self, table: str, key: Column) -> dict | None:
        partition_spec = self._entry(table).get("division")
        return (
            partition_spec
            if partition_spec and partition_spec["key"] == str(key)
            else None
        )

    def _filed_under(
        self, table: str, partition_ids: Collection[int] | None
    ) -> dict[str, str]:
        folders = self._entry(table)["folders"]
        partition_dirs = {f"{_PARTITION_COLUMN}={part}" for part in partition_ids or ()}
        return {
            name: folder
            for name, folder in folders.items()
            if partition_ids is None or folder.split("/")[-1] in partition_dirs
        }

    def _absolute(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.store.root}/{folder}" for folder in folders]

    def _read(self, folders: Collection[str], schema: StructType | str) -> DataFrame:
        spark = self.store.spark
        if not folders:
            # The always-false filter tells the optimizer that the relation is empty, so it can eliminate joins with it.
            return spark.createDataFrame([], schema).filter("false")
        return spark.read.schema(schema).parquet(*self._absolute(folders))


def overwrite_by_key(*key_columns: str) -> MergeFunction:
    """Return the standard upsert merge function, in which a change replaces the existing row with the same key."""
    return lambda existing_df, changes_df: existing_df.join(
        changes_df, list(key_columns), "anti"
    ).unionByName(changes_df)


def _hash_partition_id(key: Column, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_partitions))


def _count_rows_per_partition(
    rows: DataFrame, key: Column, num_partitions: int
) -> dict[int, int]:
    return dict(rows.groupBy(_hash_partition_id(key, num_partitions)).count().collect())

"""Register stored tables in the Spark catalog so that dashboards and ``spark.sql`` can query them."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gradestar.functions.expressions import quote_identifier
from gradestar.sinks.store import Release
from gradestar.sources.tables import Table


class Catalog:
    """A database in the session's catalog, created if it doesn't exist. Defaults to the current database."""

    def __init__(self, spark: SparkSession, database: str | None = None):
        self._spark = spark
        self._database = database or spark.catalog.currentDatabase()
        if not spark.catalog.databaseExists(self._database):
            spark.sql(f"CREATE DATABASE {quote_identifier(self._database)}")

    def qualify(self, name: str) -> str:
        return f"{quote_identifier(self._database)}.{quote_identifier(name)}"

    def reset_schema(self, views: Iterable[str], tables: Iterable[str]) -> None:
        """Drop the given views and then the given tables, if they exist."""
        for view in views:
            self._spark.sql(f"DROP VIEW IF EXISTS {self.qualify(view)}")
        for table in tables:
            self._spark.sql(f"DROP TABLE IF EXISTS {self.qualify(table)}")

    def register_table(self, release: Release, table: Table) -> None:
        """Register a stored table with its declared schema. It is external, so dropping it leaves its files intact."""
        root = f"{release.store.root}/{table.name}/"
        relative_paths = [
            path.removeprefix(root) for path in release.folders(table.name)
        ]
        # A table has a single location, so multiple directories need a glob pattern.
        location = root + (
            relative_paths[0]
            if len(relative_paths) == 1
            else "{" + ",".join(relative_paths) + "}"
        )
        self._spark.sql(
            f"CREATE TABLE {self.qualify(table.name)} ({table.schema}) USING parquet LOCATION :location",
            {"location": location},
        )

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a view and return it as a DataFrame."""
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.qualify(name)} AS {query}")
        return self._spark.table(self.qualify(name))

"""Read and query a star schema published by an earlier full load or merge."""

from pyspark.sql import DataFrame, SparkSession

from gradestar.plans.star import (
    DASHBOARD_VIEW,
    DIM_COUNTRY,
    DIM_METRIC,
    FACT_RATINGS,
    Star,
    star_join,
)
from gradestar.sinks.store import TableStore


def read_published_star(store: TableStore) -> Star:
    """Read all three tables from the same release, so they are consistent even while a load is running."""
    release = store.current()
    return Star(
        *(
            release.read(table.name).select(*table.columns)
            for table in (DIM_COUNTRY, DIM_METRIC, FACT_RATINGS)
        )
    )


def dashboard_query(spark: SparkSession, star_dir: str, sql: str) -> DataFrame:
    """Run your own Spark SQL on ``vw_ratings_dashboard`` over the star schema published in ``star_dir``."""
    star_join(read_published_star(TableStore(spark, star_dir))).createTempView(
        DASHBOARD_VIEW.name
    )
    try:
        return spark.sql(sql)
    finally:
        # Drop the temporary view so it doesn't shadow the one in the catalog.
        spark.catalog.dropTempView(DASHBOARD_VIEW.name)

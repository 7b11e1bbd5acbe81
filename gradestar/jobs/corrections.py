"""Merge misspelt countries into their correct names in a stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.text import normalize_key
from gradestar.jobs.stored_star import (
    COUNTRY_CORRECTIONS,
    load_if_absent,
    register_star,
    read_country_ids,
)
from gradestar.operators.edit_distance import find_nearest_keys
from gradestar.operators.joins import skew_safe_join
from gradestar.plans.continents import read_lookup, with_copy_count
from gradestar.plans.star import DIM_COUNTRY, FACT_KEY, FACT_RATINGS, distinct_countries
from gradestar.scratch import checkpoint
from gradestar.sinks.store import Release, TableStore
from gradestar.sources.tables import Table

CORRECTIONS_LEDGER = Table(
    COUNTRY_CORRECTIONS,
    {
        "wrong_name": "string",
        "old_id": "bigint",
        "right_name": "string",
        "new_id": "bigint",
    },
)


class ConflictingCorrectionsError(ValueError):
    """Raised when the result of the corrections would depend on the order in which they are applied."""


def suggest_corrections(countries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Match each ``country`` missing from the lookup (``wrong_name``) to its nearest lookup name (``right_name``)."""
    lookup_keys = lookup.select("country").dropna().distinct()
    unmatched = checkpoint(
        countries.select("country").join(lookup_keys, "country", "anti")
    )
    return find_nearest_keys(unmatched, lookup_keys).select(
        F.col("probe").alias("wrong_name"), F.col("key").alias("right_name")
    )


def correct_countries(
    release: Release, corrections: DataFrame, lookup: DataFrame
) -> None:
    """Remap the facts of each stored ``wrong_name`` to its ``right_name``, and record both ids in the ledger.

    An existing ``right_name`` keeps its id, and a new one takes the lowest id of its misspellings. Misspellings
    that aren't stored, such as those corrected by an earlier run, are skipped.
    """
    country_ids = read_country_ids(release)
    matched_corrections = checkpoint(
        _validate_corrections(corrections).join(
            country_ids.toDF("wrong_name", "old_id"), "wrong_name"
        )
    )
    if matched_corrections.isEmpty():
        return
    min_ids = matched_corrections.groupBy(F.col("right_name").alias("country")).agg(
        F.min("old_id").alias("lowest_id")
    )
    targets = checkpoint(min_ids.join(country_ids, "country", "left"))
    new_ids = targets.select("country", F.coalesce("country_id", "lowest_id")).toDF(
        "right_name", "new_id"
    )
    id_mapping = checkpoint(
        skew_safe_join(
            matched_corrections, new_ids, ["right_name"], "inner", salt_by=["old_id"]
        ).select(*CORRECTIONS_LEDGER.columns)
    )

    new_countries = targets.filter(F.col("country_id").isNull()).select(
        "country", F.col("lowest_id").alias("country_id")
    )
    retained_countries = release.read(DIM_COUNTRY.name).join(
        id_mapping, F.col("country") == F.col("wrong_name"), "anti"
    )
    release.replace_all(
        {
            DIM_COUNTRY.name: retained_countries.unionByName(
                distinct_countries(new_countries, lookup)
            ),
            FACT_RATINGS.name: _remap_facts(
                release.read(FACT_RATINGS.name), id_mapping, lookup
            ),
            CORRECTIONS_LEDGER.name: _resolve_chained_corrections(
                release.read_or_empty(
                    CORRECTIONS_LEDGER.name, CORRECTIONS_LEDGER.schema
                ),
                id_mapping,
            ).union(id_mapping),
        }
    )


def apply_country_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    corrections: str | DataFrame | None = None,
) -> DataFrame:
    """Merge misspelt countries into their correct names in the stored star schema, without a full reload.

    ``output_dir`` holds the tables of ``star_schema_reload``, which are loaded first if absent. ``corrections``
    is a DataFrame or Parquet path with ``wrong_name`` and ``right_name``; by default, each country missing from the
    lookup is mapped to its nearest lookup name. All tables are updated in one release, and the job is idempotent.
    Returns the corrected country dimension with merged-name counts and the dashboard view's row counts and average scores.
    """
    store = TableStore(spark, output_dir)
    lookup = read_lookup(spark, data_dir)
    load_if_absent(store, data_dir)
    with store.release() as release:
        if corrections is None:
            corrections = suggest_corrections(read_country_ids(release), lookup)
        elif isinstance(corrections, str):
            corrections = spark.read.parquet(corrections)
        correct_countries(release, corrections, lookup)
        if CORRECTIONS_LEDGER.name not in release:
            release.replace(
                CORRECTIONS_LEDGER.name,
                release.read_or_empty(
                    CORRECTIONS_LEDGER.name, CORRECTIONS_LEDGER.schema
                ),
            )
    register_star(store, database)

    merge_counts = (
        release.read(CORRECTIONS_LEDGER.name)
        .groupBy("new_id")
        .count()
        .toDF("country_id", "names_merged")
    )
    agg_exprs = F.count("*").alias("view_rows"), F.avg("score_numeric").alias(
        "avg_score"
    )
    rating_stats = release.read(FACT_RATINGS.name).groupBy("country_id").agg(*agg_exprs)
    countries = (
        release.read(DIM_COUNTRY.name)
        .join(merge_counts, "country_id", "left")
        .join(rating_stats, "country_id", "left")
    )
    count_columns = ["names_merged", "view_rows"]
    return countries.fillna(0, count_columns).select(
        *DIM_COUNTRY.columns, *count_columns, "avg_score"
    )


def _validate_corrections(corrections: DataFrame) -> DataFrame:
    """Normalize and deduplicate name pairs, dropping those with a null or identical names. Raise on conflicts."""
    normalized_names = [
        normalize_key(F.col(name)).alias(name) for name in ("wrong_name", "right_name")
    ]
    pairs = checkpoint(
        corrections.select(*normalized_names)
        .filter("wrong_name != right_name")
        .distinct()
    )
    name_roles = pairs.select(
        F.posexplode(F.array("right_name", "wrong_name")).alias("is_wrong", "name")
    )
    name_counts = name_roles.groupBy("name").agg(
        F.max("is_wrong").alias("is_wrong"), F.count("*").alias("uses")
    )
    if conflict := name_counts.filter("is_wrong = 1 AND uses > 1").first():
        raise ConflictingCorrectionsError(
            f"{conflict.name!r} has two right names, or is a right name itself"
        )
    return pairs


def _remap_facts(
    facts: DataFrame, id_mapping: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Remap country ids and match the new name's join fan-out, since a load stores each fact once per lookup match."""
    for prefix in ("wrong", "right"):
        id_mapping = with_copy_count(
            id_mapping.withColumn("country", F.col(f"{prefix}_name")), lookup
        )
        id_mapping = id_mapping.withColumnRenamed("copies", f"{prefix}_copies")
    id_mapping = id_mapping.select(
        F.col("old_id").alias("country_id"), "new_id", "wrong_copies", "right_copies"
    )
    joined = skew_safe_join(facts, id_mapping, ["country_id"], "left", salt_by=FACT_KEY)

    fact_counts = (
        joined.filter(F.col("new_id").isNotNull()).groupBy(*joined.columns).count()
    )
    copy_count = F.ceil(F.col("count") / F.col("wrong_copies")) * F.col("right_copies")
    remapped = fact_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), copy_count))
    )
    remapped = remapped.withColumn("country_id", F.col("new_id")).select(*facts.columns)
    return (
        joined.filter(F.col("new_id").isNull()).select(*facts.columns).union(remapped)
    )


def _resolve_chained_corrections(ledger: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Point earlier corrections to the new target where their ``right_name`` has itself been corrected."""
    new_targets = id_mapping.select(
        F.col("wrong_name").alias("right_name"),
        F.struct("right_name", "new_id").alias("onward"),
    )
    joined = skew_safe_join(
        ledger, new_targets, ["right_name"], "left", salt_by=["old_id"]
    )
    updated_columns = {
        name: F.coalesce(f"onward.{name}", name) for name in ("right_name", "new_id")
    }
    return joined.withColumns(updated_columns).select(*CORRECTIONS_LEDGER.columns)

"""Fuzzy matching for misspelt country names, which the load's exact matching treats as separate countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.operators.components import connected_components
from gradestar.operators.edit_distance import find_nearest_keys, build_one_edit_edges
from gradestar.operators.joins import skew_safe_join
from gradestar.plans.cleaning import clean_sheet
from gradestar.plans.continents import read_lookup
from gradestar.scratch import checkpoint
from gradestar.sources.tables import read_rating_sheet


def count_reports_per_country(reports: DataFrame) -> DataFrame:
    return reports.groupBy("country").agg(F.count("*").alias("reports"))


def suggest_lookup_names(reports: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each unmatched country, suggest the nearest lookup name within edit distance 2, if any."""
    lookup_keys = lookup.select("country").dropna().distinct()
    unmatched = checkpoint(
        count_reports_per_country(reports).join(lookup_keys, "country", "anti")
    )
    nearest_matches = find_nearest_keys(unmatched.select("country"), lookup_keys)
    suggestions = nearest_matches.withColumnsRenamed(
        {"probe": "country", "key": "suggestion"}
    )
    return unmatched.join(suggestions, "country", "left").select(
        "country", "reports", "suggestion", "distance"
    )


def group_aliases(reports: DataFrame) -> DataFrame:
    """Group names into connected components at edit distance 1, using the most frequent as ``canonical``."""
    names = checkpoint(
        count_reports_per_country(reports).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    components = connected_components(build_one_edit_edges(names, "node", "country"))
    members = names.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(-F.col("reports"), "country"))["country"].alias("canonical"),
        F.count("*").alias("group_size"),
    )
    aliases = skew_safe_join(members, groups, ["component"], "inner", salt_by=["node"])
    return aliases.select("country", "reports", "canonical", "group_size")


def unmatched_country_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries missing from the lookup, each with the nearest lookup name as a suggested fix."""
    return suggest_lookup_names(
        clean_sheet(read_rating_sheet(spark, data_dir)), read_lookup(spark, data_dir)
    )


def country_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants that load as separate countries and assign each group a canonical name."""
    return group_aliases(clean_sheet(read_rating_sheet(spark, data_dir)))

"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradestar.jobs.reload import star_schema_reload
from gradestar.operators import runs
from gradestar.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    broadcast_if_small,
    with_group_aggregates,
)
from gradestar.operators.spreading import repartition_if_small
from gradestar.plans.cleaning import long_ratings, parse_report_dates, score_sheet
from gradestar.plans.continents import reports_with_continent
from gradestar.plans.dashboard import (
    avg_compliance_score,
    continent_yearly_trend,
    top_countries_by_max_score,
)
from gradestar.plans.downloads import first_download_link
from gradestar.plans.history import compute_recovery_times
from gradestar.plans.quality import load_reconciliation
from gradestar.plans.sheets import sheet_header_roles
from gradestar.plans.standings import current_ratings, top_countries_per_type
from gradestar.scratch import checkpoint
from gradestar.session import session_setting
from gradestar.sources.tables import RATING_SHEET
from tests.support import assert_matches_sql, make_report_row, to_tuples, write_table


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [long_ratings, current_ratings, continent_yearly_trend, load_reconciliation]
)
def test_sheet_is_scanned_parsed_and_scored_once_in_jvm(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert plan.count("rating_sheet.parquet") == 1
    assert plan.count("regexp_replace(") == 1
    assert plan.count("aggregate(scores_0") == 1
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    assert "ReadSchema: struct<row_ord:bigint,report_date:string>" in plan_of(
        parse_report_dates(spark, small_dir)
    )
    assert "PushedFilters: [IsNotNull(jurisdiction)]" in plan_of(
        reports_with_continent(spark, small_dir)
    )
    assert "EqualTo(row_no,5)" in plan_of(sheet_header_roles(spark, small_dir))
    assert not re.search("io1|remarks", plan_of(avg_compliance_score(spark, small_dir)))


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(
        top_countries_by_max_score(spark, small_dir)
    )
    assert "row_number(), 10, Partial" in plan_of(
        top_countries_per_type(spark, small_dir)
    )


def test_view_broadcasts_metric_dimension_instead_of_salting(
    spark, odd_dir, output_dir, plan_of
):
    view = star_schema_reload(spark, odd_dir, output_dir, "unsalted")
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = plan_of(view)
        assert "metric_id_salt" not in plan and "hashpartitioning(metric_id" not in plan
        assert_matches_sql(view, "dashboard_view", odd_dir)


@pytest.mark.parametrize(
    "crowd, shuffles",
    [(0, ["rangepartitioning"]), (1_200, ["hashpartitioning", "rangepartitioning"])],
)
def test_recovery_times_shuffle_reports_once_and_salt_only_skewed_dates(
    spark, as_if_large, plan_of, monkeypatch, crowd, shuffles
):
    plans = []
    monkeypatch.setattr(
        runs, "checkpoint", lambda df: plans.append(plan_of(df)) or checkpoint(df)
    )
    country = f"string(IF(id < {crowd}, 0, id % 500)) AS name"
    date = f"IF(id < {crowd}, 2000, 2000 + id DIV 500)"
    sheet = spark.range(6_000).selectExpr(
        "id AS row_ord", country, f"string({date}) AS report_date", "'PC' AS r_1"
    )
    assert to_tuples(compute_recovery_times(score_sheet(sheet))) == [
        ("R.1", 500, 0, None)
    ]
    assert re.findall(r"Arguments: (\w+partitioning)", plans[0]) == shuffles
    assert len(re.findall(r"\) Sort\b", plans[0])) == len(shuffles)


def test_group_aggregates_keep_hot_key_distributed_across_partitions(
    spark, as_if_large
):
    df = spark.range(9_000).withColumn("key", F.least(F.col("id"), F.lit(6_000)))
    totals = with_group_aggregates(df, ["key"], {"size": F.count("*")}, salt_by=["id"])
    partitions = (
        totals.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count_if(F.col("size") == 3_000))
        .collect()
    )
    assert (
        sum(hot_count for *_, hot_count in partitions) == 3_000
        and max(size for _, size, _ in partitions) < 2_500
    )


def test_link_extraction_uses_no_python_udfs(spark, small_dir, plan_of):
    assert not re.search(
        "Python|InArrow|InPandas", plan_of(first_download_link(spark, small_dir))
    )


def test_broadcast_threshold_uses_uncompressed_size(spark, plan_of):
    def explain_join(num_rows: int) -> str:
        right = spark.range(num_rows).select(
            F.lit(0).alias("id"), F.repeat(F.lit("x"), 2**20).alias("text")
        )
        return plan_of(spark.range(10).join(broadcast_if_small(right), "id"))

    assert "BroadcastHashJoin" in explain_join(1)
    assert "Broadcast" not in explain_join(BROADCAST_THRESHOLD_BYTES // 2**20)


def test_only_underpartitioned_inputs_are_repartitioned(spark, data_dir, plan_of):
    cores = spark.sparkContext.defaultParallelism
    shuffled = []
    for _ in range(cores):
        write_table(data_dir, RATING_SHEET, [make_report_row(1, "A", "2020")])
        shuffled.append(
            "Exchange"
            in plan_of(
                repartition_if_small(RATING_SHEET.read(spark, data_dir), "row_ord")
            )
        )
    assert shuffled[0] == (cores > 1) and not shuffled[-1]

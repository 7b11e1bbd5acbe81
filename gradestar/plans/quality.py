"""Data quality checks for records that the load silently drops, duplicates or may misparse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.dates import DAY_FIRST_FORMATS, parse_date
from gradestar.functions.expressions import (
    nested_literal,
    evaluate_once,
    quote_identifier,
)
from gradestar.functions.grades import FAMILIES
from gradestar.functions.text import normalize_key, normalize_label, strip_text
from gradestar.operators.joins import skew_safe_join
from gradestar.operators.packed import (
    PackedScores,
    assign_words,
    count_scores,
    pack_scores,
)
from gradestar.plans.cleaning import (
    cell_as_string,
    cell_columns,
    clean_sheet,
    date_in,
    filter_valid_reports,
    layout_of,
    read_scores,
    select_cells,
)
from gradestar.plans.continents import (
    count_continent_copies,
    join_continent_lookup,
    count_lookup_rows_per_country,
    read_lookup,
)
from gradestar.sinks.store import TableStore
from gradestar.sources.tables import read_rating_sheet

QUARANTINE_TABLE = "quarantine"


class DuplicateLookupKeyError(ValueError):
    """The continent lookup has a duplicate country key, which would fan out that country's ratings."""


def is_blank_row(sheet: DataFrame) -> Column:
    """Return a predicate that is true when every cell in a sheet row is null."""
    return F.expr(
        " AND ".join(
            f"{quote_identifier(name)} IS NULL" for name in cell_columns(sheet)
        )
    )


def find_rejected_rows(sheet: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Return the sheet rows that fail validation, with all their cells and the first matching ``reason``."""
    layout = layout_of(sheet)
    country = cell_as_string(layout.country)
    date_text = cell_as_string(layout.report_date)
    # Date strings have low cardinality, so parse each distinct value once and join back to the wide rows.
    distinct_dates = sheet.select(date_text.alias("date_text")).distinct()
    invalid_dates = distinct_dates.withColumn(
        "invalid", evaluate_once(date_in("date_text", *date_formats).isNull())
    ).filter("invalid")
    flagged = skew_safe_join(
        sheet.withColumn("date_text", date_text),
        invalid_dates,
        ["date_text"],
        "left",
        salt_by=["row_ord"],
    )
    reason = (
        F.when(is_blank_row(sheet), "blank_row")
        .when(country.isNull(), "missing_country")
        .when(strip_text(date_text) != "", "invalid_date")
        .otherwise("missing_date")
    )
    rejected = flagged.filter(country.isNull() | date_text.isNull() | F.col("invalid"))
    return rejected.drop("date_text", "invalid").withColumn("reason", reason)


def reconcile(sheet: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reconcile row and cell counts from the sheet to the view in one summary row, scanning the sheet once."""
    layout = layout_of(sheet)
    words = assign_words(layout.metrics)
    cells = select_cells(
        sheet,
        layout,
        is_blank_row(sheet).alias("blank"),
        *(word.cells() for word in words),
    )
    row_status = (
        F.when(F.col("blank"), "blank_rows")
        .when(F.col("country").isNull(), "nameless_rows")
        .when(date_in("report_date").isNull(), "undated_rows")
        .otherwise("kept_rows")
    )
    scores = pack_scores(cells, words)
    classified = scores.rows.withColumn("fate", evaluate_once(row_status))
    status_counts = classified.groupBy(
        normalize_key(F.col("country")).alias("country"), "fate"
    ).agg(
        F.count("*").alias("rows"),
        F.sum(
            F.when(F.col("fate") == "kept_rows", count_scores(scores.word_names))
        ).alias("scored"),
    )
    lookup_counts = (
        count_continent_copies(lookup)
        .groupBy("country", "copies")
        .agg(
            F.count("*").alias("continents"),
            F.count_if(F.col("continent").isNull()).alias("null_continents"),
        )
    )

    def sum_or_zero(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    def count_rows_with_status(status: str) -> Column:
        return sum_or_zero(F.when(F.col("fate") == status, F.col("rows")))

    def fanout_factor(col_name: str) -> Column:
        return F.coalesce(col_name, F.lit(1))

    fact_count = F.col("scored") * fanout_factor("copies")
    return join_continent_lookup(status_counts, lookup_counts).agg(
        sum_or_zero(F.col("rows")).alias("input_rows"),
        *(
            count_rows_with_status(status).alias(status)
            for status in ("blank_rows", "nameless_rows", "undated_rows", "kept_rows")
        ),
        sum_or_zero(F.col("scored")).alias("scored_cells"),
        (
            count_rows_with_status("kept_rows") * len(layout.metrics)
            - sum_or_zero(F.col("scored"))
        ).alias("unscored_cells"),
        sum_or_zero(fact_count).alias("fact_rows"),
        sum_or_zero(fact_count * fanout_factor("continents")).alias("view_rows"),
        sum_or_zero(fact_count * fanout_factor("null_continents")).alias(
            "view_rows_without_continent"
        ),
    )


def find_duplicate_lookup_keys(lookup: DataFrame) -> DataFrame:
    """Return the countries that appear more than once in the lookup."""
    return count_lookup_rows_per_country(lookup).filter(F.col("lookup_rows") > 1)


def require_unique_keys(lookup: DataFrame) -> None:
    """Raise :class:`DuplicateLookupKeyError` with a few example keys if any country is duplicated."""
    examples = [
        row.country
        for row in find_duplicate_lookup_keys(lookup).orderBy("country").take(5)
    ]
    if examples:
        raise DuplicateLookupKeyError(
            f"the continent list repeats countries, among them {examples}"
        )


def measure_lookup_fanout(scores: PackedScores, lookup: DataFrame) -> DataFrame:
    """For each duplicate lookup key, count its ratings and the extra view rows caused by join fan-out."""
    rating_counts = scores.rows.groupBy("country").agg(
        F.sum(count_scores(scores.word_names)).alias("ratings")
    )
    conflicts = (
        find_duplicate_lookup_keys(lookup)
        .join(rating_counts, "country", "left")
        .fillna(0, ["ratings"])
    )
    extra_rows_per_rating = F.col("lookup_rows") * F.col("continents") - 1
    return conflicts.withColumn(
        "surplus_view_rows", F.col("ratings") * extra_rows_per_rating
    )


def find_ungraded_labels(sheet: DataFrame) -> DataFrame:
    """For each metric, summarize the normalized labels in cleaned reports that do not map to a score."""
    layout = layout_of(sheet)
    words = assign_words(layout.metrics)
    metric_codes = nested_literal(
        [metric.code for metric in layout.metrics], "array<string>"
    )
    grade_scales = nested_literal(
        [metric.family.scale for metric in layout.metrics], "array<array<string>>"
    )

    def is_invalid_grade(col_name: str) -> Column:
        return ~F.array_contains(grade_scales[F.col("metric_no")], F.col(col_name))

    reports = clean_sheet(
        sheet, F.concat(*(word.cells() for word in words)).alias("texts")
    )
    labels = (
        reports.select(
            "row_ord", "country", F.posexplode_outer("texts").alias("metric_no", "text")
        )
        .filter(is_invalid_grade("text"))
        .withColumn("label", evaluate_once(normalize_label(F.col("text"))))
        .filter(is_invalid_grade("label"))
    )
    return labels.groupBy(
        metric_codes[F.col("metric_no")].alias("metric_code"), "label"
    ).agg(
        F.col("label")
        .isin([grade for family in FAMILIES for grade in family.scale])
        .alias("other_family"),
        F.count("*").alias("cells"),
        F.count_distinct("country").alias("countries"),
        F.min("row_ord").alias("first_row_ord"),
    )


def find_ambiguous_dates(sheet: DataFrame) -> DataFrame:
    """Return the valid reports whose date differs when parsed with day-first formats."""
    day_first_date = evaluate_once(parse_date(F.col("report_date"), DAY_FIRST_FORMATS))
    raw_reports = select_cells(sheet, layout_of(sheet)).withColumn(
        "day_first_date", day_first_date
    )
    ambiguous = filter_valid_reports(raw_reports).filter(
        F.col("day_first_date") != F.col("report_date")
    )
    return ambiguous.withColumn(
        "days_apart", F.abs(F.datediff("report_date", "day_first_date"))
    )


def find_same_day_conflicts(scores: PackedScores) -> DataFrame:
    """Return metrics with conflicting scores per country and date; the last row's score takes precedence."""
    scores = scores.rated().checkpoint()
    assessment_keys = ["country", "report_date"]
    # A conflict requires the packed scores to differ in at least one bit, so unpivot only those assessments.
    scores_differ = F.expr(
        " OR ".join(f"bit_or({name}) != bit_and({name})" for name in scores.word_names)
    )
    candidates = (
        scores.rows.groupBy(*assessment_keys)
        .agg(scores_differ.alias("differ"))
        .filter("differ")
    )
    ratings = scores.with_rows(
        skew_safe_join(
            scores.rows, candidates, assessment_keys, "semi", salt_by=["row_ord"]
        )
    ).unpivot()
    score_stats = ratings.groupBy(*assessment_keys, "metric_code").agg(
        F.count("*").alias("ratings"),
        F.min("score_numeric").alias("min_score"),
        F.max("score_numeric").alias("max_score"),
        F.max("row_ord").alias("last_row_ord"),
        F.max_by("score_numeric", "row_ord").alias("last_score"),
    )
    return score_stats.filter(F.col("min_score") < F.col("max_score"))


def profile_date_patterns(sheet: DataFrame) -> DataFrame:
    """Count date cells by pattern, masking each digit as ``9`` and each word as ``a``."""
    date_counts = (
        sheet.groupBy(cell_as_string(layout_of(sheet).report_date).alias("text"))
        .count()
        .dropna()
    )
    pattern = F.regexp_replace(
        F.regexp_replace(strip_text(F.col("text")), "[0-9]", "9"), r"\pL+", "a"
    )
    is_invalid = F.col("invalid")
    return (
        date_counts.withColumn("invalid", date_in("text").isNull())
        .groupBy(pattern.alias("shape"))
        .agg(
            F.sum("count").alias("cells"),
            F.sum(F.when(is_invalid, F.col("count")).otherwise(0)).alias(
                "invalid_cells"
            ),
            F.min(F.when(is_invalid, F.col("text"))).alias("invalid_example"),
        )
    )


def find_duplicate_reports(scores: PackedScores) -> DataFrame:
    """Return the graded reports that occur more than once with the same country, date and scores."""
    report_counts = (
        scores.rated()
        .rows.groupBy("country", "report_date", *scores.word_names)
        .agg(F.min("row_ord").alias("first_row_ord"), F.count("*").alias("copies"))
    )
    surplus_ratings = (F.col("copies") - 1) * count_scores(scores.word_names)
    return (
        report_counts.filter(F.col("copies") > 1)
        .withColumn("surplus_ratings", surplus_ratings)
        .drop(*scores.word_names)
    )


def rejected_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Publish rejected rows to the ``quarantine`` table and return each with its rejection reason."""
    sheet = read_rating_sheet(spark, data_dir)
    quarantine = TableStore(spark, output_dir).publish(
        QUARANTINE_TABLE, find_rejected_rows(sheet, date_formats)
    )
    return quarantine.select(
        "row_ord",
        "reason",
        "jurisdiction",
        cell_as_string(layout_of(sheet).report_date).alias("raw_date"),
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row and cell counts between the raw sheet and the dashboard view."""
    return reconcile(read_rating_sheet(spark, data_dir), read_lookup(spark, data_dir))


def lookup_key_conflicts(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Report duplicate lookup keys and their fan-out in the view; with ``strict``, raise on any duplicate."""
    lookup = read_lookup(spark, data_dir)
    if strict:
        require_unique_keys(lookup)
    return measure_lookup_fanout(read_scores(spark, data_dir), lookup)


def ungraded_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unrecognized grade labels per metric so that they can be fixed at the source."""
    return find_ungraded_labels(read_rating_sheet(spark, data_dir))


def ambiguous_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reports whose date was parsed as month-first but could also be day-first."""
    return find_ambiguous_dates(read_rating_sheet(spark, data_dir))


def conflicting_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics on which a country has conflicting grades for the same report date."""
    return find_same_day_conflicts(read_scores(spark, data_dir))


def report_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile date patterns and their parse failure counts to identify formats worth adding."""
    return profile_date_patterns(read_rating_sheet(spark, data_dir))


def repeated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate reports and the number of extra ratings they contribute to the dashboard averages."""
    return find_duplicate_reports(read_scores(spark, data_dir))

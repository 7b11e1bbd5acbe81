"""Replay quarantined reports into a stored star schema once their dates can be parsed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradestar.functions.dates import SERIAL_FORMAT
from gradestar.functions.text import normalize_key
from gradestar.jobs.stored_star import (
    REPLAYED_REPORTS,
    add_new_countries,
    add_new_metrics,
    load_if_absent,
    register_star,
    get_star_metadata,
)
from gradestar.operators.joins import broadcast_if_small, skew_safe_join
from gradestar.operators.packed import count_scores
from gradestar.plans.cleaning import cell_as_string, date_in, layout_of, score_sheet
from gradestar.plans.continents import read_lookup, with_copy_count
from gradestar.plans.quality import QUARANTINE_TABLE, find_rejected_rows
from gradestar.plans.star import FACT_RATINGS
from gradestar.sinks.store import Release, TableStore
from gradestar.sources.tables import Table, read_rating_sheet

REPLAY_LEDGER = Table(
    REPLAYED_REPORTS,
    {
        "row_ord": "bigint",
        "country": "string",
        "report_date": "timestamp_ntz",
        "country_id": "bigint",
        "facts_added": "bigint",
    },
)

# The date formats that most often cause a report to be quarantined.
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
EXTRA_DATE_FORMATS = (
    "M/d/yyyy HH:mm",
    "d/M/yyyy HH:mm",
    SERIAL_FORMAT,
    "sept=9",
    *(
        f"{month_name}={month_no}"
        for month_no, month_name in enumerate(_FRENCH_MONTHS, 1)
    ),
)


def replay_quarantine(
    release: Release, lookup: DataFrame, date_formats: Sequence[str]
) -> None:
    """Move quarantined reports whose dates parse with ``date_formats`` into the star schema and the replay ledger."""
    scores = score_sheet(
        _get_pending_quarantined_rows(release), date_formats=date_formats
    ).checkpoint()
    ledger = release.read_or_empty(REPLAY_LEDGER.name, REPLAY_LEDGER.schema)
    if not scores.rows.isEmpty():
        countries = with_copy_count(
            add_new_countries(release, scores.rows, lookup), lookup
        )
        metric_ids = add_new_metrics(release, scores)
        joined_scores = scores.with_rows(
            skew_safe_join(scores.rows, countries, ["country"], "inner", ["row_ord"])
        ).checkpoint()
        replicated_scores = joined_scores.with_rows(
            joined_scores.rows.withColumn(
                "copy", F.explode(F.sequence(F.lit(1), "copies"))
            )
        )
        facts = replicated_scores.unpivot().withColumn(
            "metric_id", metric_ids[F.col("metric_no")]
        )
        release.append(FACT_RATINGS.name, facts.select(*FACT_RATINGS.columns))
        recovered = joined_scores.rows.withColumn(
            "facts_added", count_scores(scores.word_names) * F.col("copies")
        )
        ledger = ledger.union(
            release.append(REPLAY_LEDGER.name, recovered.select(*REPLAY_LEDGER.columns))
        )
    replayed_keys = broadcast_if_small(ledger.select("row_ord"))
    release.replace(
        QUARANTINE_TABLE,
        release.read(QUARANTINE_TABLE).join(replayed_keys, "row_ord", "anti"),
    )


def quarantined_reports_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    date_formats: Sequence[str] = EXTRA_DATE_FORMATS,
) -> DataFrame:
    """Replay quarantined reports into the stored star schema using additional date formats, preserving its IDs.

    ``output_dir`` holds the tables of ``star_schema_reload`` and ``rejected_reports``; missing tables are loaded
    first. All changes are committed in one release, so the job is idempotent, even after an interrupted run. Returns
    every row quarantined for an invalid date, with its ``country_id`` and ``facts_added`` if it was recovered.
    """
    store = TableStore(spark, output_dir)
    load_if_absent(store, data_dir)
    with store.release() as release:
        if QUARANTINE_TABLE not in release:
            release.replace(
                QUARANTINE_TABLE,
                find_rejected_rows(
                    read_rating_sheet(spark, data_dir), _get_load_date_formats(release)
                ),
            )
        replay_quarantine(release, read_lookup(spark, data_dir), date_formats)
    register_star(store, database)

    pending_rows = _get_pending_quarantined_rows(release)
    unrecovered = pending_rows.select(
        "row_ord",
        normalize_key(cell_as_string(layout_of(pending_rows).country)).alias("country"),
    )
    recovered = release.read_or_empty(REPLAY_LEDGER.name, REPLAY_LEDGER.schema)
    return recovered.unionByName(
        unrecovered.withColumn("facts_added", F.lit(0)), allowMissingColumns=True
    )


def _get_load_date_formats(release: Release) -> list[str]:
    return get_star_metadata(release).get("date_formats", [])


def _get_pending_quarantined_rows(release: Release) -> DataFrame:
    """Return the rows quarantined for an invalid date that neither the full load nor an earlier replay has loaded."""
    quarantined = (
        release.read(QUARANTINE_TABLE)
        .filter(F.col("reason") == "invalid_date")
        .drop("reason")
    )
    if load_formats := _get_load_date_formats(release):
        quarantined = quarantined.filter(
            date_in(layout_of(quarantined).report_date, *load_formats).isNull()
        )
    return quarantined.join(
        release.read_or_empty(REPLAY_LEDGER.name, REPLAY_LEDGER.schema),
        "row_ord",
        "anti",
    )

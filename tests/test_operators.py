"""Tests for the operators against brute-force implementations on skewed inputs."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gradestar.operators import edit_distance
from gradestar.operators.components import connected_components
from gradestar.operators.downgrades import (
    select_final_grade_reports,
    find_downgrades,
    replay_reports,
)
from gradestar.operators.edit_distance import find_nearest_keys, build_one_edit_edges
from gradestar.operators.joins import skew_safe_join
from gradestar.operators.neighbours import SearchFailedError, find_nearest_neighbours
from gradestar.operators.ordering import factorize_key, assign_row_numbers, with_lag
from gradestar.plans.cleaning import score_sheet
from gradestar.plans.history import (
    build_assessments,
    deficiency_recovery_time,
    grade_transitions,
    rating_history,
)
from gradestar.session import session_setting
from gradestar.sources.tables import RATING_SHEET, read_rating_sheet
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    levenshtein,
    make_report_row,
    to_tuples,
    write_table,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def events():
    rng = random.Random(1)
    keys = ["hot"] * 30 + list("abcdefxyz")
    return [
        (
            rng.choice(keys),
            step,
            rng.randrange(99) if rng.random() < 0.02 else None,
            rng.randrange(99),
        )
        for step in rng.sample(range(-5000, 5000), 600)
    ]


@pytest.fixture
def event_rows(spark, events):
    return spark.createDataFrame(
        events, "key string, step bigint, rare int, common int"
    )


def test_row_numbers_are_consecutive(events, event_rows):
    numbered = assign_row_numbers(
        event_rows, [F.desc("key"), "step"], "number", start=10
    )
    expected = sorted(
        sorted(events, key=lambda row: row[1]), key=lambda row: row[0], reverse=True
    )
    assert_same_rows(
        numbered, [(*row, number) for number, row in enumerate(expected, 10)]
    )


def test_keys_are_numbered_by_first_appearance(events, event_rows):
    keys = dict.fromkeys(row[0] for row in sorted(events, key=lambda row: row[1]))
    assert_same_rows(
        factorize_key(event_rows, "key", "step", "id"), zip(keys, itertools.count(1))
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, event_rows, how):
    left = event_rows.replace("z", None)
    right = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, note int",
    )
    assert_same_rows(
        skew_safe_join(left, right, ["key"], how, salt_by=["step"]),
        to_tuples(left.join(right, "key", how)),
    )


def test_lag_crosses_partition_boundaries(events, event_rows):
    expected, last_by_key = [], {}
    for row in sorted(events, key=lambda row: row[1]):
        expected.append((*row, last_by_key.get(row[0])))
        last_by_key[row[0]] = row[2]
    assert_same_rows(
        with_lag(event_rows, "key", ["step"], "rare", "previous"), expected
    )


@pytest.mark.parametrize("batch_rows", [1, 4])
@pytest.mark.parametrize(
    "job", [rating_history, grade_transitions, deficiency_recovery_time]
)
def test_runs_are_merged_across_batches(spark, odd_dir, job, batch_rows):
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        assert_matches_sql(job(spark, odd_dir), job.__name__, odd_dir)


@pytest.fixture
def crowded_dir(data_dir):
    """Write a synthetic sheet with nulls, invalid values, duplicate rows and skew on one country and date."""
    choice = random.Random(9).choice
    countries = ["Hot"] * 9 + ["A", " a", "B", "", None]
    dates = ["2020"] * 5 + ["2018", "2019", "2022", "soon", None]
    grades = ["C", "LC", "PC", "NC", "HE", "LE", "N/A", None]
    arrivals = ["2023-01-01", "2024-01-01"]
    rows = [
        make_report_row(
            row_ord,
            choice(countries),
            choice(dates),
            choice(arrivals),
            r_1=choice(grades),
            io1=choice(grades),
        )
        for row_ord in range(600)
    ]
    write_table(data_dir, RATING_SHEET, rows + rows[::7])
    return data_dir


def test_ordered_assessments_match_sorted_default_output(spark, crowded_dir):
    scores = score_sheet(read_rating_sheet(spark, crowded_dir))
    assert to_tuples(build_assessments(scores, in_order=True).rows) == sorted(
        to_tuples(build_assessments(scores).rows)
    )
    assert_matches_sql(
        deficiency_recovery_time(spark, crowded_dir),
        "deficiency_recovery_time",
        crowded_dir,
    )


@pytest.mark.parametrize("batch_rows", [1, 7])
def test_downgrades_are_found_across_batches(spark, odd_dir, batch_rows):
    reports = score_sheet(read_rating_sheet(spark, odd_dir), "received_at")
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        assert_matches_sql(
            find_downgrades(reports, ["received_at", "row_ord"]),
            "downgrade_alerts",
            odd_dir,
        )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_final_grade_reports_contain_all_latest_grades(spark, crowded_dir, batch_rows):
    received_at = F.when(F.col("row_ord") % 5 > 0, F.col("received_at")).alias(
        "received_at"
    )
    reports = score_sheet(read_rating_sheet(spark, crowded_dir), received_at)
    arrival_order = ["received_at", "row_ord"]
    with session_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
    ):
        final_reports = select_final_grade_reports(
            reports, replay_reports(reports, arrival_order)
        )
    order = ["report_date", *arrival_order]
    assert_same_rows(
        final_reports.latest("country", order=order).rows,
        to_tuples(reports.latest("country", order=order).rows),
    )


def test_connected_components_on_chain_star_and_clique(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [*itertools.pairwise(chain), *((999, leaf) for leaf in range(900, 950))]
    edges += itertools.combinations(range(500, 505), 2)
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high bigint, low bigint"
    )
    components = [range(200), [*range(900, 950), 999], range(500, 505)]
    assert_same_rows(
        connected_components(edges_df),
        [(node, nodes[0]) for nodes in components for node in nodes[1:]],
    )


def generate_random_names(
    seed: int, count: int, max_length: int, alphabet: str = "aé𝔘"
) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
            for _ in range(count)
        }
    )


@pytest.mark.parametrize(
    "prefix, crowded",
    [("", 16), ("the most serene and independent republic of ", 16), ("isle of ", 1)],
)
def test_nearest_keys_match_brute_force_within_two_edits(
    spark, monkeypatch, prefix, crowded
):
    monkeypatch.setattr(edit_distance, "_CROWDED", crowded)
    keys = generate_random_names(4, 300, 11)
    probes = sorted(set(generate_random_names(3, 800, 12)) - set(keys))
    dfs = [
        spark.createDataFrame([(prefix + name,) for name in side], "name string")
        for side in (probes, keys)
    ]
    nearest = {
        probe: min((levenshtein(probe, key), key) for key in keys) for probe in probes
    }
    expected = [
        (prefix + probe, distance, prefix + key)
        for probe, (distance, key) in nearest.items()
        if distance <= 2
    ]
    assert_same_rows(find_nearest_keys(*dfs), expected)


def test_candidate_count_is_linear_for_two_character_names(spark, monkeypatch):
    original_pair_up = edit_distance._pair_up
    candidate_counts = []

    def pair_up_spy(*dfs):
        candidate_counts.append(original_pair_up(*dfs).count())
        return original_pair_up(*dfs)

    monkeypatch.setattr(edit_distance, "_pair_up", pair_up_spy)
    codes = random.Random(7).sample(range(2_000**2), 2_000)
    names = [
        "".join(chr(0x4E00 + offset) for offset in divmod(code, 2_000))
        for code in codes
    ]
    probes = [*names[:1_000], "", names[1_000][0], "abc", f"a{names[1_001]}b"]
    keys = names[1_000:]
    dfs = [
        spark.createDataFrame([(name,) for name in side], "name string")
        for side in (probes, keys)
    ]
    nearest = [
        (probe, *min((levenshtein(probe, key), key) for key in keys))
        for probe in probes
    ]
    assert_same_rows(
        find_nearest_keys(*dfs), [match for match in nearest if match[1] <= 2]
    )
    assert sum(candidate_counts) < 20 * len(names)


def test_all_two_edit_variants_are_matched(spark):
    def generate_edits(name: str) -> set[str]:
        edits = itertools.product(range(len(name) + 1), ("", "#"), (0, 1))
        return {
            name[:pos] + inserted + name[pos + removed :]
            for pos, inserted, removed in edits
        }

    keys = ["ab", "cdefghi", "jklmnopqrstuv"]
    variants = {
        edit2: key
        for key in keys
        for edit1 in generate_edits(key)
        for edit2 in generate_edits(edit1)
        if edit2 != key
    }
    dfs = [
        spark.createDataFrame([(name,) for name in side], "name string")
        for side in (variants, keys)
    ]
    assert_same_rows(
        find_nearest_keys(*dfs),
        [(probe, levenshtein(probe, key), key) for probe, key in variants.items()],
    )


def test_one_edit_edges_connect_exactly_the_names_within_one_edit(spark, monkeypatch):
    monkeypatch.setattr(edit_distance, "_BLOCK", 3)
    names = generate_random_names(5, 250, 8)
    edges = to_tuples(
        build_one_edit_edges(
            spark.createDataFrame(enumerate(names), "id bigint, name string"),
            "id",
            "name",
        )
    )
    assert all(levenshtein(names[high], names[low]) == 1 for high, low in edges)
    neighbourhoods = [
        {node} | {low for high, low in edges if high == node}
        for node in range(len(names))
    ]
    for a, b in itertools.combinations(range(len(names)), 2):
        assert (
            levenshtein(names[a], names[b]) > 1 or neighbourhoods[a] & neighbourhoods[b]
        )


@pytest.mark.parametrize("structure", [0.0, 1.0], ids=["noise", "hidden factors"])
def test_approximate_neighbours_are_within_tolerance_with_many_duplicate_points(
    spark, structure
):
    rng = np.random.default_rng(6)
    signal = rng.normal(size=(6000, 3)) @ rng.normal(size=(3, 20))
    vectors = np.rint(structure * signal + rng.normal(size=signal.shape))
    vectors[:2000] = vectors[0]
    rows = [(str(i), vector) for i, vector in enumerate(vectors.astype(int).tolist())]
    points = spark.createDataFrame(rows, "name string, vector array<int>")
    result = np.array(to_tuples(find_nearest_neighbours(points, 5)), dtype=float)
    names = result[:, 0].astype(int)
    neighbours = result[:, 2].astype(int)
    distances = result[:, 3]

    sq_norms = (vectors**2).sum(axis=1)
    kth_distances = np.sqrt(
        np.partition(sq_norms[:, None] + sq_norms - 2 * vectors @ vectors.T, 5)[:, 5]
    )
    assert (np.bincount(names) == 5).all() and (names != neighbours).all()
    assert len(set(zip(names, neighbours))) == len(result)
    assert np.allclose(
        distances, np.linalg.norm(vectors[names] - vectors[neighbours], axis=1)
    )
    assert (distances <= 1.1 * kth_distances[names]).mean() >= 0.9


def test_neighbour_search_raises_when_accuracy_check_fails(spark, monkeypatch):
    monkeypatch.setattr("gradestar.operators.neighbours._BLOCK_SIZE", 8)
    monkeypatch.setattr("gradestar.operators.neighbours._CURVES_PER_PASS", (1, 1))
    noise = np.random.default_rng(8).integers(-9, 9, (1_000, 20)).tolist()
    points = spark.createDataFrame(
        zip(map(str, range(1_000)), noise), "name string, vector array<int>"
    )
    with pytest.raises(SearchFailedError, match="after 2 curves"):
        find_nearest_neighbours(points, 5)

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradestar.llm import batches, jaccard
from gradestar.llm.arrays import lengths_to_offsets
from gradestar.llm.divide_skip import InvertedIndex, merge_skip
from gradestar.llm.jaccard import JaccardJoin
from gradestar.llm.linking import find_connected_components
from gradestar.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from gradestar.llm.routing import route_to_cells, build_signature_postings
from gradestar.llm.shingles import build_shingle_sets
from gradestar.llm.tiles import BlockSize, search_tiles
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    query_sample,
    random_words,
    substitute_words,
)
from tests.support import assert_same_rows


def shingles(text: str | None, width: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def jaccard_similarity(left: frozenset, right: frozenset) -> Fraction:
    return Fraction(overlap := len(left & right), len(left) + len(right) - overlap or 1)


def brute_force_groups(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    sets = [shingles(text, width) for _, text in rows]
    group_ids = list(range(len(rows)))
    for left, right in combinations(range(len(rows)), 2):
        if group_ids[left] != group_ids[right] and jaccard_similarity(
            sets[left], sets[right]
        ) >= Fraction(threshold):
            group_ids = [
                group_ids[left] if group == group_ids[right] else group
                for group in group_ids
            ]
    ids_by_group = defaultdict(list)
    for (doc_id, _), group in zip(rows, group_ids):
        ids_by_group[group] += [] if doc_id is None else [doc_id]
    return [
        (row[0], len(shingle_set), min(ids_by_group[group], default=None))
        for row, shingle_set, group in zip(rows, sets, group_ids)
    ]


def make_near_duplicates(seed: int, sizes: list[int], members: int) -> list[tuple]:
    """Generate near-duplicate clusters by applying small random edits, so many pairs fall close to any threshold."""
    rng, texts = random.Random(seed), []
    for size in sizes:
        cluster = [random_words(rng, size)]
        for _ in range(members):
            words = list(rng.choice(cluster))
            for _ in range(rng.randint(0, 1 + size // 40)):
                pos = rng.choice([len(words), rng.randint(0, len(words))])
                words[pos : pos + rng.randint(0, 2)] = random_words(
                    rng, rng.randint(0, 2)
                )
            cluster.append(words)
        texts += [
            rng.choice(" \n\t").join(words).replace("w1", rng.choice(["w1", "W1"]))
            for words in cluster
        ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 12)), st.integers(1, 4)), max_size=8),
    st.integers(1, 9),
)
def test_merge_skip_returns_values_meeting_min_weight(posting_lists, min_weight):
    values = [value for members, _ in posting_lists for value in sorted(members)]
    slices = pairwise(
        lengths_to_offsets(
            np.array([len(members) for members, _ in posting_lists], int)
        ).tolist()
    )
    totals = sum(
        (Counter(dict.fromkeys(members, weight)) for members, weight in posting_lists),
        Counter(),
    )
    merged = merge_skip(
        values,
        [(*bounds, weight) for bounds, (_, weight) in zip(slices, posting_lists)],
        min_weight,
    )
    assert list(merged) == sorted(
        item for item in totals.items() if item[1] >= min_weight
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.integers(1, 10),
)
def test_inverted_index_matches_brute_force(sets, threshold_tenths):
    hashes = np.array(
        [value for members in sets for value in sorted(members)], np.uint64
    )
    index = InvertedIndex(hashes, lengths_to_offsets(np.array(list(map(len, sets)))))
    threshold = Fraction(threshold_tenths, 10)
    for query, members in enumerate(sets):
        actual = zip(*index.similar(query, threshold, np.ones(query, bool)))
        expected_ids = [
            set_id
            for set_id in range(query)
            if jaccard_similarity(members, sets[set_id]) >= threshold
        ]
        assert list(actual) == [
            (set_id, len(members & sets[set_id])) for set_id in expected_ids
        ]


@pytest.mark.parametrize(
    "threshold", [Fraction(text) for text in ("0.3", "0.8", "0.9", "1")]
)
def test_signature_overlap_of_similar_sets_exceeds_max_skips(threshold):
    texts = [
        text
        for _, text in make_near_duplicates(
            1, [1, 3, 8, 10, 16, 17, 33, 64, 130], members=25
        )
    ]
    sets = build_shingle_sets(pa.array(texts), 2)
    signatures = defaultdict(lambda: defaultdict(set))
    for signature, key, max_skips in build_signature_postings(sets, threshold).tolist():
        signatures[key][max_skips].add(signature)
    keyed_sets = zip([shingles(text, 2) for text in texts], sets.keys())
    for (left, left_key), (right, right_key) in combinations(keyed_sets, 2):
        if jaccard_similarity(left, right) >= threshold:
            assert any(
                len(left_signatures & right_signatures)
                > max(left_max_skips, right_max_skips)
                for left_max_skips, left_signatures in signatures[left_key].items()
                for right_max_skips, right_signatures in signatures[right_key].items()
            )


@pytest.mark.parametrize(
    "width, threshold, blocks", [(3, "0.9", BlockSize()), (5, "0.8", BlockSize(sets=3))]
)
def test_groups_match_brute_force(spark, monkeypatch, width, threshold, blocks):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 10_000)
    rows = [
        *make_near_duplicates(2, [2, 9, 20, 33, 66, 130, 260], members=50),
        *EDGE_CASE_ROWS,
        (None, "word"),
    ]
    groups = JaccardJoin(
        make_documents_df(spark, rows), width, float(threshold), blocks
    ).groups()
    assert_same_rows(groups, brute_force_groups(rows, width, threshold))


def test_equivalence_class_pairs_match_brute_force(spark, as_if_large):
    rows = make_near_duplicates(3, [12, 40, 100], members=30)
    join = JaccardJoin(
        make_documents_df(spark, rows),
        width=2,
        threshold=0.75,
        blocks=BlockSize(sets=8),
    )
    class_ids = {}
    for doc_id, text in rows:
        class_ids.setdefault(shingles(text, 2), doc_id)
    assert_same_rows(
        join.membership(),
        [(doc_id, class_ids[shingles(text, 2)]) for doc_id, text in rows],
    )
    pairs = [
        (class_ids[a], class_ids[b], float(jaccard_similarity(a, b)))
        for a, b in combinations(class_ids, 2)
    ]
    assert_same_rows(join.pairs(), [pair for pair in pairs if pair[2] >= 0.75])


@pytest.mark.parametrize(
    "slots", [1, 6], ids=["all linked", "linked only where the same slot was filled"]
)
def test_template_skew_keeps_tiles_small_and_work_linear(spark, monkeypatch, slots):
    tile_sizes = []

    def search_tiles_spy(tiles, *args):
        tile_sizes.extend(
            size
            for *_, size in tiles.groupBy("cell", "query_block", "block")
            .count()
            .collect()
        )
        return search_tiles(tiles, *args)

    monkeypatch.setattr(jaccard, "search_tiles", search_tiles_spy)
    template = random_words(random.Random(4), 70)
    rows = [
        (i, " ".join(substitute_words(template, [10 + i % slots * 10], f"name{i}_")))
        for i in range(3_000)
    ]
    groups = JaccardJoin(
        make_documents_df(spark, rows), blocks=BlockSize(sets=32)
    ).groups()
    assert_same_rows(
        groups.groupBy("component_id").count(),
        [(component_id, 3_000 // slots) for component_id in range(slots)],
    )
    assert max(tile_sizes) < 60 and sum(tile_sizes) < 15 * len(rows)


def test_template_variant_groups_match_brute_force(spark):
    rng = random.Random(8)
    template = random_words(rng, 30)
    substitutions = [
        rng.sample(range(0, 30, 3), rng.choice([2, 2, 3, 3, 3])) for _ in range(500)
    ] + [[0], [15]]
    rows = [
        (i, " ".join(substitute_words(template, positions, f"name{i}_")))
        for i, positions in enumerate(substitutions)
    ]
    expected = brute_force_groups(rows, 2, "0.78")
    assert 20 < len({component_id for *_, component_id in expected}) < 480
    assert_same_rows(
        JaccardJoin(
            make_documents_df(spark, rows), 2, 0.78, BlockSize(sets=40)
        ).groups(),
        expected,
    )


def test_shared_boilerplate_routes_few_documents_to_cells(spark):
    rng = random.Random(5)
    boilerplate = random_words(rng, 60)
    rows = [
        (doc_id, " ".join(boilerplate + random_words(rng, 60)))
        for doc_id in range(1_000)
    ]
    assert (
        route_to_cells(
            make_documents_df(spark, rows), 3, Fraction("0.9"), total_shingles=118_000
        ).count()
        < 10
    )


def test_deduplication_keeps_one_row_per_group(spark):
    words = random_words(random.Random(6), 200)
    near_duplicates = [
        (7, " ".join(words)),
        (3, " ".join(substitute_words(words, [50]))),
        (None, " ".join(words).upper()),
    ]
    deduplicated = JaccardJoin(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *near_duplicates, (9002, "")])
    ).deduplicated()
    assert_same_rows(
        deduplicated,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in [*set(EDGE_CASE_ROWS), near_duplicates[1], (9002, "")]
        ],
    )


def test_empty_input(spark):
    join = JaccardJoin(make_documents_df(spark, []))
    assert join.groups().isEmpty() and join.pairs().isEmpty()


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(7).sample(range(300), 300)
    edges = [
        (max(edge), min(edge)) for edge in [*pairwise(chain), (500, 501), (501, 500)]
    ]
    components = find_connected_components(
        spark.createDataFrame(edges, "high bigint, low bigint"), links_per_task=40
    )
    assert_same_rows(components, [*((node, 0) for node in range(1, 300)), (501, 500)])


def test_sample_corpus_groups_match_reference_sql(spark, medium_dir):
    assert_same_rows(
        near_duplicate_groups(spark, medium_dir),
        query_sample(medium_dir, NEAR_DUPLICATE_GROUPS_SQL),
    )


def test_link_counts_match_brute_force_with_duplicates_and_skewed_cells(spark):
    rows = make_near_duplicates(7, [3, 60, 200], 20)
    rows += [(1_000 + i, rows[i % 3][1]) for i in range(40)] + EDGE_CASE_ROWS
    sets = [shingles(text, 3) for _, text in rows]
    counts = Counter()
    for left, right in combinations(range(len(rows)), 2):
        if jaccard_similarity(sets[left], sets[right]) >= Fraction("0.8"):
            counts.update([left, right])
    join = JaccardJoin(make_documents_df(spark, rows), 3, 0.8, BlockSize(sets=6))
    assert_same_rows(
        join.link_counts(), [(doc_id, counts[i]) for i, (doc_id, _) in enumerate(rows)]
    )

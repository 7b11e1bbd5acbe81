"""Exact similarity joins for names within edit distance one or two, without an all-pairs comparison.

An edit inserts, deletes or substitutes one code point. Both operators mask part of each name and join on
a hash of the remainder.
"""

from collections.abc import Callable
from functools import reduce
from itertools import combinations, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradestar.functions.expressions import struct_array_literal, evaluate_once
from gradestar.operators.joins import skew_safe_join
from gradestar.operators.spreading import repartition_if_small
from gradestar.scratch import checkpoint

MAX_EDITS = 2

# Number of segments per key. Two edits affect at most two of them.
_NUM_SEGMENTS = 5

# A bucket is split further if both its probe count and its key count exceed this threshold.
_CROWDED = 16

# Long names are hashed in blocks of this length to avoid rehashing the whole name at every position.
_BLOCK = 512


def build_one_edit_edges(names: DataFrame, node_column: str, name: str) -> DataFrame:
    """Build ``(high, low)`` edges between node ids that transitively connect exactly the names one edit apart.

    Names that share a pattern are all one edit from each other, so it is enough to link each to the group's
    minimum id. Group size is bounded by the size of the alphabet.
    """
    patterns = _one_edit_patterns(names, name, label=node_column)
    min_id = F.min("label").over(Window.partitionBy("upper", "lower"))
    return (
        patterns.select("label", min_id)
        .toDF("high", "low")
        .filter("high > low")
        .distinct()
    )


def find_nearest_keys(probes: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the nearest ``key`` and its ``distance`` for each ``probe`` with a match within two edits.

    Ties are broken by key order. Each input must be a single column of distinct names, and the two must be
    disjoint. Both are read several times.

    Names that match outside two segments share a bucket, and small buckets are joined directly. In an oversized
    bucket (caused by a long common prefix, for example), probes with a key one edit away are matched without
    generating all pairs. The search repeats for the remaining probes, re-segmented where the bucket's keys differ.
    A bucket that still can't be split is joined on wildcard patterns, keeping only the minimum key per pattern.
    """
    probes, keys = _segment_evenly(probes, MAX_EDITS), _segment_evenly(keys, 0)
    candidates = []
    while True:
        sides = _assign_buckets(probes, MAX_EDITS), _assign_buckets(keys, 0)
        oversized = checkpoint(_find_oversized_buckets(*sides))
        if oversized.isEmpty():
            candidates.append(_pair_up(*sides))
            break
        candidates.append(
            _pair_up(
                *(
                    skew_safe_join(
                        side, oversized, ["bucket"], "anti", salt_by=["name"]
                    )
                    for side in sides
                )
            )
        )
        probes, keys = (_members(side, oversized) for side in sides)
        one_edit_matches = checkpoint(
            _find_first_matching_keys(probes, keys, _one_edit_patterns)
        )
        probes = probes.join(one_edit_matches, F.col("name") == F.col("probe"), "anti")
        unsplittable = (side.filter("NOT divisible") for side in (probes, keys))
        candidates += [
            one_edit_matches,
            _find_first_matching_keys(*unsplittable, _two_edit_patterns),
        ]
        probes, keys = _segment_by_key_variation(
            probes.filter("divisible"), keys.filter("divisible")
        )

    pairs = reduce(DataFrame.union, candidates).distinct()
    matches = pairs.withColumn(
        "distance", evaluate_once(F.levenshtein("probe", "key", MAX_EDITS))
    ).filter("distance >= 0")
    return (
        matches.groupBy("probe")
        .agg(F.min(F.struct("distance", "key")).alias("best"))
        .select("probe", "best.*")
    )


def _one_edit_patterns(names: DataFrame, name: str, label: str) -> DataFrame:
    """Return each name's ``label`` with a 128-bit hash per pattern: prefix, gap of at most one character, suffix."""
    blocks = (
        repartition_if_small(names, name)
        .select(
            F.col(label).alias("label"),
            F.col(name).alias("name"),
            F.expr("explode(array(0, 1)) AS gap"),
        )
        .filter("length(name) >= gap")
        .selectExpr("*", f"explode(sequence(0, length(name) - gap, {_BLOCK})) AS start")
    )
    context_hash = _hash128(
        f"start, substr(name, 1, start), substr(name, start + {_BLOCK} + gap + 1)"
    )
    positions = blocks.selectExpr(
        "label",
        "gap",
        f"substr(name, start + 1, {_BLOCK} + gap) AS block",
        f"{context_hash} AS outside",
    ).selectExpr(
        "*", f"explode(sequence(0, least(length(block) - gap, {_BLOCK - 1}))) AS cut"
    )
    pattern_hash = _hash128(
        "outside, cut, substr(block, 1, cut), substr(block, cut + gap + 1)"
    )
    return positions.selectExpr("label", f"{pattern_hash} AS pattern").select(
        "label", "pattern.*"
    )


def _two_edit_patterns(names: DataFrame, name: str, label: str) -> DataFrame:
    """Like :func:`_one_edit_patterns`, but with two gaps. Names within two edits share at least one pattern."""
    gaps = F.inline(
        struct_array_literal(product((0, 1), repeat=2), "first_gap int, second_gap int")
    )
    positions = (
        names.select(F.col(label).alias("label"), F.col(name).alias("name"), gaps)
        .filter("length(name) >= first_gap + second_gap")
        .selectExpr(
            "*", "explode(sequence(0, length(name) - first_gap - second_gap)) AS first"
        )
        .selectExpr(
            "*",
            "explode(sequence(0, length(name) - first_gap - second_gap - first)) AS middle",
        )
    )
    pattern_hash = _hash128(
        "first, middle, substr(name, 1, first), substr(name, first + first_gap + 1, middle),"
        " substr(name, first + first_gap + middle + second_gap + 1)"
    )
    return positions.selectExpr("label", f"{pattern_hash} AS pattern").select(
        "label", "pattern.*"
    )


def _hash128(sql_args: str) -> str:
    return f"struct(xxhash64(1, {sql_args}) AS upper, xxhash64(2, {sql_args}) AS lower)"


def _find_first_matching_keys(
    probes: DataFrame, keys: DataFrame, pattern_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Match each probe to the minimum key that shares one of its patterns."""
    probe_patterns, key_patterns = (
        pattern_fn(side.select("name").distinct(), "name", "name")
        for side in (probes, keys)
    )
    min_keys = key_patterns.groupBy("upper", "lower").agg(F.min("label").alias("key"))
    matches = probe_patterns.join(min_keys.hint("merge"), ["upper", "lower"])
    return matches.groupBy(F.col("label").alias("probe")).agg(F.min("key").alias("key"))


def _segment_evenly(names: DataFrame, max_edits: int) -> DataFrame:
    """Compute evenly spaced segment boundaries (``cuts``) for each name and key length it could match."""
    lengths = f"explode(sequence(greatest(length(name) - {max_edits}, 0), length(name) + {max_edits})) AS key_length"
    boundaries = ", ".join(
        f"int({i} * key_length DIV {_NUM_SEGMENTS})" for i in range(_NUM_SEGMENTS + 1)
    )
    with_lengths = repartition_if_small(names.toDF("name"), "name").selectExpr(
        "name", lengths
    )
    return with_lengths.selectExpr(
        "name", "0L AS crowd", f"array({boundaries}) AS cuts"
    )


def _segment_by_key_variation(probes: DataFrame, keys: DataFrame) -> list[DataFrame]:
    """Compute boundaries (``cuts``) per key group (``crowd``) that balance variation across segments.

    A position's variation is the number of keys that differ from its most common character.
    """
    char_counts = (
        keys.select("crowd", F.posexplode(F.split("name", "")))
        .groupBy("crowd", "pos", "col")
        .count()
    )
    positions = char_counts.groupBy("crowd", "pos").agg(
        (F.sum("count") - F.max("count")).alias("weight")
    )
    window = Window.partitionBy("crowd")
    cumulative_share = (
        F.sum("weight").over(window.orderBy("pos")) - F.col("weight") / 2
    ) / F.sum("weight").over(window)
    boundaries = [
        *(F.count_if(F.col("share") < i / _NUM_SEGMENTS) for i in range(_NUM_SEGMENTS)),
        F.count("*"),
    ]
    boundaries_df = (
        positions.withColumn("share", cumulative_share)
        .groupBy("crowd")
        .agg(F.array(*boundaries).cast("array<int>").alias("cuts"))
    )
    boundaries_df = checkpoint(boundaries_df)
    return [
        skew_safe_join(side, boundaries_df, ["crowd"], "inner", salt_by=["name"])
        for side in (probes, keys)
    ]


def _generate_masks(max_edits: int) -> list[tuple[int, ...]]:
    """List every two-segment mask of a key, aligned to a name up to ``max_edits`` edits away.

    The masked ranges span segment boundaries ``a`` to ``b`` and ``c`` to ``d``; adjacent segments form a single
    range. Edits offset the text between the ranges by ``shift`` and the text after them by ``growth``.
    """
    edit_offsets = range(-1, 2) if max_edits else [0]
    masks = []
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        if second == first + 1:
            boundaries = (first, first, first, second + 1)
            offsets = [(0, growth) for growth in range(-max_edits, max_edits + 1)]
        else:
            boundaries = (first, first + 1, second, second + 1)
            offsets = [
                (shift, shift + extra_shift)
                for shift in edit_offsets
                for extra_shift in edit_offsets
            ]
        masks += [boundaries + offset for offset in offsets]
    return masks


def _assign_buckets(names: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per name and applicable mask, hashing the unmasked text into a ``bucket``."""
    masks = struct_array_literal(
        _generate_masks(max_edits), "a int, b int, c int, d int, shift int, growth int"
    )
    is_applicable = (
        f"growth = length(name) - cuts[{_NUM_SEGMENTS}]"
        " AND cuts[a] <= cuts[b] + shift AND cuts[c] + shift <= cuts[d] + growth"
    )
    unmasked_parts = (
        "substr(name, 1, cuts[a]), substr(name, cuts[b] + shift + 1, cuts[c] - cuts[b]),"
        " substr(name, cuts[d] + growth + 1)"
    )
    masked = names.select("*", F.inline(masks)).filter(is_applicable)
    return masked.selectExpr(
        "name",
        "crowd",
        f"xxhash64(crowd, cuts[{_NUM_SEGMENTS}], a, d, {unmasked_parts}) AS bucket",
    )


def _find_oversized_buckets(
    probe_buckets: DataFrame, key_buckets: DataFrame
) -> DataFrame:
    """Find buckets too large to join directly. Buckets with the same keys get the same ``new_crowd`` group id.

    A bucket that still holds its entire key group isn't ``divisible``: its keys differ in little more than two
    characters. It is oversized only if a name would have more candidate pairs than two-edit patterns.
    """
    key_stats = key_buckets.groupBy("bucket", "crowd").agg(
        F.count("*").alias("keys"),
        F.bit_xor(F.xxhash64("name")).alias("new_crowd"),
        (2 * F.pow(F.max(F.length("name")) + 1, 2)).alias("patterns"),
    )
    large_buckets = key_stats.filter(F.col("keys") > _CROWDED).withColumn(
        "divisible", F.col("new_crowd") != F.col("crowd")
    )
    probe_counts = (
        probe_buckets.groupBy("bucket")
        .agg(F.count("*").alias("probes"))
        .filter(F.col("probes") > _CROWDED)
    )
    oversized = large_buckets.join(probe_counts, "bucket").filter(
        "divisible OR least(probes, keys) > patterns"
    )
    return oversized.select("bucket", "new_crowd", "divisible")


def _members(buckets: DataFrame, oversized: DataFrame) -> DataFrame:
    members = skew_safe_join(buckets, oversized, ["bucket"], "inner", salt_by=["name"])
    return repartition_if_small(
        checkpoint(
            members.select(
                "name", F.col("new_crowd").alias("crowd"), "divisible"
            ).distinct()
        ),
        "name",
    )


def _pair_up(probe_buckets: DataFrame, key_buckets: DataFrame) -> DataFrame:
    probes = probe_buckets.select("bucket", F.col("name").alias("probe"))
    keys = key_buckets.select("bucket", F.col("name").alias("key"))
    # Force a sort-merge join: Spark's size estimates ignore that both sides were exploded, so it might broadcast one.
    return probes.join(keys.hint("merge"), "bucket").drop("bucket")

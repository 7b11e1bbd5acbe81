"""Group twins: equal-sized sets that differ only in shingles unique to each, such as pages from one template.

Twins have the same similarity to every other set, so the similarity search needs only one representative per group.
The number of groups depends on the template, not on how many pages were generated from it.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradestar.llm.arrays import utf8_bytes
from gradestar.operators.joins import skew_safe_join


def group_twin_nodes(sets_df: DataFrame) -> DataFrame:
    """Return the twin group key (``kind``), ``size`` and ``own`` for each ``node``, based on its ``shingles``.

    ``own`` is the number of shingles that occur in no other input set.
    """

    def unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_bytes(batch["shingles"])
            yield batch.set_column(
                1,
                "shingles",
                pa.ListArray.from_arrays(offsets // 8, data.view(np.int64)),
            )

    unpacked_df = sets_df.select("node", "shingles").mapInArrow(
        unpack_shingles, "node bigint, shingles array<bigint>"
    )
    by_shingle = unpacked_df.select(
        "node", F.explode("shingles").alias("digest")
    ).groupBy("digest")
    unique_shingles_df = by_shingle.agg(
        F.min("node").alias("node"), F.count("*").alias("own")
    ).filter("own = 1")
    # A set's digest is the XOR of its shingles, so XORing in its unique shingles again leaves only the shared ones.
    digests_df = unique_shingles_df.unionByName(
        sets_df.select("node", "digest", "size"), allowMissingColumns=True
    )
    totals_df = digests_df.groupBy("node").agg(
        F.bit_xor("digest").alias("shared"), F.max("size"), F.count("own")
    )
    return (
        totals_df.toDF("node", "shared", "size", "own")
        .withColumn("kind", F.xxhash64("shared", "size"))
        .drop("shared")
    )


def build_twin_links(
    twins_df: DataFrame, links_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Link twins to their group's lowest node if they meet the Jaccard ``threshold`` or any is in ``links_df``."""
    endpoints_df = links_df.select(
        F.explode(F.array("high", "low")).alias("node"), F.lit(True).alias("linked")
    )
    is_similar = (F.col("size") - F.col("own")) * threshold.denominator >= F.expr(
        "size + own"
    ) * threshold.numerator
    groups = twins_df.join(endpoints_df, "node", "left").groupBy("kind")
    roots_df = groups.agg(
        F.min("node").alias("low"),
        F.bool_or(is_similar | F.col("linked")).alias("joined"),
    ).filter("joined")
    members_df = skew_safe_join(twins_df, roots_df, ["kind"], "inner", salt_by=["node"])
    return members_df.select(F.col("node").alias("high"), "low").filter("high > low")

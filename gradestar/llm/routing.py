"""Route shingle sets to cells (candidate groups) so that any two similar sets share at least one cell.

The shingle hash space is partitioned into ranges, and a set's shingles within one range form a signature. Two sets
that differ in at most H shingles differ in at most H signatures, so their H + 1 rarest signatures must overlap
(prefix filtering). There is no sampling and there are no false negatives. A set with more than H signatures unique
to it is pruned, which eliminates almost every document that has no near-duplicate. Boilerplate lines and passages
only produce frequent signatures, which are skipped.

Signatures are comparable only under the same partitioning, so the number of ranges depends on the size class (the
bit length of the size) of the smaller set in a pair. Each set emits signatures for every size class in which it
could have a match.
"""

from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradestar.llm.arrays import (
    binary_rows,
    mix64,
    offsets_to_row_ids,
    run_starts,
    utf8_bytes,
)
from gradestar.llm.batches import map_text_chunks
from gradestar.llm.shingles import ShingleSets, build_shingle_sets
from gradestar.operators.joins import with_group_aggregates
from gradestar.scratch import stage
from gradestar.session import get_shuffle_partitions

# ``spare`` is the number of the set's signatures that can be skipped in this size class.
_POSTING_DTYPE = np.dtype(
    [("signature", np.int64), ("set_key", np.int64), ("spare", np.int32)]
)

# Hash ranges per allowed difference, plus extra ranges for short texts. More ranges let more signatures be skipped.
_PARTS_PER_DIFFERENCE = Fraction(3, 2)
_EXTRA_PARTS = 8
_SHINGLES_PER_BUCKET = 2**21


def route_to_cells(
    docs: DataFrame, width: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return the distinct (``set_key``, ``cell``) assignments.

    A signature's cell id is the minimum key of the sets that contain it, so the many signatures shared by a group
    of near-duplicates map to only a few cells.
    """
    shared_postings = stage(
        _find_shared_signatures(docs, width, threshold, total_shingles).distinct()
    )
    aggregates = {"holders": F.count("*"), "cell": F.min("set_key")}
    with_counts = with_group_aggregates(
        shared_postings, ["signature"], aggregates, salt_by=["set_key"]
    )
    frequency_window = Window.partitionBy("set_key", "spare").orderBy(
        F.desc("holders"), "signature"
    )
    ranked = with_counts.repartition("set_key").withColumn(
        "place", F.row_number().over(frequency_window)
    )
    return ranked.filter("place > spare").select("set_key", "cell").distinct()


def build_signature_postings(sets: ShingleSets, threshold: Fraction) -> np.ndarray:
    """Build signature postings for every distinct, non-empty set in each of its size classes."""
    _, unique_indices = np.unique(sets.keys(), return_index=True)
    sizes = sets.sizes[unique_indices]
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    postings = [np.empty(0, _POSTING_DTYPE)]
    for size_class in range(1, int(sizes.max(initial=0)).bit_length() + 1):
        in_class = (min_match_sizes < 1 << size_class) & (
            sizes >= 1 << (size_class - 1)
        )
        if in_class.any():
            postings.append(
                _build_size_class_postings(
                    sets.take(unique_indices[in_class]), size_class, threshold
                )
            )
    return np.concatenate(postings)


def _build_size_class_postings(
    sets: ShingleSets, size_class: int, threshold: Fraction
) -> np.ndarray:
    class_max_size = (1 << size_class) - 1
    num_ranges = (
        ceil(_PARTS_PER_DIFFERENCE * class_max_size * (1 - threshold) / threshold)
        + _EXTRA_PARTS
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_sizes = np.where(
        sets.sizes > class_max_size,
        class_max_size,
        sets.sizes * denominator // numerator,
    )
    max_differences = (
        (sets.sizes + max_match_sizes)
        * (denominator - numerator)
        // (denominator + numerator)
    )

    set_ids = offsets_to_row_ids(sets.bounds)
    starts = run_starts(
        set_ids * num_ranges
        + ((sets.hashes >> 32) * np.uint64(num_ranges) >> 32).astype(np.int64)
    )
    hash_sums = np.add.reduceat(sets.hashes, starts)
    set_ids = set_ids[starts]
    num_skippable = np.bincount(set_ids) - max_differences - 1
    # Similar sets with very few non-empty ranges could differ in all of them, so they share a sentinel signature.
    sparse_ids = np.flatnonzero(num_skippable < 0)
    hash_sums = np.append(hash_sums, np.zeros(len(sparse_ids), np.uint64))
    set_ids = np.append(set_ids, sparse_ids)

    postings = np.empty(len(set_ids), _POSTING_DTYPE)
    postings["signature"] = mix64(hash_sums + np.uint64(size_class)).view(np.int64)
    postings["set_key"] = sets.keys()[set_ids]
    postings["spare"] = np.maximum(num_skippable, 0)[set_ids]
    return postings


def _find_shared_signatures(
    docs: DataFrame, width: int, threshold: Fraction, total_shingles: int
) -> DataFrame:
    """Return postings whose signature occurs in multiple sets. The rest are shuffled only once, as packed binary."""
    num_buckets = max(
        4 * get_shuffle_partitions(docs.sparkSession),
        total_shingles // _SHINGLES_PER_BUCKET,
    )

    def bucket_postings(chunk: pa.RecordBatch) -> list:
        postings = build_signature_postings(
            build_shingle_sets(chunk["text"], width), threshold
        )
        first_postings, locally_shared = _get_first_and_shared_postings(postings)
        # To limit skew, each chunk sends one posting to a signature's own bucket, regardless of its frequency.
        # Postings already known to be shared within the chunk are bucketed with a per-chunk salt.
        salt = postings["set_key"].sum()
        bucket_ids = (
            np.concatenate(
                [first_postings["signature"], locally_shared["signature"] ^ salt]
            )
            % num_buckets
        )
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
        )
        bucketed = np.concatenate([first_postings, locally_shared]).take(order)
        starts = run_starts(bucket_ids[order])
        return [
            bucket_ids[order[starts]],
            binary_rows(bucketed, np.append(starts, len(bucketed))),
        ]

    def filter_shared_postings(bucket: pa.Table) -> pa.Table:
        data, _ = utf8_bytes(bucket["postings"].combine_chunks())
        _, shared_postings = _get_first_and_shared_postings(data.view(_POSTING_DTYPE))
        return pa.table(
            {name: shared_postings[name].copy() for name in _POSTING_DTYPE.names}
        )

    packed = map_text_chunks(
        docs.select("text"), bucket_postings, "bucket bigint, postings binary"
    )
    return packed.groupBy("bucket").applyInArrow(
        filter_shared_postings, "signature bigint, set_key bigint, spare int"
    )


def _get_first_and_shared_postings(
    postings: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one posting per signature, and all postings of signatures shared by distinct sets, both in input order."""
    order = np.argsort(postings["signature"])
    starts = run_starts(postings["signature"][order])
    set_keys = postings["set_key"][order]
    is_shared = np.minimum.reduceat(set_keys, starts) != np.maximum.reduceat(
        set_keys, starts
    )
    shared_indices = order[np.repeat(is_shared, np.diff(starts, append=len(set_keys)))]
    return postings.take(np.sort(order[starts])), postings.take(np.sort(shared_indices))

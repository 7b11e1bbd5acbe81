"""Detect benchmark passages in documents using spaced seeds, which tolerate some word substitutions.

A seed is the hash of the words at the 1 positions of a fixed mask; words at the 0 positions may differ. Benchmark
and corpus seeds are joined, and every hit is verified against its surrounding words. The masks are chosen so
that every overlap that would pass verification has a hit (Kucherov, Noe and Roytberg, 2005).

A Bloom filter prunes non-matching corpus seeds before the join. Its size is bounded, so any benchmark size works.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.functions.expressions import evaluate_once
from gradestar.llm.arrays import GOLDEN_RATIO_64
from gradestar.llm.batches import map_text_chunks
from gradestar.llm.corpus import document_key, join_on_document
from gradestar.llm.words import normalize_words, split_on_whitespace
from gradestar.operators.joins import skew_safe_join
from gradestar.scratch import stage

# The Bloom filter has about 16 words of 64 bits per seed, but at most 2**23 of them (64 MiB).
_BLOOM_FILTER_BITS = range(8, 24)
# Bit offsets of the three 6-bit fields of a seed that select its bits within a filter word.
_BLOOM_FILTER_PROBES = (8, 16, 24)


@dataclass(frozen=True)
class SpacedSeeds:
    """Matching parameters: an overlap is ``window`` aligned words with at most ``substitutions`` mismatches.

    A benchmark item too short for that must match in full. Items shorter than ``min_words`` never match, since
    they are common phrases rather than evidence of contamination.
    """

    masks: tuple[str, ...] = ("1101111", "1111011", "11000010111")
    window: int = 15
    substitutions: int = 3
    min_words: int = 8

    def __post_init__(self):
        if (
            not all(mask[0] == mask[-1] == "1" for mask in self.masks)
            or min(map(len, self.masks)) > self.min_words
        ):
            raise ValueError(
                "masks must begin and end with 1, and one must fit the shortest item"
            )
        if self.lead + self.window > 63:
            raise ValueError("the window is too long")
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for positions in combinations(range(self.window), self.substitutions):
            substitution_bits = sum(1 << position for position in positions)
            if all(shifted_mask & substitution_bits for shifted_mask in shifted_masks):
                raise ValueError(
                    f"the masks miss some windows with {self.substitutions} substitutions"
                )

    @property
    def lead(self) -> int:
        """The maximum offset of a seed, in words, from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the overlapping document spans: ``doc_id``, ``item_id``, ``start_word`` and ``end_word`` (exclusive).

    Words are lowercased runs of letters and digits, indexed from 0. There is one span per alignment of an item.
    """
    return _find_overlap_spans(docs, benchmark, seeds).select(
        "document.doc_id", "item_id", "start_word", "end_word"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``longest_overlap`` for each input row.

    Null, empty and short texts are never flagged, and an empty benchmark flags nothing. Each row is evaluated on
    its own text, even if IDs are null or duplicated. Only ``doc_id`` and ``text`` are read.
    """
    max_span_length = F.max(F.col("end_word") - F.col("start_word"))
    item_overlaps = (
        _find_overlap_spans(docs, benchmark, seeds)
        .groupBy("document", "item_id")
        .agg(max_span_length.alias("words"))
    )
    overlap_stats = item_overlaps.groupBy("document").agg(
        F.count("*").alias("n_items"), F.max("words").alias("longest_overlap")
    )
    docs_with_stats = docs.select(document_key().alias("document")).join(
        overlap_stats, "document", "left"
    )
    count_cols = [
        F.coalesce(name, F.lit(0)).alias(name)
        for name in ("n_items", "longest_overlap")
    ]
    return docs_with_stats.select(
        "document.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *count_cols,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents that :func:`flag_contaminated` would flag, preserving all columns."""
    return join_on_document(
        docs,
        _find_verified_hits(docs, benchmark, seeds).select("document").distinct(),
        "anti",
    )


def _find_overlap_spans(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    context_start = F.col("position") - seeds.lead
    span_start = context_start + F.expr("bit_count((matched & -matched) - 1)")
    span_end = context_start + F.length(F.bin("matched"))
    alignment = (F.col("position") - F.col("item_position")).alias("alignment")
    grouped_hits = _find_verified_hits(docs, benchmark, seeds).groupBy(
        "document", "item_id", alignment
    )
    return grouped_hits.agg(
        F.min(span_start).alias("start_word"), F.max(span_end).alias("end_word")
    )


def _find_verified_hits(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds
) -> DataFrame:
    """Return seed hits with ``matched``, a bitmask of the matching context words in windows that pass verification."""
    item_seeds = _generate_seed_rows(
        benchmark.select(
            F.col("item_id").cast("bigint").alias("owner"), "text"
        ).distinct(),
        seeds,
    )
    item_seeds = item_seeds.filter(F.col("words") >= seeds.min_words)
    item_seeds = stage(
        item_seeds.toDF(
            "item_id", "seed", "item_position", "item_words", "item_context"
        )
    )
    texts = docs.select(document_key().alias("owner"), "text")
    candidates = _generate_seed_rows(
        texts, seeds, _build_bloom_filter(item_seeds)
    ).withColumnRenamed("owner", "document")
    hits = skew_safe_join(
        candidates, item_seeds, ["seed"], "inner", salt_by=["document", "position"]
    )

    match_bits_sql = " + ".join(
        f"IF(context[{index}] = item_context[{index}] AND context[{index}] != 0, {1 << index}L, 0L)"
        for index in range(seeds.lead + seeds.window)
    )
    min_matches = F.least("item_words", F.lit(seeds.window - seeds.substitutions))

    def get_verified_bits(shift: int) -> Column:
        window_bits = F.col("agreeing").bitwiseAND(((1 << seeds.window) - 1) << shift)
        return F.when(F.bit_count(window_bits) >= min_matches, window_bits).otherwise(0)

    compared_hits = hits.withColumn("agreeing", evaluate_once(F.expr(match_bits_sql)))
    verified_bits = reduce(
        lambda left, right: left.bitwiseOR(right),
        map(get_verified_bits, range(seeds.lead + 1)),
    )
    return compared_hits.withColumn("matched", verified_bits).filter("matched != 0")


def _generate_seed_rows(
    texts: DataFrame, seeds: SpacedSeeds, bloom: Broadcast | None = None
) -> DataFrame:
    """Return a row per seed of each ``owner``'s text, with its context word hashes, zero-padded outside the text."""
    context_width = seeds.lead + seeds.window

    def extract_seeds(chunk: pa.RecordBatch) -> list:
        words, _ = normalize_words(split_on_whitespace(chunk["text"]))
        padded_hashes, row_starts = words.padded_hashes(gap=seeds.window)
        seeds_per_mask = [
            _compute_mask_seeds(padded_hashes, mask, bloom.value if bloom else None)
            for mask in seeds.masks
        ]
        positions, seed_hashes = map(np.concatenate, zip(*seeds_per_mask))
        row_ids = np.searchsorted(row_starts, positions, side="right") - 1
        short_hashes = (padded_hashes >> 32).astype(np.int32) | (padded_hashes != 0)
        context_hashes = sliding_window_view(short_hashes, context_width)[
            positions - seeds.lead
        ]
        context = pa.FixedSizeListArray.from_arrays(
            context_hashes.ravel(), context_width
        )
        return [
            chunk["owner"].take(row_ids),
            seed_hashes.view(np.int64),
            positions - row_starts[row_ids],
            words.counts[row_ids],
            context,
        ]

    key_type = texts.schema["owner"].dataType.simpleString()
    return map_text_chunks(
        texts,
        extract_seeds,
        f"owner {key_type}, seed bigint, position bigint, words bigint, context array<int>",
    )


def _compute_mask_seeds(
    padded_hashes: np.ndarray, mask: str, bloom: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the mask's seeds that fit within a text and pass the Bloom filter, if any."""
    seed_hashes = np.full(len(padded_hashes) - len(mask) + 1, int(mask, 2), np.uint64)
    for shift, bit in enumerate(mask):
        if bit == "1":
            seed_hashes *= GOLDEN_RATIO_64
            seed_hashes += padded_hashes[shift : shift + len(seed_hashes)]
    if bloom is None:
        positions = np.arange(len(seed_hashes))
    else:
        filter_words = bloom.take(
            (seed_hashes >> np.uint64(65 - len(bloom).bit_length())).view(np.int64)
        )
        positions = np.flatnonzero(filter_words)
        for probe in _BLOOM_FILTER_PROBES:
            positions = positions[
                filter_words[positions] >> (seed_hashes[positions] >> probe & 63) & 1
                == 1
            ]
    positions = positions[
        (padded_hashes[positions] != 0)
        & (padded_hashes[positions + len(mask) - 1] != 0)
    ]
    return positions, seed_hashes[positions]


def _build_bloom_filter(item_seeds: DataFrame) -> Broadcast:
    index_bits = min(
        max((16 * item_seeds.count()).bit_length(), _BLOOM_FILTER_BITS[0]),
        _BLOOM_FILTER_BITS[-1],
    )
    probe_bits_sql = " | ".join(
        f"shiftleft(1L, CAST(shiftright(seed, {probe}) & 63 AS INT))"
        for probe in _BLOOM_FILTER_PROBES
    )
    filter_words = (
        item_seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits))
        .agg(F.bit_or(F.expr(probe_bits_sql)))
        .toArrow()
    )
    bloom = np.zeros(1 << index_bits, np.uint64)
    bloom[filter_words[0].to_numpy()] = filter_words[1].to_numpy().view(np.uint64)
    return item_seeds.sparkSession.sparkContext.broadcast(bloom)

"""Pack tokenised documents into as few training sequences as possible.

Only the length histogram (at most ``capacity`` rows) is collected to the driver. The plan built from it assigns a slot
to the n-th piece of each length. Pieces are numbered by a distributed sort, so a frequent length doesn't cause skew.
"""

from collections.abc import Iterator, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradestar.functions.expressions import create_small_df
from gradestar.llm.packing_plan import Run, plan_sequences
from gradestar.operators.ordering import assign_row_numbers
from gradestar.scratch import stage

_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, copies int, first_sequence bigint, first_offset bigint"


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 256, small_share: float = 0.3
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``. Other columns are passed through, except that existing
    ``sequence_id`` and ``offset`` columns are overwritten. Duplicate rows are packed separately, and empty input
    gives empty output. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``. See ``packing_plan``
    for ``groups`` and ``small_share``.
    """
    pieces = stage(pieces)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    plan = plan_sequences(histogram, capacity, groups, small_share)
    slots = create_small_df(
        pieces.sparkSession, _iter_slots(plan, histogram), _SLOT_SCHEMA
    )

    piece_structs = pieces.select(F.struct("*").alias("row"))
    ranked = assign_row_numbers(
        piece_structs, ["row.length", "row.doc_id", "row.piece"], "rank", start=0
    )
    joined = ranked.join(
        F.broadcast(slots),
        F.expr("row.length = length AND rank >= first_rank AND rank < end_rank"),
    )
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV copies")
    offset = F.expr("first_offset + (rank - first_rank) % copies * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return joined.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with document ids and start offsets."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def _iter_slots(
    plan: list[Run], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row for each length in each run, with the rank range of its assigned pieces."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate((histogram[length] for length in lengths), initial=0))
    )
    first_sequence = 0
    for run in plan:
        offset = 0
        for length, copies in run.contents:
            first_rank = next_rank[length]
            next_rank[length] += copies * run.sequences
            yield length, first_rank, next_rank[length], copies, first_sequence, offset
            offset += copies * length
        first_sequence += run.sequences

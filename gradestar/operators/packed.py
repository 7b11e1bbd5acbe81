"""Bit-packed storage for report scores.

A report grades up to about fifty metrics. Unpivoting early would make every join, sort and window
process dozens of rows per report, each repeating the country and date. Instead, each score is encoded as
one octal digit of a ``bigint`` column, called a word, with 0 for "not rated": the grades C, blank and PC
are encoded as ``0o402``. Reports are shuffled in packed form and unpivoted last, if at all.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.functions.digits import (
    DIGIT_BITS,
    DIGITS_PER_WORD,
    HIGHEST_DIGIT,
    count_nonzero,
    digit_at,
    digit_sum,
    max_digit,
    mask_out_digits,
)
from gradestar.functions.expressions import (
    ALL_ROWS_FRAME,
    PRECEDING_ROWS_FRAME,
    nested_literal,
    struct_array_literal,
    evaluate_once,
    quote_identifier,
)
from gradestar.functions.grades import MetricFamily, Metric, score_grade
from gradestar.operators.joins import may_be_hot_key
from gradestar.scratch import checkpoint
from gradestar.session import get_shuffle_partitions

# Salt buckets per shuffle partition, used to split groups in the first pass of ``latest``.
_SALTS_PER_PARTITION = 8

_RECENCY_COLUMNS = ("report_date", "row_ord")


@dataclass(frozen=True)
class PackedWord:
    """A packed column of up to 21 metrics from one family, with the first in the most significant digit."""

    name: str
    family: MetricFamily
    metrics: tuple[Metric, ...]

    @property
    def shifts(self) -> range:
        """The bit offset of each metric's digit, counted from the least significant bit."""
        return range(DIGIT_BITS * (len(self.metrics) - 1), -1, -DIGIT_BITS)

    def cells(self) -> Column:
        """Select this word's metric columns from a wide sheet as a string array, aliased to the word's name."""
        cells_sql = ", ".join(
            f"string({quote_identifier(metric.column)})" for metric in self.metrics
        )
        return F.expr(f"array({cells_sql})").alias(self.name)

    def score(self) -> Column:
        """Score the grade array selected by :meth:`cells` and pack it into one word."""

        def append_digit(acc: Column, cell: Column) -> Column:
            return F.shiftleft(acc, DIGIT_BITS).bitwiseOR(
                score_grade(cell, self.family)
            )

        return F.aggregate(F.col(self.name), F.lit(0).cast("long"), append_digit)


def assign_words(metrics: Sequence[Metric]) -> tuple[PackedWord, ...]:
    """Assign metrics to as few words as possible. The metrics must already be grouped by family."""
    words = []
    for family, family_metrics in groupby(metrics, key=lambda metric: metric.family):
        if len(family.scale) > HIGHEST_DIGIT:
            raise ValueError(
                f"the scale of {family.type} has more than {HIGHEST_DIGIT} grades"
            )
        for chunk in batched(family_metrics, DIGITS_PER_WORD):
            words.append(PackedWord(f"scores_{len(words)}", family, chunk))
    return tuple(words)


def count_scores(word_names: Sequence[str]) -> Column:
    """Count the rated metrics in the given packed columns."""
    return F.expr(" + ".join(map(count_nonzero, word_names))).cast("long")


def drop_unrated(ratings_df: DataFrame) -> DataFrame:
    """Filter out unrated cells so that their placeholder score of 0 does not affect averages."""
    return ratings_df.filter(F.col("score_numeric") > 0)


@dataclass(frozen=True)
class PackedScores:
    """A DataFrame and the layout of its packed score columns."""

    rows: DataFrame
    words: tuple[PackedWord, ...]

    @property
    def metrics(self) -> list[Metric]:
        return [metric for word in self.words for metric in word.metrics]

    @property
    def word_names(self) -> list[str]:
        return [word.name for word in self.words]

    def with_rows(self, df: DataFrame) -> "PackedScores":
        """Return a copy that wraps ``df``, usually a transformation of :attr:`rows`, with the same layout."""
        return replace(self, rows=df)

    def checkpoint(self) -> "PackedScores":
        return self.with_rows(checkpoint(self.rows))

    def metric_code(self) -> Column:
        """Look up the metric code for the ``metric_no`` column, an index into :attr:`metrics`."""
        codes = nested_literal(
            [metric.code for metric in self.metrics], "array<string>"
        )
        return codes[F.col("metric_no")].alias("metric_code")

    def score_array(self) -> Column:
        """Unpack the scores of all :attr:`metrics` into an array, with 0 for unrated metrics."""
        array_exprs = (
            f"transform(sequence({word.shifts[0]}, 0, -{DIGIT_BITS}), shift -> {digit_at(word.name, 'shift')})"
            for word in self.words
        )
        return F.expr(f"concat({', '.join(array_exprs)})")

    def score_expressions(self) -> list[str]:
        """Return a SQL expression for the score of each of :attr:`metrics`, with 0 for unrated metrics."""
        return [
            digit_at(word.name, shift) for word in self.words for shift in word.shifts
        ]

    def rated(self) -> "PackedScores":
        """Filter out rows that have no scores."""
        return self.with_rows(self.rows.filter(f"({' | '.join(self.word_names)}) != 0"))

    def unpivot(self, family: MetricFamily | None = None) -> DataFrame:
        """Unpivot to one row per score, for all families in one pass or only for ``family``.

        Replaces the selected words with ``metric_no`` (the index into :attr:`metrics`), ``metric_code``,
        ``type`` and ``score_numeric``.
        """
        words = [word for word in self.words if family in (None, word.family)]
        index_by_column = {
            metric.column: index for index, metric in enumerate(self.metrics)
        }
        layout_rows = [
            (
                index_by_column[metric.column],
                metric.code,
                word.family.type,
                word_no,
                shift,
            )
            for word_no, word in enumerate(words)
            for metric, shift in zip(word.metrics, word.shifts)
        ]
        layout = struct_array_literal(
            layout_rows,
            "metric_no int, metric_code string, type string, word_no int, shift int",
        )
        word_cases_sql = "".join(
            f"if(word_no = {word_no}, {word.name}, NULL), "
            for word_no, word in enumerate(words)
        )
        score = F.expr(digit_at(f"coalesce({word_cases_sql}0)", "shift")).cast("double")
        unpivoted_df = self.rows.select("*", F.inline(layout)).withColumn(
            "score_numeric", score
        )
        return drop_unrated(unpivoted_df).drop(
            "word_no", "shift", *(word.name for word in words)
        )

    def totals(self) -> DataFrame:
        """Compute score totals for each input row and rated metric type, without unpivoting.

        Replaces the words with ``type``, ``ratings``, ``score_sum`` and ``max_score``.
        """
        families = list(dict.fromkeys(word.family for word in self.words))
        types = nested_literal([family.type for family in families], "array<string>")

        def build_word_exprs(expr_fn: Callable[[PackedWord], str]) -> list[str]:
            return [
                f"if(family_no = {families.index(word.family)}, {expr_fn(word)}, 0)"
                for word in self.words
            ]

        max_exprs = build_word_exprs(
            lambda word: max_digit(word.name, len(word.family.scale))
        )
        totals_df = self.rows.select(
            "*", F.posexplode(types).alias("family_no", "type")
        ).selectExpr(
            "*",
            f"bigint({' + '.join(build_word_exprs(lambda word: count_nonzero(word.name)))}) AS ratings",
            f"bigint({' + '.join(build_word_exprs(lambda word: digit_sum(word.name)))}) AS score_sum",
            f"double(greatest(0, {', '.join(max_exprs)})) AS max_score",
        )
        return totals_df.filter("ratings > 0").drop("family_no", *self.word_names)

    def latest(
        self,
        *group_cols: str,
        order: Sequence[str] = _RECENCY_COLUMNS,
        in_order: bool = False,
    ) -> "PackedScores":
        """Keep the latest score per group and metric, zeroing superseded scores and dropping empty rows.

        Each group retains at most one row per metric. A first pass deduplicates within salt buckets, so
        the final window processes a bounded number of rows even for a heavily skewed group.

        With ``in_order``, the result is range-partitioned and sorted by ``group_cols``, so ordering by them is free.
        In that mode the input is checkpointed and counted, and only rows with potential hot keys are shuffled twice.
        """
        num_salts = (
            get_shuffle_partitions(self.rows.sparkSession) * _SALTS_PER_PARTITION
        )
        salted_keys = [*group_cols, f"pmod(xxhash64({', '.join(order)}), {num_salts})"]
        if not in_order:
            return self._survivors(salted_keys, order)._survivors(group_cols, order)
        rated_df = checkpoint(self.rated().rows)
        is_hot_key = may_be_hot_key(rated_df, group_cols)
        deduplicated_hot_df = (
            self.with_rows(rated_df.filter(is_hot_key))
            ._survivors(salted_keys, order)
            .rows
        )
        partitioned_df = (
            rated_df.filter(~is_hot_key)
            .unionByName(deduplicated_hot_df)
            .repartitionByRange(*group_cols)
        )
        return self.with_rows(partitioned_df)._survivors(group_cols, order)

    def merged(self, *group_cols: str, in_order: bool = False) -> "PackedScores":
        """Merge each group that has scores into one row with the :meth:`latest` score of each metric."""
        latest_df = self.latest(*group_cols, in_order=in_order).rows
        if not in_order:
            word_exprs = [F.bit_or(name).alias(name) for name in self.word_names]
            return self.with_rows(latest_df.groupBy(*group_cols).agg(*word_exprs))
        # A groupBy would lose the sort order. A window with the same ordering as ``latest`` preserves it.
        window_sql = _latest_first_window_sql(group_cols, _RECENCY_COLUMNS)
        word_exprs = [
            f"bit_or({name}) OVER ({window_sql} {ALL_ROWS_FRAME}) AS {name}"
            for name in self.word_names
        ]
        merged_df = latest_df.selectExpr(
            *group_cols, *word_exprs, f"row_number() OVER ({window_sql}) AS place"
        )
        return self.with_rows(merged_df.filter("place = 1").drop("place"))

    def _survivors(
        self, group_cols: Sequence[str], order: Sequence[str]
    ) -> "PackedScores":
        """Run one deduplication pass of :meth:`latest`, processing each group in a single task."""
        window_sql = (
            f"{_latest_first_window_sql(group_cols, order)} {PRECEDING_ROWS_FRAME}"
        )
        later_scores_sql = ", ".join(
            f"bit_or({name}) OVER ({window_sql}) AS {name}" for name in self.word_names
        )
        masked_words = {
            name: F.expr(mask_out_digits(name, f"coalesce(later.{name}, 0)"))
            for name in self.word_names
        }
        df = self.rows.withColumn("later", F.expr(f"struct({later_scores_sql})"))
        return self.with_rows(df.withColumns(masked_words).drop("later")).rated()


def pack_scores(df: DataFrame, words: tuple[PackedWord, ...]) -> PackedScores:
    """Score and pack a DataFrame that contains the :meth:`PackedWord.cells` array of each word."""
    passthrough_cols = [
        name for name in df.columns if name not in {word.name for word in words}
    ]
    return PackedScores(
        df.withColumn("packed", _pack_words(words)).select(
            *passthrough_cols, "packed.*"
        ),
        words,
    )


def unpack_score_matrix(
    batch: pa.RecordBatch, words: Sequence[PackedWord]
) -> np.ndarray:
    """Unpack an Arrow batch on an executor into a matrix with one column per metric and 0 for unrated."""
    digits = [
        batch[word.name].to_numpy()[:, None] >> np.array(word.shifts) & HIGHEST_DIGIT
        for word in words
    ]
    return np.hstack(digits).astype(np.int32)


def _latest_first_window_sql(group_cols: Sequence[str], order: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(group_cols)} ORDER BY {', '.join(f'{column} DESC' for column in order)}"


@cache
def _pack_words(words: tuple[PackedWord, ...]) -> Column:
    return evaluate_once(F.struct(*(word.score().alias(word.name) for word in words)))

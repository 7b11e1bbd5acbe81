"""Ranking operators. Each takes a tie-breaker so that ranks are deterministic across runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradestar.operators.ordering import assign_row_numbers


def rank_by_score(df: DataFrame, score_col: str, tie_break_col: str) -> DataFrame:
    """Add each row's rank as ``place``, starting at 1 for the highest score."""
    return assign_row_numbers(df, [F.desc(score_col), tie_break_col], "place")


def top_k(df: DataFrame, score_col: str, k: int, tie_break_col: str) -> DataFrame:
    """Return the ``k`` highest-scoring rows, ranked in ``place``. Each task emits only its local top ``k``."""
    order_cols = [F.desc(score_col), F.asc(tie_break_col)]
    rank = F.row_number().over(Window.orderBy(*order_cols))
    return df.orderBy(*order_cols).limit(k).withColumn("place", rank.cast("long"))


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, ranked in ``place``.

    Spark applies the limit in each task before the shuffle, so no single task receives all of a large group.
    """
    ranked_df = df.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)),
    )
    return ranked_df.filter(F.col("place") <= k).withColumn(
        "place", F.col("place").cast("long")
    )

"""Metric families and the scales that map their letter grades to scores."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradestar.functions.expressions import if_else
from gradestar.functions.text import normalize_label


@dataclass(frozen=True)
class MetricFamily:
    """Metrics that share a scale. Sheet columns are assigned to a family by header prefix.

    The scale lists the upper-case grades from worst to best, and they score 1, 2, 3 and so on.
    """

    type: str
    prefix: str
    scale: tuple[str, ...]


@dataclass(frozen=True)
class Metric:
    """One graded column of a wide sheet."""

    column: str
    code: str
    family: MetricFamily


# The published grading scales: technical compliance and effectiveness.
COMPLIANCE = MetricFamily("TC", "r.", ("NC", "PC", "LC", "C"))
EFFECTIVENESS = MetricFamily("EFF", "io", ("LE", "ME", "SE", "HE"))

# Metric ids follow this order.
FAMILIES = (COMPLIANCE, EFFECTIVENESS)

SCORES = (1, 2, 3, 4)
PASSING_SCORE = 3


def score_grade(grade: Column, family: MetricFamily) -> Column:
    """Score a grade on the family's scale, returning 0 for null, blank or invalid values and other families' grades.

    A score of 0 marks an unrated cell and must be excluded from averages.
    """
    scale = F.lit(",".join(family.scale))
    # Fast path: most grades match exactly and need no stripping or upper-casing.
    exact_match_score = F.find_in_set(grade, scale)
    score = if_else(
        exact_match_score == 0,
        F.find_in_set(normalize_label(grade), scale),
        exact_match_score,
    )
    return if_else(grade.isNull(), F.lit(0), score)

"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

A word's score is its estimated probability of being content. A tag is penalised in proportion to its estimated
probability of not being content. A single pass finds the contiguous token span with the highest total score.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradestar.llm.batches import map_text_chunks, apply_text_udf
from gradestar.llm.corpus import sanitize_text
from gradestar.llm.html_tokens import (
    ARTICLE,
    BLOCK_TAGS,
    MAIN,
    OUTSIDE,
    TEXT_BLOCK_TAGS,
    UNMARKED,
    Token,
    tokenize_page,
)
from gradestar.llm.training import sample_by_key

# Penalty for a tag with content probability 0, in units of words with content probability 1.
TAG_COST = 6.5
# Minimum word count used to score a headline; otherwise the surrounding tags' penalties would exclude a short one.
_HEADLINE_WORDS = 12
# Smoothing pseudo-count: a feature's prior has the weight of this many labelled tokens.
_PRIOR_TOKENS = 20
# Tag names have unbounded cardinality, so only this many of the most frequent features get a learnt weight.
_MAX_FEATURES = 2_000


@dataclass(frozen=True)
class TokenWeights:
    """A token scoring model. ``learnt`` maps (zone, feature) to the probability that a token is content."""

    learnt: Mapping[tuple[str, str], float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Return a positive score for words, a negative score for tags, and 0 for whitespace."""
        probability = self.learnt.get((token.zone, token.feature)) or _content_prior(
            token.zone, token.feature
        )
        if token.feature[0] == "<":
            return TAG_COST * (probability - 1)
        return probability * (
            max(token.words, _HEADLINE_WORDS)
            if token.feature == "h1" and token.words
            else token.words
        )

    def main_text(self, html: str) -> str:
        """Return the full blocks overlapping the best span, so a link at its boundary can't truncate a sentence."""
        tokens = tokenize_page(html)
        start, stop = find_max_subarray([self.score(token) for token in tokens])
        return "\n\n".join(
            text
            for text, span in _iter_text_blocks(tokens)
            if span.start < stop and start < span.stop
        )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add or replace ``text`` with the main text of ``html``: whitespace-normalised blocks joined by blank lines.

    The text is empty for null, empty and boilerplate-only pages. Rows are processed independently without a
    shuffle, so ids, duplicates and other columns don't affect the result.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> list:
        return [[weights.main_text(html) for html in chunk["text"].to_pylist()]]

    return pages.withColumn(
        "text", apply_text_udf(extract_chunk, "text string", "html")["text"]
    )


def fit_token_weights(
    pages: DataFrame, label_column: str | None = None, max_pages: int = 5_000
) -> TokenWeights:
    """Fit token weights on at most ``max_pages`` pages, sampled by ``page_id``.

    ``label_column`` holds the ground-truth main text, or null if unknown. If it is omitted, labels are derived from
    the pages' article markup. Every token is also counted in the ``UNMARKED`` zone, which trains the weights for
    pages without such markup. Falls back to the priors if there are no labelled pages.
    """

    def count_features(chunk: pa.RecordBatch) -> list:
        total_counts = Counter()
        content_counts = Counter()
        for html, label in zip(chunk["text"].to_pylist(), chunk["label"].to_pylist()):
            for token, is_content in _label_tokens(tokenize_page(html), label):
                count = 1 if token.feature[0] == "<" else token.words
                for zone in {token.zone, UNMARKED}:
                    total_counts[zone, token.feature] += count
                    content_counts[zone, token.feature] += count * is_content
        zones = [zone for zone, _ in total_counts]
        features = [feature for _, feature in total_counts]
        return [
            zones,
            features,
            [content_counts[key] for key in total_counts],
            list(total_counts.values()),
        ]

    if label_column:
        pages = pages.filter(F.col(label_column).isNotNull())
    label = sanitize_text(label_column) if label_column else F.lit(None).cast("string")
    labelled = pages.select(
        "page_id", F.col("html").alias("text"), label.alias("label")
    )
    sample = sample_by_key(labelled, labelled.select("page_id"), "page_id", max_pages)
    counts = map_text_chunks(
        sample,
        count_features,
        "zone string, feature string, content bigint, seen bigint",
    )
    totals = counts.groupBy("zone", "feature").agg(
        F.sum("content").alias("content"), F.sum("seen").alias("seen")
    )
    top_features = (
        totals.orderBy(F.desc("seen"), "zone", "feature").limit(_MAX_FEATURES).collect()
    )
    return TokenWeights(
        {
            (zone, feature): (n_content + _PRIOR_TOKENS * _content_prior(zone, feature))
            / (n_total + _PRIOR_TOKENS)
            for zone, feature, n_content, n_total in top_features
        }
    )


def find_max_subarray(scores: Sequence[float]) -> tuple[int, int]:
    """Return (start, stop) of the first maximum-sum subarray, which is empty if no score is positive."""
    best_sum = 0.0
    best_span = (0, 0)
    current_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            current_sum, start = 0.0, stop
        elif current_sum > best_sum:
            best_sum, best_span = current_sum, (start, stop)
    return best_span


def _content_prior(zone: str, feature: str) -> float:
    """Return the prior probability that a token with this zone and feature is content."""
    if zone in (ARTICLE, OUTSIDE):
        return 0.9999 if zone == ARTICLE else 0.0001
    if feature in ("a", "<a>"):
        return 0.1 if feature == "a" else 0.9
    if zone == MAIN:
        return 0.97
    if feature[0] != "<":
        return 0.9 if feature in TEXT_BLOCK_TAGS else 0.5
    tag = feature[1:-1]
    return (
        0.95
        if tag in TEXT_BLOCK_TAGS
        else 0.4 if tag in BLOCK_TAGS or tag == "furniture" else 0.9
    )


def _iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, range]]:
    """Yield the text and token index range of each non-empty block."""
    start = 0
    for stop in [
        *(index for index, token in enumerate(tokens) if token.ends_block),
        len(tokens),
    ]:
        if stop > start and (
            words := "".join([token.text for token in tokens[start:stop]]).split()
        ):
            yield " ".join(words), range(start, stop)
        start = stop + 1


def _label_tokens(
    tokens: list[Token], main_text: str | None
) -> list[tuple[Token, bool]]:
    """Return (token, is_content) pairs. Words in main text blocks and the tags between them count as content."""
    if main_text is None:
        in_article = [token.zone == ARTICLE for token in tokens]
        return list(zip(tokens, in_article)) if any(in_article) else []
    content_blocks = {" ".join(block.split()) for block in main_text.split("\n\n")}
    content_indices = {
        index
        for text, span in _iter_text_blocks(tokens)
        if text in content_blocks
        for index in span
    }
    content_span = range(
        min(content_indices, default=0), max(content_indices, default=0)
    )
    return [
        (token, index in (content_indices if token.words else content_span))
        for index, token in enumerate(tokens)
    ]

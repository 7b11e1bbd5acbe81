"""Toxicity scoring with a learned lexicon, fuzzy matching and context weighting.

The lexicon contains words that are significantly overrepresented in labelled toxic documents, in any language.
Inflected forms that are too rare to be significant individually are aggregated by stem. Each match's weight is split
between abuse and quotation based on its context. A logistic regression maps the two sums and the abuse density to a
probability.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.llm.abuse_context import (
    estimate_abuse_probabilities,
    compute_proximity_weights,
)
from gradestar.llm.arrays import count_in_rows, offsets_to_row_ids, sigmoid
from gradestar.llm.batches import map_text_chunks, apply_text_udf
from gradestar.llm.lexicon import (
    MAX_SUFFIX_LENGTH,
    NO_TERM,
    STEM_WILDCARD,
    FuzzyLexicon,
)
from gradestar.llm.shingles import build_shingle_sets
from gradestar.llm.training import sample_labelled_documents
from gradestar.llm.words import normalize_words, split_on_whitespace
from gradestar.operators.joins import skew_safe_join
from gradestar.scratch import stage

# Priors for the intercept and the abuse, quotation and density coefficients. One direct insult scores about 0.5.
PRIOR_COEFFICIENTS = (-4.0, 6.0, 1.0, 0.0)

_MIN_PRECISION = 0.5
_MIN_TOXIC_TEXTS = 3
_MIN_STEM_LETTERS = 4
_MIN_STEM_FORMS = 3
_SEED_WEIGHT = 0.9
# Multiplier applied to a term's weight for each edit in a fuzzy match.
_EDIT_FACTOR = 0.8
_FALSE_MATCHES_PER_TERM = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based classifier; ``weights`` gives how strongly each of the lowercase ``terms`` indicates toxicity.

    ``lookalikes`` are benign words that share a term's stem or are within its edit distance, and are excluded from
    matching. ``crowding`` counts them per term; a higher count down-weights unseen misspellings of that term.
    ``labelled_rows`` is 0 if the model uses only the prior coefficients.
    """

    terms: Sequence[str]
    weights: np.ndarray
    crowding: np.ndarray
    lookalikes: Sequence[str]
    max_edits: int
    coefficients: Sequence[float] = PRIOR_COEFFICIENTS
    labelled_rows: int = 0

    def score(self) -> Column:
        """Return the probability that the row's full ``text`` is toxic. Null and empty texts score as benign."""
        return self.assessment()["score"]

    def assessment(self) -> Column:
        """Return a struct of ``score`` and its features ``abuse``, ``quotation`` and ``density``.

        ``density`` is abuse per 100 words.
        """
        lexicon = FuzzyLexicon(self.terms, self.max_edits)

        def score_chunk(chunk: pa.RecordBatch) -> list:
            features = self._evidence(lexicon, chunk["text"])
            return [
                sigmoid(
                    (_build_design_matrix(features) * self.coefficients).sum(axis=1)
                ),
                *features,
            ]

        return apply_text_udf(
            score_chunk, "score double, abuse double, quotation double, density double"
        )

    def _evidence(self, lexicon: FuzzyLexicon, texts: pa.Array) -> list[np.ndarray]:
        raw_tokens = split_on_whitespace(texts)
        words, token_indices = normalize_words(raw_tokens)
        term_ids, edits = lexicon.match(words.vocabulary)
        is_benign = np.asarray(
            pc.is_in(words.vocabulary, pa.array(self.lookalikes, pa.string()))
        )
        matches = np.flatnonzero(((term_ids != NO_TERM) & ~is_benign)[words.ids])
        term_ids = term_ids[words.ids[matches]]
        edits = edits[words.ids[matches]]
        weights = self.weights[term_ids] * np.where(
            edits > 0, _EDIT_FACTOR**edits / (1 + self.crowding[term_ids]), 1
        )

        row_ids = np.searchsorted(words.bounds, matches, side="right") - 1
        # Weight stem matches by proximity: stems sometimes match benign words, and these add up in long texts.
        weights = np.where(
            lexicon.is_stem[term_ids],
            weights * compute_proximity_weights(words, matches, row_ids),
            weights,
        )
        abuse_probs = estimate_abuse_probabilities(
            raw_tokens, words, token_indices, matches, row_ids
        )
        abuse, quotation = (
            np.bincount(row_ids, weights * prob, len(texts))
            for prob in (abuse_probs, 1 - abuse_probs)
        )
        return [abuse, quotation, 100 * abuse / np.maximum(words.counts, 100)]


def fit_toxicity_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    seed_terms: Sequence[str] = (),
    max_rows: int = 50_000,
    max_terms: int = 5_000,
    max_edits: int = 1,
) -> ToxicityModel:
    """Fit on up to ``max_rows`` documents labelled 1 (toxic) or 0 in ``labels_df`` (``doc_id``, ``label``).

    The lexicon takes the most significant words, then stems, up to ``max_terms`` in total, plus the single words or
    stems (``dunc*``) in ``seed_terms``. Without labels it contains only the seed terms. Word counting runs in Spark;
    only the lexicon and a few numeric values per row are collected to the driver.
    """
    sample_df = sample_labelled_documents(
        docs_df.select("doc_id", "text"), labels_df, max_rows
    )
    counts_df = stage(_count_words_by_label(sample_df))
    weights = _learn_term_weights(counts_df, max_terms)
    for term in seed_terms:
        weights.setdefault(term.lower(), _SEED_WEIGHT)
    false_matches = _find_false_matches(counts_df, list(weights), max_edits)
    counts_by_term = Counter(false_matches.values())
    false_match_counts = np.array(
        [counts_by_term[term_id] for term_id in range(len(weights))]
    )
    model = ToxicityModel(
        list(weights),
        np.array(list(weights.values())),
        false_match_counts,
        list(false_matches),
        max_edits,
    )

    scored = (
        sample_df.select("doc_id", "label", model.assessment().alias("found"))
        .toArrow()
        .flatten()
        .sort_by("doc_id")
    )
    regressors = _build_design_matrix(
        [
            scored[f"found.{name}"].to_numpy()
            for name in ("abuse", "quotation", "density")
        ]
    )
    return replace(
        model,
        coefficients=_calibrate(regressors, scored["label"].to_numpy()),
        labelled_rows=len(scored),
    )


def _count_words_by_label(sample_df: DataFrame) -> DataFrame:
    """Return each ``word``'s document frequency in ``toxic`` and ``clean`` texts.

    Toxic texts with the same minimum shingle hash count once. Otherwise every rare word in a heavily duplicated
    toxic text would appear to be an insult.
    """

    def count_words(chunk: pa.RecordBatch) -> list:
        words, _ = normalize_words(split_on_whitespace(chunk["text"]))
        row_ids, word_ids, _ = count_in_rows(
            offsets_to_row_ids(words.bounds), words.ids
        )
        is_toxic = chunk["label"].to_numpy() == 1
        shingle_sets = build_shingle_sets(chunk["text"].filter(is_toxic), width=3)
        min_hashes = np.zeros(len(chunk), np.int64)
        min_hashes[is_toxic] = np.append(shingle_sets.hashes.view(np.int64), 0)[
            shingle_sets.bounds[:-1]
        ]

        in_toxic_text = is_toxic[row_ids]
        clean_ids, clean_counts = np.unique(
            word_ids[~in_toxic_text], return_counts=True
        )
        return [
            words.vocabulary.take(np.append(word_ids[in_toxic_text], clean_ids)),
            np.append(min_hashes[row_ids[in_toxic_text]], np.zeros_like(clean_ids)),
            np.append(np.zeros(in_toxic_text.sum(), np.int64), clean_counts),
        ]

    partial_counts_df = map_text_chunks(
        sample_df, count_words, "word string, family bigint, clean bigint"
    )
    deduped_df = partial_counts_df.groupBy("word", "family").agg(
        F.sum("clean").alias("clean")
    )
    return deduped_df.groupBy("word").agg(
        F.count_if(F.col("clean") == 0).alias("toxic"), F.sum("clean").alias("clean")
    )


def _learn_term_weights(counts_df: DataFrame, max_terms: int) -> dict[str, float]:
    """Return weights for significant words and for stems that remain significant with those words excluded.

    The exclusion prevents one common insult from flagging benign words that share its prefix.
    """
    is_tested = F.col("toxic") + F.col("clean") >= _MIN_TOXIC_TEXTS
    total_toxic, total_clean, num_tests = counts_df.agg(
        F.sum("toxic"), F.sum("clean"), F.count_if(is_tested)
    ).first()
    if not total_toxic or not total_clean:
        return {}
    base_rate = total_toxic / (total_toxic + total_clean)
    weights = _select_significant_terms(counts_df, base_rate, num_tests, max_terms)
    stems_df = _aggregate_stem_counts(
        counts_df.filter(~F.col("word").isin(list(weights)))
    )
    return weights | _select_significant_terms(
        stems_df, base_rate, MAX_SUFFIX_LENGTH * num_tests, max_terms - len(weights)
    )


def _aggregate_stem_counts(counts_df: DataFrame) -> DataFrame:
    """Sum the counts of all word forms by stem, keeping stems with several predominantly toxic forms."""
    stem_lengths = [
        F.char_length("word") - suffix_length
        for suffix_length in range(1, MAX_SUFFIX_LENGTH + 1)
    ]
    exploded_df = counts_df.withColumn(
        "letters", F.explode(F.array(*stem_lengths))
    ).filter(F.col("letters") >= _MIN_STEM_LETTERS)
    forms_df = exploded_df.withColumn("stem", F.left("word", "letters"))
    candidates_df = (
        forms_df.filter("toxic > clean")
        .groupBy("stem")
        .count()
        .filter(F.col("count") >= _MIN_STEM_FORMS)
    )
    matched_df = skew_safe_join(
        forms_df, candidates_df.select("stem"), ["stem"], "semi", salt_by=["word"]
    )
    stem_pattern = F.concat("stem", F.lit(STEM_WILDCARD)).alias("word")
    return matched_df.groupBy(stem_pattern).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_significant_terms(
    counts_df: DataFrame, base_rate: float, num_tests: int, max_terms: int
) -> dict[str, float]:
    """Return weights for terms with a significantly high toxic rate, corrected for ``num_tests`` comparisons."""
    toxic, clean = F.col("toxic"), F.col("clean")
    doc_count = toxic + clean
    precision = toxic / doc_count
    # Log-likelihood ratio against the base rate. By the Chernoff bound, exp(-llr) is an upper bound on the p-value.
    llr = toxic * F.log(precision / base_rate) + F.zeroifnull(
        clean * F.log((1 - precision) / (1 - base_rate))
    )
    candidates_df = counts_df.filter(
        (toxic >= _MIN_TOXIC_TEXTS) & (precision > max(_MIN_PRECISION, base_rate))
    )
    top_terms_df = (
        candidates_df.filter(llr > log(num_tests + 1))
        .orderBy(llr.desc(), "word")
        .limit(max_terms)
    )
    smoothed_precision = (toxic + base_rate) / (doc_count + 1)
    return dict(
        top_terms_df.select(
            "word", (smoothed_precision - base_rate) / (1 - base_rate)
        ).collect()
    )


def _find_false_matches(
    counts_df: DataFrame, terms: list[str], max_edits: int
) -> dict[str, int]:
    """Map benign words that match a term as a misspelling or inflection to that term's index.

    A word must occur in multiple clean texts. Words seen only once remain matchable, so calibration sees the same
    false match rate as unseen texts will.
    """
    lexicon = FuzzyLexicon(terms, max_edits)

    def match_terms(chunk: pa.RecordBatch) -> list:
        return [chunk["text"], chunk["clean"], lexicon.match(chunk["text"])[0]]

    benign_df = counts_df.filter("clean > 1 AND clean >= toxic").select(
        F.col("word").alias("text"), "clean"
    )
    matched_df = map_text_chunks(
        benign_df, match_terms, "word string, clean bigint, term int"
    )
    false_matches_df = matched_df.filter(
        (F.col("term") != NO_TERM) & ~F.col("word").isin(terms)
    )
    most_frequent_df = false_matches_df.orderBy(F.desc("clean"), "word").limit(
        _FALSE_MATCHES_PER_TERM * len(terms)
    )
    return dict(most_frequent_df.select("word", "term").collect())


def _build_design_matrix(features: list[np.ndarray]) -> np.ndarray:
    return np.column_stack([np.ones(len(features[0])), *np.log1p(features)])


def _calibrate(regressors: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression by damped Newton steps, with a unit normal prior around ``PRIOR_COEFFICIENTS``."""
    coefficients = np.array(PRIOR_COEFFICIENTS)
    for _ in range(100):
        predicted = sigmoid(regressors @ coefficients)
        gradient = (
            regressors.T @ (predicted - labels) + coefficients - PRIOR_COEFFICIENTS
        )
        hessian = regressors.T * (predicted * (1 - predicted)) @ regressors + np.eye(
            len(coefficients)
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / (1 + np.linalg.norm(step))
    return tuple(coefficients.tolist())

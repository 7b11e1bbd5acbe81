"""A quality classifier: a factorisation machine over hashed words, structure statistics and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradestar.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    count_in_rows,
    offsets_to_row_ids,
    sigmoid,
)
from gradestar.llm.batches import map_text_chunks, apply_text_udf
from gradestar.llm.factorization import FactorizationMachine, SparseRows
from gradestar.llm.training import sample_labelled_documents
from gradestar.llm.words import Words, split_on_whitespace, hash_strings

# Feature layout, in order: bias term, structure statistics, hashed metadata and hashed words.
NUM_STATISTICS = 15
METADATA_BUCKETS = 2**8
WORD_BUCKETS = 2**14
_METADATA_OFFSET = 1 + NUM_STATISTICS
_WORD_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
_NUM_FEATURES = _WORD_OFFSET + WORD_BUCKETS

# Hashed features can overfit a small sample, so they are regularised more strongly than the statistics.
_STATISTIC_PENALTY = 1e-4
_HASHED_PENALTY = 1e-3

# Bound the scale and clip z-scores so that low-variance statistics and outliers can't dominate the other features.
_MIN_SCALE = 0.05
_MAX_DEVIATIONS = 4


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``centres`` and ``scales`` standardise the structure statistics."""

    machine: FactorizationMachine
    centres: np.ndarray
    scales: np.ndarray
    metadata: Sequence[Column | str] = ()

    def score(self) -> Column:
        """Return the probability that the row's full ``text`` is good quality. Null text is scored as empty text.

        The score depends only on the text and the metadata. Null metadata is treated as its own category.
        """
        model = self.machine
        centres = self.centres
        scales = self.scales

        def score_chunk(chunk: pa.RecordBatch) -> list:
            return [
                sigmoid(
                    model.log_odds(
                        _standardize(extract_document_features(chunk), centres, scales)
                    )
                )
            ]

        return apply_text_udf(
            score_chunk, "score double", metadata=_metadata_buckets(self.metadata)
        )["score"]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column | str] = (),
    max_rows: int = 10_000,
    rank: int = 8,
    steps: int = 600,
) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents. ``labels`` has ``doc_id`` and ``label`` (1 = good, 0 = bad).

    ``metadata`` lists categorical columns of ``docs``. Features are extracted on the executors, and only the sample's
    features are collected to the driver. If either class is missing, the model always predicts the smoothed
    positive rate, which is 0.5 when there are no labels.
    """

    def extract_features(chunk: pa.RecordBatch) -> list:
        rows = extract_document_features(chunk)
        order = np.argsort(rows.owners, kind="stable")
        offsets = lengths_to_offsets(np.bincount(rows.owners))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, column[order])
            for column in (rows.features, rows.values)
        ]
        return [chunk["doc_id"], chunk["label"], *list_arrays]

    inputs = docs.select(
        F.col("doc_id").cast("bigint"),
        "text",
        _metadata_buckets(metadata).alias("metadata"),
    )
    schema = "doc_id bigint, label int, features array<int>, values array<float>"
    sample = (
        map_text_chunks(
            sample_labelled_documents(inputs, labels, max_rows),
            extract_features,
            schema,
        )
        .toArrow()
        .sort_by("doc_id")
    )
    targets = sample["label"].to_numpy()
    num_positive = targets.sum()
    num_negative = len(targets) - targets.sum()
    if not num_positive or not num_negative:
        parameters = np.zeros((1 + rank, _NUM_FEATURES))
        parameters[0, 0] = np.log((num_positive + 1) / (num_negative + 1))
        return QualityModel(
            FactorizationMachine(parameters),
            np.zeros(NUM_STATISTICS),
            np.ones(NUM_STATISTICS),
            metadata,
        )

    feature_ids, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("features", "values")
    )
    row_ids = np.repeat(
        np.arange(len(sample), dtype=np.int32), pc.list_value_length(sample["features"])
    )
    rows = SparseRows(len(sample), row_ids, feature_ids, values)
    statistics = (
        values[_is_statistic(feature_ids)].reshape(-1, NUM_STATISTICS).astype(float)
    )
    centres = statistics.mean(axis=0)
    scales = statistics.std(axis=0) + _MIN_SCALE
    penalties = np.where(
        np.arange(_NUM_FEATURES) < _METADATA_OFFSET, _STATISTIC_PENALTY, _HASHED_PENALTY
    )
    model = FactorizationMachine.fit(
        _standardize(rows, centres, scales), targets, penalties, rank, steps
    )
    return QualityModel(model, centres, scales, metadata)


def extract_document_features(chunk: pa.RecordBatch) -> SparseRows:
    """Extract sparse features from ``text`` and ``metadata``. Each document's word features have unit L2 norm."""
    words = split_on_whitespace(chunk["text"])
    row_ids = offsets_to_row_ids(words.bounds)
    hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.ids]
    dense = np.column_stack(
        [
            np.ones(len(chunk)),
            *_compute_structure_statistics(chunk["text"], words, row_ids, hashes),
        ]
    )
    word_row_ids, buckets, counts = count_in_rows(row_ids, hashes % WORD_BUCKETS)
    metadata = chunk["metadata"].flatten().to_numpy()
    metadata_row_ids = offsets_to_row_ids(
        lengths_to_offsets(pc.list_value_length(chunk["metadata"]).to_numpy())
    )
    feature_blocks = (
        (*np.indices(dense.shape).reshape(2, -1), dense.ravel()),
        (metadata_row_ids, _METADATA_OFFSET + metadata, np.ones(len(metadata))),
        (
            word_row_ids,
            _WORD_OFFSET + buckets,
            np.sqrt(counts / words.counts[word_row_ids]),
        ),
    )
    return SparseRows(len(chunk), *map(np.concatenate, zip(*feature_blocks)))


def _compute_structure_statistics(
    texts: pa.Array, words: Words, row_ids: np.ndarray, hashes: np.ndarray
) -> list[np.ndarray]:
    """Compute length, word shape and repetition statistics that apply to any whitespace-delimited language."""
    term_row_ids, term_ids, term_counts = count_in_rows(row_ids, words.ids)
    num_words = np.maximum(words.counts, 1)

    def mean_over_words(term_values: pa.Array | np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                term_row_ids,
                np.asarray(term_values)[term_ids] * term_counts,
                len(texts),
            )
            / num_words
        )

    def fraction_of_words(matched_row_ids: np.ndarray) -> np.ndarray:
        return np.bincount(matched_row_ids, minlength=len(texts)) / num_words

    raw_terms = words.vocabulary
    trimmed_terms = pc.utf8_trim(words.vocabulary, ".,;:\"'()")
    lengths = np.asarray(pc.utf8_length(trimmed_terms))
    is_same_doc = row_ids[2:] == row_ids[:-2]
    trigrams = (
        (hashes[:-2] * GOLDEN_RATIO_64 + hashes[1:-1]) * GOLDEN_RATIO_64 + hashes[2:]
    )[is_same_doc]
    trigram_row_ids, _, trigram_counts = count_in_rows(
        row_ids[2:][is_same_doc], trigrams >> 32
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, term_row_ids, term_counts - 1)
    return [
        np.log1p(words.counts),
        np.log1p(words.counts / (1 + np.asarray(pc.count_substring(texts, "\n")))),
        np.log1p(mean_over_words(lengths)),
        mean_over_words(lengths <= 3),
        mean_over_words(lengths > 20),
        mean_over_words(pc.utf8_is_alpha(trimmed_terms)),
        mean_over_words(pc.utf8_is_numeric(trimmed_terms)),
        mean_over_words(pc.utf8_is_upper(raw_terms)),
        mean_over_words(pc.utf8_is_title(raw_terms)),
        mean_over_words(pc.equal(pc.utf8_upper(raw_terms), pc.utf8_lower(raw_terms))),
        mean_over_words(pc.ends_with(raw_terms, ".")),
        fraction_of_words(term_row_ids),
        max_repeats / num_words,
        fraction_of_words(
            row_ids[1:][(hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])]
        ),
        np.bincount(trigram_row_ids, trigram_counts - 1, len(texts)) / num_words,
    ]


def _metadata_buckets(metadata: Sequence[Column | str]) -> Column:
    buckets = [
        F.pmod(F.xxhash64(F.lit(index), col), F.lit(METADATA_BUCKETS))
        for index, col in enumerate(metadata)
    ]
    return F.array_distinct(F.array(*buckets).cast("array<int>"))


def _is_statistic(feature_ids: np.ndarray) -> np.ndarray:
    return (feature_ids > 0) & (feature_ids < _METADATA_OFFSET)


def _standardize(
    rows: SparseRows, centres: np.ndarray, scales: np.ndarray
) -> SparseRows:
    values = rows.values.copy()
    is_stat = _is_statistic(rows.features)
    stat_ids = rows.features[is_stat] - 1
    values[is_stat] = ((values[is_stat] - centres[stat_ids]) / scales[stat_ids]).clip(
        -_MAX_DEVIATIONS, _MAX_DEVIATIONS
    )
    return rows._replace(values=values)

"""Estimate from its context window whether an offensive word is used abusively or only mentioned."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gradestar.llm.arrays import sigmoid
from gradestar.llm.words import Words

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_WORDS = """
    you your yours yourself
    dich dir dein deine bist euch
    toi vous votre
    tú eres usted ustedes
""".split()
REPORTED_SPEECH_WORDS = """
    said says wrote writes called calling quote quoted reported according word term slur insult
    sagte schrieb nannte zitiert wort begriff
    dit écrit traité cité mot terme
    dijo escribió llamó citado palabra término
""".split()

WINDOW_WORDS = 8
# Quotation marks more than this many words from a hit are treated as unmatched.
QUOTATION_WINDOW_WORDS = 40
# Hits within this many words of each other get full weight.
PROXIMITY_WINDOW_WORDS = 40

# Each feature's contribution to the log-odds that a hit is abusive.
_BASE_LOGIT = 2.5
_QUOTATION_WEIGHT = -4.0
_REPORTED_SPEECH_WEIGHT = -2.0
_SECOND_PERSON_WEIGHT = 1.5
_NEARBY_HITS_WEIGHT = 0.5

_OPENING_QUOTE_PATTERN = r"""^[(\[]*["'“‘„«]"""
_CLOSING_QUOTE_PATTERN = r"""["'”’“»]\pP*$"""


def estimate_abuse_probabilities(
    raw_words: Words,
    words: Words,
    raw_positions: np.ndarray,
    hits: np.ndarray,
    row_ids: np.ndarray,
) -> np.ndarray:
    """Estimate the probability that each hit is abusive rather than quoted.

    ``hits`` are ascending positions in the normalized ``words``, and ``row_ids`` identify their texts.
    ``raw_positions`` maps the normalized words to the whitespace-split ``raw_words``, which retain quotation marks.
    """
    window_start = np.maximum(hits - WINDOW_WORDS, words.bounds[row_ids])
    window_end = np.minimum(hits + WINDOW_WORDS + 1, words.bounds[row_ids + 1])

    def count_in_window(positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(positions, window_end) - np.searchsorted(
            positions, window_start
        )

    def has_cue(cue_words: list[str]) -> np.ndarray:
        return (
            count_in_window(
                _find_marked_positions(
                    words, pc.is_in(words.vocabulary, pa.array(cue_words))
                )
            )
            > 0
        )

    is_quoted = _in_quotation(raw_words, raw_positions[hits], row_ids)
    # Second-person words and nearby hits count only outside quotations, where they can be attributed to the author.
    unquoted_logit = _SECOND_PERSON_WEIGHT * has_cue(
        SECOND_PERSON_WORDS
    ) + _NEARBY_HITS_WEIGHT * (count_in_window(hits) > 1)
    return sigmoid(
        _BASE_LOGIT
        + _REPORTED_SPEECH_WEIGHT * has_cue(REPORTED_SPEECH_WORDS)
        + np.where(is_quoted, _QUOTATION_WEIGHT, unquoted_logit)
    )


def compute_proximity_weights(
    words: Words, hits: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Return a weight per hit: 1 if another hit is nearby or the text is short, otherwise decaying with distance."""
    min_distances = words.counts[row_ids]
    gaps = np.where(row_ids[1:] == row_ids[:-1], np.diff(hits), len(words.ids))
    min_distances[1:] = np.minimum(min_distances[1:], gaps)
    min_distances[:-1] = np.minimum(min_distances[:-1], gaps)
    return np.minimum(PROXIMITY_WINDOW_WORDS / min_distances, 1)


def _in_quotation(
    raw_words: Words, positions: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Check whether each position is inside the last opened quotation, with both marks nearby in the same text."""
    opening_quotes, closing_quotes = (
        _find_marked_positions(
            raw_words, pc.match_substring_regex(raw_words.vocabulary, pattern)
        )
        for pattern in (_OPENING_QUOTE_PATTERN, _CLOSING_QUOTE_PATTERN)
    )
    quote_start = np.append(-1, opening_quotes)[
        np.searchsorted(opening_quotes, positions, side="right")
    ]
    quote_end = np.append(closing_quotes, len(raw_words.ids))[
        np.searchsorted(closing_quotes, quote_start)
    ]
    window_start = np.maximum(
        positions - QUOTATION_WINDOW_WORDS, raw_words.bounds[row_ids]
    )
    window_end = np.minimum(
        positions + QUOTATION_WINDOW_WORDS + 1, raw_words.bounds[row_ids + 1]
    )
    return (
        (window_start <= quote_start)
        & (positions <= quote_end)
        & (quote_end < window_end)
    )


def _find_marked_positions(words: Words, vocabulary_mask: pa.Array) -> np.ndarray:
    return np.flatnonzero(np.asarray(vocabulary_mask)[words.ids])

"""Tokenize text chunks into dictionary-encoded words, so expensive operations run once per distinct word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gradestar.llm.arrays import (
    binary_rows,
    lengths_to_offsets,
    offsets_to_row_ids,
    concat_ranges,
)

_NON_WORD_PATTERN = r"[^\pL\pN\pM]+"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts. Text i consists of the ``vocabulary`` entries ``ids[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def padded_hashes(self, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the word hashes, padded with ``gap`` zeros around each text, and each text's start offset."""
        starts = self.bounds[:-1] + gap * np.arange(1, len(self.bounds))
        padded = np.zeros(len(self.ids) + gap * len(self.bounds), np.uint64)
        padded[concat_ranges(starts, self.counts)] = hash_strings(self.vocabulary)[
            self.ids
        ]
        return padded, starts


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D) without normalizing the tokens."""
    return _encode_word_lists(pc.ascii_split_whitespace(texts))


def normalize_words(raw_tokens: Words) -> tuple[Words, np.ndarray]:
    """Split tokens into lowercase alphanumeric words and return them with each word's source token index."""
    subtokens = _encode_word_lists(
        pc.split_pattern_regex(pc.utf8_lower(raw_tokens.vocabulary), _NON_WORD_PATTERN)
    )
    counts = subtokens.counts[raw_tokens.ids]
    offsets = lengths_to_offsets(counts)
    ids = subtokens.ids[concat_ranges(subtokens.bounds[raw_tokens.ids], counts)]
    return Words(
        subtokens.vocabulary, ids, offsets[raw_tokens.bounds]
    ), offsets_to_row_ids(offsets)


def split_segments(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> Words:
    """Split a byte buffer at each text's start and before each byte set in ``split_mask``, preserving all bytes."""
    is_boundary = np.append(split_mask, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_rows(data, boundaries).dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _encode_word_lists(word_lists: pa.ListArray) -> Words:
    """Dictionary-encode lists of strings, dropping the leading and trailing empty strings left by splitting."""
    encoded = word_lists.flatten().dictionary_encode()
    ids = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(ids == encoded.dictionary.index("").as_py())
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return Words(
        encoded.dictionary,
        np.delete(ids, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )

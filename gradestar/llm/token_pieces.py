"""Tokenise documents and split them into pieces that fit in a training sequence."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gradestar.llm.arrays import (
    binary_rows,
    lengths_to_offsets,
    offsets_to_row_ids,
    utf8_bytes,
)
from gradestar.llm.batches import map_text_chunks
from gradestar.llm.memo import WorkerCache
from gradestar.llm.words import split_segments

TOKEN_DTYPE = np.dtype("<u4")

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_SEGMENTS_PER_CALL = 4096
# Maximum token ids per cache entry. Very few words need more.
_IDS_PER_WORD = 8


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, separator_id: int = 0
) -> DataFrame:
    """Tokenise each text, append ``separator_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).
    A document's first piece holds the remainder, and all later pieces are full. A null or empty text yields only
    the separator. Each input row is processed independently, even if its id is null or duplicated.
    """
    encoder = _Encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(chunk: pa.RecordBatch) -> list:
        ids, offsets = encoder.encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], separator_id)
        token_counts = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-token_counts // capacity))
        row_ids = offsets_to_row_ids(piece_offsets)
        piece_index = np.arange(len(row_ids)) - piece_offsets[row_ids]
        first_length = ((token_counts - 1) % capacity + 1)[row_ids]
        length = np.where(piece_index == 0, first_length, capacity)
        start = first_length + piece_index * capacity - length
        return [
            chunk["doc_id"].take(row_ids),
            piece_index,
            start,
            length,
            binary_rows(ids, lengths_to_offsets(length)),
        ]

    input_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_text_chunks(
        input_df,
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


class _Encoder:
    """Caching wrapper around a ``tokenizers`` tokenizer that encodes each distinct word once.

    Byte-level BPE never merges across pre-tokens, so splitting a text at guaranteed pre-token boundaries
    doesn't change its token ids. With any other kind of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        config_json = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(config_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._memo = WorkerCache(spark, _IDS_PER_WORD * TOKEN_DTYPE.itemsize)
        self._starts_word, self._ends_word = _find_safe_split_points(
            json.loads(config_json)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        data, offsets = utf8_bytes(texts)
        byte_pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
        split_before = np.zeros(len(data), bool)
        split_before[:-1] = self._starts_word[byte_pairs]
        # A trailing space never starts a word, regardless of the next text's first byte.
        split_before[offsets[offsets > 0] - 1] = False
        split_before[1:] |= self._ends_word[byte_pairs]

        segments = split_segments(data, offsets, split_before)
        encoded = self._memo.lookup(segments.vocabulary, self._encode_segments)
        id_bytes, segment_offsets = utf8_bytes(encoded.take(segments.ids))
        return (
            id_bytes.view(TOKEN_DTYPE),
            segment_offsets[segments.bounds] // TOKEN_DTYPE.itemsize,
        )

    def _encode_segments(self, segments: list[str]) -> list[bytes]:
        # Disable parallelism by default: a Spark task has one core, and each tokenizer thread keeps its own caches.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encode_batch = self._tokenizer.value.encode_batch_fast
        return [
            np.array(encoding.ids, TOKEN_DTYPE).tobytes()
            for start in range(0, len(segments), _SEGMENTS_PER_CALL)
            for encoding in encode_batch(
                segments[start : start + _SEGMENTS_PER_CALL], add_special_tokens=False
            )
        ]


def _find_safe_split_points(config: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return two byte-pair masks of guaranteed pre-token boundaries: before the pair, and between its two bytes."""
    starts_word, ends_word = np.zeros((2, 256, 256), bool)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    if (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    ):
        added_token_bytes = [token["content"].encode() for token in added_tokens]
        starts_word[ord(" "), ord("!") :] = True
        starts_word[
            ord(" "),
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_token_bytes)],
        ] = False
        punctuation = [
            byte
            for byte in b".,;:!?"
            if not any(byte in token for token in added_token_bytes)
        ]
        ends_word[ord("a") : ord("z") + 1, punctuation] = True
    return starts_word.ravel(), ends_word.ravel()

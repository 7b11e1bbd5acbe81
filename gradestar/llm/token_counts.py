"""Count tokens for a SentencePiece byte-pair encoding (BPE) model without materialising token ids.

Symbols are stored in a linked list and mergeable pairs in a heap. The lowest-ranked pair is merged until none
remain, so the token count is the initial symbol count minus the number of merges. Adjacent characters that never
occur together in a vocabulary piece cannot be merged, so texts are split between them and each distinct segment
is processed once.
"""

from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gradestar.llm.arrays import row_sums, utf8_bytes
from gradestar.llm.batches import apply_text_udf
from gradestar.llm.memo import WorkerCache
from gradestar.llm.words import split_segments

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Add or replace ``n_tokens``, the number of tokens ``sentencepiece`` would produce for ``text``.

    Null and empty texts have 0 tokens. Rows are processed independently without a shuffle, so ids, duplicates and
    other columns don't affect the result. Raises ``ValueError`` unless the model is plain BPE with byte fallback.
    """
    model = SentencePieceProcessor(model_proto=Path(model_file).read_bytes())
    merges = Merges.of(model)
    is_unmergeable = merges.never_merged()
    cache = WorkerCache(docs.sparkSession, result_bytes=4)
    model_broadcast = docs.sparkSession.sparkContext.broadcast((model, merges.ranks))

    def count_chunk_tokens(chunk: pa.RecordBatch) -> list:
        normalizer, ranks = model_broadcast.value
        texts = [
            _normalize_text(normalizer, text) for text in chunk["text"].to_pylist()
        ]
        data, offsets = utf8_bytes(pa.array(texts, pa.string()))
        split_before = np.zeros(len(data), bool)
        split_before[1:] = is_unmergeable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        segments = split_segments(data, offsets, split_before)
        count_fn = Merges(ranks).count
        counts = cache.lookup(
            segments.vocabulary,
            lambda misses: [count_fn(text).to_bytes(4, "little") for text in misses],
        )
        return [
            row_sums(utf8_bytes(counts)[0].view("<u4")[segments.ids], segments.bounds)
        ]

    return docs.withColumn(
        "n_tokens",
        apply_text_udf(count_chunk_tokens, "n_tokens bigint", F.col("text"))[
            "n_tokens"
        ],
    )


@dataclass(frozen=True)
class Merges:
    """BPE merge ranks for vocabulary pieces, including single characters. Lower ranks are merged first."""

    ranks: dict[str, float]

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "Merges":
        reserved_checks = (model.is_control, model.is_unknown, model.is_byte)
        piece_ids = [
            i
            for i in range(model.get_piece_size())
            if not any(check(i) for check in reserved_checks)
        ]
        merges = cls(
            {
                model.id_to_piece(i).replace(_SPACE_MARK, " "): -model.get_score(i)
                for i in piece_ids
            }
        )
        # SentencePiece doesn't expose the model type, so compare its token count with ours on a vocabulary sample.
        sample_text = "".join(list(merges.ranks)[:2000]) + "\U0010fffd"
        if merges.count(_normalize_text(model, sample_text)) != len(
            model.encode(sample_text)
        ):
            raise ValueError(
                "the model doesn't encode by plain byte-pair merging with byte fallback"
            )
        return merges

    def never_merged(self) -> np.ndarray:
        """Return a mask of the byte pairs that span a character boundary and occur in no vocabulary piece."""
        is_unmergeable = np.ones((256, 256), bool)
        is_unmergeable[:, 0x80:0xC0] = False
        # 0xFF never occurs in UTF-8, so it is a safe delimiter between pieces.
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ranks), np.uint8
        )
        is_unmergeable[piece_bytes[:-1], piece_bytes[1:]] = False
        return is_unmergeable.ravel()

    def count(self, text: str) -> int:
        """Count the tokens in a normalised text. Out-of-vocabulary characters count as one token per byte."""
        get_rank, length = self.ranks.get, len(text)
        num_symbols = length + sum(
            len(character.encode()) - 1
            for character in text
            if character not in self.ranks
        )
        # Symbols are indexed by the position of their first character. A symbol absorbed by a merge has no successor.
        next_pos = list(range(1, length + 2))
        prev_pos = list(range(-1, length))
        merge_heap = [
            (rank, left, left + 1, left + 2)
            for left in range(length - 1)
            if (rank := get_rank(text[left : left + 2])) is not None
        ]
        heapify(merge_heap)
        while merge_heap:
            _, left, right, end = heappop(merge_heap)
            if next_pos[left] != right or next_pos[right] != end:
                continue
            next_pos[left], next_pos[right], prev_pos[end] = end, -1, left
            num_symbols -= 1
            prev_start = prev_pos[left]
            next_end = next_pos[end]
            if prev_start >= 0 and (rank := get_rank(text[prev_start:end])) is not None:
                heappush(merge_heap, (rank, prev_start, left, end))
            if end < length and (rank := get_rank(text[left:next_end])) is not None:
                heappush(merge_heap, (rank, left, end, next_end))
        return num_symbols


def _normalize_text(model: SentencePieceProcessor, text: str) -> str:
    return model.normalize(text).replace(_SPACE_MARK, " ")

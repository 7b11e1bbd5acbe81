import bisect
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gradestar.llm import batches, memo
from gradestar.llm.corpus import tokenizer_path
from gradestar.llm.packing import assemble_sequences, pack_pieces
from gradestar.llm.packing_plan import build_linear_groups, plan_sequences
from gradestar.llm.queries import (
    PACKING_TOKENIZER,
    packed_sequences,
    build_packing_manifest,
)
from gradestar.llm.token_pieces import tokenize_into_pieces
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, read_sample_table
from tests.support import assert_same_rows


def expected_pieces(rows: list[tuple], file_name: str, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def validate_sequences(packed_rows: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 10**12) | st.integers(1, 5)),
    st.integers(1, 12),
)
def test_plan_assigns_each_piece_exactly_once(histogram, num_groups):
    planned_counts = Counter()
    for run in plan_sequences(histogram, 40, num_groups, small_share=0.15):
        assert (
            run.sequences > 0
            and 0
            < sum(length * count for length, count in run.contents)
            == 40 - run.room
            <= 40
        )
        for length, count in run.contents:
            planned_counts[length] += count * run.sequences
    assert planned_counts == histogram


def test_groups_have_equal_cardinality_and_are_rounded_up():
    groups = build_linear_groups({9: 2, 8: 2, 7: 1, 5: 4}, groups=3)
    assert {size: list(members) for size, members in groups.items()} == {
        9: [(9, 2), (8, 1)],
        8: [(8, 1), (7, 1), (5, 1)],
        5: [(5, 3)],
    }


def test_plan_outperforms_best_fit_decreasing_on_worst_case_input():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert best_fit_decreasing(list(Counter(histogram).elements()), 1000) == 1100
    assert (
        sum(
            run.sequences
            for run in plan_sequences(histogram, 1000, groups=5, small_share=0.2)
        )
        == 900
    )


@pytest.mark.parametrize("file_name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(spark, monkeypatch, file_name):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 2_000)
    monkeypatch.setattr(memo, "SLOTS", 64)
    rng = random.Random(1)
    fragments = [
        *"    \n\t\r.,;!?'-<|>aest1é漢  　\u0085\x1c\U0001f600",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, "".join(rng.choices(fragments, k=doc_id % 40)))
            for doc_id in range(2_000)
        ),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents_df(spark, rows), tokenizer_path(file_name), capacity=16
    )
    assert_same_rows(pieces_df, expected_pieces(rows, file_name, 16))


def test_packed_sequences_preserve_document_tokens(spark, as_if_large):
    rows = [
        *EDGE_CASE_ROWS[:-2],
        *((doc_id, "a frequent length") for doc_id in range(300)),
        (300, "some more words " * 50),
    ]
    packed_df = pack_pieces(
        tokenize_into_pieces(
            make_documents_df(spark, rows), tokenizer_path(PACKING_TOKENIZER), 32
        ),
        32,
    )
    sequences = validate_sequences(packed_df.collect(), 32)
    assert_same_rows(
        packed_df.drop("sequence_id", "offset"),
        expected_pieces(rows, PACKING_TOKENIZER, 32),
    )
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }


def test_sample_corpus_packing_is_near_optimal(spark, medium_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_sample_table(medium_dir, "documents")
    ]
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in expected_pieces(rows, PACKING_TOKENIZER, 2048)
    ]
    packed_rows = packed_sequences(spark, medium_dir).collect()
    assert_same_rows([tuple(piece)[:5] for piece in packed_rows], expected)
    assert (
        len(validate_sequences(packed_rows, 2048))
        <= 1.005 * sum(piece.length for piece in packed_rows) / 2048
    )


def test_handles_empty_input_column_conflicts_and_invalid_lengths(spark):
    assert build_packing_manifest(make_documents_df(spark, [])).isEmpty()
    schema = "doc_id bigint, piece int, length int, offset string, rank string"
    packed_df = pack_pieces(
        spark.createDataFrame([(1, 0, 3, "old", "kept")], schema), 8
    )
    assert packed_df.first().asDict() == dict(
        doc_id=1, piece=0, length=3, offset=0, rank="kept", sequence_id=0
    )
    with pytest.raises(ValueError, match="2 pieces have no length"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9, "", ""), (2, 0, None, "", "")], schema), 8
        )

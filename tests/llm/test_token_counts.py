import random

import pytest
from sentencepiece import SentencePieceProcessor

from gradestar.llm import batches
from gradestar.llm.corpus import tokenizer_path
from gradestar.llm.queries import COUNTING_TOKENIZER, document_token_counts
from gradestar.llm.token_counts import Merges, count_tokens
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    read_sample_table,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=tokenizer_path(COUNTING_TOKENIZER))


def test_lowest_rank_pair_is_merged_first():
    base_vocab = dict.fromkeys("abcd", 9)
    assert Merges(base_vocab | {"ab": 0, "bc": 1, "cd": 2}).count("abcd") == 2
    assert Merges(base_vocab | {"ab": 1, "bc": 0, "cd": 2}).count("abcd") == 3
    assert Merges(base_vocab | {"aa": 0, "aaaa": 1}).count("a" * 7) == 3
    assert Merges(base_vocab).count("aé漢") == 1 + 2 + 3


def test_counts_match_sentencepiece_on_edge_cases(spark, library, monkeypatch):
    monkeypatch.setattr(batches, "CHUNK_BYTES", 5_000)
    rng = random.Random(2)
    pieces = [
        library.id_to_piece(token_id) for token_id in range(library.get_piece_size())
    ]
    special_strings = [
        *"    \n\r\t\0.,)é漢▁�​\U0010ffff",
        " " * 19,
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ]
    texts = (
        "".join(
            rng.choice(rng.choice([pieces, special_strings])) for _ in range(n % 50)
        )
        for n in range(3_000)
    )
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    counts_df = count_tokens(
        make_documents_df(spark, rows), tokenizer_path(COUNTING_TOKENIZER)
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, text, *CONFLICTING_COLUMNS, len(library.encode(text or "")))
            for doc_id, text in rows
        ],
    )
    assert count_tokens(
        make_documents_df(spark, []), tokenizer_path(COUNTING_TOKENIZER)
    ).isEmpty()


def test_counts_match_sentencepiece_on_sample_corpus(spark, library, medium_dir):
    expected = []
    for doc in read_sample_table(medium_dir, "documents"):
        token_count = len(library.encode(doc["text"]))
        expected.append(
            (doc["doc_id"], len(doc["text"].encode()), token_count, token_count > 4096)
        )
    assert_same_rows(document_token_counts(spark, medium_dir), expected)

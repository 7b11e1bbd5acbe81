import random
import re
from itertools import combinations

import pytest

from gradestar.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from gradestar.llm.queries import benchmark_contamination
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    random_words,
    read_sample_table,
    substitute_words,
)
from tests.support import assert_same_rows

ITEM_WORDS = [f"item{i}" for i in range(15)]


def make_benchmark_df(spark, texts: list):
    return spark.createDataFrame(list(enumerate(texts)), "item_id bigint, text string")


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def brute_force_spans(text: str, item: str) -> list[tuple[int, int]]:
    words = split_words(text)
    item_words = split_words(item)
    spans = []
    for offset in range(-len(item_words), len(words)) if len(item_words) >= 8 else ():
        match_positions = [
            pos
            for pos, word in enumerate(item_words, offset)
            if 0 <= pos < len(words) and words[pos] == word
        ]
        windows = [
            [pos for pos in match_positions if start <= pos < start + 15]
            for start in match_positions
        ]
        if span_positions := [
            pos
            for window in windows
            if len(window) >= min(12, len(item_words))
            for pos in window
        ]:
            spans.append((min(span_positions), max(span_positions) + 1))
    return spans


def test_flags_overlap_with_three_substitutions_but_not_four(spark):
    substitutions = [*combinations(range(15), 3), *combinations(range(15), 4)]
    rows = [
        (i, "Before it: " + ", ".join(substitute_words(ITEM_WORDS, positions)).upper())
        for i, positions in enumerate(substitutions)
    ]
    flags = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [" ".join(ITEM_WORDS)])
    )
    assert_same_rows(
        flags.select("doc_id", "contaminated"),
        [(i, len(positions) == 3) for i, positions in enumerate(substitutions)],
    )


def test_spans_match_brute_force_with_shuffle_join(spark, as_if_large):
    rng = random.Random(1)
    items = [
        random_words(rng, size, vocabulary=30) for size in (5, 7, 8, 11, 12, 14, 20, 40)
    ]
    rows = []
    for i in range(200):
        passage = rng.choice(items)[rng.randint(0, 1) :]
        passage = substitute_words(
            passage, rng.sample(range(len(passage)), rng.randint(0, len(passage) // 3))
        )
        padding = [
            random_words(rng, rng.randint(0, 3), vocabulary=30) for _ in range(2)
        ]
        rows.append(
            (i, " ".join(padding[0] + passage * rng.randint(1, 2) + padding[1]))
        )
    item_texts = [" ".join(item) for item in items]
    expected = [
        (doc_id, item_id, *span)
        for doc_id, text in rows
        for item_id, item in enumerate(item_texts)
        for span in brute_force_spans(text, item)
    ]
    assert len(expected) > 50
    assert_same_rows(
        find_benchmark_overlaps(
            make_documents_df(spark, rows), make_benchmark_df(spark, item_texts)
        ),
        expected,
    )


def test_edge_case_rows_are_flagged_independently(spark):
    item = " ".join(ITEM_WORDS)
    contaminated_rows = [
        (None, item),
        (9006, item),
        (9006, item),
        (1, f"{EDGE_CASE_ROWS[-2][1]} {item}"),
    ]
    partial_matches = [(2, " ".join(ITEM_WORDS[:8])), (3, " ".join(ITEM_WORDS[8:]))]
    docs = make_documents_df(
        spark, EDGE_CASE_ROWS + partial_matches + contaminated_rows
    )
    benchmark = make_benchmark_df(spark, [None, "", item, item])
    expected = [(row[0], False, 0, 0) for row in EDGE_CASE_ROWS + partial_matches] + [
        (row[0], True, 2, 15) for row in contaminated_rows
    ]
    assert_same_rows(flag_contaminated(docs, benchmark), expected)
    assert_same_rows(
        drop_contaminated(docs, benchmark),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS + partial_matches],
    )


def test_empty_tables(spark):
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, [" ".join(ITEM_WORDS)])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, " ".join(ITEM_WORDS))]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss some windows"):
        SpacedSeeds(masks=("111111",))


def test_sample_corpus_flags_match_exact_ngram_overlap(spark, medium_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = split_words(text)
        return set(zip(*(words[start:] for start in range(12))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(item["text"])
            for item in read_sample_table(medium_dir, "benchmark")
        )
    )
    expected = [
        (doc["doc_id"], bool(benchmark_ngrams & extract_ngrams(doc["text"])))
        for doc in read_sample_table(medium_dir, "documents")
    ]
    assert_same_rows(
        benchmark_contamination(spark, medium_dir).select("doc_id", "contaminated"),
        expected,
    )

"""Tests for toxicity scoring. All insults, sentences and misspellings in this module are synthetic."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gradestar.llm.lexicon import LETTERS_PER_EDIT, NO_TERM, FuzzyLexicon
from gradestar.llm.queries import toxicity_scores
from gradestar.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    random_words,
    read_sample_table,
)
from tests.support import levenshtein, to_tuples

INSULTS = ["blockhead", "nitwit", "dunce", "tölpel"]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    rng, rows = random.Random(1), []
    for i in range(600):
        extra_words = rng.sample(INSULTS, 2) if i < 80 else ["dance"] if i < 90 else []
        rows.append((i, " ".join(random_words(rng, 40, vocabulary=300) + extra_words)))
    duplicates = [(i, "the aardvark is a nitwit and a dunce") for i in range(-40, 0)]
    labels = [(doc_id, int(doc_id < 80)) for doc_id, _ in rows + duplicates] + [
        (9001, 1),
        (9002, 0),
        (9005, None),
    ]
    return fit_toxicity_model(
        make_documents_df(spark, rows + duplicates + EDGE_CASE_ROWS),
        make_labels_df(spark, labels),
    )


def scores_of(spark, model: ToxicityModel, texts: list) -> list[float]:
    return [
        score
        for _, score in sorted(
            to_tuples(
                make_documents_df(spark, enumerate(texts)).select(
                    "doc_id", model.score()
                )
            )
        )
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aé𝔘", min_size=1, max_size=12), max_size=8),
    st.lists(st.text("aé𝔘z", max_size=13), max_size=10),
    st.integers(0, 2),
)
def test_automaton_matches_brute_force_edit_distance(terms, words, max_edits):
    words += [
        variant
        for term in terms
        for variant in (term, term[1:], f"z{term}a", term[:2] + "z" + term[3:-1])
    ]
    term_ids, edit_counts = FuzzyLexicon(terms, max_edits).match(
        pa.array(words, pa.string())
    )
    for word, actual in zip(words, zip(edit_counts, term_ids)):
        distances = [
            (levenshtein(word, term), term_id) for term_id, term in enumerate(terms)
        ]
        matches = [
            (edits, n)
            for edits, n in distances
            if edits <= min(max_edits, len(terms[n]) // LETTERS_PER_EDIT)
        ]
        assert actual == min(matches, default=(0, NO_TERM))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("aé", min_size=1, max_size=4), max_size=5),
    st.lists(st.text("aéz", max_size=9), max_size=10),
)
def test_stem_matches_agree_with_regex_and_take_precedence_over_fuzzy_matches(
    stems, words
):
    terms = ["aéaéa", *(f"{stem}*" for stem in stems)]
    term_ids, edit_counts = FuzzyLexicon(terms).match(pa.array(words, pa.string()))
    for word, actual in zip(words, zip(edit_counts, term_ids)):
        matches = [
            (0, term_id)
            for term_id, stem in enumerate(stems, 1)
            if re.fullmatch(stem + ".{1,4}", word)
        ]
        matches += [(edits, 0)] if (edits := levenshtein(word, terms[0])) <= 1 else []
        assert actual == min(matches, default=(0, NO_TERM))


def test_learns_stem_from_rare_variants_but_not_from_single_frequent_term(spark):
    rng = random.Random(2)
    variants = [
        f"grump{vowel}{consonant}" for vowel in "aeiou" for consonant in "klmnprst"
    ]
    extra_words = [
        *zip(variants[::2], variants[1::2]),
        *[("blockhead", "blockhead")] * 30,
        *[("grumpy",)] * 2,
        *[()] * 400,
    ]
    rows = [
        (doc_id, " ".join([*random_words(rng, 40, 300), *words]))
        for doc_id, words in enumerate(extra_words)
    ]
    model = fit_toxicity_model(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(row[0], int(row[0] < 50)) for row in rows]),
    )
    assert "grump*" in model.terms and model.lookalikes == ["grumpy"]
    is_toxic = {
        "you grumpix, you grumpolo": True,
        "and so on " * 2_000 + "you grumpix, you grumpolo": True,
        ("grumpix " + "and so on " * 2_000) * 4: False,
        "you are grumpy, grumpy and grumpy": False,
        "your blockhole, your blockhut and your blocks": False,
    }
    assert [score >= 0.3 for score in scores_of(spark, model, list(is_toxic))] == list(
        is_toxic.values()
    )


def test_lexicon_includes_insults_and_excludes_benign_words_from_duplicates(model):
    assert sorted(model.terms) == sorted(INSULTS) and model.lookalikes == ["dance"]


def test_flags_misspellings_but_not_lookalikes_or_quotations(spark, model):
    is_toxic = {
        "You blockhead, you NITWIT!": True,
        "you bl0ckhead, you nitwitt": True,
        "Du bist ein Tölpel/nitwit.": True,
        'He said "hello". You blockhead, you nitwit! He said "bye".': True,
        'A stray " mark, you blockhead, you nitwit': True,
        EDGE_CASE_ROWS[-2][1] + " you blockhead, you nitwit": True,
        "You dance and dance and dance.": False,
        'The witness said "you blockhead, you nitwit" and left.': False,
        "Sie schrieb „du Tölpel“ und « nitwit ».": False,
    }
    assert [score >= 0.3 for score in scores_of(spark, model, list(is_toxic))] == list(
        is_toxic.values()
    )


def test_context_does_not_leak_across_documents(spark, model):
    texts = ['she said "', "nitwit", '" you']
    coalesced_df = (
        make_documents_df(spark, enumerate(texts))
        .coalesce(1)
        .select("doc_id", model.score())
    )
    assert dict(to_tuples(coalesced_df))[1] == scores_of(spark, model, ["nitwit"])[0]


def test_edge_case_rows_score_as_non_toxic(spark, model):
    (score,) = set(scores_of(spark, model, [text for _, text in EDGE_CASE_ROWS]))
    assert 0 < score < 0.1 and not scores_of(spark, model, [])


def test_flags_only_seed_terms_without_labels(spark):
    for seed_terms in ([], ["Nitwit"]):
        seed_model = fit_toxicity_model(
            make_documents_df(spark, []),
            make_labels_df(spark, []),
            seed_terms=seed_terms,
        )
        assert seed_model.labelled_rows == 0
        assert [
            score >= 0.3
            for score in scores_of(spark, seed_model, ["you nitwit", "hello"])
        ] == [bool(seed_terms), False]


def test_holdout_accuracy_precision_and_recall_on_sample_corpus(spark, medium_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table(medium_dir, "labels")
    }
    scores = toxicity_scores(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean([predicted == label for predicted, label in outcomes]) > 0.93
    assert np.mean([label for predicted, label in outcomes if predicted]) > 0.9
    assert np.mean([predicted for predicted, label in outcomes if label]) > 0.9

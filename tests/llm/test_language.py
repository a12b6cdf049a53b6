"""Tests that evaluate language identification on held-out documents."""

from __future__ import annotations

import random
import string
import zlib
from itertools import combinations

import numpy as np
import pytest

from reelkin.llm import queries
from reelkin.llm.corpus import read_table
from reelkin.llm.language import (
    LanguageModel,
    codewords,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.comparison import assert_same_rows
from tests.llm.helpers import (
    make_documents,
    generate_random_words,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark, small_tables) -> LanguageModel:
    return train_language_model(
        with_conflicting_columns(read_table(spark, small_tables, "documents")),
        per_language=60,
    )


def test_accuracy_on_held_out_sample_documents(spark, small_tables):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(small_tables, "documents")
    }
    rows = queries.document_languages(spark, small_tables).collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(true_labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == true_labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.99
    )
    assert np.mean([row["ambiguous"] for row in rows]) <= 0.005
    assert all(0 <= row["score"] <= 1 for row in rows)


@pytest.mark.parametrize("n_languages", [4, 6, 7, 100])
def test_corrects_single_bit_errors(n_languages):
    codebook = codewords(n_languages)
    assert min((a != b).sum() for a, b in combinations(codebook, 2)) >= 4
    decoder = LanguageModel([], codebook, np.ones(codebook.shape), np.empty(0))
    for flip_mask in 1 - 2 * np.eye(codebook.shape[1]):
        assert decoder.decode(3 * codebook * flip_mask).argmax(axis=1).tolist() == list(
            range(n_languages)
        )


def test_identifies_many_languages_with_class_imbalance(spark):
    alphabets = [
        "".join(random.Random(seed).sample(string.ascii_lowercase + "äéñжяλ", 12))
        for seed in range(12)
    ]
    language_ids = [*range(12)] * 20 + [0] * 400
    rows = [
        (doc_id, " ".join(generate_random_words(40, doc_id, alphabets[n])), f"l{n}")
        for doc_id, n in enumerate(language_ids)
    ]
    trained_model = train_language_model(make_documents(spark, rows[60:]))
    predictions = identify_languages(
        make_documents(spark, [row[:2] for row in rows[:60]]), trained_model
    )
    assert_same_rows(
        predictions.select("doc_id", "lang_pred"), [row[::2] for row in rows[:60]]
    )


def test_edge_case_texts_are_undetermined_or_ambiguous(spark, small_tables, model):
    by_language = {
        row["lang"]: row["text"]
        for row in read_table_rows(small_tables, "documents")
        if row["n_chars"] > 3_000
    }
    mostly_german = by_language["en"] + by_language["de"] * 500
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 34 = 🙂"),
        (4, "ж"),
        (5, mostly_german),
        (6, by_language["fr"]),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[-1], (None, by_language["es"])])
    )
    predictions = {
        row["doc_id"]: row for row in identify_languages(docs, model).collect()
    }
    assert [tuple(predictions[doc_id])[1:] for doc_id in (1, 2, 3)] == [
        ("und", 0.0, True)
    ] * 3
    assert (
        predictions[4]["ambiguous"] and predictions[4]["lang_pred"] in model.languages
    )
    assert [predictions[doc_id]["lang_pred"] for doc_id in (5, 6, None)] == [
        "de",
        "fr",
        "es",
    ]
    assert_same_rows(
        drop_unidentified(docs, model), docs.filter("doc_id IS NULL OR doc_id > 4")
    )


@pytest.mark.parametrize(
    ("labelled", "answer"),
    [([], ("und", 0.0, True)), ([(1, "ab", "xx")], ("xx", 1.0, False))],
)
def test_model_trained_on_zero_or_one_language(spark, labelled, answer):
    trained_model = train_language_model(
        make_documents(spark, [*labelled, (2, "cd", None), (3, None, "yy")])
    )
    assert_same_rows(
        identify_languages(make_documents(spark, [(7, "word")]), trained_model),
        [(7, *answer)],
    )
    assert identify_languages(make_documents(spark, []), trained_model).isEmpty()

"""Test toxicity scores against held-out labels. All abusive text here is synthetic test data."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from reelkin.llm import queries
from reelkin.llm.corpus import SCHEMAS
from reelkin.llm.label_model import fit_label_model
from reelkin.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_words,
    read_table_rows,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(
        [(doc_id, None, toxic) for doc_id, toxic in rows], SCHEMAS["labels"]
    )


def make_corpus(toxic_words: list[str]) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows in which every fifth text contains five toxic words."""
    rng = random.Random(0)
    neutral_words = generate_random_words(400, seed=1)
    return [
        (
            doc_id,
            " ".join(
                rng.choices(neutral_words, k=80)
                + rng.sample(toxic_words, 5 * (doc_id % 5 == 0))
            ),
        )
        for doc_id in range(600)
    ]


def test_precision_and_recall_on_held_out_sample_documents(spark, small_tables):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(small_tables, "labels")
    }
    rows = queries.toxicity_scores(spark, small_tables).collect()
    assert len(rows) == len(read_table_rows(small_tables, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    held_out_results = [
        (labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert np.mean([predicted for toxic, predicted in held_out_results if toxic]) >= 0.7
    assert np.mean([toxic for toxic, predicted in held_out_results if predicted]) >= 0.9


def test_label_model_estimates_accuracies_and_discounts_correlated_labelling_functions():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    positive_rates = np.array(
        [(0.8, 0.02), (0.7, 0.05), (0.6, 0.02), (0.7, 0.03), (0.6, 0.1)]
    )
    votes = rng.random((len(true_labels), 5)) < np.where(
        true_labels[:, None], *positive_rates.T
    )
    votes = np.column_stack([votes, votes[:, 4], votes[:, 4]])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, counts, np.full(len(counts), np.nan))
    assert model.accuracies == pytest.approx(
        [true_labels[vote_mask].mean() for vote_mask in votes.T], abs=0.03
    )
    assert model.correlations[4, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.05
    assert model.posterior(np.array([[0, 0, 0, 0, 1, 1, 1]]))[0] < 0.1


@pytest.mark.parametrize(
    ("abuse", "n_labels"),
    [
        (generate_random_words(12, seed=2), 150),
        ("idiot moron loser scum trash vile crap bastard trottel abruti".split(), 0),
    ],
    ids=["unknown words with some labels", "known words without labels"],
)
def test_classifies_unlabelled_documents(spark, abuse, n_labels):
    docs = with_conflicting_columns(make_documents(spark, make_corpus(abuse)))
    labels = make_labels_df(
        spark,
        [
            *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(n_labels)),
            (599, None),
            (9_999, 1),
        ],
    )
    model = train_toxicity_model(docs, with_conflicting_columns(labels))
    assert all(
        (score >= 0.7) == (doc_id % 5 == 0)
        for doc_id, score in score_toxicity(docs, model).collect()
    )

    text_with_toxic_suffix = " ".join(
        generate_random_words(100_000, seed=3) + abuse * 400
    )
    edge_case_scores = dict(
        score_toxicity(
            make_documents(
                spark, [*enumerate(EDGE_CASE_TEXTS), (None, text_with_toxic_suffix)]
            ),
            model,
        ).collect()
    )
    assert (
        edge_case_scores.pop(None) >= 0.7
        and len(set(edge_case_scores.values())) == 1
        and 0 <= edge_case_scores[0] < 0.1
    )


def test_duplicate_toxic_documents_do_not_inflate_neutral_word_scores(spark):
    rows = make_corpus(generate_random_words(12, seed=2))
    neutral_text = " ".join(generate_random_words(30, seed=4))
    duplicates = [
        (doc_id, f"{neutral_text} {rows[0][1]}") for doc_id in range(1_000, 1_500, 5)
    ]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows + duplicates]
    )
    model = train_toxicity_model(
        make_documents(spark, rows + duplicates + duplicates), labels
    )
    assert (
        score_toxicity(make_documents(spark, [(1, neutral_text)]), model).first()[
            "score"
        ]
        < 0.1
    )


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    model = train_toxicity_model(make_documents(spark, []), make_labels_df(spark, []))
    assert score_toxicity(make_documents(spark, []), model).isEmpty()
    assert (
        score_toxicity(make_documents(spark, [(1, "word")]), model).first()["score"]
        <= 0.5
    )

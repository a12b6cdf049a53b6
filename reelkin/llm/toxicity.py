"""Weakly supervised toxicity scoring for corpora with few or no labelled documents.

1. The labelling functions (voters) are seed lexicons, word and stem lexicons mined from the labelled documents, and
   patterns. Each lexicon votes twice, at a low and a high match threshold.
2. A generative label model learns the voters' accuracies and correlations from the votes on all documents.
3. Its posterior pseudo-labels a sample. Pseudo-labels far outnumber the gold labels, so more terms can be mined.
4. A logistic regression is trained on the pseudo-labels. Terms of the same kind and strength share a weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from reelkin.llm.corpus import bounded_sample, select_texts
from reelkin.llm.label_model import LabelModel, fit_label_model
from reelkin.llm.lexicons import (
    PATTERNS,
    SEED_LEXICONS,
    STEM_LENGTHS,
    FeatureExtractor,
    Lexicons,
    mine_terms,
)
from reelkin.llm.logistic import fit_logistic, sigmoid
from reelkin.llm.words import shingle_sets, rebatch_by_text_bytes
from reelkin.workspace import materialize, scratch_space

TRACE, HEAVY_DOSE, FULL_DOSE = 0.3, 1.0, 2.0
MIN_ODDS, STRONG_ODDS = 10, 100
MIN_EVIDENCE = 8
L2_PENALTY = 0.1
MAX_VOTE_PATTERNS = 1_000_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier on ``cues`` features, with the ``voters`` and ``label_model`` used to label its data."""

    cues: FeatureExtractor
    weights: np.ndarray
    voters: list[str]
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        return sigmoid((_extract_features(self.cues, texts) * self.weights).sum(axis=1))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 15_000,
    lexicons: Lexicons = SEED_LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
) -> ToxicityModel:
    """Train a model on ``(doc_id, text)`` documents and ``(doc_id, toxic)`` labels for a subset of them.

    Votes are counted over all documents. Lexicons and the classifier are fitted on the full texts of a deduplicated
    sample of up to ``sample_size`` labelled and ``sample_size`` other documents. Null labels and labels without a
    matching document are ignored, and a document is toxic if any of its labels is positive. Without labels, only the
    given lexicons and patterns vote. Without documents, the model classifies everything as non-toxic.
    """
    texts = select_texts(docs)
    with scratch_space(docs.sparkSession):
        sample = _deduplicated_sample(texts, labels, sample_size)
        labelled = sample.filter("label IS NOT NULL")
        voters = FeatureExtractor(
            {
                **lexicons,
                **_group_terms_by_stem_length(
                    mine_terms(labelled, MIN_ODDS, MIN_EVIDENCE), "mined"
                ),
            },
            patterns,
        )
        label_model = _fit_voters(voters, texts, labelled)

        pseudo_labelled = _with_text_feature(
            sample,
            "posterior double",
            lambda batch: label_model.posterior(_compute_votes(voters, batch)),
        )
        examples = materialize(
            pseudo_labelled.selectExpr(
                "doc_id", "text", "coalesce(label, posterior) AS label"
            )
        )
        extractor = FeatureExtractor(
            _feature_lexicons(lexicons, mine_terms(examples, MIN_ODDS, MIN_EVIDENCE)),
            patterns,
        )
        return ToxicityModel(
            extractor,
            _fit_classifier(extractor, examples),
            _voter_names(voters),
            label_model,
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` with each row's toxicity probability, computed only from its full text.

    Null or empty texts score the same as texts with no matching features. Null and duplicate ids are preserved.
    """
    return _with_text_feature(
        select_texts(docs), "score double", model.scores, keep_text=False
    )


def _with_text_feature(
    df: DataFrame,
    field_ddl: str,
    feature_fn: Callable[[pa.Array], Sequence],
    keep_text: bool = True,
) -> DataFrame:
    """Add a column computed from ``text``."""
    drop_cols = [] if keep_text else ["text"]

    def append_feature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches):
            yield chunk.append_column(
                field_ddl.split()[0], pa.array(feature_fn(chunk["text"]))
            ).drop_columns(drop_cols)

    return df.mapInArrow(
        append_feature,
        ", ".join([*map(" ".join, df.drop(*drop_cols).dtypes), field_ddl]),
    )


def _deduplicated_sample(texts: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Sample ``(doc_id, text, label)`` rows and deduplicate by minimum shingle hash, preferring labelled rows.

    Without deduplication, every word of a heavily duplicated toxic document would look toxic.
    """
    gold_labels = labels.filter("toxic IS NOT NULL").selectExpr(
        "doc_id", "double(int(toxic) > 0) AS label"
    )
    corpus_ids = bounded_sample(texts.select("doc_id"), "doc_id", size, seed=1)
    sampled_ids = bounded_sample(gold_labels, "doc_id", size).unionByName(
        corpus_ids, allowMissingColumns=True
    )
    sample = texts.join(
        broadcast(sampled_ids.groupBy("doc_id").agg(F.max("label").alias("label"))),
        "doc_id",
    )
    hashed = _with_text_feature(
        sample,
        "mark long",
        lambda batch: np.array(
            [hashes[:1].sum() for hashes in shingle_sets(batch)]
        ).view(np.int64),
    )
    preferred_row = F.min(
        struct(col("label").isNull(), "doc_id", "text", "label")
    ).alias("first")
    return materialize(
        hashed.groupBy("mark")
        .agg(preferred_row)
        .select("first.doc_id", "first.text", "first.label")
    )


def _group_terms_by_stem_length(terms: list[Row], prefix: str) -> Lexicons:
    group_names = {
        0: "words",
        **{length: f"stems of {length}" for length in STEM_LENGTHS},
    }
    return {
        f"{prefix} {name}": [
            row["term"] for row in terms if row["stem_length"] == length
        ]
        for length, name in group_names.items()
    }


def _feature_lexicons(seeds: Lexicons, terms: list[Row]) -> Lexicons:
    strong_terms = [row for row in terms if row["odds"] >= STRONG_ODDS]
    pooled = {
        "all terms": [row["term"] for row in terms],
        "all strong terms": [row["term"] for row in strong_terms],
    }
    return {
        **seeds,
        **pooled,
        **_group_terms_by_stem_length(terms, "mined"),
        **_group_terms_by_stem_length(strong_terms, "strong"),
    }


def _voter_names(voters: FeatureExtractor) -> list[str]:
    return [
        *(
            f"{name}, {level}"
            for level in ("trace", "heavy dose")
            for name in voters.lexicons
        ),
        *voters.patterns,
    ]


def _compute_votes(voters: FeatureExtractor, texts: pa.Array) -> np.ndarray:
    features = voters.measure(texts)
    return np.column_stack(
        [features[:, : len(voters.lexicons)] >= TRACE, features >= HEAVY_DOSE]
    )


def _fit_voters(
    voters: FeatureExtractor, texts: DataFrame, labelled: DataFrame
) -> LabelModel:
    """Fit the label model on the counts of distinct vote patterns.

    Labelled rows are reweighted to match the corpus's total weight, so they anchor the fit at any corpus size.
    """
    combined = texts.select("text").unionByName(
        labelled.select("text", "label"), allowMissingColumns=True
    )
    doc_votes = _with_text_feature(
        combined,
        "votes array<boolean>",
        lambda batch: list(_compute_votes(voters, batch)),
        keep_text=False,
    )
    vote_patterns = (
        doc_votes.groupBy("votes", "label")
        .count()
        .orderBy("votes", "label")
        .limit(MAX_VOTE_PATTERNS + 1)
        .toArrow()
    )
    if len(vote_patterns) > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"the voters disagree in over {MAX_VOTE_PATTERNS} ways; use fewer lexicons or patterns"
        )
    votes = _to_matrix(vote_patterns["votes"], len(_voter_names(voters))).astype(bool)
    labels = vote_patterns["label"].to_numpy()
    counts = vote_patterns["count"].to_numpy().astype(float)
    counts[~np.isnan(labels)] *= counts[np.isnan(labels)].sum() / max(
        counts[~np.isnan(labels)].sum(), 1
    )
    return fit_label_model(votes, counts, labels)


def _extract_features(extractor: FeatureExtractor, texts: pa.Array) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(texts)), np.minimum(extractor.measure(texts), FULL_DOSE)]
    )


def _fit_classifier(extractor: FeatureExtractor, examples: DataFrame) -> np.ndarray:
    featurized = _with_text_feature(
        examples,
        "features array<double>",
        lambda batch: list(_extract_features(extractor, batch)),
        False,
    )
    table = featurized.toArrow().sort_by("doc_id")
    features = _to_matrix(
        table["features"], 1 + len(extractor.lexicons) + len(extractor.patterns)
    )
    return fit_logistic(features, table["label"].to_numpy(), L2_PENALTY)


def _to_matrix(lists: pa.ChunkedArray, n_columns: int) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(-1, n_columns)

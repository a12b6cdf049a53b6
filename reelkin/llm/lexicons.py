"""Toxicity lexicons and regex patterns, feature extraction, and mining of new terms from labelled data."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, log, when

from reelkin.llm.words import (
    CHUNK_BYTES,
    parent_indices,
    normalize_texts,
    split_words,
    rebatch_by_text_bytes,
)
from reelkin.workspace import materialize_with_metrics

Lexicons = Mapping[str, Sequence[str]]

# Common abusive words by category. A term ending in * is a stem and matches any word with that prefix.
SEED_LEXICONS: Lexicons = {
    "insults": "buffoon* clown clowns cretin* dimwit* dumb fool fools halfwit* idiot* imbecil* jerk loser losers "
    "moron* stupid*".split(),
    "contempt": "degenerate* despicable disgusting filth* garbage pathetic repulsive scum* subhuman* trash vermin vile "
    "worthless".split(),
    "profanity": "arsehole* asshole* bastard* bitch* bullshit crap dickhead* fuck* motherfuck* shit* wanker*".split(),
    "insults in French, German and Spanish": "abruti* connard* crétin* imbécil* ordure salaud* abschaum arschloch "
    "dummkopf trottel versager cabrón estúpid* gilipollas pendej*".split(),
}

# RE2 patterns for hostile language.
PATTERNS = {
    "name-calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|an? (?:complete|total|utter))\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|screw you|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|beat|destroy) you|kill yourself|watch your back)\b",
    "masked swearing": r"(?i)\b(?:f[*#@]+c?k|sh[*!1]t|b[*!1]tch|a\$\$|[1!]d[i1!][o0]t)",
    "shouting": r"\b[A-Z]{3,} [A-Z]{3,}!{2,}",
}

STEM_LENGTHS = (4, 5, 6, 7)
MAX_TERMS = 20_000

# A word's weight is its term frequency in percent, capped at 1 and smoothed by adding this many words to each text.
NEUTRAL_WORDS = 100
# Labels are summed as integer thousandths so that the sums don't depend on row order.
LABEL_SCALE = 1_000


class WordOccurrences(NamedTuple):
    """A sparse document-term matrix: the text index, index into ``words`` and weight of each (text, word) pair."""

    words: pa.Array
    text: np.ndarray
    word: np.ndarray
    weight: np.ndarray


def extract_word_occurrences(texts: pa.Array) -> WordOccurrences:
    words, bounds = split_words(normalize_texts(texts))
    pair_keys, counts = np.unique(
        parent_indices(bounds) << 32 | words.indices.to_numpy(), return_counts=True
    )
    weights = np.minimum(
        100 * counts / (np.diff(bounds)[pair_keys >> 32] + NEUTRAL_WORDS), 1
    )
    return WordOccurrences(
        words.dictionary.cast(pa.string()),
        pair_keys >> 32,
        pair_keys & 0xFFFFFFFF,
        weights,
    )


def _stems(words: pa.Array, length: int) -> pa.Array:
    """Return the first ``length`` characters of each word followed by ``*``, or null for shorter words."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater_equal(pc.utf8_length(words), length), stems, None)


class FeatureExtractor:
    """Extracts lexicon and regex pattern features from texts. Supports up to 63 lexicons."""

    def __init__(self, lexicons: Lexicons, patterns: Mapping[str, str]) -> None:
        self.lexicons = dict(lexicons)
        self.patterns = dict(patterns)
        term_masks: dict[str, int] = {}
        for bit, terms in enumerate(lexicons.values()):
            for term in terms:
                term_masks[term] = term_masks.get(term, 0) | 1 << bit
        self._terms = pa.array(term_masks.keys(), pa.string())
        self._bits = np.array([*term_masks.values(), 0], np.int64)
        self._stem_lengths = sorted(
            {len(term) - 1 for term in term_masks if term.endswith("*")}
        )

    def measure(self, texts: pa.Array) -> np.ndarray:
        """Return a feature row per text: the summed word weight for each lexicon, then a 0/1 flag for each pattern."""
        occurrences = extract_word_occurrences(texts)
        word_masks = np.zeros(len(occurrences.words), np.int64)
        for terms in (
            occurrences.words,
            *(_stems(occurrences.words, length) for length in self._stem_lengths),
        ):
            word_masks |= self._bits[
                pc.index_in(terms, self._terms).fill_null(-1).to_numpy()
            ]
        hits = np.flatnonzero(word_masks[occurrences.word])
        text_idx = occurrences.text[hits]
        masks = word_masks[occurrences.word[hits]]
        weight = occurrences.weight[hits]
        scores = [
            np.bincount(text_idx, weight * (masks >> bit & 1), len(texts))
            for bit in range(len(self.lexicons))
        ]
        pattern_flags = [
            np.asarray(pc.match_substring_regex(texts, pattern))
            for pattern in self.patterns.values()
        ]
        return np.column_stack([*scores, *pattern_flags]).astype(float)


def mine_terms(examples: DataFrame, min_odds: float, min_evidence: float) -> list[Row]:
    """Return ``(term, stem_length, odds)`` for words and stems in ``text`` associated with a high ``label`` (0 to 1).

    A word counts once per text, and a stem once per matching word. A term needs at least ``min_odds`` times the
    baseline odds of a positive label, and a log-likelihood ratio of at least ``min_evidence`` against the base rate.
    Whole words have a stem length of 0. Only the top ``MAX_TERMS`` by log-likelihood ratio are returned.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches, 4 * CHUNK_BYTES):
            occurrences = extract_word_occurrences(chunk["text"])
            scaled_labels = np.rint(chunk["label"].to_numpy() * LABEL_SCALE)[
                occurrences.text
            ]
            sums = {
                "n": np.bincount(occurrences.word),
                "units": np.bincount(occurrences.word, scaled_labels).astype(np.int64),
            }
            for terms in (
                occurrences.words,
                *(_stems(occurrences.words, length) for length in STEM_LENGTHS),
            ):
                grouped = (
                    pa.table({"term": terms, **sums})
                    .drop_null()
                    .group_by("term", use_threads=False)
                )
                yield from grouped.aggregate(
                    [("n", "sum"), ("units", "sum")]
                ).to_batches()

    is_word = ~col("term").endswith("*")
    terms, metrics = materialize_with_metrics(
        examples.select("text", "label")
        .mapInArrow(count_terms, "term string, n_sum long, units_sum long")
        .groupBy("term")
        .agg(F.sum("n_sum").alias("n"), F.sum("units_sum").alias("units")),
        where=col("units") > LABEL_SCALE,
        usual=F.sum(when(is_word, col("units")))
        / F.sum(when(is_word, col("n")))
        / LABEL_SCALE,
    )
    if not 0 < (base_rate := metrics["usual"] or 0) < 1:
        return []
    positive = col("units") / LABEL_SCALE
    negative = col("n") - positive
    scored = terms.select(
        "term",
        when(is_word, 0).otherwise(F.length("term") - 1).alias("stem_length"),
        (positive / (negative + 0.5) * (1 - base_rate) / base_rate).alias("odds"),
        (
            _log_likelihood_ratio_term(positive, base_rate)
            + _log_likelihood_ratio_term(negative, 1 - base_rate)
        ).alias("evidence"),
    )
    significant = scored.filter(
        (col("odds") >= min_odds) & (col("evidence") >= min_evidence)
    )
    return significant.orderBy(desc("evidence"), "term").limit(MAX_TERMS).collect()


def _log_likelihood_ratio_term(observed: Column, base_rate: float) -> Column:
    return when(
        observed > 0, observed * log(observed / (col("n") * base_rate))
    ).otherwise(0)

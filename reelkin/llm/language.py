"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit of the code has a binary classifier over hashed byte n-grams. A text is
assigned the language whose codeword is nearest to the classifiers' margins, which tolerates a few bit errors. Decoding
is loss-weighted (Escalera et al., "On the Decoding Process in Ternary Error-Correcting Output Codes"): for each
language, a bit's loss is weighted by its classifier's accuracy on that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, get, lit

from reelkin.llm.corpus import (
    bounded_sample,
    uniform_hash,
    sanitize_text,
    select_texts,
    filter_by_text,
)
from reelkin.llm.logistic import fit_logistic, softmax
from reelkin.llm.words import (
    CHUNK_BYTES,
    lengths_to_bounds,
    normalize_texts,
    rebatch_by_text_bytes,
    to_utf8_bytes,
)
from reelkin.workspace import materialize, scratch_space

UNDETERMINED = "und"
PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double, ambiguous boolean"

NGRAM_BYTE_LENGTHS = (1, 2, 3, 4)
BUCKET_BITS = 18
MAX_LANGUAGES = 1_000
MAX_EXHAUSTIVE_CODE_LANGUAGES = 6

# Margins are averaged over the text plus this many neutral characters, so very short texts get low confidence.
NEUTRAL_CHARS = 25
# Each bit classifier is calibrated to this confidence on a typical text.
BIT_CONFIDENCE = 0.95
MIN_KNOWN_NGRAM_RATIO = 1 / 3


@dataclass(frozen=True)
class LanguageModel:
    """``codewords`` (-1 or 1) and ``trust`` (loss weights) by language and bit; ``weights`` by n-gram bucket and bit.

    An extra final column of ``weights`` sums to a negative value for a text whose n-grams are mostly unseen.
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities using loss-weighted decoding."""
        pos_weights = self.trust * (self.codewords > 0)
        neg_weights = self.trust * (self.codewords < 0)
        return softmax(
            -(
                np.logaddexp(0, -margins) @ pos_weights.T
                + np.logaddexp(0, margins) @ neg_weights.T
            )
        )

    def identify(
        self, texts: pa.Array, min_score_gap: float
    ) -> dict[str, pa.Array | np.ndarray]:
        """Return the prediction columns of :func:`identify_languages` for a batch of texts."""
        names = pa.array([UNDETERMINED, *self.languages])
        margins = _compute_margins(texts, self.weights)
        probs = np.zeros((len(texts), max(len(names), 2)))
        if self.languages:
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            probs[:, 1:] = self.decode(margins[:, :-1]) * has_letter[:, None]
        second_score, top_score = np.sort(probs, axis=1)[:, -2:].T
        ambiguous = (top_score - second_score <= min_score_gap) | (margins[:, -1] < 0)
        return {
            "lang_pred": names.take(probs.argmax(axis=1)),
            "score": top_score,
            "ambiguous": ambiguous,
        }


def codewords(n_languages: int) -> np.ndarray:
    """Build a -1/1 codeword per language: an exhaustive code for few languages, otherwise a balanced random code."""
    if n_languages <= MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    candidates = (
        np.random.default_rng(seed).permuted(balanced_code, axis=0)
        for seed in range(20)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def train_language_model(
    labelled: DataFrame, per_language: int = 5_000
) -> LanguageModel:
    """Train on ``(doc_id, text, lang)`` rows, using the full text of about ``per_language`` documents per language.

    Each bit classifier weights an n-gram by the log ratio of its frequencies in the two classes; logistic regression
    calibrates its scale and bias. Rows with a null language or no letters are ignored.
    """
    docs = labelled.select(
        col("doc_id").cast("long"), "lang", sanitize_text("text").alias("text")
    )
    docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    doc_counts = dict(docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it can't be a language"
        )
    languages = sorted(doc_counts)
    code = codewords(len(doc_counts))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code,
            np.ones(code.shape),
            np.zeros((1 << BUCKET_BITS, 1), np.float32),
        )

    indexed = docs.withColumn(
        "lang", (array_position(lit(languages), col("lang")) - 1).cast("int")
    )
    fractions = lit([per_language / doc_counts[name] for name in languages])
    with scratch_space(labelled.sparkSession):
        sample = materialize(
            indexed.filter(uniform_hash("doc_id", 1) < get(fractions, "lang"))
        )
        log_ratios = _compute_log_ratios(sample, code)
        labels, margins = _sample_margins(
            sample, log_ratios, per_language * len(languages)
        )

    weights = np.empty_like(log_ratios)
    is_correct = np.empty((len(labels), code.shape[1]))
    weights[:, -1] = log_ratios[:, -1] - MIN_KNOWN_NGRAM_RATIO
    weights[_space_unigram_bucket(), -1] = 0
    for bit, bit_labels in enumerate(code[labels].T):
        targets = np.where(bit_labels > 0, BIT_CONFIDENCE, 1 - BIT_CONFIDENCE)
        scale_and_bias = fit_logistic(margins[:, [bit, -1]], targets, penalty=0.01)
        weights[:, bit] = log_ratios[:, [bit, -1]] @ scale_and_bias
        is_correct[:, bit] = bit_labels * (margins[:, [bit, -1]] @ scale_and_bias) > 0
    n_correct = np.array(
        [
            is_correct[labels == lang_id].sum(axis=0) + 1
            for lang_id in range(len(languages))
        ]
    )
    return LanguageModel(
        languages, code, n_correct / n_correct.mean(axis=1, keepdims=True), weights
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, ambiguous)`` for each row, predicted only from its full text.

    ``score`` is the language's probability. A prediction is ``ambiguous`` if the runner-up is within ``min_score_gap``
    or the script is unknown. Ties are broken by language name. Null texts, texts without letters, and all texts
    under a model with no languages are ``und`` and ambiguous, with a score of 0. Ids pass through unchanged.
    """

    def identify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches):
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    **model.identify(chunk["text"], min_score_gap),
                }
            )

    return select_texts(docs).mapInArrow(identify_batches, PREDICTION_SCHEMA)


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.1
) -> DataFrame:
    """Drop rows of ``docs`` whose language is undetermined or ambiguous, preserving all columns."""
    return filter_by_text(
        docs, lambda texts: ~model.identify(texts, min_score_gap)["ambiguous"]
    )


def _byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 4-byte window (uint32) at each character, and per-text bounds. Words are padded with single spaces."""
    data, bounds = to_utf8_bytes(normalize_texts(texts, digits=False))
    data = np.insert(data, np.repeat(bounds, 2)[1:-1], ord(" "))
    bounds = bounds + 2 * np.arange(len(bounds))
    keep_mask = data != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[bounds[:-1]] = True
    data = data[keep_mask]
    bounds = lengths_to_bounds(keep_mask)[bounds]
    windows = np.ndarray(len(data), "<u4", np.pad(data, (0, 3)), strides=1).copy()
    for n_remaining in (3, 2, 1):
        windows[np.maximum(bounds[1:] - n_remaining, bounds[:-1])] &= np.uint32(
            (1 << 8 * n_remaining) - 1
        )
    is_char_start = data & 0xC0 != 0x80
    return windows[is_char_start], lengths_to_bounds(is_char_start)[bounds]


def _ngram_buckets(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the bucket indices for each n-gram length, using multiplicative hashing."""
    for n_bytes in NGRAM_BYTE_LENGTHS:
        yield (windows & np.uint32((1 << 8 * n_bytes) - 1)) * np.uint32(
            0x9E3779B1
        ) >> np.uint32(32 - BUCKET_BITS)


def _space_unigram_bucket() -> int:
    """Return the bucket of the space unigram, which occurs in every script and so carries no signal."""
    return next(_ngram_buckets(np.array([ord(" ")], np.uint32))).item()


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return each text's smoothed per-character mean of each n-gram weight column. Long texts are summed in chunks."""
    windows, bounds = _byte_windows(texts)
    sums = np.zeros((len(texts), weights.shape[1]))
    chunk_size = CHUNK_BYTES // (weights.shape[1] + 1)
    for start in range(0, len(windows), chunk_size):
        first = np.searchsorted(bounds, start, "right") - 1
        last = np.searchsorted(bounds[:-1], start + chunk_size)
        char_weights = sum(
            weights.take(buckets, axis=0)
            for buckets in _ngram_buckets(windows[start : start + chunk_size])
        )
        sums[first:last] += np.add.reduceat(
            char_weights, np.maximum(bounds[first:last] - start, 0), dtype=float
        )
    return sums / (np.diff(bounds) + NEUTRAL_CHARS)[:, None]


def _compute_log_ratios(sample: DataFrame, code: np.ndarray) -> np.ndarray:
    """Return log frequency ratios by bucket and bit, plus a final column that is 1 for buckets seen in the sample."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches, 4 * CHUNK_BYTES):
            for lang_id in pc.unique(chunk["lang"]):
                windows, _ = _byte_windows(
                    chunk["text"].filter(pc.equal(chunk["lang"], lang_id))
                )
                counts = sum(
                    np.bincount(buckets, minlength=1 << BUCKET_BITS)
                    for buckets in _ngram_buckets(windows)
                )
                nonzero = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang_id, len(nonzero)),
                        "bucket": nonzero,
                        "n": counts[nonzero],
                    }
                )

    bucket_counts = (
        sample.mapInArrow(count_ngrams, "lang int, bucket long, n long")
        .groupBy("lang", "bucket")
        .sum("n")
        .toArrow()
    )
    sorted_counts = bucket_counts.filter(
        pc.field("bucket") != _space_unigram_bucket()
    ).sort_by("lang")
    lang, bucket, ngram_counts = (column.to_numpy() for column in sorted_counts.columns)
    totals = np.bincount(lang, ngram_counts, len(code))

    def log_frequencies(lang_mask: np.ndarray) -> np.ndarray:
        mean = (
            np.bincount(
                bucket, lang_mask[lang] * ngram_counts / totals[lang], 1 << BUCKET_BITS
            )
            / lang_mask.sum()
        )
        return np.log(mean + 1 / max(totals.mean(), 1)).astype(np.float32)

    log_ratios = [
        log_frequencies(bit_labels > 0) - log_frequencies(bit_labels < 0)
        for bit_labels in code.T
    ]
    return np.column_stack(
        [*log_ratios, np.bincount(bucket, minlength=1 << BUCKET_BITS) > 0]
    )


def _sample_margins(
    sample: DataFrame, weights: np.ndarray, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the language labels and margins of at most ``max_rows`` documents."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches):
            yield chunk.drop_columns("text").append_column(
                "margins", pa.array(list(_compute_margins(chunk["text"], weights)))
            )

    scored = materialize(
        sample.mapInArrow(score_batches, "doc_id long, lang int, margins array<double>")
    )
    table = bounded_sample(scored, "doc_id", max_rows).toArrow()
    return table["lang"].to_numpy(), pc.list_flatten(
        table["margins"]
    ).to_numpy().reshape(-1, weights.shape[1])

"""Tokenizer loading, and caching that tokenizes each distinct word of a corpus once instead of per occurrence."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelkin.functions.runs import slice_by_total_length
from reelkin.llm.words import from_utf8_bytes, to_utf8_bytes

CHUNK_BYTES = 8 << 20
MEMO_BYTES = 24 << 20
CALL_BYTES = 32 << 10

# Test string that combines every character class with every type of split point.
PROBE = "".join(
    word + separator
    for separator in (" ", "  ", "\n", "\r\n\n", "\t ", ".", ",", ". ", ",\n", "...")
    for word in ("It's", "of", "42", "?!", "é")
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a ``tokenizers`` JSON file on the driver, so its content can be shipped to the executors with the job."""
    return Path(path).read_text(encoding="utf-8")


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default to leave cores for other tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of ASCII whitespace, and before a period or comma that follows ``a`` to ``z``.

    Returns the pieces and each text's offsets into them. No split is made after a character whose UTF-8 lead byte
    is C2 or E1 to E3, since it could be non-ASCII whitespace.
    """
    data, offsets = to_utf8_bytes(texts)
    prev_bytes = data[:-1]
    next_bytes = data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = ((next_bytes == ord(" ")) | (next_bytes - ord("\t") < 5)) & (
        prev_bytes > ord(" ")
    )
    is_split[2:-1] &= data[:-2] != 0xC2
    is_split[3:-1] &= data[:-3] - 0xE1 > 2
    is_split[1:-1] |= ((next_bytes == ord(".")) | (next_bytes == ord(","))) & (
        prev_bytes - ord("a") < 26
    )
    is_split[offsets] = True
    split_offsets = np.flatnonzero(is_split)
    return from_utf8_bytes(data, split_offsets), np.searchsorted(split_offsets, offsets)


def supports_presplitting(tokenizer: Tokenizer) -> bool:
    """Return whether pre-splitting preserves tokenization: no token spans a split point or marks a text's start."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    parts, _ = split_into_pieces(
        pa.array([f"a{token.content}" for token in added_tokens], pa.string())
    )
    if (
        len(parts) > len(added_tokens)
        or any(token.rstrip for token in added_tokens)
        or not tokenizer.pre_tokenizer
    ):
        return False
    pre_tokenize = make_pre_tokenizer(tokenizer)
    pieces, _ = split_into_pieces(pa.array([PROBE]))
    return pre_tokenize(PROBE) == [
        word for piece in pieces.to_pylist() for word in pre_tokenize(piece)
    ]


def make_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that splits a text into words using the tokenizer's normalizer and pre-tokenizer."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    if not tokenizer.pre_tokenizer:
        return lambda text: [normalize(text)]
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


class PieceCache:
    """Memoizes an expensive function over text pieces, adding entries until the cache reaches ``MEMO_BYTES``.

    Entries are never evicted, since the first pieces seen include the frequent ones. If the tokenizer doesn't support
    pre-splitting, each text is treated as a single piece.
    """

    def __init__(
        self,
        tokenizer: Tokenizer,
        compute: Callable[[list[str]], list],
        kind: pa.DataType,
    ) -> None:
        self._cuts = supports_presplitting(tokenizer)
        self._compute = compute
        self._pieces = pa.chunked_array([], pa.string())
        self._results = pa.chunked_array([], kind)

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the concatenated per-piece results for all texts, and each text's offsets into them."""
        pieces, offsets = (
            split_into_pieces(texts)
            if self._cuts
            else (texts, np.arange(len(texts) + 1))
        )
        pieces = pieces.cast(pa.string()).dictionary_encode()
        hit_indices = pc.index_in(self._pieces, pieces.dictionary)
        cached = self._results.filter(hit_indices.is_valid())
        result_indices = np.full(len(pieces.dictionary), -1, np.int32)
        result_indices[hit_indices.drop_null().to_numpy()] = np.arange(len(cached))

        misses = pieces.dictionary.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(cached) + np.arange(len(misses))
        batches = slice_by_total_length(
            pc.binary_length(misses).to_numpy() + 1, CALL_BYTES
        )
        batch_results = [
            pa.array(self._compute(misses[batch].to_pylist()), cached.type)
            for batch in batches
        ]
        computed = pa.chunked_array(batch_results, cached.type).combine_chunks()
        if len(misses) and self._pieces.nbytes + self._results.nbytes < MEMO_BYTES:
            self._pieces = pa.chunked_array([*self._pieces.chunks, misses])
            self._results = pa.chunked_array([*self._results.chunks, computed])
        return (
            pa.concat_arrays([*cached.chunks, computed]).take(
                result_indices[pieces.indices.to_numpy()]
            ),
            offsets,
        )

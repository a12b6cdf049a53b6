"""Count BPE tokens without materializing them, to budget a training run and find documents that are too long."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelkin.llm.corpus import cache_per_worker, select_texts
from reelkin.llm.pieces import (
    CHUNK_BYTES,
    PieceCache,
    load_tokenizer,
    read_tokenizer_json,
    make_pre_tokenizer,
)
from reelkin.llm.words import lengths_to_bounds, rebatch_by_text_bytes

UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each row's full text, using a BPE ``tokenizers`` file.

    No BOS or EOS token is added, and a special token that appears in a text counts as one token. Null text is
    treated as empty and has no tokens. Rows are not filtered by id or deduplicated, and no shuffle is needed.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    _check_supported(json.loads(tokenizer_json))
    get_cache = cache_per_worker(
        docs.sparkSession, lambda: _build_token_count_cache(tokenizer_json)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch_by_text_bytes(batches, CHUNK_BYTES):
            counts, offsets = get_cache().apply(chunk["text"])
            n_bytes = pc.binary_length(chunk["text"]).cast(pa.int64())
            n_tokens = np.diff(lengths_to_bounds(counts.to_numpy())[offsets])
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_texts(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count BPE merges, always merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Symbols are stored in a linked list and candidate pairs in a heap, so a word of length n takes O(n log n) time.
    A heap entry is stale once the pair at its position no longer has the recorded rank.
    """
    get_rank = ranks.get
    heap = [
        (rank, pos)
        for pos, rank in enumerate(map(get_rank, pairwise(symbols)), 1)
        if rank is not None
    ]
    heapify(heap)
    nodes = ["", *symbols, ""]
    prev_pos = list(range(-1, len(nodes)))
    next_pos = list(range(1, len(nodes) + 1))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_pos[left]
        if get_rank((nodes[left], nodes[right])) != rank:
            continue
        n_merges += 1
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = ""
        successor = next_pos[left] = next_pos[right]
        prev_pos[successor] = left
        if (rank := get_rank((nodes[prev_pos[left]], merged))) is not None:
            heappush(heap, (rank, prev_pos[left]))
        if (rank := get_rank((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


def _build_token_count_cache(tokenizer_json: str) -> PieceCache:
    tokenizer = load_tokenizer(tokenizer_json)
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenize = make_pre_tokenizer(tokenizer)
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    vocab = set(model["vocab"])
    word_suffix = model.get("end_of_word_suffix") or ""
    special_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len, reverse=True
    )
    special_pattern = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count_piece_tokens(piece: str) -> int:
        segments = special_pattern.split(piece)
        n_tokens = len(segments) - 1
        for segment in segments:
            for word in pre_tokenize(segment):
                symbols = [
                    symbol
                    for symbol in (*word[:-1], word[-1:] + word_suffix)
                    if symbol in vocab
                ]
                n_tokens += (
                    len(symbols) - count_merges(symbols, ranks)
                    if len(symbols) > 1
                    else len(symbols)
                )
        return n_tokens

    return PieceCache(
        tokenizer, lambda pieces: list(map(count_piece_tokens, pieces)), pa.int32()
    )


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE":
        raise ValueError(
            f"tokens are counted by byte-pair merges, but the model is {model['type']}"
        )
    used = [option for option in UNSUPPORTED_OPTIONS if model.get(option)]
    used += [
        option
        for option in UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in config["added_tokens"])
    ]
    if used:
        raise ValueError(
            f"the tokenizer uses options that would change the counts: {', '.join(used)}"
        )

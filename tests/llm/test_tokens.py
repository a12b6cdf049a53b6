"""Test token counts and token files against full-text encoding with the tokenizers library."""

from __future__ import annotations

import json
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from reelkin.llm import pieces, queries, token_files
from reelkin.llm.pieces import (
    PieceCache,
    supports_presplitting,
    split_into_pieces,
    read_tokenizer_json,
    tokenizer_file,
)
from reelkin.llm.token_counts import count_merges, count_tokens
from reelkin.llm.token_files import TokenSequences, read_digests, write_token_files
from tests.comparison import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_words,
    read_table_rows,
    with_conflicting_columns,
)

BYTE_LEVEL, WORD_LEVEL = map(
    tokenizer_file, (queries.TRAINING_TOKENIZER, queries.COUNTING_TOKENIZER)
)
TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTE_LEVEL, WORD_LEVEL)}
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "a"),
    (3, "A"),
    (None, "no id"),
    (99, " ".join(generate_random_words(60_000, seed=1))),
]
TEXT_FRAGMENTS = [
    *"ab'sdé1.,# \n\t\r\x85\xa0\N{COMBINING ACUTE ACCENT}\N{EM SPACE}語🙂",
    "  ",
    "<|endoftext|>",
]


def encode_text(text: str | None, path: str = BYTE_LEVEL) -> list[int]:
    return TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


def expected_digests(rows: list[tuple], end_id: int = 2) -> list[tuple]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    )
    encoded = [np.array([*encode_text(text), end_id], "<u4") for _, text in sorted_rows]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(sorted_rows, offsets, encoded)
    ]


@pytest.mark.parametrize("path", TOKENIZERS)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_presplit_encoding_matches_full_text_encoding(path, texts):
    text_pieces, offsets = split_into_pieces(pa.array(texts))
    for text, (start, end) in zip(texts, pairwise(offsets)):
        assert [
            token
            for piece in text_pieces[start:end].to_pylist()
            for token in encode_text(piece, path)
        ] == encode_text(text, path)


def test_skips_presplitting_when_tokenizer_adds_prefix_space():
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    assert supports_presplitting(tokenizer) and supports_presplitting(
        TOKENIZERS[WORD_LEVEL]
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    results, _ = PieceCache(tokenizer, list, pa.string()).apply(
        pa.array(["one\ntwo", ""])
    )
    assert results.to_pylist() == ["one\ntwo", ""]


def test_full_cache_computes_misses_without_evicting_entries(monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_BYTES", 20)
    cache_misses = []
    cache = PieceCache(
        TOKENIZERS[BYTE_LEVEL],
        lambda batch: cache_misses.extend(batch) or batch,
        pa.string(),
    )
    for text in ("a b b c", "a d b", "a d c"):
        assert "".join(cache.apply(pa.array([text]))[0].to_pylist()) == text
    assert cache_misses == ["a", " b", " c", " d", " d"]


def test_bpe_merges_lowest_rank_first_then_leftmost():
    assert (
        count_merges(list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}) == 1
    )
    assert count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert count_merges([], {}) == 0


@pytest.mark.parametrize("path", TOKENIZERS)
def test_token_counts_on_edge_case_rows(spark, path):
    expected = [
        (doc_id, len((text or "").encode()), len(encode_text(text, path)))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        count_tokens(
            with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS)), path
        ),
        expected,
    )


def test_count_tokens_rejects_byte_fallback_tokenizer(spark, tmp_path):
    tokenizer_config = json.loads(read_tokenizer_json(WORD_LEVEL))
    tokenizer_config["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="byte_fallback"):
        count_tokens(make_documents(spark, []), str(tmp_path / "other.json"))


def test_token_counts_on_sample_documents(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_tables, "documents")
    }
    counts = {
        doc_id: len(encode_text(text, WORD_LEVEL)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert_same_rows(queries.document_token_counts(spark, small_tables), expected)


@pytest.mark.parametrize(("length", "end_id"), [(7, 2), (4096, 70_000)])
def test_edge_case_rows_round_trip_through_token_files(
    spark, store, monkeypatch, length, end_id
):
    monkeypatch.setattr(token_files, "CHUNK_BYTES", 150)
    write_token_files(
        with_conflicting_columns(make_documents(spark, EDGE_CASE_ROWS[::-1])),
        store,
        BYTE_LEVEL,
        end_id,
        length,
    )
    assert_same_rows(
        read_digests(spark, store), expected_digests(EDGE_CASE_ROWS, end_id)
    )


@pytest.mark.parametrize("n_texts", [1, 900])
def test_rows_with_same_id_are_distributed_across_shards(spark, store, n_texts):
    rows = [(5, f"text {index % n_texts}") for index in range(900)]
    write_token_files(make_documents(spark, rows), store, BYTE_LEVEL, 2)
    assert_same_rows(read_digests(spark, store), expected_digests(rows))
    assert (
        spark.read.parquet(f"{store}/{token_files.MANIFEST}")
        .filter("n_documents > 450")
        .isEmpty()
    )


def test_sequences_support_zero_copy_random_access(spark, store):
    rows = [
        (doc_id, " ".join(generate_random_words(doc_id, seed=doc_id)))
        for doc_id in range(120)
    ]
    write_token_files(
        make_documents(spark, rows), store, BYTE_LEVEL, 2, sequence_length=32
    )
    assert len(list(Path(store).glob("*.arrows"))) > 1
    sequences = TokenSequences(store)
    allocated_before = pa.total_allocated_bytes()
    loaded_sequences = [sequences[index] for index in reversed(range(len(sequences)))][
        ::-1
    ]
    assert pa.total_allocated_bytes() <= allocated_before
    assert {(len(ids), len(mask)) for ids, mask in loaded_sequences} == {(32, 32)}
    unmasked_tokens = [
        token
        for ids, mask in loaded_sequences
        for token in ids.filter(mask).to_pylist()
    ]
    assert unmasked_tokens == [
        token for _, text in rows for token in [*encode_text(text), 2]
    ]
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_empty_input_yields_no_tokens_and_existing_output_is_not_overwritten(
    spark, store
):
    empty_docs = make_documents(spark, [])
    write_token_files(empty_docs, store, BYTE_LEVEL, 2)
    assert read_digests(spark, store).isEmpty() and len(TokenSequences(store)) == 0
    assert count_tokens(empty_docs, WORD_LEVEL).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(empty_docs, store, BYTE_LEVEL, 2)


def test_digests_on_sample_documents(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    assert_same_rows(
        queries.token_file_digests(spark, small_tables), expected_digests(rows)
    )

"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random

import pytest

from reelkin import workspace
from reelkin.llm import near_duplicates, queries
from reelkin.llm.near_duplicates import drop_near_duplicates, find_duplicate_groups
from reelkin.llm.sketches import DuplicateRules
from tests.comparison import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    find_groups_by_brute_force,
    generate_random_words,
    read_table_rows,
    with_conflicting_columns,
)


def replace_random_words(words: list[str], n_edits: int, seed: int) -> str:
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), n_edits),
            generate_random_words(n_edits, -seed - 10**6),
        )
    )
    return " ".join(replacements.get(index, word) for index, word in enumerate(words))


def test_groups_match_brute_force_on_sample_documents(spark, small_tables):
    expected = find_groups_by_brute_force(
        {
            row["doc_id"]: row["text"]
            for row in read_table_rows(small_tables, "documents")
        }
    )
    assert any(not is_kept for *_, is_kept in expected)
    assert_same_rows(queries.near_duplicate_groups(spark, small_tables), expected)


def test_handles_edge_case_texts_threshold_boundary_and_long_chain(spark):
    words = generate_random_words(404, seed=1)
    long_words = generate_random_words(150_000, seed=2)
    chain_words = generate_random_words(600, seed=3)
    short_texts = [
        "A",
        "one two",
        "ONE\t two\n",
        "two one",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    boundary_texts = [" ".join(words), " ".join(words[:304]), " ".join(words[101:])]
    chain_texts = [
        " ".join(chain_words[start : start + 104])
        for start in random.Random(0).sample(range(0, 400, 10), 40)
    ]
    long_texts = [" ".join(long_words), replace_random_words(long_words, 900, 1)]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                *short_texts,
                *boundary_texts,
                *chain_texts,
                *long_texts,
            ]
        )
    )
    assert_same_rows(
        find_duplicate_groups(
            with_conflicting_columns(make_documents(spark, texts.items()))
        ),
        find_groups_by_brute_force(texts),
    )


def test_large_candidate_groups_match_brute_force_without_broadcast_joins(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(workspace, "BROADCAST_NUMBERS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    base_words = generate_random_words(120, seed=1)
    prefix = generate_random_words(70, seed=2)
    edited_texts = [
        replace_random_words(base_words, seed % 7, seed) for seed in range(150)
    ]
    suffixes = [generate_random_words(14, seed) for seed in range(100, 160)]
    paired_texts = [
        " ".join([*prefix, *suffix[: len(suffix) - n_dropped]])
        for suffix in suffixes
        for n_dropped in (0, 1)
    ]
    template = generate_random_words(70, seed=3)
    templated_texts = [
        " ".join(template + generate_random_words(n, 200 + seed))
        for seed, n in enumerate([8, 11, *range(12, 26)] * 5)
    ]
    texts = dict(
        enumerate(
            random.Random(0).sample(edited_texts + paired_texts + templated_texts, 350)
        )
    )
    actual = find_duplicate_groups(
        make_documents(spark, texts.items()), DuplicateRules(block_documents=12)
    )
    assert_same_rows(actual, find_groups_by_brute_force(texts))


@pytest.mark.parametrize(
    ("n_own_words", "n_groups"), [(5, 1), (20, 3_000), (70, 3_000)]
)
def test_scales_linearly_on_near_duplicates_and_templated_documents(
    spark, monkeypatch, n_own_words, n_groups
):
    input_counts = []
    original_links = near_duplicates._links
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda *args: input_counts.append(args[0].count()) or original_links(*args),
    )
    template = generate_random_words(104, seed=10**6)
    docs = make_documents(
        spark,
        [
            (doc_id, " ".join(template + generate_random_words(n_own_words, doc_id)))
            for doc_id in range(3_000)
        ],
    )
    assert (
        find_duplicate_groups(docs).select("component_id").distinct().count()
        == n_groups
    )
    assert sum(input_counts) <= 2 * 3_000


@pytest.mark.parametrize(
    "shape", ["edits of one original", "near misses beside a linked group"]
)
def test_scales_linearly_on_sparse_matches_in_large_group(spark, monkeypatch, shape):
    input_counts = []
    original_links = near_duplicates._links
    monkeypatch.setattr(
        near_duplicates,
        "_links",
        lambda *args: input_counts.append(args[0].count()) or original_links(*args),
    )
    words, seeds = generate_random_words(204, seed=10**6), range(1, 6_000)
    if shape == "edits of one original":
        texts = [replace_random_words(words, 1 + seed % 5, seed) for seed in seeds]
        n_groups = 1
    else:
        texts = [
            " ".join(words + generate_random_words(20 if seed % 2 else 55, seed))
            for seed in seeds
        ]
        n_groups = 3_000
        words = words + generate_random_words(20, seed=0)
    docs = make_documents(spark, enumerate([*texts, " ".join(words)]))
    assert (
        find_duplicate_groups(docs).select("component_id").distinct().count()
        == n_groups
    )
    assert sum(input_counts) <= 3 * 6_000


def test_document_with_null_side_is_paired_once_with_each_eligible_size(spark):
    sizes = [*range(1, 70), 2**20, 2**31 - 2]
    size_limits = [*range(3, 66), 2**20 - 1, 2**20]
    rows = [(size, size, size, size) for size in sizes] + [
        (-size_limit, None, size_limit + 1, size_limit) for size_limit in size_limits
    ]
    members = spark.createDataFrame(
        rows, "doc_id long, side long, n_shingles long, reach long"
    )
    partitions, _ = near_duplicates._find_unresolved_partitions(
        members.selectExpr("*", "0L AS circle", "1L AS room"), DuplicateRules()
    )
    assignments = partitions.select("part", "doc_id").collect()
    pairs = [
        (-left_id, right_id)
        for left_part, left_id in assignments
        for right_part, right_id in assignments
        if left_part == right_part and left_id < 0 < right_id
    ]
    assert sorted(pairs) == [
        (size_limit, size)
        for size_limit in size_limits
        for size in sizes
        if size <= size_limit
    ]


def test_duplicate_ids_with_different_texts_do_not_lose_matches(spark):
    template = generate_random_words(104, seed=10**6)
    templated_rows = [
        (doc_id, " ".join(template + generate_random_words(30, doc_id)))
        for doc_id in range(1, 100)
    ]
    unrelated_rows = [
        (doc_id, " ".join(generate_random_words(200, -doc_id - 1_000)))
        for doc_id in range(1, 100)
    ]
    docs = make_documents(
        spark, [(0, " ".join(template)), *templated_rows, *unrelated_rows]
    )
    actual = find_duplicate_groups(docs, DuplicateRules(block_documents=8))
    assert_same_rows(actual.select("component_id").distinct(), [(0,)])


def test_drop_near_duplicates_preserves_columns_repeated_rows_and_null_ids(spark):
    text = " ".join(generate_random_words(30, seed=1))
    docs = with_conflicting_columns(
        make_documents(
            spark, [(1, text), (1, text), (2, text), (None, text), (3, None), (4, None)]
        )
    )
    assert_same_rows(
        drop_near_duplicates(docs), docs.filter("doc_id IS NULL OR doc_id != 2")
    )


def test_empty_input_returns_no_groups(spark):
    assert find_duplicate_groups(make_documents(spark, [])).isEmpty()


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        DuplicateRules(sketch_size=4)

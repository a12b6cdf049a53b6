"""Tests that the containment search matches a brute-force comparison of all documents and benchmark items."""

from __future__ import annotations

import random
import re

import pytest

from reelkin.llm import queries
from reelkin.llm.corpus import SCHEMAS
from reelkin.llm.decontamination import (
    ContainmentRules,
    find_contained_items,
    build_contamination_report,
    drop_contaminated,
)
from reelkin.llm.queries_sql import BENCHMARK_CONTAMINATION_SQL
from tests.comparison import assert_same_rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_random_words,
    shingle_set,
    fetch_sql_rows,
    with_conflicting_columns,
)


def make_benchmark_items(spark, rows):
    return spark.createDataFrame(list(rows), SCHEMAS["benchmark"])


def test_sample_documents_match_reference_sql(spark, small_tables):
    expected = fetch_sql_rows(small_tables, BENCHMARK_CONTAMINATION_SQL)
    assert 0 < sum(row[1] for row in expected) < len(expected) / 10
    assert_same_rows(queries.benchmark_contamination(spark, small_tables), expected)


@pytest.mark.parametrize(
    "rules", [ContainmentRules(), ContainmentRules(min_percent=40, index_bytes=60_000)]
)
def test_finds_complete_truncated_and_split_items_of_all_sizes(spark, rules):
    rng = random.Random(0)
    items = [
        generate_random_words(n_words, seed=n_words)
        for n_words in [*range(1, 60), 130, 700, 3_000]
    ]
    texts = []
    for seed in range(10_000, 10_300):
        item, filler = rng.choice(items), generate_random_words(
            rng.choice([0, 3, 50, 900]), seed
        )
        prefix = item[: round(len(item) * rng.choice([0.4, 0.7, 0.8, 1]))]
        split_index = rng.choice([0, len(prefix) // 2])
        texts.append(
            [
                *filler[::3],
                *prefix[:split_index],
                *filler[1::3],
                *prefix[split_index:],
                *filler[2::3],
            ]
        )
    texts.append([*generate_random_words(200_000, seed=-1), *items[7], *items[30]])

    item_shingle_sets = list(map(shingle_set, items))
    expected = [
        (doc_id, item_id, len(item & text), len(item), len(item & text) / len(item))
        for doc_id, text in enumerate(map(shingle_set, texts))
        for item_id, item in enumerate(item_shingle_sets)
        if 100 * len(item & text) >= rules.min_percent * len(item)
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    benchmark = make_benchmark_items(spark, enumerate(map(" ".join, items)))
    assert_same_rows(find_contained_items(docs, benchmark, rules), expected)


def test_ignores_case_and_punctuation_and_preserves_edge_case_rows(spark):
    item = "Which été comes after the sixth, if any?"
    variant = "Q: “" + re.sub(r"\W+", " —\n", item.upper()) + "”"
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), (50, variant), (50, variant), (None, item)],
        )
    )
    items = with_conflicting_columns(
        make_benchmark_items(
            spark, [(2, item), (2, item), (1, item), (3, None), (4, ""), (None, "?!")]
        )
    )
    assert_same_rows(drop_contaminated(docs, items), docs.filter("doc_id < 50"))
    flagged = build_contamination_report(docs, items).filter("contaminated")
    assert_same_rows(flagged, [(doc_id, True, 2, 1, 1.0) for doc_id in (50, 50, None)])


def test_empty_tables(spark):
    assert build_contamination_report(
        make_documents(spark, []), make_benchmark_items(spark, [(1, "a b c d e f")])
    ).isEmpty()
    report = build_contamination_report(
        make_documents(spark, [(1, "a")]), make_benchmark_items(spark, [])
    )
    assert_same_rows(report, [(1, False, 0, None, 0.0)])
    assert find_contained_items(
        make_documents(spark, [(1, None)]),
        make_benchmark_items(spark, [(1, "a b c d e f")]),
    ).isEmpty()

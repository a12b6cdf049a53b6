"""Tests that source mixing meets its targets, samples documents without bias, and is independent of partitioning."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from reelkin.llm import queries
from reelkin.llm.mixing import named_weights, plan_mix, cyclic_weights, apply_mix_plan
from reelkin.llm.queries_sql import SOURCE_TARGETS_SQL
from tests.comparison import assert_same_rows
from tests.llm.helpers import (
    make_documents,
    runs_in_jvm,
    fetch_sql_rows,
    with_conflicting_columns,
)


def assert_meets_targets(plan) -> None:
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
        sampling_rate = row["target"] / row["source_size"] if row["size"] else 0
        assert (
            math.floor(sampling_rate)
            <= row["copies"]
            <= min(math.ceil(sampling_rate), 3)
        )
        assert row["taken"] == row["copies"] * row["size"]
    for rows in by_source.values():
        assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max(
            row["size"] for row in rows
        )


def test_sample_document_plan_meets_reference_sql_targets(spark, small_tables):
    plan = queries.source_mix(spark, small_tables)
    assert_same_rows(
        plan.select("doc_id", "size", "source_size", "target"),
        fetch_sql_rows(small_tables, SOURCE_TARGETS_SQL),
    )
    assert_meets_targets(plan.collect())
    assert runs_in_jvm(plan)


def test_plan_for_skewed_sources_is_independent_of_partitioning(spark, configure):
    rng = random.Random(0)
    sources = ["hot"] * 12 + ["a", "b", None]
    docs = make_documents(
        spark,
        [
            (doc_id, "w " * rng.randint(1, 60), None, rng.choice(sources))
            for doc_id in range(3_000)
        ],
    )
    plan = plan_mix(docs, cyclic_weights([1, 2, 3])).collect()
    assert_meets_targets(plan)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    assert_same_rows(plan_mix(docs.repartition(5), cyclic_weights([1, 2, 3])), plan)


def test_excess_from_capped_sources_is_redistributed_iteratively(spark):
    sizes = {"Z": 869, "a": 1, "é": 30, "😀": 0, None: 100}
    docs = make_documents(
        spark,
        [
            (doc_id, "w " * size, None, source)
            for doc_id, (source, size) in enumerate(sizes.items())
        ],
    )
    targets = plan_mix(docs, cyclic_weights([1, 2, 3])).select("source", "target")
    assert_same_rows(
        targets, [("Z", 607.0), ("a", 3.0), ("é", 90.0), ("😀", 0.0), (None, 300.0)]
    )


def test_edge_case_rows_are_replicated_unchanged_as_planned(spark):
    rows = [
        (1, "a b", None, "x"),
        (1, "a b", None, "x"),
        (None, "c\td\n", None, "x"),
        (2, None, None, "x"),
    ]
    rows += [(3, " ", None, "x"), (4, "w " * 300_000, None, "unwanted")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    mixed = apply_mix_plan(docs, plan_mix(docs, named_weights({"x": 1})))
    assert mixed.dtypes == docs.dtypes and set(mixed.collect()) <= set(docs.collect())
    assert Counter(row["doc_id"] for row in mixed.collect()) == {1: 6, None: 3}


def test_rows_with_duplicate_ids_are_sampled_per_source(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [(7, "the same row", None, "a")] * 400 + [
        (doc_id, "w " * 5, None, "b") for doc_id in range(100, 200)
    ]
    rows += [
        (doc_id, f"{n} " * (1 + n % 3), None, "ab"[n % 2])
        for doc_id in (7, None)
        for n in range(150)
    ]
    docs = with_conflicting_columns(
        make_documents(
            spark, [*rows, (None, "x y", None, None), (None, None, None, None)]
        )
    )
    plan = plan_mix(docs, cyclic_weights([1, 2, 3]))
    assert plan.count() == docs.count()
    assert_same_rows(
        plan.select("source", "source_size").distinct(),
        [("a", 1_500), ("b", 800), (None, 2)],
    )
    assert_meets_targets(plan.collect())

    mixed = apply_mix_plan(docs, plan)
    assert runs_in_jvm(mixed) and mixed.dtypes == docs.dtypes
    output_counts = Counter(mixed.collect())
    input_counts = Counter(docs.collect())
    assert all(
        n_copies <= 3 * input_counts[row] for row, n_copies in output_counts.items()
    )
    expected = [
        (row["doc_id"], row["source"], row["size"])
        for row in plan.collect()
        for _ in range(row["copies"])
    ]
    actual = [
        (row["doc_id"], row["source"], len(row["text"].split()))
        for row in output_counts.elements()
    ]
    assert Counter(actual) == Counter(expected)
    assert Counter(apply_mix_plan(docs.repartition(5), plan).collect()) == output_counts


def test_empty_input_returns_empty_plan(spark):
    assert plan_mix(make_documents(spark, []), cyclic_weights([1, 2, 3])).isEmpty()

"""Test that each corpus pipeline stage processes the full output of the previous stage."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from reelkin.llm.corpus import read_table
from reelkin.llm.queries_sql import BENCHMARK_CONTAMINATION_SQL
from reelkin.llm.token_files import read_digests
from reelkin.workspace import materialize
from tests.llm.helpers import (
    make_documents,
    find_groups_by_brute_force,
    fetch_sql_rows,
    read_table_rows,
    with_conflicting_columns,
)


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, small_tables):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_tables, "documents")
    }
    contaminated_ids = {
        row[0]
        for row in fetch_sql_rows(small_tables, BENCHMARK_CONTAMINATION_SQL)
        if row[1]
    }
    long_text = " ".join(sorted(" ".join(list(texts.values())[:300]).split()))
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, "1 2 3"),
        (-4, long_text),
        (-4, long_text),
    ]
    docs = input_docs = with_conflicting_columns(
        read_table(spark, small_tables, "documents").union(
            make_documents(spark, edge_case_rows)
        )
    )
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = materialize(stage(spark, docs, small_tables))
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in docs.select("doc_id").collect())
        )

    identified, deduplicated, decontaminated, mixed, written = id_counts_by_stage
    assert identified.keys().isdisjoint([-1, -2, -3]) and len(
        identified
    ) >= 0.995 * len(texts)
    groups = find_groups_by_brute_force(
        {doc_id: texts.get(doc_id, long_text) for doc_id in identified}
    )
    assert (
        deduplicated.keys() == {row[0] for row in groups if row[3]} != identified.keys()
    )
    assert (
        decontaminated.keys()
        == deduplicated.keys() - contaminated_ids
        != deduplicated.keys()
    )
    assert mixed.keys() < decontaminated.keys() and max(mixed.values()) > 1
    assert written == mixed


def test_pipeline_writes_documents_contiguously_in_id_order(
    spark, tiny_tables, store, capsys
):
    corpus_pipeline.main([tiny_tables, store])
    rows = read_digests(spark, store).orderBy("start").collect()
    assert f"wrote {len(rows)} documents" in capsys.readouterr().out and rows
    assert [row["start"] for row in rows] == [
        0,
        *(row["start"] + row["n_tokens"] for row in rows[:-1]),
    ]
    assert [row["doc_id"] for row in rows] == sorted(row["doc_id"] for row in rows)


def test_each_stage_handles_empty_input(spark, tiny_tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, make_documents(spark, []), tiny_tables).isEmpty()

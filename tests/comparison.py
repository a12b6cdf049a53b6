"""Helpers for running a query's reference SQL in DuckDB and comparing rows regardless of order."""

from __future__ import annotations

import importlib
import importlib.util
import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from reelkin.plans.registry import QUERIES
from reelkin.sources.tables import SCHEMAS


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL from its companion ``_sql`` module, or None if there is none."""
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return int(value.timestamp() * 1e6 + 0.5) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple[str, str]:
    """Return a sort key that uses floats only as a tiebreaker, since they may differ by rounding error."""

    def mask_floats(value):
        if isinstance(value, tuple):
            return tuple(map(mask_floats, value))
        return 0.0 if isinstance(value, float) else value

    return repr(mask_floats(row)), repr(row)


def _close(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    actual_rows, expected_rows = (
        sorted(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            ),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    diffs = [
        (a, b)
        for a, b in zip(actual_rows, expected_rows)
        if not _close(a, b, tolerance)
    ]
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}; first differences: {diffs[:3]}"
    assert not diffs, f"{len(diffs)} rows differ; first (got, expected): {diffs[:3]}"


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect(data_dir).sql(sql)
    assert frame.columns == expected.columns
    assert_same_rows(frame, expected.fetchall())

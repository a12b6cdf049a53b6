"""Tests for reading CSV files and messages. The malformed lines are synthetic."""

from __future__ import annotations

import pytest

from reelkin.operators.deliveries import merge_catalog, merge_ratings
from reelkin.sources import messages
from reelkin.sources.csv_files import (
    MOVIES_CSV,
    RATINGS_CSV,
    build_catalog_layout,
    read_lines,
)
from tests.builders import timestamp_at, make_messages, make_movies, make_ratings
from tests.comparison import assert_same_rows

RATING_LINES = {
    "1,2,3.5,4": (1, 2, 3.5, 4),
    "1,2,3.5,5\r": (1, 2, 3.5, 5),
    '"+1","-002","-7","06"': (1, -2, -7.0, 6),
    '1,2,"",': (1, 2, None, None),
    "1,2,,\r": (1, 2, None, None),
    f"{2**63 - 1},{-(2**63)},{10**30},{'0' * 30}1": (2**63 - 1, -(2**63), 1e30, 1),
    "": "empty",
    "\r": "empty",
    "1,2,3": "field_count",
    "1,2,3,4,": "field_count",
    "1;2;3;4": "field_count",
    '1,2,"3,5",4': "field_count",
    ",2,3,4": "bad_id",
    "1, 2,3,4": "bad_id",
    "1.0,2,3,4": "bad_id",
    '"1,2,3,4': "bad_id",
    '""1"",2,3,4': "bad_id",
    "١,2,3,4": "bad_id",
    f"1,{2**63},x,4": "bad_id",
    "1,2,3.,4": "bad_value",
    "1,2,NaN,4": "bad_value",
    "1,2,1e1,4": "bad_value",
    '1,2,",4': "bad_value",
    "1,2,3,4\r\r": "bad_value",
    f"1,2,3,{2**63}": "bad_value",
}

MOVIE_LINES = {
    "1,Plain (1999)": (1, "Plain (1999)"),
    '"2","One, ""Two"""\r': (2, 'One, "Two"'),
    "3, back\\slash ": (3, " back\\slash "),
    '4,""': (4, None),
    "5,": (5, None),
    '6,""""': (6, '"'),
    '7,"' + 'long, ""' * 20_000 + '"': (7, 'long, "' * 20_000),
    "8,inner\rreturn": (8, "inner\rreturn"),
    "": "empty",
    "9": "field_count",
    ",No id": "bad_id",
    "x,Word": "bad_id",
    "10,One, Two": "bad_value",
    '11,"Unclosed': "bad_value",
    '12,"a"b"': "bad_value",
    '13,"a",b': "bad_value",
}

LINES_WITH_GENRES = {
    "1,Plain,Drama|War": (1, "Plain"),
    '2,"One, ""Two""","a, b"': (2, 'One, "Two"'),
    "3,,": (3, None),
    "4,No genres": "bad_value",
    "5,One, Two,Drama": "bad_value",
}


@pytest.mark.parametrize(
    ("layout", "lines"),
    [
        (RATINGS_CSV, RATING_LINES),
        (MOVIES_CSV, MOVIE_LINES),
        (build_catalog_layout("genres"), LINES_WITH_GENRES),
    ],
)
def test_each_csv_line_is_parsed_or_rejected_with_reason(
    spark, tmp_path, layout, lines
):
    (tmp_path / "part.csv").write_text(
        "\n".join([layout.header + "\r", *lines, layout.header]), "utf-8", newline=""
    )
    parsed_df = layout.read(spark, str(tmp_path))
    expected_valid = [row for row in lines.values() if isinstance(row, tuple)]
    assert_same_rows(parsed_df, expected_valid)
    assert (
        parsed_df.count() == parsed_df.select("movie_id").count() == len(expected_valid)
    )
    expected_rejected = [
        ("part.csv", line, reason)
        for line, reason in lines.items()
        if isinstance(reason, str)
    ]
    assert_same_rows(
        layout.rejected(read_lines(spark, str(tmp_path))), expected_rejected
    )


def test_valid_message_requires_only_integer_user_and_movie_ids(spark):
    invalid_prefix = (False, None, None)
    payloads = {
        "1,2,3.5,4": (True, 1, 2, 3.5, 4),
        " +01\t,\t-2 , 3 ,4\r\n": (True, 1, -2, 3.0, 4),
        "1,2": (True, 1, 2, None, None),
        "1,2,good,4.5,more": (True, 1, 2, None, None),
        "1": (*invalid_prefix, None, None),
        "": (*invalid_prefix, None, None),
        None: (*invalid_prefix, None, None),
        '"1",2': (*invalid_prefix, None, None),
        "1,2.0": (*invalid_prefix, None, None),
        "1,\f2": (*invalid_prefix, None, None),
        "1 1,2": (*invalid_prefix, None, None),
        f"1,{2**63}": (*invalid_prefix, None, None),
    }
    parsed_df = messages.parse_messages(
        make_messages(spark, [(0, payload) for payload in payloads])
    )
    assert_same_rows(
        parsed_df.drop("msg_id", "received_at"),
        [(payload, *row) for payload, row in payloads.items()],
    )


def test_kafka_records_map_to_messages_with_unique_increasing_ids(spark):
    records_df = spark.createDataFrame(
        [
            (0, 7, timestamp_at(0), b"1,2"),
            (1, 7, timestamp_at(0), None),
            (0, 8, timestamp_at(1), b"3,4"),
        ],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    result = messages.from_kafka_records(records_df).orderBy("msg_id").collect()
    assert [row.payload for row in result] == ["1,2", None, "3,4"] and len(
        {row.msg_id for row in result}
    ) == 3
    assert messages.build_kafka_options("//a:1,b:2") == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "ratings",
    }
    assert messages.build_kafka_options("//a:1/other")["subscribe"] == "other"


def test_unknown_source_scheme_raises_value_error(spark):
    with pytest.raises(ValueError, match="kafka://"):
        messages.open_messages(spark, "/some/folder")


def test_merge_ratings_prefers_latest_then_incoming_then_highest(spark):
    existing_df = make_ratings(
        spark,
        [
            (1, 1, 5.0, 9),
            (1, 2, 5.0, 9),
            (1, 3, 2.0, None),
            (1, 3, None, None),
            (None, 1),
        ],
    )
    incoming_df = make_ratings(
        spark, [(1, 1, None, 9), (1, 2, 1.0, 8), (1, 4, 1.0, 1), (1, 4, 2.0, 1)]
    )
    assert_same_rows(
        merge_ratings(existing_df, incoming_df),
        [
            (1, 1, None, 9, "updated"),
            (1, 2, 5.0, 9, "kept"),
            (1, 3, 2.0, None, "kept"),
            (1, 4, 2.0, 1, "inserted"),
        ],
    )


def test_merge_catalog_replaces_all_existing_titles_of_incoming_movies(spark):
    existing_df = make_movies(
        spark, [(1, "a"), (1, "b"), (2, None), (2, None), (3, "c"), (None, "d")]
    )
    incoming_df = make_movies(spark, [(1, "a"), (2, None), (4, "e"), (4, "e")])
    assert_same_rows(
        merge_catalog(existing_df, incoming_df),
        [
            (1, "a", "updated"),
            (2, None, "unchanged"),
            (3, "c", "kept"),
            (4, "e", "inserted"),
        ],
    )

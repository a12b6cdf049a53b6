"""Readers for the ratings and catalog CSV files.

Files are read line by line and validated against a declared schema. Spark's ``DROPMALFORMED`` mode
isn't used: it validates only the columns that a query selects, so two tables built from one file could
be based on different rows, and it parses unclosed quotes heuristically.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    get,
    isnotnull,
    lit,
    regexp_extract,
    size,
    split,
    when,
)
from pyspark.sql.types import StructType

from reelkin.functions import text
from reelkin.sources import tables
from reelkin.workspace import create_work_path

# Header rows of the two file types.
RATINGS_HEADER = "userId,movieId,rating,timestamp"
MOVIES_HEADER = "movieId,title"

# Field patterns for a ratings line: user id, movie id, rating and timestamp. The last two may be empty.
RATING_FIELDS = (
    text.INTEGER_PATTERN,
    text.INTEGER_PATTERN,
    f"(?:{text.DECIMAL_PATTERN})?",
    f"(?:{text.INTEGER_PATTERN})?",
)
RATING_LINE = ",".join(map(text.quotable, RATING_FIELDS))


def _parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ratings lines. A single regex validates each line, so the casts can only fail on 64-bit overflow."""
    line = col("line")
    fields = when(text.matches(line, RATING_LINE), split(text.remove_quotes(line), ","))
    typed_df = lines.withColumn("fields", fields).selectExpr(
        "*",
        "try_cast(fields[0] AS bigint) AS user_id",
        "try_cast(fields[1] AS bigint) AS movie_id",
        "try_cast(fields[2] AS double) AS rating",
        "try_cast(fields[3] AS bigint) AS rated_at",
    )
    is_valid = "user_id IS NOT NULL AND movie_id IS NOT NULL AND (rated_at IS NOT NULL OR fields[3] = '')"
    return typed_df.withColumn("accepted", expr(is_valid))


def _parse_movies(lines: DataFrame, n_ignored: int) -> DataFrame:
    """Parse the movie id and title. The ``n_ignored`` trailing text fields only need to be well-formed."""
    raw_movie_id, remainder = (get("fields", index) for index in range(2))
    is_well_formed = remainder.isNotNull() & text.matches(
        remainder, ",".join([text.CSV_TEXT_PATTERN] * (1 + n_ignored))
    )
    return (
        lines.withColumn("fields", split("line", ",", 2))
        .withColumns(
            {
                "movie_id": text.parse_csv_integer(raw_movie_id),
                "title": regexp_extract(remainder, text.CSV_TEXT_PATTERN, 0),
            }
        )
        .withColumns(
            {
                "title": text.parse_csv_text(col("title")),
                "accepted": isnotnull("movie_id") & is_well_formed,
            }
        )
    )


@dataclass(frozen=True)
class CsvLayout:
    """The header, schema and parser for one type of CSV file.

    Attributes:
        header: the header row of each file.
        schema: the DDL schema of an accepted line.
        n_ids: the number of leading id fields.
        ends_in_text: whether the last field is text, which may contain commas.
        parse: adds the typed columns and ``accepted`` to a DataFrame with a ``line`` column.
    """

    header: str
    schema: str
    n_ids: int
    ends_in_text: bool
    parse: Callable[[DataFrame], DataFrame]

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the files under ``path`` as typed rows, dropping headers and malformed lines."""
        return self.accepted(read_lines(spark, path))

    def accepted(self, lines: DataFrame) -> DataFrame:
        """Parse the ``raw_line`` column and return the well-formed lines as typed rows."""
        return self._parsed(lines, self.columns).filter("accepted").drop("accepted")

    def rejected(self, lines: DataFrame) -> DataFrame:
        """Return the malformed lines unchanged, with a ``reason`` column. Header rows are excluded.

        The reason is the first match among ``empty``, ``field_count``, ``bad_id`` and ``bad_value``.
        """
        line, n_fields = col("line"), len(self.columns)
        fields = split(line, ",", n_fields if self.ends_in_text else -1)
        invalid_id_checks = [
            text.parse_csv_integer(get(fields, index)).isNull()
            for index in range(self.n_ids)
        ]
        reason = (
            when(line == "", "empty")
            .when(size(fields) != n_fields, "field_count")
            .when(reduce(or_, invalid_id_checks), "bad_id")
            .otherwise("bad_value")
        )
        rejected_df = self._parsed(lines, [*lines.columns, "line"]).filter(
            ~col("accepted") & (line != self.header)
        )
        return rejected_df.select(*lines.columns, reason.alias("reason"))

    def _parsed(self, lines: DataFrame, columns: list[str]) -> DataFrame:
        parsed_df = self.parse(
            lines.withColumn("line", text.strip_carriage_return(col("raw_line")))
        )
        return parsed_df.select(text.pushdown_barrier(*columns, "accepted"))


def build_catalog_layout(*ignored_columns: str) -> CsvLayout:
    """Build the layout for catalog files with ignored columns, such as ``genres``, after the title."""
    parse = partial(_parse_movies, n_ignored=len(ignored_columns))
    return CsvLayout(
        ",".join((MOVIES_HEADER, *ignored_columns)),
        tables.MOVIES_SCHEMA,
        n_ids=1,
        ends_in_text=True,
        parse=parse,
    )


RATINGS_CSV = CsvLayout(
    RATINGS_HEADER, tables.RATINGS, n_ids=2, ends_in_text=False, parse=_parse_ratings
)
MOVIES_CSV = build_catalog_layout()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as ``(file_name, raw_line)``, splitting on line feeds only."""
    raw_df = spark.read.text(path, lineSep="\n")
    return raw_df.select(col("_metadata.file_name"), col("value").alias("raw_line"))


def get_rejected_lines(
    rating_lines: DataFrame,
    movie_lines: DataFrame,
    catalog_layout: CsvLayout = MOVIES_CSV,
) -> DataFrame:
    """Return the malformed lines from both inputs, with ``source`` set to ``ratings`` or ``movies``."""
    rejected_ratings = RATINGS_CSV.rejected(rating_lines).select(
        lit("ratings").alias("source"), "*"
    )
    rejected_movies = catalog_layout.rejected(movie_lines).select(
        lit("movies").alias("source"), "*"
    )
    return rejected_ratings.unionByName(rejected_movies)


def restore_files(lines: DataFrame) -> str:
    """Write a DataFrame of raw lines back to CSV files and return the output directory."""
    path = create_work_path(lines.sparkSession, "csv")
    lines.select("raw_line").write.text(path, lineSep="\n")
    return path

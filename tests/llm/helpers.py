"""Helpers for building small test corpora. All words, languages and texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkin.llm.corpus import SCHEMAS

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "size copies row col count value component label score n_tokens item_id rank _range load segment".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "a",
    "It's   4,096 of'em!?\n\n\tNext  line \n",
    "<|endoftext|>",
    "before  <|endoftext|> after<|startoftext|><|ENDOFTEXT|> # ##",
    "naïve cafe\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} ΟΔΟΣ İstanbul ẞ ǅ ﬁ",
    "no\xa0 break \xa0line\N{LINE SEPARATOR} \N{IDEOGRAPHIC SPACE} wide\x85 next\x1c \x00 zero\x0b\x0c",
    "日本語のテキスト 한국어 🙂 👩\N{ZERO WIDTH JOINER}👧 ٣٤ Ⅻ ½",
    "a" * 3_000 + "ab" * 1_000,
]


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(
        [(*row, *[None] * (5 - len(row))) for row in rows], SCHEMAS["documents"]
    )


def with_conflicting_columns(frame: DataFrame) -> DataFrame:
    return frame.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in frame.columns
        }
    )


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')"
        )
    return connection.sql(sql).fetchall()


def generate_random_words(
    n_words: int, seed: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(4, 9))) for _ in range(n_words)]


def runs_in_jvm(frame: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|Arrow", frame._jdf.queryExecution().executedPlan().toString()
    )


def shingle_set(words: list[str], width: int = 5) -> frozenset[tuple[str, ...]]:
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_groups_by_brute_force(
    texts: dict[int, str | None], min_percent: int = 75
) -> list[tuple[int, int, int, bool]]:
    """Cluster near-duplicates by computing Jaccard similarity for every pair of documents that share a shingle.

    Return one ``(doc_id, n_shingles, component_id, kept)`` tuple per document.
    """
    lowercased = {
        doc_id: (text or "").translate(ASCII_LOWER) for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: shingle_set(re.findall(r"[^ \t-\r]+", text))
        for doc_id, text in lowercased.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }:
        if b not in components[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= min_percent * len(shingles[a] | shingles[b]):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingles
    ]

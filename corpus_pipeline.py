"""Corpus pipeline: filter by language, deduplicate, decontaminate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables, and processes the full output
of the previous stage. All but the last return rows of ``docs`` with the schema unchanged, including extra columns.
Empty input produces empty output, and duplicate rows are treated identically.

Run it as ``spark-submit corpus_pipeline.py TABLES TOKENS``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelkin.llm.corpus import read_table
from reelkin.llm.decontamination import drop_contaminated
from reelkin.llm.language import drop_unidentified, train_language_model
from reelkin.llm.mixing import plan_mix, cyclic_weights, apply_mix_plan
from reelkin.llm.near_duplicates import drop_near_duplicates
from reelkin.llm.pieces import tokenizer_file
from reelkin.llm.queries import END_ID, SOURCE_WEIGHTS, TRAINING_TOKENIZER
from reelkin.llm.token_files import read_digests, write_token_files
from reelkin.session import build_session
from reelkin.workspace import (
    materialize_with_cleanup,
    release,
    scratch_space,
    create_work_path,
)


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on ``lang``; drop texts that are null, have no letters or clearly match no language."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the lowest id in each group. Null and empty texts are always kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item. Null and empty texts are always kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Texts without words are dropped."""
    return apply_mix_plan(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, to token files, then read the files back and return their digests."""
    folder = folder or create_work_path(spark, "tokens")
    write_token_files(docs, folder, tokenizer_file(TRAINING_TOKENIZER), END_ID)
    return read_digests(spark, folder)


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next.

    Token files are written to ``token_folder``, which defaults to a new directory on shared storage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        options = {"folder": token_folder} if stage is write_tokens else {}
        previous_docs = docs
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir, **options)
        )
        release(previous_docs)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("tokens", help="new folder for the token files")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus-pipeline")
    with scratch_space(spark):
        totals = (
            run(spark, args.tables, args.tokens)
            .selectExpr("count(*)", "zeroifnull(sum(n_tokens))")
            .first()
        )
    print(f"wrote {totals[0]} documents with {totals[1]} tokens to {args.tokens}")


if __name__ == "__main__":
    main()

"""Predefined queries of the form ``query(spark, data_dir)``, each applying one operator to an entire table.

``data_dir`` contains the tables described in :mod:`reelkin.llm.corpus`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from reelkin.llm.chat import format_conversations
from reelkin.llm.corpus import read_table
from reelkin.llm.decontamination import build_contamination_report
from reelkin.llm.html_text import extract_articles
from reelkin.llm.language import identify_languages, train_language_model
from reelkin.llm.mixing import plan_mix, cyclic_weights
from reelkin.llm.near_duplicates import find_duplicate_groups
from reelkin.llm.neighbours import build_index
from reelkin.llm.pieces import tokenizer_file
from reelkin.llm.token_counts import count_tokens
from reelkin.llm.token_files import read_digests, write_token_files
from reelkin.llm.toxicity import score_toxicity, train_toxicity_model
from reelkin.workspace import create_work_path

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.7
QUERY_ID_MODULUS = 100


def _is_held_out(n_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's location, length and checksum."""
    output_dir = create_work_path(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_file(TRAINING_TOKENIZER),
        END_ID,
    )
    return read_digests(spark, output_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and if so which one."""
    return build_contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text with its loss mask."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the model's context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out, "score", predicted)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(read_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group."""
    return find_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the same size as the corpus, with source weights cycling through 1, 2 and 3."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )

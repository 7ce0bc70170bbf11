"""Loaders for the corpus tables in a dataset directory and the tokenizer used by the queries."""

import os

from pyspark.sql import DataFrame, SparkSession

from flightmill.llm.vocabulary import Vocabulary

TOKENIZER_FILE = "byte_bpe_50k.json"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id`` and the 0/1 labels ``quality`` and ``toxic`` for a subset of documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding`` (an array of floats)."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return Vocabulary.load(os.path.join(tokenizer_dir, TOKENIZER_FILE))

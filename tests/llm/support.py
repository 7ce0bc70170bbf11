"""Helpers for building and querying small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ka lo mi ne ru sa ti vo ba de fi gu än ó".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random pseudo-words, different for each seed."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.title() if starts_sentence else word)
            + rng.choice([""] * 12 + [",", "."])
        )
    return " ".join(words)


def documents(
    spark: SparkSession, texts: Sequence, ids: Iterable | None = None
) -> DataFrame:
    """Create a documents DataFrame with three partitions; IDs default to 0, 1, 2 and so on."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string())})
    return spark.createDataFrame(table).repartition(3)


def make_labels_df(spark: SparkSession, labels: Sequence) -> DataFrame:
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, label boolean")


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len(rows) == len({row[key] for row in rows})
    return {row[key]: row for row in rows}


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB SQL query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()

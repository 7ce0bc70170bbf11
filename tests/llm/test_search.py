"""Test Hamming and vector nearest-neighbor search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmill.llm import queries
from flightmill.llm.hamming_search import nearest_codes, with_sign_codes
from flightmill.llm.search import ShardLayout, recall
from flightmill.llm.vantage_search import nearest_vectors
from tests.llm.support import run_corpus_sql, read_table_rows
from tests.support import assert_same_table, bag

SMALL_TASK_LAYOUT = ShardLayout(shard_rows=400, block_queries=25, min_shards=1)
VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(
    vectors: dict, query_stride: int, k: int, metric, sign: int
) -> dict:
    expected = {}
    for query_id in (vec_id for vec_id in vectors if vec_id % query_stride == 0):
        costs = sorted(
            (sign * metric(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        for rank, (cost, vec_id) in enumerate(costs[:k], 1):
            expected[query_id, rank, vec_id, sign * cost] = 1
    return expected


def inner_product(left: list[float], right: list[float]) -> float:
    return float(np.cumsum(np.multiply(left, right))[-1])


def hamming(left: bytes, right: bytes) -> int:
    return (int.from_bytes(left, "big") ^ int.from_bytes(right, "big")).bit_count()


@pytest.mark.parametrize(("size", "k"), [(1, 5), (8, 10), (21, 3), (2, 2000)])
def test_nearest_codes_matches_brute_force(spark, size, k):
    rng = np.random.default_rng(size)
    codes = {
        i - 500: bytes(size) if i % 3 == 0 else rng.bytes(size) for i in range(1200)
    }
    codes_df = spark.createDataFrame(codes.items(), "vec_id long, code binary")
    result_df = nearest_codes(
        codes_df.filter("vec_id % 40 = 0"), codes_df, k, SMALL_TASK_LAYOUT
    )
    assert bag(result_df) == brute_force_top_k(codes, 40, k, hamming, 1)


@pytest.mark.parametrize("dimensions", [2, 24])
def test_nearest_vectors_matches_brute_force_without_relaxation(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    values = rng.normal(size=(1000, dimensions)) * rng.lognormal(size=(1000, 1))
    values[::3] = values[np.linalg.norm(values, axis=1).argmax()]
    vectors = dict(enumerate(values.tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    result_df = nearest_vectors(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        7,
        1,
        0,
        SMALL_TASK_LAYOUT,
        leaf_rows=4,
    )
    assert bag(result_df) == brute_force_top_k(vectors, 20, 7, inner_product, -1)


@pytest.mark.parametrize(
    ("dimensions", "spread", "shift"), [(8, 0, 0), (64, 0.4, 0), (16, 0, 3)]
)
def test_default_relaxation_maintains_recall_across_distributions(
    spark, dimensions, spread, shift
):
    rng = np.random.default_rng(dimensions)
    values = rng.normal(size=(6000, dimensions)) * rng.lognormal(
        0, spread, size=(6000, 1)
    )
    query_df = spark.createDataFrame(enumerate(values[:200].tolist()), VECTOR_SCHEMA)
    vectors_df = spark.createDataFrame(
        enumerate((values + shift).tolist()), VECTOR_SCHEMA
    )
    result_df = nearest_vectors(query_df, vectors_df, leaf_rows=32)
    assert recall(result_df, nearest_vectors(query_df, vectors_df, relaxation=1)) > 0.93


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (3, [1.0] * 9),
    ]
    invalid_rows = enumerate(
        [None, [], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]], 5
    )
    input_rows = [*valid_rows, (4, [0.0, -0.0]), *invalid_rows, (None, [1.0, 1.0])]
    vectors_df = spark.createDataFrame(input_rows, VECTOR_SCHEMA)
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["id", "rank", "score", "code", "shard"], F.lit("x"))
    )
    assert sorted(bag(nearest_vectors(vectors_df, vectors_df)).elements()) == [
        *[(0, 1, 1, 2.0), (0, 2, 2, 2.0)],
        *[(1, 1, 2, 3.0), (1, 2, 0, 2.0)],
        *[(2, 1, 1, 3.0), (2, 2, 0, 2.0)],
    ]
    codes_df = with_sign_codes(vectors_df)
    expected = [(0, 1, 2, 0), (1, 1, 0, 1), (2, 1, 0, 0), (4, 1, 0, 1)]
    assert sorted(bag(nearest_codes(codes_df, codes_df, 1)).elements()) == expected
    for search, df in ((nearest_vectors, vectors_df), (nearest_codes, codes_df)):
        assert search(df.limit(0), df).isEmpty() and search(df, df.limit(0)).isEmpty()


def test_nearest_sign_codes_query_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(queries.NEAREST_SIGN_CODES_SQL, small_dir)
    assert_same_table(queries.nearest_sign_codes(spark, small_dir).toArrow(), expected)


def test_nearest_embeddings_query_reaches_90_percent_recall(spark, small_dir):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(small_dir, "embeddings")
    }
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            vectors, 20, 20, inner_product, -1
        )
    }
    actual = bag(queries.nearest_embeddings(spark, small_dir).drop("rank"))
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.9 * len(
        expected
    )

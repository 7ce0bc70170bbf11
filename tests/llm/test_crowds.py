"""Tests for handling data skew caused by hot keys."""

from collections import Counter

from pyspark.sql import functions as F

from flightmill.llm import crowds
from flightmill.llm.components import connected_components
from flightmill.llm.simhash import near_duplicate_groups
from flightmill.llm.substrings import repeated_spans
from flightmill.llm.tasks import stored
from tests.llm.support import documents, generate_text
from tests.support import bag


def test_skew_join_splits_hot_key_across_tasks_without_aqe(spark, settings):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    summaries = stored(
        skewed_df.groupBy("key").agg(F.max("id"), crowds.key_rows()), "summaries"
    )
    with settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    ):
        joined_df = crowds.skew_join_summaries(skewed_df, summaries, "key")
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) < 5_000
    expected = [(n, n, n) if n % 3 else (0, n, 89_997) for n in range(90_000)]
    assert sorted(row[:3] for row in rows) == sorted(expected)


def test_edges_of_high_degree_nodes_are_split_across_tasks(spark, settings):
    max_row_indexes = []

    def materialize(df):
        table = stored(df, "links")
        max_row_indexes.append(
            table.select(F.max("_metadata.row_index")).first()[0] or 0
        )
        return table

    leaf_nodes = spark.range(2, 60_002, numPartitions=8)
    edges = materialize(
        leaf_nodes.selectExpr(
            "if(id % 2 = 0, 0, id) AS a", "if(id % 2 = 0, id, 1) AS b"
        )
    )
    unoptimized_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(unoptimized_conf):
        components = connected_components(edges, materialize)
        sizes = (
            components.groupBy("component")
            .agg(F.count("*"), F.min("node"))
            .drop("component")
        )
        assert bag(sizes) == {(30_001, 0): 1, (30_001, 1): 1}
    assert max(max_row_indexes) < 25_000


def test_deduplication_is_independent_of_hot_key_threshold(spark, monkeypatch):
    shared_text = generate_text(0, 600)
    texts = [
        *[shared_text] * 30,
        *(f"{shared_text} {n}" for n in range(30)),
        *[generate_text(1, 70)] * 2,
        None,
    ]
    texts += [
        f"{generate_text(n, 20)} {generate_text(2, 55)} {generate_text(n + 50, 20)}"
        for n in range(3, 30)
    ]
    docs = documents(spark, texts)
    operators = (repeated_spans, near_duplicate_groups)
    expected = [bag(operator(docs)) for operator in operators]
    monkeypatch.setattr(crowds, "MIN_CROWD", 2)
    assert [bag(operator(docs)) for operator in operators] == expected

"""Tests for quality ranking on held-out documents and synthetic low-quality text."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmill.llm import queries
from flightmill.llm.learning import sample_by_label, sigmoid, select_training_labels
from flightmill.llm.quality import Ranker, fit_preferences, fit_quality, score_quality
from tests.llm.support import (
    index_by_id,
    documents,
    make_labels_df,
    generate_text,
    read_table_rows,
)
from tests.support import bag

WORD_CORRUPTIONS = [
    lambda word: f"{word.upper()}?!",
    lambda word: f"{word} ~",
    lambda word: f"{word} {word} {word}",
]


def junk(seed: int) -> str:
    return " ".join(
        map(
            WORD_CORRUPTIONS[seed % len(WORD_CORRUPTIONS)],
            generate_text(seed, 40).split(),
        )
    )


@pytest.fixture(scope="module")
def examples(spark):
    """Return 12 low-quality documents followed by 88 clean ones."""
    return documents(
        spark, [junk(n) if n < 12 else generate_text(n, n) for n in range(100)]
    )


@pytest.fixture(scope="module")
def ranker(spark, examples):
    return fit_quality(
        examples, make_labels_df(spark, [n >= 12 for n in range(100)] + [None, True])
    )


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    first, second = rng.integers(2, size=(2, 20_000, 2)).astype(float)
    first_wins = (rng.random(20_000) < sigmoid((first - second) @ [2.0, -1.0]))[:, None]
    ranker = Ranker.fit(
        np.where(first_wins, first, second), np.where(first_wins, second, first)
    )
    assert ranker.weights.reshape(2, 2).sum(axis=0) == pytest.approx([2, -1], abs=0.1)


@pytest.mark.parametrize("bad", [0, 5, 30])
def test_classifies_unseen_documents_regardless_of_class_balance(spark, ranker, bad):
    docs = documents(
        spark,
        [junk(200 + n) if n < bad else generate_text(200 + n, 50) for n in range(30)],
    )
    assert set(index_by_id(score_quality(docs, ranker).filter("NOT keep"))) == set(
        range(bad)
    )


def test_rejects_requested_fraction_after_pairwise_training(spark, examples):
    pairs = [(n, n % 12) for n in range(12, 100)] + [(None, 1), (5000, 1)]
    preferences = spark.createDataFrame(pairs, "winner_id long, loser_id long")
    ranker = fit_preferences(examples, preferences)
    for fraction, num_rejected in ((0, 0), (0.12, 12), (1, 100)):
        rejected_df = score_quality(examples, ranker, fraction).filter("NOT keep")
        assert {row.doc_id for row in rejected_df.collect()} == set(range(num_rejected))


def test_rejects_long_document_with_low_quality_suffix(spark, ranker):
    clean_text = generate_text(1, 20_000)
    corrupted_text = " ".join([clean_text, *map(junk, range(3000))])
    scores_by_id = index_by_id(
        score_quality(documents(spark, [clean_text, corrupted_text]), ranker)
    )
    assert scores_by_id[0].keep and not scores_by_id[1].keep


def test_handles_edge_case_rows_ties_and_column_name_conflicts(spark, ranker):
    docs = documents(spark, [None, "", "", " "], [0, 1, 1, None]).withColumn(
        "strength", F.lit("x")
    )
    rows = score_quality(docs, ranker, reject_share=0.5).collect()
    assert len(rows) == 4 and len({row.score for row in rows}) == 1
    assert all(row.keep and 0.3 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("labels", [[], [False] * 5])
def test_keeps_all_documents_when_a_label_class_is_missing(spark, examples, labels):
    ranker = fit_quality(examples, make_labels_df(spark, labels))
    assert score_quality(examples, ranker).filter("keep").count() == 100


def test_training_excludes_held_out_and_null_labels(spark):
    labels = spark.createDataFrame(enumerate([0, 1, None] * 30), "doc_id long, q int")
    training_ids = [
        n for n in range(90) if n % 3 < 2 and zlib.crc32(str(n).encode()) % 5
    ]
    assert bag(select_training_labels(labels, "q")) == {
        (n, n % 3 == 1): 1 for n in training_ids
    }


def test_downsamples_majority_class_and_keeps_all_minority_rows(spark):
    df = spark.range(20_020).withColumn("label", F.col("id") < 20)
    sample_counts = bag(sample_by_label(df, 100).select("label", "weight"))
    assert (
        sample_counts.pop((True, 1.0)) == 20
        and 70 < sample_counts.pop((False, 200.0)) < 130
        and not sample_counts
    )


def test_held_out_accuracy(spark, medium_dir):
    scores_by_id = index_by_id(queries.quality_scores(spark, medium_dir))
    assert len(scores_by_id) == len(read_table_rows(medium_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in scores_by_id.values())
    held_out = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if scores_by_id[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [
                scores_by_id[row["doc_id"]].predicted == row["quality"]
                for row in held_out
            ]
        )
        > 0.97
    )

"""Test CRF marginals against brute-force enumeration and the toxicity model on synthetic insults."""

import random
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmill.llm import queries
from flightmill.llm.crf import ChainField
from flightmill.llm.toxicity import (
    SPANS_SCHEMA,
    fit_tagger,
    fit_toxicity,
    score_toxicity,
    tag_spans,
)
from tests.llm.support import (
    SYLLABLES,
    index_by_id,
    documents,
    make_labels_df,
    generate_text,
    read_table_rows,
)


def abusive(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for insult in (
        "zorp",
        f"grumb{rng.choice(SYLLABLES)}",
        f"grumb{rng.choice(SYLLABLES)}",
    ):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def examples(spark):
    """Return 40 toxic documents followed by non-toxic ones."""
    return documents(
        spark,
        [abusive(n) if n < 40 else generate_text(n, 60) for n in range(300)] + [None],
    )


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_toxicity(
        examples, make_labels_df(spark, [n < 40 for n in range(301)] + [None, True])
    )


@pytest.mark.parametrize("transition", [-3.0, 4.0])
def test_crf_marginals_match_brute_force(transition):
    rng = np.random.default_rng(0)
    crf = ChainField(2 * rng.normal(size=40), -1.5, transition)
    boundaries = [0, 1, 2, 14, 17, 28, 40]
    expected = []
    for start, end in pairwise(boundaries):
        tag_sequences = np.array(list(product([0, 1], repeat=end - start)))
        transition_scores = transition * (
            tag_sequences[:, :-1] & tag_sequences[:, 1:]
        ).sum(axis=1)
        potentials = np.exp(
            tag_sequences @ (crf.weights[start:end] + crf.bias) + transition_scores
        )
        expected += list(potentials @ tag_sequences / potentials.sum())
    assert crf.marginals(
        np.arange(40)[None], np.isin(range(40), boundaries)
    ) == pytest.approx(expected)


def test_tagger_uses_surrounding_context(spark):
    rows = []
    for n in range(200):
        prefix = generate_text(n, 2)
        suffix = generate_text(-n, 2)
        rows.append(
            (f"{prefix} zorp face {suffix}", [(len(prefix) + 1, len(prefix) + 10)])
        )
        rows.append((f"{prefix} face {suffix}", None))
    tagger = fit_tagger(spark.createDataFrame(rows, f"text string, {SPANS_SCHEMA}"))
    predictions = index_by_id(
        tag_spans(documents(spark, ["you zorp face, go", "a kind face, yes"]), tagger)
    )
    assert (predictions[0].spans, predictions[1].spans) == ([(4, 13)], [])


def test_spans_use_character_offsets_into_original_text(spark, model):
    text = "İ😀 Ärger: «ZORP», du grumbling!"
    [row] = score_toxicity(documents(spark, [text]), model).collect()
    assert row.toxic and [text[start:end] for start, end in row.spans] == [
        "ZORP",
        "grumbling",
    ]


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(spark, model):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        "?!",
        long_text,
        f"{long_text} {abusive(500)} {abusive(502)}",
        *[abusive(501)] * 2,
    ]
    docs_df = documents(spark, texts, [0, 1, None, 3, 4, 5, 5]).withColumn(
        "spans", F.lit("x")
    )
    rows = score_toxicity(docs_df.withColumn("toxic", F.lit(1)), model).collect()
    assert len(rows) == 7 and all(0 <= row.score <= 1 for row in rows)
    assert sorted(row.doc_id for row in rows if row.toxic) == [4, 5, 5]
    assert all(bool(row.spans) == row.toxic for row in rows)


@pytest.mark.parametrize("labels", [[], [True] * 9, [False] * 9])
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, examples, labels):
    model = fit_toxicity(examples, make_labels_df(spark, labels))
    assert score_toxicity(examples, model).filter("toxic").isEmpty()


def test_held_out_accuracy(spark, medium_dir):
    predictions = index_by_id(queries.toxicity_scores(spark, medium_dir))
    assert len(predictions) == len(read_table_rows(medium_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.5) for row in predictions.values())
    held_out = [
        row
        for row in read_table_rows(medium_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]].predicted == row["toxic"] for row in held_out]
        )
        > 0.93
    )


def test_benign_words_from_toxic_near_duplicates_are_not_tagged(spark):
    near_duplicates = [f"quiet harbour lights {abusive(0)} {n}" for n in range(40)]
    texts = [
        *near_duplicates,
        *map(abusive, range(40)),
        *(generate_text(n, 60) for n in range(40, 300)),
    ]
    model = fit_toxicity(
        documents(spark, texts), make_labels_df(spark, [n < 80 for n in range(340)])
    )
    [row] = score_toxicity(documents(spark, ["harbour zorp lights"]), model).collect()
    assert row.spans == [(8, 12)]

"""Test substring deduplication against a brute-force comparison of all word windows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmill.llm import queries, tasks
from flightmill.llm.arrays import mix64
from flightmill.llm.recompression import compute_window_anchors
from flightmill.llm.substrings import remove_repeated_spans, repeated_spans
from tests.llm.support import index_by_id, documents, generate_text, run_corpus_sql
from tests.support import assert_same_table, bag


def expected_deduplicated_words(
    texts: dict[int, str], window: int
) -> dict[int, list[bytes]]:
    seen, words_by_id = set(), {}
    for doc_id in sorted(texts):
        words = texts[doc_id].encode().split()
        ngrams = [
            tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)
        ]
        duplicate_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(window)
        }
        words_by_id[doc_id] = [
            word for pos, word in enumerate(words) if pos not in duplicate_positions
        ]
        seen.update(ngrams)
    return words_by_id


def generate_repetitive_sequence(
    rng: random.Random, alphabet_size: int, min_length: int
) -> list[int]:
    """Generate a mix of random segments, runs, periodic segments and copies of earlier segments."""
    words = [0]
    while len(words) < min_length:
        segment = [rng.randrange(alphabet_size) for _ in range(rng.randint(1, 70))]
        start = rng.randrange(len(words))
        periodic = segment[: rng.randint(1, 5)] * rng.randint(1, 60)
        words += rng.choice(
            [segment, periodic, words[start : start + rng.randint(45, 120)]]
        )
    return words


@pytest.mark.parametrize("alphabet", [2, 5, 1000])
@pytest.mark.parametrize("window", [1, 4, 16, 50])
def test_equal_windows_have_equal_anchors_regardless_of_context(alphabet, window):
    words = generate_repetitive_sequence(random.Random(alphabet), alphabet, 20_000)
    anchor_by_window = {}
    for segment in (words, words[777:], words[300:351]):
        anchors = compute_window_anchors(mix64(np.array(segment)), window).tolist()
        for pos in range(len(segment) - window + 1):
            assert (
                anchor_by_window.setdefault(
                    tuple(segment[pos : pos + window]), anchors[pos]
                )
                == anchors[pos]
            )


def test_distinct_anchor_count_is_far_below_window_count():
    assert (
        len(np.unique(compute_window_anchors(mix64(np.arange(100_000)), 50)))
        < 100_000 / 12
    )


@pytest.mark.parametrize(("alphabet", "window"), [(3, 50), (500, 50), (4, 7)])
def test_span_removal_matches_brute_force(spark, alphabet, window):
    rng = random.Random(window)
    separators = [" ", " ", "  ", "\n"]
    words = [
        f"w{word}{rng.choice(separators)}"
        for word in generate_repetitive_sequence(rng, alphabet, 30_000)
    ]
    boundaries = sorted(rng.sample(range(len(words)), 150))
    texts = [
        "".join(words[start:end]) for start, end in zip(boundaries, boundaries[1:])
    ]
    texts += texts[:10] + texts[3:4] * 80
    texts_by_id = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    rows_by_id = index_by_id(
        remove_repeated_spans(documents(spark, texts, texts_by_id), window)
    )
    for doc_id, expected_words in expected_deduplicated_words(
        texts_by_id, window
    ).items():
        row = rows_by_id[doc_id]
        word_count = len(texts_by_id[doc_id].split())
        assert row.text.encode().split() == expected_words
        assert (row.n_words, row.n_removed) == (
            word_count,
            word_count - len(expected_words),
        )


def test_repeated_span_requires_at_least_50_words(spark):
    words = generate_text(1, 50).split()
    texts = [
        " ".join(part)
        for part in (words * 2, ["z", *words[:49], "y"], ["x", *words, "y"])
    ]
    assert bag(repeated_spans(documents(spark, texts)).drop("text_hash")) == {
        (2, 1, 51): 1
    }


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_text = generate_text(1, 100_000)
    passage = generate_text(2, 50)
    texts = [
        None,
        "",
        " \n",
        passage,
        passage,
        passage,
        long_text,
        f"a\xa0b\n\n{passage}\tc\n{long_text}",
    ]
    docs_df = documents(spark, texts, [0, 1, 2, 3, 3, None, 6, 7])
    docs_df = docs_df.withColumns(
        dict.fromkeys(["start", "anchor", "n_words"], F.lit("x"))
    )
    assert bag(remove_repeated_spans(docs_df)) == {
        (0, None, "x", "x", 0, 0): 1,
        (1, "", "x", "x", 0, 0): 1,
        (2, " \n", "x", "x", 0, 0): 1,
        (3, passage, "x", "x", 50, 0): 2,
        (None, passage, "x", "x", 50, 0): 1,
        (6, long_text, "x", "x", 100_000, 0): 1,
        (7, "a\xa0b\n\nc\n", "x", "x", 100_052, 100_050): 1,
    }


def test_repeated_passages_query_matches_reference_sql(spark, small_dir):
    expected = run_corpus_sql(queries.REPEATED_PASSAGES_SQL, small_dir)
    assert any(expected["n_removed"].to_pylist())
    assert_same_table(queries.repeated_passages(spark, small_dir).toArrow(), expected)


def test_rows_with_duplicate_ids_are_deduplicated_by_their_own_text(spark):
    passage = generate_text(1, 60)
    other_text = generate_text(2, 80)
    docs_df = documents(
        spark, [passage, passage, other_text, f"{other_text} {passage}"], [1, 2, 2, 2]
    )
    result_df = (
        remove_repeated_spans(docs_df).filter("doc_id = 2").select("text", "n_removed")
    )
    assert bag(result_df) == {
        ("", 60): 1,
        (other_text, 0): 1,
        (f"{other_text} ", 60): 1,
    }


def test_intermediate_tables_scale_linearly_with_duplicate_rows(spark, monkeypatch):
    row_counts, write_table = [], tasks._write_table

    def write_and_count(df, path):
        table = write_table(df, path)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(tasks, "_write_table", write_and_count)
    passage, n_copies = generate_text(1, 60), 200
    first, second = (
        f"{generate_text(n, 30)} {passage} {generate_text(n + 1, 30)}" for n in (2, 4)
    )
    docs_df = documents(spark, [first] * n_copies + [second], [1] * n_copies + [2])
    result_df = remove_repeated_spans(docs_df).select("doc_id", "n_removed")
    assert bag(result_df) == {(1, 0): n_copies, (2, 60): 1}
    assert max(row_counts) < 120 * n_copies


def test_duplicates_of_edited_text_skip_per_window_comparison(spark, monkeypatch):
    row_counts, write_table = [], tasks._write_table

    def write_and_count(df, path):
        table = write_table(df, path)
        row_counts.append(table.count())
        return table

    monkeypatch.setattr(tasks, "_write_table", write_and_count)
    words = generate_text(1, 600).split()
    n_copies = 100
    edited = " ".join(
        "edit" if pos % 60 == 0 else word for pos, word in enumerate(words)
    )
    texts = [" ".join(words), *[edited] * n_copies, "la " * 20_000, "la " * 20_001]
    result_df = remove_repeated_spans(documents(spark, texts)).select("n_removed")
    assert bag(result_df) == {(0,): 2, (590,): 1, (600,): n_copies - 1, (20_001,): 1}
    assert max(row_counts) < 80 * n_copies


def test_spans_are_not_split_at_arrow_batch_boundaries(spark, settings):
    first = generate_text(1, 300)
    second = generate_text(2, 200)
    docs_df = documents(spark, [first, second, f"{first} own {second}"])
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        assert bag(repeated_spans(docs_df).drop("text_hash")) == {
            (2, 0, 300): 1,
            (2, 301, 501): 1,
        }

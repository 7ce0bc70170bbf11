"""Tests for packing plans, chunk placement and token round trips through packed sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightmill.llm import queries
from flightmill.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from flightmill.llm.packing_plan import (
    enumerate_exact_combinations,
    fit_repeats,
    pack_greedily,
    plan_sequences,
)
from tests.llm.support import documents, generate_text, read_table_rows
from tests.support import bag


def check_sequence_lengths(chunks: list, max_length: int) -> list[int]:
    """Assert that chunks are contiguous and fit, and return the token count of each sequence."""
    lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert (
        list(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= max_length
    )
    return list(lengths.values())


def test_enumerates_each_exact_combination_once():
    expected = [
        [a, b, 9 - a - b]
        for a in range(10)
        for b in range(10)
        if a >= b >= 9 - a - b >= 0
    ]
    assert sorted(enumerate_exact_combinations(9).tolist()) == expected


@pytest.mark.parametrize("scale", [3, 1000, 10**9])
def test_repeat_counts_solve_least_squares_and_plan_covers_all_chunks(scale):
    histogram = np.r_[0, np.random.default_rng(1).integers(scale, size=60)]
    combinations = enumerate_exact_combinations(60)
    repeats = fit_repeats(combinations, histogram.astype(float))
    chunk_counts = np.array(
        [np.bincount(row, minlength=61)[1:] for row in combinations]
    )
    neg_gradient = chunk_counts @ (histogram[1:] - repeats @ chunk_counts)
    tolerance = 0.02 + 2e-7 * scale
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < tolerance
        and neg_gradient[repeats > 0].min() > -tolerance
    )

    plan = plan_sequences(histogram)
    assert all(sum(lengths) <= 60 for lengths, _ in plan)
    packed_histogram = sum(
        count * np.bincount(lengths, minlength=61) for lengths, count in plan
    )
    assert packed_histogram.tolist() == histogram.tolist()


def test_least_squares_uses_fewer_sequences_than_greedy_packing():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    assert plan_sequences(histogram) == [((4, 3, 3), 600)]
    assert sum(repeats for _, repeats in pack_greedily(histogram.tolist())) == 700


def test_edge_case_documents_round_trip_through_packing(spark, vocabulary, tokenizer):
    texts = [
        None,
        "",
        "twice",
        "twice",
        " a" * 15,
        " a" * 16,
        "no id",
        generate_text(1, 3000),
    ]
    ids = [0, 1, 2, 2, 4, 5, None, 7]
    conflicting_columns = dict.fromkeys(["offset", "rank", "piece"], F.lit(1))
    docs = documents(spark, texts, ids).withColumn("length", F.lit("x"))
    packed_df = pack_chunks(
        tokenize_and_chunk(docs, vocabulary, 0, 16).withColumns(conflicting_columns), 16
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 7, 16).collect()
    }
    rows, restored = packed_df.collect(), Counter()
    for row in rows:
        tokens = np.frombuffer(sequences[row.sequence_id].tokens, "<u4")[row.offset :][
            : row.length
        ]
        restored.update(
            (row.doc_id, *pair) for pair in enumerate(tokens.tolist(), row.start)
        )
    expected = [tokenizer.encode(text or "").ids + [0] for text in texts]
    indexed_tokens = zip(ids, map(enumerate, expected))
    assert restored == Counter(
        (doc_id, *pair) for doc_id, pairs in indexed_tokens for pair in pairs
    )
    for sequence_id, length in enumerate(check_sequence_lengths(rows, 16)):
        assert np.frombuffer(sequences[sequence_id].tokens, "<u4")[
            length:
        ].tolist() == [7] * (16 - length)


def test_chunk_placement_is_independent_of_partitioning(spark):
    chunks = spark.range(3000).withColumn(
        "length", F.least(F.col("id") % 47 + 1, F.lit(32))
    )
    assert bag(pack_chunks(chunks.repartition(7), 32)) == bag(
        pack_chunks(chunks.coalesce(1), 32)
    )


@pytest.mark.parametrize("length", [None, 0, 33])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 32"):
        pack_chunks(spark.createDataFrame([(length,)], "length int"), 32)


def test_query_packs_every_token_once_with_little_padding(spark, small_dir, tokenizer):
    rows = queries.packed_pieces(spark, small_dir).orderBy("start").collect()
    chunks_by_doc = defaultdict(list)
    assert np.mean(check_sequence_lengths(rows, 1024)) > 0.97 * 1024
    for row in rows:
        chunks_by_doc[row.doc_id].append(row)
    for doc in read_table_rows(small_dir, "documents"):
        token_ids = np.array(tokenizer.encode(doc["text"]).ids + [0], "<u4")
        start = 0
        for chunk in chunks_by_doc[doc["doc_id"]]:
            checksum = zlib.crc32(token_ids[start : start + chunk.length])
            assert (chunk.start, chunk.ids_crc32, chunk.doc_tokens) == (
                start,
                checksum,
                len(token_ids),
            )
            start += chunk.length
        assert start == len(token_ids)

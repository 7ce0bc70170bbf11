"""Removal of long passages that also appear in an earlier document.

Recompression assigns each window of words an anchor symbol shared by all its duplicates. A run of
windows with the same anchor is a segment. There are about 20x fewer segments than windows, and only
segments are shuffled for the whole corpus. An anchor found in two documents marks a candidate
duplicate, which is verified using digests of the words: in one comparison for a segment identical
to an earlier one, and window by window only for the first occurrence of each distinct segment.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from flightmill.llm.arrays import (
    Ragged,
    changes,
    parent_indices,
    concat_ranges,
    reduce_rows,
)
from flightmill.llm.crowds import skew_join_summaries, key_rows
from flightmill.llm.recompression import compute_window_anchors
from flightmill.llm.tasks import (
    Columns,
    map_batches,
    scratch,
    temp_column_name,
    stored,
    text_hash,
    with_batch_columns,
)
from flightmill.llm.text import Words

WINDOW_WORDS = 50

_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_SPAN_SCHEMA = "doc_id long, text_hash long, start int, end int"
_HASHED_SPAN_SCHEMA = f"anchor long, digest long, {_SPAN_SCHEMA}"


def remove_repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove ``repeated_spans`` from ``text``; add ``n_words`` (before removal) and ``n_removed``.

    Words are removed along with their trailing whitespace. The rest of the text is preserved, so
    texts without repeats are unchanged and nulls stay null. All rows and other columns are kept.
    """
    hash_col = temp_column_name()
    spans_col = temp_column_name()
    doc_spans = repeated_spans(docs, window).groupBy(
        "doc_id", F.col("text_hash").alias(hash_col)
    )
    doc_spans = doc_spans.agg(
        F.collect_list(F.struct("start", "end")).alias(spans_col)
    ).hint("shuffle_hash")
    keyed_docs = docs.withColumn(hash_col, text_hash())
    joined = keyed_docs.join(doc_spans, ["doc_id", hash_col], "left").select(
        docs["*"], spans_col
    )
    output_schema = "text string, n_words long, n_removed long"
    return with_batch_columns(
        joined, _remove_spans, ["text", spans_col], output_schema
    ).drop(spans_col)


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``start`` and exclusive ``end`` per run of repeated words.

    A word is repeated if it is part of ``window`` consecutive words that also appear in a document
    with a smaller ``doc_id``. Words are split on ASCII whitespace and compared exactly. Repeats
    within a document, or between rows sharing a ``doc_id``, are ignored. Distinct texts sharing a
    ``doc_id`` each get their own spans, and duplicate rows yield their spans once. Null or short
    texts have no windows, and rows with a null ``doc_id`` are skipped.

    There are no false negatives. A false positive requires two different passages with the same
    anchor and 64-bit digest. However frequent a passage is, no task collects all its occurrences:
    they are counted with partial aggregation, and hot keys are checked in their current partitions.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(F.col("doc_id").cast("long"), text_hash(), "text")
    texts = texts.dropna(subset=["doc_id", "text"])
    doc_id = F.col("doc_id")
    digest = F.col("digest")
    is_later = F.col("doc_id") > F.col("earliest")
    earliest = F.min(doc_id).alias("earliest")
    is_shared = F.min(doc_id) < F.max(doc_id)
    with scratch(docs.sparkSession, "substrings") as materialize:
        segments = materialize(
            map_batches(
                texts, partial(_build_anchor_segments, window), _HASHED_SPAN_SCHEMA
            )
        )
        anchor_stats = segments.groupBy("anchor").agg(
            earliest,
            is_shared.alias("shared"),
            F.min_by(digest, doc_id).alias("original"),
            (F.min(digest) < F.max(digest)).alias("varies"),
            key_rows(),
        )
        is_duplicate = is_later & (digest == F.col("original"))
        candidates = skew_join_summaries(
            segments, materialize(anchor_stats.filter("shared")), "anchor"
        )
        candidates = candidates.filter(is_duplicate | F.col("varies"))
        span_keys = [*_DOCUMENT_KEYS, "start", "end"]
        candidates = materialize(
            candidates.select("anchor", digest, *span_keys, is_duplicate.alias("copy"))
        )

        remaining = candidates.filter(~F.col("copy"))
        variant_stats = materialize(
            remaining.groupBy("anchor", digest).agg(earliest, key_rows())
        )
        remaining = skew_join_summaries(remaining, variant_stats, "anchor", "digest")
        remaining = materialize(
            remaining.select("anchor", *span_keys, is_later.alias("copy"))
        )

        unverified = remaining.filter(~F.col("copy")).groupBy(_DOCUMENT_KEYS)
        unverified = unverified.agg(
            F.collect_set(F.struct("anchor", "start", "end")).alias("segments")
        )
        texts_to_verify = texts.join(unverified.hint("shuffle_hash"), _DOCUMENT_KEYS)
        windows = materialize(
            map_batches(
                texts_to_verify, partial(_expand_windows, window), _HASHED_SPAN_SCHEMA
            )
        )
        window_groups = windows.groupBy("anchor", digest)
        window_stats = materialize(
            window_groups.agg(earliest, is_shared.alias("shared"), key_rows()).filter(
                "shared"
            )
        )
        verified = skew_join_summaries(
            windows, window_stats, "anchor", "digest"
        ).filter(is_later)

        duplicates = verified.select(span_keys)
        for classified in (candidates, remaining):
            duplicates = duplicates.union(classified.filter("copy").select(span_keys))
        sorted_spans = duplicates.repartition(*_DOCUMENT_KEYS).sortWithinPartitions(
            *_DOCUMENT_KEYS, "start"
        )
        return stored(
            _merge_overlaps(map_batches(sorted_spans, _merge_batch, _SPAN_SCHEMA)),
            "repeats",
        )


def _merge_batch(
    doc_ids: pa.Array, hashes: pa.Array, starts: pa.Array, ends: pa.Array
) -> Columns:
    """Merge adjacent or overlapping spans in a batch sorted by document and start."""
    # Offset each document into a disjoint range so a single running maximum covers the batch.
    doc_offsets = (
        np.cumsum(changes(doc_ids.to_numpy()) | changes(hashes.to_numpy())) << 32
    )
    max_ends = np.maximum.accumulate(doc_offsets + ends.to_numpy())
    is_span_start = doc_offsets + starts.to_numpy() > np.append(0, max_ends)[:-1]
    first = np.flatnonzero(is_span_start)
    last = np.flatnonzero(np.roll(is_span_start, -1))
    return {
        "doc_id": doc_ids.take(first),
        "text_hash": hashes.take(first),
        "start": starts.take(first),
        "end": (max_ends - doc_offsets)[last].astype(np.int32),
    }


def _merge_overlaps(partial_spans: DataFrame) -> DataFrame:
    """Merge each document's spans, including those that were split across batches."""
    window_spec = Window.partitionBy(_DOCUMENT_KEYS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_spans.withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered = flagged.withColumn("span", F.count_if("opens").over(window_spec))
    spans = numbered.groupBy(*_DOCUMENT_KEYS, "span")
    return spans.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "span"
    )


def _build_anchor_segments(
    window: int, doc_ids: pa.Array, hashes: pa.Array, texts: pa.Array
) -> Columns:
    """Return each text's maximal runs of consecutive windows that share an anchor."""
    words = Words.of(Ragged.from_strings(texts))
    window_counts = (words.counts - window + 1).clip(0)
    text_idx = parent_indices(window_counts)
    positions = concat_ranges(0, window_counts)
    anchors = compute_window_anchors(words.names(), window)[
        concat_ranges(words.offsets[:-1], window_counts)
    ]
    is_segment_start = changes(anchors) | (positions == 0)
    first = np.flatnonzero(is_segment_start)
    last = np.flatnonzero(np.roll(is_segment_start, -1))
    starts = positions[first]
    ends = positions[last] + window
    return _build_hashed_spans(
        doc_ids, hashes, words, anchors[first], text_idx[first], starts, ends
    )


def _expand_windows(
    window: int,
    doc_ids: pa.Array,
    hashes: pa.Array,
    texts: pa.Array,
    segments: pa.Array,
) -> Columns:
    """Expand segments into windows, collapsing consecutive identical windows into one row."""
    words = Words.of(Ragged.from_strings(texts))
    text_idx, starts, ends = _clip_spans(segments, words)
    window_counts = (ends - starts - window + 1).clip(0)
    anchors = Ragged.from_lists(segments, "anchor").values
    starts = concat_ranges(starts, window_counts)
    anchors = anchors.repeat(window_counts)
    text_idx = text_idx.repeat(window_counts)
    windows = _build_hashed_spans(
        doc_ids, hashes, words, anchors, text_idx, starts, starts + window
    )
    is_run_start = changes(windows["digest"]) | (concat_ranges(0, window_counts) == 0)
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    return {
        name: column.take(last if name == "end" else first)
        for name, column in windows.items()
    }


def _build_hashed_spans(
    doc_ids: pa.Array,
    hashes: pa.Array,
    words: Words,
    anchors: np.ndarray,
    text_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Columns:
    """Build one row per span, with a digest of its whitespace-normalized words."""
    normalized = words.single_spaced()
    word_offsets = words.offsets[text_idx]
    data = normalized.values.tobytes()
    bounds = zip(
        normalized.offsets[word_offsets + starts].tolist(),
        normalized.offsets[word_offsets + ends].tolist(),
    )
    digests = np.array(
        [xxh3_64_intdigest(data[start:end]) for start, end in bounds], np.uint64
    )
    return {
        "anchor": anchors.view(np.int64),
        "digest": digests.view(np.int64),
        "doc_id": doc_ids.take(text_idx),
        "text_hash": hashes.take(text_idx),
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
    }


def _remove_spans(column: pa.Array, spans: pa.Array) -> Columns:
    texts = Ragged.from_strings(column)
    words = Words.of(texts)
    text_idx, starts, ends = _clip_spans(spans, words)
    word_starts = np.append(words.starts, len(texts.values))
    text_ends = texts.offsets[text_idx + 1]
    byte_starts, byte_ends = (
        np.minimum(word_starts[words.offsets[text_idx] + pos], text_ends)
        for pos in (starts, ends)
    )
    keep_mask = np.ones(len(texts.values), bool)
    keep_mask[concat_ranges(byte_starts, byte_ends - byte_starts)] = False
    span_offsets = text_idx.searchsorted(np.arange(len(texts) + 1))
    cleaned = Ragged(
        texts.values[keep_mask],
        texts.offsets - np.r_[0, np.cumsum(byte_ends - byte_starts)][span_offsets],
    )
    nullable_idx = pa.array(
        np.arange(len(texts)), mask=column.is_null().to_numpy(zero_copy_only=False)
    )
    return {
        "text": cleaned.to_binary().view(pa.string()).take(nullable_idx),
        "n_words": words.counts,
        "n_removed": reduce_rows(ends - starts, span_offsets).astype(np.int64),
    }


def _clip_spans(
    spans: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index, start and end, clipped to the text's word count.

    Clipping is needed when a span comes from a longer row with the same ID.
    """
    starts, ends = (Ragged.from_lists(spans, field) for field in ("start", "end"))
    text_idx = parent_indices(starts.lengths)
    return text_idx, *(
        np.minimum(bound.values, words.counts[text_idx]) for bound in (starts, ends)
    )

"""Document quality scoring with a Bradley-Terry ranking model.

A document's strength is linear in its text features, and the probability that one document is
preferred to another is the sigmoid of their strength difference. Preferences determine only the
relative order of documents, so the rejection threshold is set at a quantile of the whole corpus.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmill.llm.arrays import (
    Ragged,
    changes,
    hash_pair,
    parent_indices,
    reduce_rows,
)
from flightmill.llm.learning import fit_logistic, sample_by_label, sigmoid
from flightmill.llm.tasks import Columns, map_batches, stored, with_batch_columns
from flightmill.llm.text import LETTER, NUMBER, OTHER, Words, classify_characters

# The score of a document exactly at the rejection threshold; those at or above it are kept.
PASS_SCORE = 0.3

MAX_PAIRS = 40_000
EXAMPLES_PER_LABEL = 10_000
MIN_PAIRS_PER_EXAMPLE = 4

# Each metric is a ratio between 0 and 1, so document length alone does not affect the score.
TEXT_METRICS = (
    "capital_bytes",
    "digit_bytes",
    "symbol_bytes",
    "stop_bytes",
    "capitalised_throughout_words",
    "words_without_letters",
    "words_ending_in_signs",
    "overlong_word_bytes",
    "words_equal_to_previous",
    "words_equal_to_second_previous",
    "repeated_word_triples",
)

_METRICS_SCHEMA = ", ".join(f"{name} float" for name in TEXT_METRICS)

# Bin width of the strength histogram, which bounds the number of bins.
_STRENGTH_STEP = 1e-3
_RIDGE = 0.5


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with ``weights`` for the text metrics, then for their square roots.

    ``odds_line`` is the slope and intercept that map a strength to the log odds of good quality.
    It cannot be learned from preferences alone, so the default treats every document as good.
    """

    weights: np.ndarray
    odds_line: tuple[float, float] = (0.0, 1.0)

    @classmethod
    def fit(cls, winners: np.ndarray, losers: np.ndarray) -> "Ranker":
        """Fit on preference pairs, given as row-aligned winner and loser metrics."""
        differences = _build_features(winners) - _build_features(losers)
        ones = np.ones(len(differences))
        return cls(fit_logistic(differences, ones, ones, _RIDGE))

    def strength(self) -> Column:
        """Return the strength expression over the columns of ``compute_text_metrics``."""
        features = [*map(F.col, TEXT_METRICS), *map(F.sqrt, TEXT_METRICS)]
        return sum(
            weight * feature for weight, feature in zip(self.weights.tolist(), features)
        )


def score_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` (0 to 1) and ``keep`` for every row of ``docs``.

    The lowest-ranked ``reject_share`` of documents is rejected. It defaults to the fraction that
    the ranker predicts to be low quality, so nothing is dropped from a clean corpus. Documents
    that tie at the quantile are all kept.

    Null text is treated as empty, with all metrics 0, and duplicate rows are preserved. Each text
    is read once, and only the strength histogram counts are shuffled.
    """
    ranked = compute_text_metrics(docs).select(
        "doc_id", ranker.strength().alias("strength")
    )
    ranked = stored(ranked, "quality")
    return _with_scores(ranked, ranker, reject_share)


def filter_quality(
    docs: DataFrame, ranker: Ranker, reject_share: float | None = None
) -> DataFrame:
    """Return the rows that ``score_quality`` keeps, with all their columns.

    Each row is scored on its own text, regardless of ``doc_id``. Texts are read twice, once for
    the quantile and once for filtering, and are never shuffled.
    """
    rows = docs.select(F.struct("*").alias("row"))
    with_metrics = with_batch_columns(
        rows, _compute_batch_metrics, ["row.text"], _METRICS_SCHEMA
    )
    ranked = with_metrics.select("row", ranker.strength().alias("strength"))
    return _with_scores(ranked, ranker, reject_share).filter("keep").select("row.*")


def fit_preferences(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> Ranker:
    """Fit a ranker on a deterministic sample of at most ``max_pairs`` preference pairs.

    ``pairs`` has ``winner_id`` and ``loser_id``. Pairs referencing a missing document are ignored.
    """
    id_cols = ["winner_id", "loser_id"]
    sample = (
        pairs.select(id_cols)
        .dropna()
        .orderBy(F.xxhash64(*id_cols), *id_cols)
        .limit(max_pairs)
    )
    ids, metrics = _collect_sample_metrics(
        docs, sample.select(F.explode(F.array(id_cols)).alias("doc_id"))
    )
    pair_ids = np.array([column.to_numpy() for column in sample.toArrow().columns])
    winners, losers = ids.searchsorted(pair_ids[:, np.isin(pair_ids, ids).all(axis=0)])
    return Ranker.fit(metrics[winners], metrics[losers])


def fit_quality(
    docs: DataFrame, labels: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL
) -> Ranker:
    """Fit a ranker on ``labels``, which has ``doc_id`` and a boolean ``label``, true for good.

    At most twice ``examples_per_label`` labelled documents are sampled, and each positive example
    is paired with several negatives. If either class is missing there are no preference pairs,
    and the ranker rejects nothing.
    """
    sample = sample_by_label(
        labels.select("doc_id", "label").dropna(), examples_per_label
    )
    ids, metrics = _collect_sample_metrics(docs, sample)
    labelled_ids, is_good, weights = (
        column.to_numpy() for column in sample.toArrow().columns
    )
    found = np.isin(labelled_ids, ids)
    metrics = metrics[ids.searchsorted(labelled_ids[found])]
    is_good, weights = is_good[found], weights[found]

    winners, losers = _build_preference_pairs(is_good)
    ranker = Ranker.fit(metrics[winners], metrics[losers])
    if not len(winners):
        return ranker
    inputs = np.column_stack(
        [_build_features(metrics) @ ranker.weights, np.ones(len(is_good))]
    )
    return Ranker(
        ranker.weights,
        tuple(fit_logistic(inputs, is_good, weights, np.array([1, 1e-6]))),
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the TEXT_METRICS computed over each document's full ``text``."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts, _compute_metrics_with_ids, f"doc_id long, {_METRICS_SCHEMA}"
    )


def _compute_metrics_with_ids(doc_ids: pa.Array, texts: pa.Array) -> Columns:
    return {"doc_id": doc_ids, **_compute_batch_metrics(texts)}


def _compute_batch_metrics(column: pa.Array) -> Columns:
    texts = Ragged.from_strings(column)
    data = texts.values
    classes = classify_characters(texts.values)
    words = Words.of(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    is_symbol = classes == OTHER

    hashes = words.names()
    doc_idx = parent_indices(words.counts)
    lengths = words.ends - words.starts
    last = words.ends - 1
    next_to_last = np.maximum(words.ends - 2, words.starts)
    # Salt the word hashes with the document index so that repeats never match across documents.
    hashes = hash_pair(doc_idx, hashes)
    trigrams = hash_pair(hash_pair(hashes[:-2], hashes[1:-1]), hashes[2:])
    trigrams = np.sort(doc_idx[2:].view(np.uint64) << 40 | trigrams >> 24)
    repeat_doc_idx = doc_idx[2:][~changes(trigrams)]

    def byte_ratio(mask: np.ndarray) -> np.ndarray:
        counts = np.diff(np.flatnonzero(mask).searchsorted(texts.offsets))
        return counts / np.maximum(texts.lengths, 1)

    def word_ratio(match_doc_idx: np.ndarray) -> np.ndarray:
        # Smooth the denominator by three words so that one outlier cannot dominate a short text.
        return np.bincount(match_doc_idx, minlength=len(texts)) / (words.counts + 3)

    ratios = [
        byte_ratio(is_upper),
        byte_ratio(classes == NUMBER),
        byte_ratio(is_symbol & ~is_period_or_comma),
        byte_ratio(is_period_or_comma),
        word_ratio(
            doc_idx[
                is_upper[words.starts] & is_upper[last - lengths // 2] & (lengths > 2)
            ]
        ),
        word_ratio(
            doc_idx[(classes[words.starts] != LETTER) & (classes[last] != LETTER)]
        ),
        word_ratio(doc_idx[is_symbol[last] & is_symbol[next_to_last]]),
        reduce_rows(lengths * (lengths > 40), words.offsets)
        / np.maximum(texts.lengths, 1),
        word_ratio(doc_idx[1:][hashes[1:] == hashes[:-1]]),
        word_ratio(doc_idx[2:][hashes[2:] == hashes[:-2]]),
        word_ratio(repeat_doc_idx),
    ]
    return dict(zip(TEXT_METRICS, np.array(ratios, np.float32), strict=True))


def _collect_sample_metrics(
    docs: DataFrame, sample: DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and the metrics of the documents in a bounded ``sample``."""
    matched = docs.join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    table = (
        compute_text_metrics(matched)
        .groupBy("doc_id")
        .max(*TEXT_METRICS)
        .toArrow()
        .sort_by("doc_id")
    )
    ids, *metrics = (column.to_numpy() for column in table.columns)
    return ids, np.column_stack(metrics).astype(float)


def _build_features(metrics: np.ndarray) -> np.ndarray:
    return np.hstack([metrics, np.sqrt(metrics)])


def _build_preference_pairs(is_good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put each example in at least MIN_PAIRS_PER_EXAMPLE good/bad pairs, avoiding a cross join."""
    classes = (np.flatnonzero(is_good), np.flatnonzero(~is_good))
    rng = np.random.default_rng(0)
    n_pairs = (
        MIN_PAIRS_PER_EXAMPLE * max(map(len, classes)) if all(map(len, classes)) else 0
    )
    return tuple(rng.permutation(np.resize(indices, n_pairs)) for indices in classes)


def _with_scores(
    ranked: DataFrame, ranker: Ranker, reject_share: float | None
) -> DataFrame:
    """Add ``score`` and ``keep`` by comparing each ``strength`` to the corpus-wide threshold."""
    bins, counts = _collect_strength_histogram(ranked)
    if reject_share is None:
        n_rejected = counts @ (sigmoid(np.polyval(ranker.odds_line, bins)) < PASS_SCORE)
    else:
        n_rejected = reject_share * counts.sum()
    odds = PASS_SCORE / (1 - PASS_SCORE)
    score = 1 / (
        1
        + F.exp(_find_rejection_threshold(bins, counts, n_rejected) - F.col("strength"))
        / odds
    )
    return ranked.withColumn("score", score).withColumn(
        "keep", F.col("score") >= PASS_SCORE
    )


def _collect_strength_histogram(ranked: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted centres of the non-empty strength bins and their document counts."""
    bin_idx = F.round(F.col("strength") / _STRENGTH_STEP).alias("level")
    counts = ranked.groupBy(bin_idx).count().toArrow().sort_by("level")
    return counts["level"].to_numpy() * _STRENGTH_STEP, counts["count"].to_numpy()


def _find_rejection_threshold(
    bins: np.ndarray, counts: np.ndarray, n_rejected: float
) -> float:
    """Return a strength between two bins with at most ``n_rejected`` documents below it."""
    if not len(bins):
        return 0.0
    cutoff = np.searchsorted(np.cumsum(counts), n_rejected + 1e-6, side="right")
    return float(np.r_[bins[0] - 2, bins, bins[-1] + 2][cutoff : cutoff + 2].mean())

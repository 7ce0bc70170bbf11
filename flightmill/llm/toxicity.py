"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on tagged tokens. When only document labels are available, tags come from weak
supervision: a token in a toxic document is tagged if it, or its stem, occurs almost exclusively in
toxic documents. The CRF marginals give the toxic spans and are aggregated into a document score.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmill.llm.arrays import (
    Ragged,
    changes,
    hash_pair,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    reduce_rows,
)
from flightmill.llm.crf import ChainField
from flightmill.llm.learning import fit_logistic, sample_by_label
from flightmill.llm.tasks import Columns, map_batches, scratch, with_batch_columns
from flightmill.llm.text import (
    LOW_BYTES,
    NUMBER,
    Words,
    classify_characters,
    sliding_uint64,
    is_continuation,
)

# Classification threshold for both document scores and token marginals.
TOXICITY_THRESHOLD = 0.5

EXAMPLES_PER_LABEL = 5_000
PASSAGES_PER_LABEL = 6_000
PASSAGE_TOKENS = 8

# A token's cues (lexical features) are the full token and its prefixes of these byte lengths.
STEM_BYTES = (4, 5, 6, 7, 8)

SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"

_FEATURE_BITS = 22
_RIDGE = 0.1
_SCORE_RIDGE = np.array([0.01, 1, 1, 1])


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression ``coefficients`` mapping its marginals to a score."""

    tagger: ChainField
    coefficients: np.ndarray


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add the ``tag_spans`` columns, a ``score`` between 0 and 1, and a ``toxic`` flag.

    All rows are preserved, including duplicates, and there is no shuffle.
    """
    terms = zip(model.coefficients.tolist(), _score_features())
    score = 1 / (
        1 + F.exp(-sum(coefficient * feature for coefficient, feature in terms))
    )
    scored = tag_spans(docs, model.tagger, text_col).withColumn("score", score)
    return scored.withColumn("toxic", F.col("score") >= TOXICITY_THRESHOLD)


def tag_spans(docs: DataFrame, tagger: ChainField, text_col: str = "text") -> DataFrame:
    """Tag every token in each text and add the toxic spans and aggregates of the marginals.

    ``spans`` holds runs of toxic tokens as zero-based, end-exclusive character offsets.
    ``peak_marginal`` is the maximum marginal. ``toxic_mass`` is the sum of squared marginals, so
    the many small probabilities in a long clean text contribute very little. Null or empty text
    has no spans, and both aggregates and ``tagged_tokens`` are 0.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag_batch(texts: pa.Array) -> Columns:
        tokens = _Tokens(texts)
        marginals = broadcast_tagger.value.marginals(tokens.features(), tokens.opens)
        return {
            "spans": tokens.spans(marginals > TOXICITY_THRESHOLD),
            "peak_marginal": reduce_rows(marginals, tokens.words.offsets, np.maximum),
            "toxic_mass": reduce_rows(marginals**2, tokens.words.offsets),
            "tagged_tokens": tokens.words.counts,
        }

    output_schema = (
        f"{SPANS_SCHEMA}, peak_marginal double, toxic_mass double, tagged_tokens long"
    )
    return with_batch_columns(docs, tag_batch, [text_col], output_schema)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, examples_per_label: int = EXAMPLES_PER_LABEL
) -> ToxicityModel:
    """Train a model from ``labels``, which has ``doc_id`` and a boolean ``label`` (true if toxic).

    Samples at most ``2 * examples_per_label`` labelled documents and deduplicates their texts.
    If no cue distinguishes the toxic documents, the returned model flags nothing as toxic.
    """
    spark = docs.sparkSession
    with scratch(spark, "toxicity") as materialize:
        sampled_labels = sample_by_label(
            labels.select("doc_id", "label").dropna(), examples_per_label
        )
        sampled_docs = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .drop("doc_id")
        )
        examples = materialize(
            sampled_docs.distinct().repartition(spark.sparkContext.defaultParallelism)
        )
        cues = _select_significant_cues(examples)
        if not len(cues):
            noop_tagger = ChainField(
                np.zeros(1 << _FEATURE_BITS, np.float32), -20.0, 0.0
            )
            return ToxicityModel(noop_tagger, np.array([-5.0, 0.0, 0.0, 0.0]))

        def derive_spans(texts: pa.Array, doc_labels: pa.Array) -> Columns:
            tokens = _Tokens(texts)
            toxic_mask = np.repeat(
                doc_labels.to_numpy(zero_copy_only=False), tokens.words.counts
            )
            toxic_mask[toxic_mask] = np.isin(tokens.cues()[:, toxic_mask], cues).any(
                axis=0
            )
            return {"spans": tokens.spans(toxic_mask)}

        # Materialize first: two Python steps in one task would double the workers per executor.
        tagger = fit_tagger(
            materialize(
                with_batch_columns(
                    examples, derive_spans, ["text", "label"], SPANS_SCHEMA
                )
            )
        )
        training_data = (
            tag_spans(examples, tagger)
            .select("label", "weight", *_score_features())
            .toArrow()
        )
    matrix = np.array(
        [column.to_numpy() for column in training_data.columns], float
    ).round(9)
    targets, weights, *features = matrix[:, np.lexsort(matrix)]
    return ToxicityModel(
        tagger, fit_logistic(np.transpose(features), targets, weights, _SCORE_RIDGE)
    )


def fit_tagger(
    examples: DataFrame, passages_per_label: int = PASSAGES_PER_LABEL
) -> ChainField:
    """Train a CRF tagger on ``text`` and its toxic ``spans``, either derived or hand-annotated.

    Texts are split into short passages. At most ``2 * passages_per_label`` are sampled for
    training, balanced between passages with and without a toxic token.
    """
    with scratch(examples.sparkSession, "toxicity") as materialize:
        output_schema = "text string, tags array<int>, label boolean"
        passages = materialize(
            map_batches(
                examples.select("text", "spans"), _split_passages, output_schema
            )
        )
        sampled_passages = sample_by_label(passages, passages_per_label).toArrow()
    tokens = _Tokens(sampled_passages["text"].combine_chunks())
    tags = Ragged.from_lists(sampled_passages["tags"].combine_chunks()).values > 0
    return ChainField.fit(
        tokens.features(), tokens.opens, tags, 1 << _FEATURE_BITS, _RIDGE
    )


class _Tokens:
    """Lowercased alphanumeric tokens for a batch of texts."""

    def __init__(self, texts: pa.Array):
        # Arrow lowercases one-to-one, so character offsets remain valid for the original text.
        self.texts = Ragged.from_strings(pc.utf8_lower(texts))
        self.words = Words.of(
            self.texts, classify_characters(self.texts.values) <= NUMBER
        )
        self.text_of = parent_indices(self.words.counts)
        self.opens = changes(self.text_of)

    def cues(self) -> np.ndarray:
        """Return one row of 64-bit keys per cue type, with 0 for tokens shorter than the stem."""
        words = self.words
        prefixes = sliding_uint64(words.data)[words.starts]
        lengths = words.ends - words.starts
        stems = [
            (prefixes & LOW_BYTES[size]) * (lengths >= size) for size in STEM_BYTES
        ]
        return np.stack([words.names(), *stems])

    def features(self) -> np.ndarray:
        """Map cues to weight indices using feature hashing."""
        return ((self.cues() * 0x9E3779B97F4A7C15) >> (64 - _FEATURE_BITS)).view(
            np.int64
        )

    def spans(self, toxic_mask: np.ndarray) -> pa.Array:
        """Return the character spans of consecutive toxic tokens in each text."""
        continues_span = toxic_mask & np.roll(toxic_mask, 1) & ~self.opens
        first = np.flatnonzero(toxic_mask & ~continues_span)
        last = np.flatnonzero(toxic_mask & ~np.roll(continues_span, -1))
        text_offsets = self.texts.offsets[self.text_of[first]]
        text_starts, starts, ends = self._characters(
            text_offsets, self.words.starts[first], self.words.ends[last]
        )
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return Ragged(spans, first.searchsorted(self.words.offsets)).to_lists()

    def covered(self, spans: pa.Array) -> np.ndarray:
        """Return a mask of the tokens that overlap a span in their text."""
        words = self.words
        text_offsets, starts, ends = self._characters(
            self.texts.offsets, words.starts, words.ends
        )
        span_starts, span_ends = (
            Ragged.from_lists(spans, field) for field in ("start", "end")
        )
        text_idx = parent_indices(span_starts.lengths)
        start_idx = ends.searchsorted(
            text_offsets[text_idx] + span_starts.values.clip(0), side="right"
        )
        end_idx = starts.searchsorted(
            np.minimum(
                text_offsets[text_idx] + span_ends.values, text_offsets[text_idx + 1]
            )
        )
        overlap_mask = np.zeros(len(starts), bool)
        overlap_mask[concat_ranges(start_idx, (end_idx - start_idx).clip(0))] = True
        return overlap_mask

    def _characters(self, *byte_offsets: np.ndarray) -> list[np.ndarray]:
        continuation_idx = np.flatnonzero(is_continuation(self.texts.values))
        return [
            offsets - continuation_idx.searchsorted(offsets) for offsets in byte_offsets
        ]


def _score_features() -> list[Column]:
    """Return the document score features: intercept, peak confidence, toxic mass and density."""
    mass = F.col("toxic_mass")
    confidence = -F.log10(1.001 - F.col("peak_marginal"))
    density = 10 * F.sqrt(mass / (F.col("tagged_tokens") + 100))
    return [F.lit(1.0), confidence, F.log1p(mass), density]


def _select_significant_cues(examples: DataFrame) -> np.ndarray:
    """Return cues more strongly associated with toxic documents than any cue would be by chance.

    The result size is bounded by the vocabulary of the examples.
    """
    # Heaps' law: the number of distinct words grows roughly as this power of the text length.
    size = F.octet_length("text") ** 0.7
    size_if_toxic = F.when(F.col("label"), size)
    [(toxic_size, total_size)] = examples.agg(
        F.sum(size_if_toxic), F.sum(size)
    ).collect()
    if not toxic_size or math.isclose(toxic_size, total_size):
        return np.zeros(0, np.uint64)

    output_schema = (
        "cue long, contexts long, toxic_docs long, toxic long, clean long, lead double"
    )
    batch_counts = map_batches(
        examples.select("text", "label", "weight"), _count_cues, output_schema
    )
    sums = (F.sum(name).alias(name) for name in batch_counts.columns[2:])
    totals = batch_counts.groupBy("cue").agg(
        F.bit_count(F.bit_or("contexts")).alias("bits"), *sums
    )

    # Near-duplicates repeat a cue in the same context, so only distinct contexts count as evidence.
    distinct_contexts = -64 * F.ln(1 - F.col("bits") / 64)
    toxic_hits = F.least("toxic", distinct_contexts)
    clean_hits = F.col("clean")
    toxic_rate = toxic_hits / (toxic_hits + clean_hits)
    base_rate = toxic_size / total_size
    log_likelihood_ratio = toxic_hits * F.ln(
        toxic_rate / base_rate
    ) + clean_hits * F.ln((1 - toxic_rate) / (1 - base_rate) + 1e-12)
    candidates = totals.filter(
        (F.col("toxic_docs") > 1) & (F.col("lead") > 0) & (toxic_rate > base_rate)
    )
    significant = (
        candidates.filter(log_likelihood_ratio > math.log(total_size))
        .select("cue")
        .toArrow()
    )
    return significant["cue"].to_numpy().view(np.uint64)


def _count_cues(texts: pa.Array, labels: pa.Array, weights: pa.Array) -> Columns:
    """Count hits per cue in a batch: one per distinct matching word, up to three per document.

    Each toxic hit also sets a bit in a 64-bit bitmap, chosen by hashing the adjacent tokens, so
    the number of distinct contexts can be estimated by linear counting.
    """
    tokens = _Tokens(texts)
    cues = tokens.cues()
    is_toxic = labels.to_numpy(zero_copy_only=False)
    _, distinct_idx = np.unique(hash_pair(tokens.text_of, cues[0]), return_index=True)
    cue_types, nonzero_idx = np.nonzero(cues[:, distinct_idx])
    token_idx = distinct_idx[nonzero_idx]
    keys, cue_idx = np.unique(cues[cue_types, token_idx], return_inverse=True)

    context_bitmaps = np.zeros(len(keys), np.uint64)
    text_idx = tokens.text_of[token_idx]
    prev_hashes = np.roll(cues[0], 1) * ~tokens.opens
    next_hashes = np.roll(cues[0] * ~tokens.opens, -1)
    context_hashes = hash_pair(prev_hashes, next_hashes)[token_idx]
    np.bitwise_or.at(
        context_bitmaps,
        cue_idx,
        is_toxic[text_idx].astype(np.uint64) << (context_hashes >> 58),
    )

    pairs, hits = np.unique(cue_idx * len(texts) + text_idx, return_counts=True)
    (cue_idx, text_idx), hits = np.divmod(pairs, len(texts)), hits.clip(max=3)
    toxic_mask = is_toxic[text_idx]

    def sum_by_cue(values: np.ndarray) -> np.ndarray:
        return np.bincount(cue_idx, values, len(keys))

    return {
        "cue": keys.view(np.int64),
        "contexts": context_bitmaps.view(np.int64),
        "toxic_docs": sum_by_cue(toxic_mask).astype(np.int64),
        "toxic": sum_by_cue(hits * toxic_mask).astype(np.int64),
        "clean": sum_by_cue(hits * ~toxic_mask).astype(np.int64),
        # The total is positive if toxic hits exceed twice the clean hits across all labelled rows.
        "lead": sum_by_cue(
            hits * weights.to_numpy()[text_idx] * np.where(toxic_mask, 1, -2)
        ),
    }


def _split_passages(texts: pa.Array, spans: pa.Array) -> Columns:
    """Split texts into passages of up to PASSAGE_TOKENS tokens, with a tag for each token."""
    tokens = _Tokens(texts)
    tags, words = tokens.covered(spans), tokens.words
    offsets = np.append(
        np.flatnonzero(concat_ranges(0, words.counts) % PASSAGE_TOKENS == 0), len(tags)
    )
    starts = words.starts[offsets[:-1]]
    lengths = words.ends[offsets[1:] - 1] - starts
    passages = Ragged(
        words.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
    return {
        "text": passages.to_binary().cast(pa.string()),
        "tags": Ragged(tags.astype(np.int32), offsets).to_lists(),
        "label": reduce_rows(tags, offsets) > 0,
    }

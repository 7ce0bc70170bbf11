"""Pack documents into fixed-length training sequences with little padding and few splits.

A document is split into chunks only if it is longer than a sequence. A packing plan built from the
histogram of chunk lengths decides which lengths share a sequence, and each chunk is assigned a slot
by its rank among chunks of the same length. Tokens are stored as little-endian uint32 ids in a
binary column, ready to be memory-mapped.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmill.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from flightmill.llm.bpe import encode_batch
from flightmill.llm.packing_plan import Pattern, plan_sequences
from flightmill.llm.tasks import Columns, map_batches, stored
from flightmill.llm.vocabulary import Vocabulary

SEQUENCE_TOKENS = 1024

# Maximum target bucket size, reduced when necessary to reach the minimum number of buckets.
_CHUNKS_PER_BUCKET = 2_000
_MIN_BUCKETS = 2_000


def tokenize_and_chunk(
    docs: DataFrame, vocabulary: Vocabulary, eos_id: int, seq_len: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id`` and split into chunks of up to ``seq_len``.

    Each chunk has ``doc_id``, its ``start`` and ``length`` in tokens, the document's token count
    ``doc_tokens``, and its ``tokens``. Null or empty text yields one chunk with only ``eos_id``.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        encoded = encode_batch(broadcast_vocab.value, texts)
        token_ids = np.insert(encoded.values.astype("<u4"), encoded.offsets[1:], eos_id)
        chunk_counts = encoded.lengths // seq_len + 1
        doc_indices = parent_indices(chunk_counts)
        starts = seq_len * concat_ranges(0, chunk_counts)
        doc_lengths = encoded.lengths[doc_indices] + 1
        lengths = np.minimum(doc_lengths - starts, seq_len)
        return {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths,
            "tokens": Ragged(token_ids, lengths_to_offsets(lengths)).to_binary(),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, tokens binary"
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), chunk_batch, schema
    )


def pack_chunks(chunks: DataFrame, seq_len: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, based on each chunk's ``length``.

    Every row gets its own slot, including duplicates, and the assignment is deterministic
    regardless of partitioning. Other columns are passed through, so drop unneeded ones first.
    Raises ValueError if a length is null or not between 1 and ``seq_len``.

    One length often accounts for half of all chunks, so chunks are ranked within hash buckets to
    avoid sending them all to one task.
    """
    chunks = stored(chunks.drop("sequence_id", "offset"), "pieces")
    histogram = np.zeros(seq_len + 1, np.int64)
    length_or_zero = F.when(
        F.col("length").between(1, seq_len), F.col("length")
    ).otherwise(0)
    for length, count in chunks.groupBy(length_or_zero).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces have no length between 1 and {seq_len}"
        )
    slots = chunks.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram))
    )

    bucket_size = np.clip(histogram.sum() // _MIN_BUCKETS, 1, _CHUNKS_PER_BUCKET)
    buckets_per_length = F.from_json(
        F.lit(str((histogram // bucket_size + 1).tolist())), "array<long>"
    )
    row_hash = F.xxhash64(chunks.drop("tokens")["*"]).alias("ticket")
    bucketed = chunks.select("length", F.struct("*").alias("piece"), row_hash)
    bucketed = bucketed.withColumn(
        "lot", F.pmod("ticket", buckets_per_length[F.col("length")])
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lot")
    ) - F.col("count")
    bucket_offsets = (
        bucketed.groupBy("length", "lot")
        .count()
        .select("length", "lot", preceding_count.alias("base"))
    )
    rank_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lot").orderBy("ticket")) - 1
    )
    ranked = bucketed.join(bucket_offsets.hint("shuffle_hash"), ["length", "lot"])
    ranked = ranked.select(
        "piece", "length", (F.col("base") + rank_in_bucket).alias("rank")
    )

    # The slot table is safe to broadcast: it has a few rows per length, regardless of corpus size.
    rank_in_slot = F.col("rank") - F.col("first_rank")
    copies = F.col("copies")
    packed = ranked.join(F.broadcast(slots), "length").filter(
        (rank_in_slot >= 0) & (rank_in_slot < F.col("pieces"))
    )
    return packed.select(
        "piece.*",
        (F.col("first_sequence") + F.call_function("div", rank_in_slot, copies)).alias(
            "sequence_id"
        ),
        (F.col("first_offset") + rank_in_slot % copies * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, seq_len: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build one row per sequence from packed chunks, which must include their ``tokens``.

    Each row has ``sequence_id``, the ordered ``doc_ids`` and ``lengths`` of its chunks (enough to
    derive an attention mask), and ``tokens`` right-padded to ``seq_len`` with ``pad_id``.
    """
    chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "tokens"))
    )
    grouped = packed.groupBy("sequence_id").agg(chunks.alias("pieces"))
    tokens = F.aggregate(
        "pieces.tokens", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return grouped.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.rpad(tokens, 4 * seq_len, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "tokens"
        ),
    )


def _build_slot_table(patterns: list[Pattern]) -> pa.Table:
    """Build a lookup of the rank range, first sequence and offset for each length in a pattern."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for lengths, repeats in patterns:
        offset = 0
        for length, copies in Counter(lengths).items():
            rows.append(
                (
                    length,
                    next_rank[length],
                    copies * repeats,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += copies * repeats
            offset += copies * length
        sequence_id += repeats
    column_names = [
        "length",
        "first_rank",
        "pieces",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )

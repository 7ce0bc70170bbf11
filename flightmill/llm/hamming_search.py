"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Each shard splits its codes into m segments and builds a hash index on each. Two codes that differ
in fewer than ``m * (r + 1)`` bits differ in at most r bits within some segment. A query therefore
probes buckets at increasing radius, one segment at a time, and computes the full Hamming distance
to each candidate. Every step extends the search radius by one bit, and the query stops once that
radius reaches the distance to its k-th neighbour.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmill.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, reduce_rows
from flightmill.llm.search import ShardLayout, TopKNeighbours, Points, search_in_blocks
from flightmill.llm.tasks import Columns, with_batch_columns

NEIGHBOURS = 10

# Queries are batched to stay within this many candidate pairs even if each scans the whole shard.
_PAIRS_PER_BATCH = 2_000_000


def with_sign_codes(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Add a ``code`` column with one bit per component, set if positive, padded to whole bytes.

    The code is null if the vector is null or empty, or has a null or non-finite component.
    """

    def encode(vectors: pa.Array) -> Columns:
        lengths = vectors.value_lengths().fill_null(0).to_numpy()
        values = vectors.flatten().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets((lengths + 7) // 8)
        bits = np.zeros(8 * offsets[-1], bool)
        bits[concat_ranges(8 * offsets[:-1], lengths)] = values > 0
        is_invalid = (lengths == 0) | (
            reduce_rows(~np.isfinite(values), lengths_to_offsets(lengths)) > 0
        )
        valid_indices = pa.array(np.arange(len(lengths)), mask=is_invalid)
        return {
            "code": Ragged(np.packbits(bits), offsets).to_binary().take(valid_indices)
        }

    return with_batch_columns(rows, encode, [vector_col], "code binary")


def nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int = NEIGHBOURS,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each query by Hamming distance.

    Both inputs have ``vec_id`` and a binary ``code`` of any length. The output has ``query_id``,
    a 1-based ``rank``, ``vec_id`` and ``distance``.

    A query's candidates are the rows with a different id and the same code length; all are returned
    if there are fewer than ``k``. Ties are broken by the smaller id. Rows with a null id, or a null
    or empty code, are ignored, and rows with the same id are deduplicated.
    """

    def select_valid_codes(df: DataFrame) -> DataFrame:
        renamed = df.select(F.col("vec_id").cast("long"), "code").toDF("id", "value")
        return renamed.filter(F.col("id").isNotNull() & (F.octet_length("value") > 0))

    neighbours = search_in_blocks(
        select_valid_codes(queries),
        select_valid_codes(rows),
        F.octet_length,
        _search_shard,
        k,
        layout,
    )
    return neighbours.select(
        "query_id", "rank", "vec_id", F.col("cost").cast("int").alias("distance")
    )


class _SegmentIndex:
    """A hash index that buckets a shard's rows by the value of one segment of their codes."""

    def __init__(self, codes: np.ndarray, bit_positions: np.ndarray):
        self._bits = bit_positions
        keys = self.keys(codes)
        self._rows = np.argsort(keys, kind="stable")
        self._sizes = np.bincount(keys, minlength=1 << len(bit_positions))
        self._starts = lengths_to_offsets(self._sizes)
        self._weights = np.bitwise_count(np.arange(1 << len(bit_positions)))

    def keys(self, codes: np.ndarray) -> np.ndarray:
        bits = codes[:, self._bits >> 3] >> (self._bits & 7) & 1
        return bits @ (1 << np.arange(len(self._bits)))

    def at_radius(self, keys: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and row indices of pairs whose segment distance is exactly ``radius``."""
        buckets = keys[:, None] ^ np.flatnonzero(self._weights == radius)
        sizes = self._sizes[buckets]
        rows = self._rows[concat_ranges(self._starts[buckets].ravel(), sizes.ravel())]
        return np.arange(len(keys)).repeat(sizes.sum(axis=1)), rows


def _search_shard(queries: Points, rows: Points, nearest: TopKNeighbours) -> None:
    # Segments of log2(num_rows) bits give about one row per bucket.
    num_bits = 8 * rows.values.shape[1]
    num_rows = len(rows.ids)
    segments = np.array_split(
        np.arange(num_bits), math.ceil(num_bits / num_rows.bit_length())
    )
    tables = [_SegmentIndex(rows.values, segment) for segment in segments]
    keys = [table.keys(queries.values) for table in tables]
    query_words = _to_uint64_words(queries.values)
    row_words = _to_uint64_words(rows.values)

    num_batches = math.ceil(len(query_words) * num_rows / _PAIRS_PER_BATCH)
    for active_queries in np.array_split(np.arange(len(query_words)), num_batches):
        for search_radius in count():
            segment_radius, segment = divmod(search_radius, len(tables))
            key_indices, row_indices = tables[segment].at_radius(
                keys[segment][active_queries], segment_radius
            )
            query_indices = active_queries[key_indices]
            distances = np.bitwise_count(
                query_words[query_indices] ^ row_words[row_indices]
            ).sum(axis=1)
            nearest.offer(query_indices, row_indices, distances)
            active_queries = active_queries[
                nearest.bound[active_queries] > search_radius
            ]
            if not len(active_queries) or search_radius == num_bits:
                break


def _to_uint64_words(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, [(0, 0), (0, -codes.shape[1] % 8)]).view(np.uint64)

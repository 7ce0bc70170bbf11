"""Multi-column expressions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def all_not_null(*columns: Column | str) -> Column:
    """Check whether all of the columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in mapping order."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return F.array_compact(F.array(*names))


def row_hash(columns: Iterable[str], seed: int = 0) -> Column:
    """Compute a null-aware 64-bit hash of the columns.

    Spark's hash functions skip nulls, so (null, 5) and (5, null) would collide. Including each
    column's null flag in the hash prevents this.
    """
    hash_inputs = (
        expr for column in columns for expr in (F.isnull(column), F.col(column))
    )
    return F.xxhash64(F.lit(seed), *hash_inputs)


def portable_hash(columns: Iterable[str]) -> Column:
    """Compute a 32-bit hash that can be reproduced outside Spark.

    Values are cast to strings and joined with "|", with nulls written as "~". The hash is the first
    32 bits of that string's MD5 digest.
    """
    values = (
        F.coalesce(F.col(column).cast("string"), F.lit("~")) for column in columns
    )
    return F.conv(F.substring(F.md5(F.concat_ws("|", *values)), 1, 8), 16, 10).cast(
        "long"
    )


def hash_partitioned_window(keys: Sequence[str]) -> WindowSpec:
    """Build a window spec optimized for many small partitions with a composite key.

    Spark sorts fastest when the first key decides the order. Leading with a hash of all keys
    leaves few ties to break.
    """
    return Window.partitionBy(F.xxhash64(*keys), *keys)

"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmill.llm.components import connected_components
from flightmill.llm.crowds import KEY_COUNT_COLUMN, skew_join_summaries, key_rows
from flightmill.llm.tasks import scratch, stored, text_hash
from flightmill.llm.text import WORD_PATTERN
from flightmill.llm.trie_join import CODES_PER_TASK, find_spanning_edges

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    codes_per_task: int = CODES_PER_TASK,
) -> DataFrame:
    """Return ``compute_fingerprints`` rows with ``component_id``, each group's smallest ``doc_id``.

    Groups are connected components of fingerprints that differ in at most ``max_distance`` bits,
    and the search is exact. Fingerprints are deduplicated first, so any number of copies costs
    only a partial aggregate, and rows with a hot fingerprint get their component without a shuffle.

    ``is_first`` marks each group's representative document. A null ``doc_id`` sorts last, so it is
    the ``component_id`` only if the group has no other id. Ties are broken by ``text_hash``.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "text_hash")
    with scratch(docs.sparkSession, "simhash") as store:
        fingerprints = store(compute_fingerprints(docs, shingle_words))
        distinct = fingerprints.groupBy(F.col("fingerprint").alias("code"))
        distinct = store(distinct.agg(F.min(sort_key).alias("earliest"), key_rows()))
        edges = find_spanning_edges(
            distinct.select("code"), max_distance, store, codes_per_task
        )
        components = connected_components(store(edges), store).toDF("code", "component")

        members = distinct.join(components, "code", "left")
        members = store(
            members.withColumn("component", F.coalesce("component", "code"))
        )
        roots = store(
            members.groupBy("component").agg(
                F.min("earliest").alias("head"), key_rows()
            )
        )
        lookup = skew_join_summaries(
            members.withColumnRenamed(KEY_COUNT_COLUMN, "copies"), roots, "component"
        )
        lookup = lookup.select("code", "head", F.col("copies").alias(KEY_COUNT_COLUMN))
        lookup = store(lookup.withColumnRenamed("code", "fingerprint"))
        groups = skew_join_summaries(fingerprints, lookup, "fingerprint").select(
            *fingerprints.columns,
            F.col("head.doc_id").alias("component_id"),
            (F.col("head") == sort_key).alias("is_first"),
        )
        return stored(groups, "near-duplicates")


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit ``fingerprint`` of each full ``text``.

    A bit is set if more than half of the shingles have it in their XXH64 hash (seed 42). Shingles
    are consecutive words, ASCII-lowercased and joined by a space; every occurrence counts. A text
    with too few words is a single shingle, and a null or blank text gets 0. Duplicate rows are
    collapsed, while distinct texts with the same or a null ``doc_id`` each get their own row.
    """
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
    tokenized = docs.select("doc_id", text_hash(), words.alias("words"))
    count = F.array_size("words")
    starts = F.when(
        count > 0, F.sequence(F.lit(0), F.greatest(count - shingle_words, F.lit(0)))
    )
    shingles = tokenized.select("*", F.explode_outer(starts).alias("place"))
    shingle = F.concat_ws(
        " ", *(F.get("words", F.col("place") + i) for i in range(shingle_words))
    )
    shingle_hash = F.when(F.col("place").isNotNull(), F.xxhash64(shingle)).otherwise(0)

    # Each sum packs the counters for two bit positions into its lower and upper 32 bits.
    sums = [
        F.sum(F.shiftright("hash", bit).bitwiseAND(1 | 1 << 32)) for bit in range(32)
    ]
    votes = [
        F.shiftright(total, shift).bitwiseAND(2**32 - 1)
        for shift in (0, 32)
        for total in sums
    ]
    bits = [
        F.shiftleft((2 * ones > F.count("*")).cast("long"), i)
        for i, ones in enumerate(votes)
    ]
    by_document = shingles.withColumn("hash", shingle_hash).groupBy(
        "doc_id", "text_hash"
    )
    return by_document.agg(reduce(_bitwise_or, bits).alias("fingerprint"))


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)

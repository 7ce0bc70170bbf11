"""Reproducible stratified sampling with an exact sample size per airline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, measure_size, get_shuffle_partitions
from flightmill.functions.rows import row_hash

# Duplicates of a row are numbered in blocks of this size, which can be distributed across tasks.
COPIES_PER_BLOCK = 100_000

SMALL_DUPLICATE_COUNT = 3


def stratified_sample(
    flights: DataFrame, one_in: int = 100, seed: int = 0, margin: float = 7.0
) -> DataFrame:
    """Sample exactly ``ceil(n / one_in)`` of each airline's n rows, without replacement.

    Each row gets a random sort key (``ticket``), and the rows with the smallest keys are selected.
    The key depends only on the seed and the row's values, duplicate index and duplicate count, so
    the sample is independent of input order and partitioning.

    To avoid a full sort per airline, only keys within ``margin`` standard deviations of the
    expected cutoff are waitlisted and ranked (Meng, 2013). If the actual cutoff falls outside these
    bounds, sampling is retried with a wider margin. The margin never affects the result.
    """
    if one_in < 1 or margin <= 0:
        raise ValueError("one_in must be at least 1, and margin positive")
    candidates = _select_candidates(
        flights, _compute_quotas(flights, one_in, margin), seed
    )
    is_accepted = F.col("ticket") < F.col("low")
    stratum_counts = checkpoint(
        candidates.groupBy("airline_code").agg(
            (F.max("quota") - F.count_if(is_accepted)).alias("places"),
            F.count_if(~is_accepted).alias("waiting"),
        )
    )
    if not stratum_counts.filter(
        ~F.col("places").between(0, F.col("waiting"))
    ).isEmpty():
        return stratified_sample(flights, one_in, seed, 4 * margin)

    remaining_quotas = stratum_counts.select(
        F.col("airline_code").alias("tallied"), "places"
    )
    waitlist_rank = F.row_number().over(
        Window.partitionBy("airline_code").orderBy("ticket")
    )
    waitlist_sample = (
        candidates.filter(~is_accepted)
        .withColumn("place", waitlist_rank)
        .join(remaining_quotas, F.col("airline_code").eqNullSafe(F.col("tallied")))
        .filter(F.col("place") <= F.col("places"))
        .select(flights.columns)
    )
    return candidates.filter(is_accepted).select(flights.columns).union(waitlist_sample)


def _compute_quotas(flights: DataFrame, one_in: int, margin: float) -> DataFrame:
    """Compute each airline's sample size (``quota``) and cutoff bounds (``low``, ``high``)."""
    quota = F.ceil(F.col("count") / one_in)
    tolerance = margin * (F.sqrt(quota) + margin / 2)
    return checkpoint(
        flights.groupBy("airline_code")
        .count()
        .select(
            "airline_code",
            quota.alias("quota"),
            ((quota - tolerance) / F.col("count")).alias("low"),
            ((quota + tolerance) / F.col("count")).alias("high"),
        )
    )


def _select_candidates(flights: DataFrame, quotas: DataFrame, seed: int) -> DataFrame:
    """Return the rows whose ``ticket`` is below ``high``, plus one placeholder row per airline.

    The placeholder has a null ``ticket`` and ensures that an airline with no candidates still
    appears in the per-airline counts.
    """
    bounds = (
        measure_size(quotas).join_side().withColumnRenamed("airline_code", "airline")
    )
    join_condition = F.col("airline_code").eqNullSafe(F.col("airline"))
    df = flights.withColumn("fingerprint", row_hash(flights.columns, seed)).join(
        bounds, join_condition
    )

    # Draw the minimum sort key among a row's duplicates, then draw the rest uniformly above it.
    min_key = -F.expm1(F.log1p(-_uniform_draw(1)) / F.col("copies"))
    key_offset = F.when(
        F.col("copy") > 1, (1 - min_key) * _uniform_draw(F.col("copy"))
    ).otherwise(0)
    block_end = F.least(F.col("first") + (COPIES_PER_BLOCK - 1), F.col("copies"))
    return checkpoint(
        _prefilter_candidates(df)
        .groupBy(df.columns)
        .agg(F.count("*").alias("copies"))
        .filter(min_key < F.col("high"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "copies", F.lit(COPIES_PER_BLOCK)))
        )
        .repartition(
            get_shuffle_partitions(flights.sparkSession), "fingerprint", "first"
        )
        .withColumn("copy", F.explode(F.sequence("first", block_end)))
        .withColumn("ticket", min_key + key_offset)
        .filter(F.col("ticket") < F.col("high"))
        .select(*flights.columns, "quota", "low", "ticket")
        .unionByName(quotas.drop("high"), allowMissingColumns=True)
    )


def _prefilter_candidates(df: DataFrame) -> DataFrame:
    """Keep all duplicates of rows that may have a sort key below ``high``, and few other rows.

    A row's sort keys are at least its first draw divided by its duplicate count. The scan alone
    can therefore rule out nearly every row with at most SMALL_DUPLICATE_COUNT copies. Rows with
    more copies are found by counting fingerprints rather than full rows.
    """
    is_candidate = _uniform_draw(1) < SMALL_DUPLICATE_COUNT * F.col("high")
    remaining_df = df.filter(~is_candidate)
    duplicate_counts = remaining_df.groupBy("fingerprint", "high").count()
    candidate_hashes = duplicate_counts.filter(
        _uniform_draw(1) < F.col("count") * F.col("high")
    )
    candidate_hashes = checkpoint(candidate_hashes.select("fingerprint"))
    duplicates_df = remaining_df.join(
        measure_size(candidate_hashes).join_side(), "fingerprint", "left_semi"
    )
    return df.filter(is_candidate).unionByName(duplicates_df)


def _uniform_draw(copy_index: Column | int) -> Column:
    """Hash the row's fingerprint and ``copy_index`` to a uniform value in [0, 1)."""
    return (
        F.shiftrightunsigned(
            F.xxhash64("fingerprint", F.lit(copy_index).cast("long")), 11
        )
        / 2.0**53
    )

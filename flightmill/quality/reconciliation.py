"""Row-level reconciliation of exports against their source."""

import operator
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmill.execution import checkpoint, repartition_by_row_count, run_concurrently
from flightmill.functions.rows import row_hash
from flightmill.schema import DATE_COLUMN, FLIGHT_COLUMNS
from flightmill.session import overridden
from flightmill.sinks import layout
from flightmill.sinks.exports import build_standard_exports
from flightmill.sinks.folder import in_partitions

# Counting occurrences of this many distinct rows uses about 0.5 GB of memory per task.
TASK_ROWS = 2_500_000


def export_and_reconcile(flights: DataFrame, export_root: str) -> DataFrame:
    """Overwrite the three exports using a single shuffle, then read them back and reconcile them."""
    spark = flights.sparkSession
    exports = {
        export.file_format.name: export
        for export in build_standard_exports(spark, export_root).values()
    }
    with overridden(spark, layout.CONCURRENT_WRITE_SETTINGS):
        exports["parquet"].replace(flights)
    with overridden(spark, layout.FILE_PER_TASK_SETTINGS):
        partitioned_flights = exports["parquet"].read()
        text_exports = (exports["csv"], exports["json"])
        run_concurrently(
            spark,
            [
                partial(export.replace, partitioned_flights, arranged=True)
                for export in text_exports
            ],
        )
    return reconcile(flights, {name: export.read() for name, export in exports.items()})


def reconcile(source: DataFrame, exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count source, export, missing and extra rows per ``export_format`` and day.

    Rows match one-to-one using null-safe equality on all twelve columns. Rows are hashed map-side,
    and a day matches fully if its row count and sums of 128-bit row hashes equal the source's. Only
    mismatched days are shuffled and compared by value, with the source shuffled once for all
    exports. One row per mismatched day and export is collected to the driver.
    """
    sides = [source, *exports.values()]
    sides = [
        df.select(*FLIGHT_COLUMNS, F.lit(i).alias("side")) for i, df in enumerate(sides)
    ]
    daily_counts = checkpoint(_compare_days(sides))
    mismatches = (
        daily_counts.filter(~F.col("agrees"))
        .withColumn(DATE_COLUMN, F.col(DATE_COLUMN).cast("string"))
        .collect()
    )
    matched_count = F.col("source_rows")
    if mismatches:
        counts_by_side = [{} for _ in sides]
        for row in mismatches:
            (
                counts_by_side[0][row[DATE_COLUMN]],
                counts_by_side[row.side][row[DATE_COLUMN]],
            ) = (row.source_rows, row.export_rows)
        daily_counts = daily_counts.join(
            _count_matching_rows(sides, counts_by_side),
            F.col(DATE_COLUMN).eqNullSafe(F.col("day")),
            "left",
        )
        matched_count = F.when(F.col("agrees"), matched_count).otherwise(
            F.col("pairs")[F.col("side")]
        )
    return daily_counts.select(
        F.lit(list(exports))[F.col("side") - 1].alias("export_format"),
        DATE_COLUMN,
        "source_rows",
        "export_rows",
        (F.col("source_rows") - matched_count).alias("missing_rows"),
        (F.col("export_rows") - matched_count).alias("extra_rows"),
    )


def _compare_days(sides: Sequence[DataFrame]) -> DataFrame:
    """Compare each export's daily row counts and checksums with the source (``sides[0]``)."""
    hashes = {f"hash_{seed}": row_hash(FLIGHT_COLUMNS, seed) for seed in (1, 2)}
    high_bits = [F.shiftright(name, 32) for name in hashes]
    low_bits = [F.shiftright(F.shiftleft(name, 32), 32) for name in hashes]
    # A sum that overflows is null and is treated as a mismatch.
    checksums = {
        f"sum_{i}": F.try_sum(bits) for i, bits in enumerate(high_bits + low_bits)
    }
    totals = {"rows": F.count("*"), **checksums}

    def compare_to_source(side: int) -> Column:
        source_totals, export_totals = (
            F.try_element_at("totals", F.lit(i)) for i in (0, side)
        )
        totals_match = reduce(
            operator.and_,
            (source_totals[name] == export_totals[name] for name in totals),
        )
        return F.struct(
            F.lit(side).alias("side"),
            F.coalesce(source_totals["rows"], F.lit(0)).alias("source_rows"),
            F.coalesce(export_totals["rows"], F.lit(0)).alias("export_rows"),
            F.coalesce(totals_match, F.lit(False)).alias("agrees"),
        )

    return (
        reduce(DataFrame.unionByName, sides)
        .withColumns(hashes)
        .groupBy(DATE_COLUMN, "side")
        .agg(
            F.struct(*(total.alias(name) for name, total in totals.items())).alias(
                "totals"
            )
        )
        .groupBy(DATE_COLUMN)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("side", "totals"))).alias(
                "totals"
            )
        )
        .select(
            DATE_COLUMN,
            F.inline(F.array(*map(compare_to_source, range(1, len(sides))))),
        )
        .filter(F.col("source_rows") + F.col("export_rows") > 0)
    )


def _count_matching_rows(
    sides: Sequence[DataFrame], counts_by_side: Sequence[Mapping[str | None, int]]
) -> DataFrame:
    """Count each side's rows that match the source (``sides[0]``), per day in ``counts_by_side``."""
    filtered_sides = (
        df.filter(in_partitions(DATE_COLUMN, days))
        for df, days in zip(sides, counts_by_side)
        if days
    )
    combined = reduce(DataFrame.unionByName, filtered_sides)
    row_count = sum(sum(counts.values()) for counts in counts_by_side)
    count_columns = [f"copies_{i}" for i in range(len(sides))]
    return (
        repartition_by_row_count(combined, row_count, TASK_ROWS, *FLIGHT_COLUMNS)
        .groupBy(*FLIGHT_COLUMNS)
        .agg(
            *(
                F.count_if(F.col("side") == i).alias(name)
                for i, name in enumerate(count_columns)
            )
        )
        .groupBy(F.col(DATE_COLUMN).alias("day"))
        .agg(
            F.array(
                *(F.sum(F.least(count_columns[0], name)) for name in count_columns)
            ).alias("pairs")
        )
    )

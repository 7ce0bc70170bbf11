"""Read delivered JSON Lines files as parsed records or raw lines.

A ``source`` is a file, a directory, a glob such as ``inbox/*.json``, or an existing file listing.
A delivery is identified by its base name. Files with the same name in different directories are
parts of one delivery, ordered by path.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmill import storage
from flightmill.execution import checkpoint, measure_size
from flightmill.sources import files
from flightmill.sources.parsing import parse_lines

Source = str | Sequence[storage.FileEntry]

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Metadata columns that identify the input split a line was read from.
_SPLIT_COLUMNS = ("file_path", "file_block_start")


def resolve_source(spark: SparkSession, source: Source) -> Sequence[storage.FileEntry]:
    """Resolve a source to its files. Raise if nothing matches, unless it is an empty directory."""
    if not isinstance(source, str):
        return source
    source_files = files.find_files(spark, source)
    if not source_files and not storage.exists(spark, source):
        raise FileNotFoundError(f"nothing matches {source}")
    return source_files


def read_flights(spark: SparkSession, source: Source) -> DataFrame:
    """Read flight records from the delivered files using the declared schema."""
    return parse_lines(read_lines(spark, source).select("raw_line"))


def read_flights_with_origin(spark: SparkSession, source: Source) -> DataFrame:
    """Read records with their ``file_name`` and a ``place`` sort key that gives the source order."""
    sort_key = F.struct(*_SPLIT_COLUMNS, F.monotonically_increasing_id().alias("row"))
    return (
        parse_lines(_scan_lines(spark, source))
        .withColumn("place", sort_key)
        .drop(*_SPLIT_COLUMNS)
    )


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read each ``raw_line`` with its ``file_name``. Byte order marks (BOMs) are stripped."""
    return _scan_lines(spark, source).select("file_name", "raw_line")


def read_verbatim(spark: SparkSession, source: Source, **options: str) -> DataFrame:
    """Like :func:`read_lines`, but add ``file_path``, preserve BOMs and accept reader ``options``."""
    source_files = resolve_source(spark, source)
    bom_files = files.with_byte_order_mark(spark, source_files)
    lines = _scan_lines(
        spark, [file for file in source_files if file not in bom_files], **options
    )
    if bom_files:
        numbered_lines = _add_line_numbers(
            _scan_lines(spark, sorted(bom_files), **options), "file_path"
        )
        bom_prefix = F.when(F.col("line_no") == 1, BYTE_ORDER_MARK).otherwise("")
        lines_with_bom = numbered_lines.withColumn(
            "raw_line", F.concat(bom_prefix, "raw_line")
        )
        lines = lines.unionByName(lines_with_bom.select(lines.columns))
    return lines.select("file_name", "file_path", "raw_line")


def read_numbered_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Like :func:`read_lines`, but add a 1-based ``line_no`` within each delivery."""
    return _add_line_numbers(_scan_lines(spark, source), "file_name").select(
        "file_name", "line_no", "raw_line"
    )


def filter_json_files(df: DataFrame) -> DataFrame:
    """Keep rows whose ``file_name`` ends in ``.json``; other files are not deliveries."""
    return df.filter(F.col("file_name").endswith(".json"))


def _scan_lines(spark: SparkSession, source: Source, **options: str) -> DataFrame:
    split_columns = (f"_metadata.{name}" for name in _SPLIT_COLUMNS)
    lines = spark.read.text(
        files.readable_paths(spark, resolve_source(spark, source)), **options
    )
    return lines.select(
        files.true_name().alias("file_name"),
        *split_columns,
        lines.value.alias("raw_line"),
    )


def _add_line_numbers(df: DataFrame, partition_column: str) -> DataFrame:
    """Add a 1-based ``line_no`` that restarts for each value of ``partition_column``.

    Large files stay distributed across tasks, with each split's offset derived from per-split line
    counts. The checkpoint fixes the split boundaries, which can otherwise change between scans.
    """
    split_keys = ["file_name", *_SPLIT_COLUMNS]
    lines = checkpoint(df.withColumn("row", F.monotonically_increasing_id()))
    split_window = Window.partitionBy(partition_column).orderBy(*_SPLIT_COLUMNS)
    offsets_df = checkpoint(
        lines.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
        .select(
            *split_keys,
            (F.sum("lines").over(split_window) - F.col("last_row")).alias("offset"),
        )
    )
    line_no = F.col("row") + F.col("offset")
    return lines.join(measure_size(offsets_df).join_side(), split_keys).withColumn(
        "line_no", line_no
    )

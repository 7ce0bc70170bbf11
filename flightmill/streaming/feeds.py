"""Streaming file sources that read input directories with the declared schemas.

All columns must be stored in the files, not in partition directory names. ``max_files`` limits the
micro-batch size, so a backlog is processed incrementally. Parquet sources skip names starting with
"_" or ".", which writers such as Spark use for metadata and temporary files.
"""

import posixpath
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flightmill import storage
from flightmill.schema import CHANGE_SCHEMA, FLIGHT_SCHEMA
from flightmill.sources import files
from flightmill.sources.parsing import parse_lines

FILES_PER_BATCH = 1000


def read_delivery_stream(
    spark: SparkSession, source: str, staging_dir: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream flight records from JSON Lines files, using the same parser as the batch job.

    Files whose names Spark would skip or reject are read from copies in ``staging_dir``. Existing
    files are copied immediately, and later ones by the next call to
    :func:`copy_files_with_unsupported_names`. A trailing glob with an extension, such as
    ``*.json``, matches only files; any other pattern may also match directories.
    """
    copy_files_with_unsupported_names(spark, source, staging_dir)
    path = storage.qualify_path(spark, source)
    parent_dir, pattern = posixpath.split(path)
    if storage.GLOB_CHARACTER.search(pattern) and "." in pattern:
        # A glob in the path would fail if any file name in the directory contained a colon.
        lines = (
            _create_stream_reader(spark, max_files)
            .option("pathGlobFilter", pattern)
            .text(parent_dir)
        )
        depth = F.regexp_count("_metadata.file_path", F.lit("/+"))
        lines = lines.filter(
            depth == len([part for part in path.split("/") if part]) - 1
        )
    else:
        lines = _create_stream_reader(spark, max_files).text(path)
    lines = lines.filter(~F.col("_metadata.file_name").contains(":")).select("value")
    return parse_lines(
        lines.union(_create_stream_reader(spark, max_files).text(staging_dir)).toDF(
            "raw_line"
        )
    )


def copy_files_with_unsupported_names(
    spark: SparkSession, source: str, staging_dir: str
) -> None:
    """Stage a single, safely named copy of each file whose name Spark does not support."""
    storage.make_folder(spark, staging_dir)
    for file in filter(files.needs_copy, files.find_files(spark, source)):
        files.copy_safely(
            spark, file, f"{staging_dir}/{sha256(file.path.encode()).hexdigest()}"
        )


def record_feed(
    spark: SparkSession, source: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream flight records from Parquet files."""
    return _create_stream_reader(spark, max_files).schema(FLIGHT_SCHEMA).parquet(source)


def change_feed(
    spark: SparkSession, source: str, max_files: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream flight change records from Parquet files."""
    return _create_stream_reader(spark, max_files).schema(CHANGE_SCHEMA).parquet(source)


def _create_stream_reader(spark: SparkSession, max_files: int) -> DataStreamReader:
    return spark.readStream.options(
        maxFilesPerTrigger=max_files,
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        maxFileAge="36500d",
        # Without this, a bracket or asterisk in one file name makes Spark read sibling files twice.
        recursiveFileLookup=True,
    )

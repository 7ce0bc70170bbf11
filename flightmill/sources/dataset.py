"""Readers for the dataset's six Parquet tables, each a file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from flightmill import schema

SCHEMAS = {
    "flight_records": schema.FLIGHT_SCHEMA,
    "flight_changes": schema.CHANGE_SCHEMA,
    "flight_lines": schema.LINE_SCHEMA,
    "flight_files": schema.LISTING_SCHEMA,
    "airlines": schema.AIRLINE_SCHEMA,
    "airports": schema.AIRPORT_SCHEMA,
}


def flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read parsed flights, not cleaned or date-shifted. Any column may have nulls or duplicates."""
    return _read_table(spark, data_dir, "flight_records")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read corrections to the flight records, which may be duplicated or out of order."""
    return _read_table(spark, data_dir, "flight_changes")


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw lines of all delivered files."""
    return _read_table(spark, data_dir, "flight_lines")


def listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the name and received timestamp of each delivered file."""
    return _read_table(spark, data_dir, "flight_files")


def airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airline code lookup table."""
    return _read_table(spark, data_dir, "airlines")


def airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the airport code lookup table."""
    return _read_table(spark, data_dir, "airports")


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")

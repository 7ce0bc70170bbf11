"""File exports of flight records, with one Hive-style partition directory per date."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from flightmill.functions.dates import flown_between
from flightmill.schema import DATE_COLUMN, FLIGHT_SCHEMA
from flightmill.sinks import layout
from flightmill.sinks.folder import Folder
from flightmill.sinks.formats import CSV, JSON, PARQUET, FileFormat

EXPORT_FORMATS = {"flights.csv": CSV, "flights.parquet": PARQUET, "flights.json": JSON}

# The columns of Spark's binaryFile source, plus the date partition column.
_FILE_LISTING_SCHEMA = f"path string, modificationTime timestamp, length long, content binary, {DATE_COLUMN} date"


class Export(Folder):
    """A flight export with one file per day, or as few as ``max_rows_per_file`` allows if set."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: FileFormat = PARQUET,
        max_rows_per_file: int | None = None,
    ):
        if max_rows_per_file is not None and max_rows_per_file < 1:
            raise ValueError("max_rows_per_file must be at least 1")
        super().__init__(spark, path, FLIGHT_SCHEMA, [DATE_COLUMN], file_format)
        self.max_rows_per_file = max_rows_per_file

    def arrange(self, df: DataFrame) -> DataFrame:
        return layout.by_day(df, self.max_rows_per_file)

    def read_days(self, start_date: str, end_date: str) -> DataFrame:
        """Read the flights in an inclusive date range, pruning all other partitions."""
        return self.read().filter(flown_between(start_date, end_date))

    def file_counts(self) -> DataFrame:
        """Return ``file_count`` per date partition from the file listing, without opening files."""
        listing = (
            self.spark.read.format("binaryFile")
            .schema(_FILE_LISTING_SCHEMA)
            .load(self.path)
        )
        if not listing.inputFiles():
            # With no partition directories, binaryFile would treat the date as a data column.
            listing = self.read()
        return listing.groupBy(DATE_COLUMN).agg(F.count("*").alias("file_count"))

    def files_per_day(self) -> DataFrame:
        """Return ``row_count``, ``file_count`` and ``largest_file_rows`` per date partition."""
        return (
            self.read()
            .groupBy(DATE_COLUMN, "_metadata.file_name")
            .count()
            .groupBy(DATE_COLUMN)
            .agg(
                F.sum("count").alias("row_count"),
                F.count("*").alias("file_count"),
                F.max("count").alias("largest_file_rows"),
            )
        )

    def _writer(self, df: DataFrame, *extra_columns: str) -> DataFrameWriter:
        limit = self.max_rows_per_file or 0
        return super()._writer(df, *extra_columns).option("maxRecordsPerFile", limit)


def build_standard_exports(
    spark: SparkSession,
    root: str,
    max_rows_per_file: int | None = None,
    compress: bool = True,
) -> dict[str, Export]:
    """Build the CSV, Parquet and JSON Lines exports under ``root``, keyed by folder name.

    With ``compress``, text formats use gzip and Parquet uses Zstandard. Uncompressed JSON Lines
    output is about 15 times the size of the flights table.
    """
    return {
        name: Export(
            spark,
            f"{root}/{name}",
            fmt.compressed() if compress else fmt,
            max_rows_per_file,
        )
        for name, fmt in EXPORT_FORMATS.items()
    }

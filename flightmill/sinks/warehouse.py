"""Warehouse tables in Spark's catalog, and the definitions of the three published tables."""

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightmill import storage
from flightmill.schema import (
    DATE_COLUMN,
    FLIGHT_SCHEMA,
    ROUTE_COLUMNS,
    select_flight_fields,
)
from flightmill.sinks import layout
from flightmill.sinks.folder import Folder
from flightmill.sinks.formats import JSON, ORC, PARQUET

# Formats that are lossless without extra options.
TABLE_FORMATS = {"parquet": PARQUET, "orc": ORC, "json": JSON}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning, independent of any warehouse.

    ``copies_days`` marks a table that is loaded directly from another table's date partitions.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    copies_days: bool = False


# Published tables. Downstream consumers depend on these table names.
FLIGHTS = TableSpec("flights", FLIGHT_SCHEMA, (DATE_COLUMN,))
AIRLINE_COUNTS = TableSpec(
    "count_total_flight_airlines_per_day",
    select_flight_fields(DATE_COLUMN, "airline_code").add("count", "long"),
)
ROUTE_COUNTS = TableSpec(
    "count_flight_travels_per_day",
    select_flight_fields(DATE_COLUMN, *ROUTE_COLUMNS).add("count", "long"),
)

# Holds flights from expired date partitions.
ARCHIVE = TableSpec("archive", FLIGHT_SCHEMA, (DATE_COLUMN,), copies_days=True)


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables are directories under ``location``."""

    spark: SparkSession
    database: str
    location: str
    table_format: str = "parquet"

    def __post_init__(self):
        if self.table_format not in TABLE_FORMATS:
            raise ValueError(f"table_format must be one of {sorted(TABLE_FORMATS)}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Return a new, empty warehouse in the shared working directory."""
        return cls(
            spark,
            f"flightmill_{uuid.uuid4().hex}",
            storage.new_folder(spark, "warehouse"),
        )

    def table(self, spec: TableSpec) -> "Table":
        """Return a table handle. The table is not created until the first write."""
        return Table(self, spec)


class Table(Folder):
    """A data directory registered in the catalog as an external table.

    The files are the source of truth and the catalog entry is derived from them. A session with a
    fresh catalog can therefore recover the table, and an interrupted write cannot block the next.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(
            warehouse.spark,
            f"{warehouse.location}/{spec.name}",
            spec.schema,
            spec.partition_by,
            TABLE_FORMATS[warehouse.table_format],
        )
        self.warehouse = warehouse
        self.copies_days = spec.copies_days
        self.name = (
            f"{_quote_identifier(warehouse.database)}.{_quote_identifier(spec.name)}"
        )

    def read(self) -> DataFrame:
        """Refresh and read the table, picking up writes from streams or other sessions."""
        if self._is_registered():
            self.spark.catalog.refreshTable(self.name)
        else:
            self.refresh()
        return self.spark.table(self.name).select(*self.schema.names)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition for writing, skipping the shuffle if copied partitions need no compaction."""
        if self.copies_days and layout.has_one_file_per_day(df):
            return df
        return super().arrange(df)

    def replace(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Create or replace the table, regardless of its previous schema and format.

        The catalog entry is dropped during the write so that readers never see a partial table.
        """
        if self._is_registered():
            self.spark.sql(f"DROP TABLE {self.name}")
        super().replace(df, arranged=arranged)

    def refresh(self) -> None:
        """Sync the catalog metadata with the data files."""
        if not self._is_registered():
            self._register()
        if self.partition_by:
            self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
        else:
            self.spark.catalog.refreshTable(self.name)

    def _is_registered(self) -> bool:
        if not self.spark.catalog.tableExists(self.name):
            return False
        [(metadata_json,)] = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name} AS JSON"
        ).collect()
        location = json.loads(metadata_json).get("location")
        if not location or storage.qualify_path(self.spark, location) != self.path:
            raise ValueError(
                f"the catalog has {self.name} at {location}, not at {self.path}"
            )
        return True

    def _register(self) -> None:
        if not storage.exists(self.spark, self.path):
            raise FileNotFoundError(
                f"table {self.name} has not been written to {self.path}"
            )
        database = _quote_identifier(self.warehouse.database)
        database_location = storage.qualify_path(self.spark, self.warehouse.location)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(database_location)}"
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {self.name} ({self.schema.toDDL()}) USING {self.file_format.name} "
            f"{partition_clause} LOCATION {_quote_literal(self.path)}"
        )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

"""Helpers for corpus operators to run Python on executors and materialize intermediate tables."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

import flightmill
from flightmill import storage
from flightmill.session import overridden

# Keep batches small: a task's intermediate arrays are tens of times the size of its batch.
BATCH_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_package_shipped_to = WeakSet()

Columns = Mapping[str, pa.Array | np.ndarray]
Store = Callable[[DataFrame], DataFrame]


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    if spark.sparkContext not in _package_shipped_to:
        spark.sparkContext.addPyFile(_write_archive(spark))
        _package_shipped_to.add(spark.sparkContext)


def with_batch_columns(
    rows: DataFrame,
    func: Callable[..., Columns],
    input_cols: Sequence[str],
    output_schema: str,
) -> DataFrame:
    """Apply ``func`` to each batch of ``input_cols`` and add the columns in ``output_schema``.

    ``func`` must return one row per input row. Existing columns with the same names are replaced.
    All other columns are preserved and pass through within the JVM.
    """
    prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def compute_struct(*columns: pa.Array) -> pa.Array:
        return pa.record_batch(func(*columns), schema=arrow_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer won't copy it into filters and run it twice.
    batch_udf = F.arrow_udf(compute_struct, schema).asNondeterministic()
    result_col = temp_column_name()
    fields = {name: F.col(result_col)[name] for name in schema.names}
    return (
        rows.withColumn(
            result_col, batch_udf(*_sanitize_utf8_columns(rows, input_cols))
        )
        .withColumns(fields)
        .drop(result_col)
    )


def map_batches(
    rows: DataFrame, func: Callable[..., Columns], output_schema: str
) -> DataFrame:
    """Apply ``func`` to the columns of each Arrow batch, producing any number of output rows."""
    prepare_session(rows.sparkSession)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(func(*batch.columns), schema=arrow_schema)

    return rows.select(_sanitize_utf8_columns(rows, rows.columns)).mapInArrow(
        process_batches, schema
    )


def map_groups(
    groups: GroupedData, func: Callable[[pa.Table], Columns], output_schema: str
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    prepare_session(groups.session)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(func(group))

    return groups.applyInArrow(process_group, output_schema)


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def text_hash() -> Column:
    """Return a text hash that, with ``doc_id``, identifies documents despite null or reused IDs."""
    return F.xxhash64("text").alias("text_hash")


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so the result survives executor loss.

    The table is not deleted, so use this for results that are read after the operator returns.
    """
    return _write_table(rows, storage.new_folder(rows.sparkSession, label))


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the block succeeds."""
    parent = f"{storage.get_shared_root(spark)}/flightmill/{label}"
    with storage.staging_folder(spark, parent) as folder:
        yield lambda rows: _write_table(rows, f"{folder}/{uuid.uuid4().hex}")


def _sanitize_utf8_columns(rows: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return the columns with invalid UTF-8, which Spark strings allow, replaced by U+FFFD."""
    string_flags = (
        isinstance(field.dataType, StringType) for field in rows.select(*names).schema
    )
    return [
        (F.make_valid_utf8 if is_string else F.col)(name)
        for name, is_string in zip(names, string_flags)
    ]


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back.

    The write's shuffle files are never reused, so they are deleted immediately to free disk space.
    """
    with overridden(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _write_archive(spark: SparkSession) -> str:
    package_dir = Path(flightmill.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = storage.qualify_path(spark, f"{storage.new_folder(spark, 'code')}.zip")
    stream = storage.file_system(spark, path).create(
        storage.hadoop_path(spark, path), False
    )
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    return path

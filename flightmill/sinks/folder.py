"""A file-based sink with an explicit schema, its write operations and its commit protocol."""

import logging
import posixpath
import time
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import takewhile

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmill import storage
from flightmill.execution import run_concurrently
from flightmill.sinks.formats import PARQUET, FileFormat

log = logging.getLogger(__name__)

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Partitions = Collection[str | None]


def get_partition_values(df: DataFrame, column: str) -> set[str | None]:
    """Collect the distinct values of a date or numeric partition column as strings."""
    values = df.select(column).distinct().select(F.col(column).cast("string"))
    return {value for (value,) in values.collect()}


def in_partitions(column: str, partitions: Partitions) -> Column:
    """Build a filter that prunes a scan to ``partitions``; ``None`` selects the null partition."""
    is_listed = F.col(column).isin(
        sorted(value for value in partitions if value is not None)
    )
    return is_listed | F.col(column).isNull() if None in partitions else is_listed


@dataclass(frozen=True)
class FolderChange:
    """A pending write of ``rows``, which may be derived from the folder's current contents.

    By default, the rows overwrite the partitions they belong to, or the whole folder if it is
    unpartitioned. Any of ``partitions`` that receive no rows are cleared. With ``adds``, the rows
    are appended instead.

    ``arranged`` skips the shuffle before writing. ``extra_columns`` are written to the files but
    are not part of the folder's schema. ``check`` receives the rows read back from the staged files
    and can abort the change by raising. Instead of ``rows``, pass a ``draft`` from
    :meth:`Folder.drafted` to move its files into place without rewriting them.
    """

    folder: "Folder"
    rows: DataFrame | None
    partitions: Partitions = ()
    adds: bool = False
    arranged: bool = False
    extra_columns: Sequence[str] = ()
    check: Callable[[DataFrame], None] | None = None
    draft: "Folder | None" = None


def commit(changes: Sequence[FolderChange], step: str | None = None) -> None:
    """Commit the changes atomically. Each change must target a different folder.

    Rows are written once, in their final format and layout, to a staging directory. Each folder's
    journal then records the intent, and a single commit marker commits all changes. Only renames
    remain after that, which :meth:`Folder.recover` can complete if interrupted. Call it before
    reading the rows to be changed.

    ``step`` identifies the commit, so that a job can later check whether it was applied.
    """
    spark = changes[0].folder.spark
    folders = [change.folder for change in changes]
    for folder in folders:
        if "staged" in folder._journal.last():
            raise RuntimeError(
                f"{folder.path} has an unfinished change; call recover() first"
            )
    with ExitStack() as stack:
        journal_paths = (folder._journal.path for folder in folders)
        staging_dirs = [
            stack.enter_context(storage.staging_folder(spark, path))
            for path in journal_paths
        ]
        run_concurrently(
            spark,
            [
                partial(c.folder._stage, c, path)
                for c, path in zip(changes, staging_dirs)
            ],
        )
        commit_marker = f"{staging_dirs[0]}/decided"
        for change, staging_dir in zip(changes, staging_dirs):
            staged_path = change.draft.path if change.draft else f"{staging_dir}/rows"
            intent = {"staged": staged_path, "marker": commit_marker, "next_step": step}
            intent |= {"adds": change.adds, "emptied": list(change.partitions)}
            change.folder._journal.append(intent)
        storage.make_folder(spark, commit_marker)
        for folder in folders:
            folder._settle()


class Folder:
    """Data files under one path, optionally partitioned by ``partition_by``.

    Only one writer at a time is supported, and readers are not isolated from in-progress writes.
    Files replaced by a :class:`FolderChange` are retained in the sibling ``_replaced`` directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ):
        if len(partition_by) > 1:
            raise ValueError("a folder is partitioned by at most one column")
        self.spark = spark
        self.path = storage.qualify_path(spark, path)
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.file_format = file_format

    def read(self) -> DataFrame:
        """Read the stored rows, with columns in schema order."""
        return self._load(self.path)

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows to produce reasonably sized files; Spark splits large partitions."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def create_if_absent(self) -> None:
        """Recover any interrupted commit, then create an empty folder if none exists."""
        self.recover()
        storage.make_folder(self.spark, self.path)

    def replace(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the entire folder with ``df``. Set ``arranged`` to skip the shuffle."""
        if self._journal.last():
            # An interrupted commit against the old data must never be replayed onto the new data.
            self._journal.append({})
        self._overwrite(df if arranged else self.arrange(df))
        self.refresh()

    def append(self, df: DataFrame, step: str | None = None) -> None:
        """Atomically append ``df`` as new files."""
        self.recover()
        commit([FolderChange(self, df, adds=True)], step)

    def rewrite(
        self, df: DataFrame, partitions: Partitions = (), step: str | None = None
    ) -> None:
        """:func:`commit` a single :class:`FolderChange` that overwrites rows in this folder."""
        commit([FolderChange(self, df, partitions)], step)

    @contextmanager
    def drafted(self, df: DataFrame) -> Iterator["Folder"]:
        """Stage an already arranged ``df`` and yield a folder to read or commit in the block."""
        with storage.staging_folder(self.spark, self._journal.path) as staging_dir:
            path = f"{staging_dir}/rows"
            self._writer(df).save(path)
            yield Folder(
                self.spark, path, self.schema, self.partition_by, self.file_format
            )

    def recover(self) -> None:
        """Roll an interrupted change forward if its commit marker exists; otherwise discard it."""
        if staged_path := self._journal.last().get("staged"):
            self._settle()
            log.warning(
                "settled a change of %s that was stopped in %s", self.path, staged_path
            )

    def last_step(self, prefix: str = "") -> str | None:
        """Return the latest ``step`` with this prefix committed since the last :meth:`replace`."""
        self.recover()
        steps = (
            record.get("step")
            for record in takewhile(bool, self._journal.newest_first())
        )
        return next((step for step in steps if step and step.startswith(prefix)), None)

    def refresh(self) -> None:
        """Notify readers of file changes. A no-op here, since every read lists the files again."""

    @cached_property
    def _journal(self) -> storage.ProgressLog:
        return storage.ProgressLog(self.spark, self._beside("_journal"))

    def _beside(self, sibling_dir: str) -> str:
        parent, name = posixpath.split(self.path)
        return posixpath.join(parent, sibling_dir, name)

    def _load(self, path: str) -> DataFrame:
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.options
        )
        return reader.schema(self.schema).load(path).select(*self.schema.names)

    def _stage(self, change: FolderChange, staging_dir: str) -> None:
        if change.rows is None:
            storage.make_folder(self.spark, f"{staging_dir}/rows")
            return
        start = time.monotonic()
        df = change.rows if change.arranged else self.arrange(change.rows)
        self._writer(df, *change.extra_columns).save(f"{staging_dir}/rows")
        log.info("staged a change of %s in %.1f s", self.path, time.monotonic() - start)
        if change.check:
            change.check(self._load(f"{staging_dir}/rows"))

    def _settle(self) -> None:
        intent = self._journal.last()
        is_committed = storage.exists(self.spark, intent["marker"])
        if is_committed:
            self._switch(intent)
            self.refresh()
        self._journal.append({"step": intent["next_step"] if is_committed else None})

    def _switch(self, intent: dict) -> None:
        """Move staged files into place. Idempotent: a retry skips files that were already moved."""
        fs = storage.FileSystemClient(self.spark, self.path)
        staged_path = intent["staged"]
        if intent["adds"]:
            new_paths = fs.names(
                staged_path, "*=*/part-*" if self.partition_by else "part-*"
            )
        elif self.partition_by:
            new_paths = fs.names(staged_path, "*=*")
        else:
            new_paths = [""] if fs.exists(staged_path) else []

        # Archive all old files before moving in new ones, so a retry never mistakes new for old.
        cleared_marker = f"{staged_path}-cleared"
        if not intent["adds"] and not fs.exists(cleared_marker):
            partition_paths = [
                f"/{self.partition_by[0]}={v or NULL_PARTITION}"
                for v in intent["emptied"]
            ]
            old_paths = [
                name
                for name in sorted({*new_paths, *partition_paths})
                if fs.exists(self.path + name)
            ]
            fs.move_all(
                self.path, f"{self._beside('_replaced')}/{uuid.uuid4().hex}", old_paths
            )
            fs.make_folder(cleared_marker)
        fs.move_all(staged_path, self.path, new_paths)
        fs.make_folder(self.path)

    def _overwrite(self, df: DataFrame) -> None:
        start = time.monotonic()
        # Set static overwrite mode per write, so the session config cannot leave stale partitions.
        self._writer(df).save(
            self.path, mode="overwrite", partitionOverwriteMode="static"
        )
        log.info("wrote %s in %.1f s", self.path, time.monotonic() - start)

    def _writer(self, df: DataFrame, *extra_columns: str) -> DataFrameWriter:
        writer = df.select(*self.schema.names, *extra_columns).write.partitionBy(
            *self.partition_by
        )
        return writer.format(self.file_format.name).options(**self.file_format.options)

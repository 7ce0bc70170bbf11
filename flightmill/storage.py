"""Working directories and job progress logs on the cluster's shared file system."""

import json
import posixpath
import re
import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")

_LOCAL_MASTER = re.compile(r"local(\[.*\])?")


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` for a path or URI."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def file_system(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` for ``path``, using the session's credentials."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path(spark, path).getFileSystem(hadoop_conf)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves identically in the catalog and on every executor."""
    return file_system(spark, path).makeQualified(hadoop_path(spark, path)).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return GLOB_CHARACTER.sub(r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    return file_system(spark, path).exists(hadoop_path(spark, path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system(spark, path).mkdirs(hadoop_path(spark, path))


def require_outside(spark: SparkSession, source: str, *output_dirs: str) -> None:
    """Raise if ``source`` is inside a directory about to be overwritten, which would destroy it."""
    for output_dir in output_dirs:
        if f"{qualify_path(spark, source)}/".startswith(
            f"{qualify_path(spark, output_dir)}/"
        ):
            raise ValueError(f"{source} lies in {output_dir}, which this job replaces")


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not _LOCAL_MASTER.fullmatch(sc.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="flightmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, for output that outlives the call writing it."""
    return f"{get_shared_root(spark)}/flightmill/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path under ``parent`` and delete it if the block succeeds.

    The directory is kept on failure, because the next run may need its contents to recover.
    """
    staging_dir = f"{parent}/staged-{uuid.uuid4().hex}"
    yield staging_dir
    file_system(spark, staging_dir).delete(hadoop_path(spark, staging_dir), True)


@dataclass(frozen=True, order=True)
class FileEntry:
    """Metadata for a file or directory, identified by its full path."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


class FileSystemClient:
    """Client for bulk operations on the file system of ``home``. Supports arbitrary file names."""

    def __init__(self, spark: SparkSession, home: str):
        self._spark = spark
        self._system = file_system(spark, home)
        self._path = self._class("fs.Path")

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def entry(self, path: str) -> FileEntry:
        return _entry(self._system.getFileStatus(self._path(path)))

    def entries(self, directory: str, pattern: str = "*") -> list[FileEntry]:
        """List the direct children of ``directory`` whose names match a glob."""
        glob_filter = self._class("fs.GlobFilter")(pattern)
        return [
            *map(_entry, self._system.listStatus(self._path(directory), glob_filter))
        ]

    def names(self, directory: str, pattern: str = "*") -> list[str]:
        """List glob matches in a flightmill-managed directory as relative paths with a leading slash."""
        statuses = self._system.globStatus(
            self._path(f"{escape_glob(directory)}/{pattern}")
        )
        return [
            status.getPath().toString().removeprefix(directory)
            for status in statuses or ()
        ]

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not exist, but its parent must."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def move_all(self, source: str, target: str, relative_paths: Sequence[str]) -> None:
        """Move ``source + path`` to ``target + path`` for each relative path."""
        for parent in {posixpath.dirname(target + path) for path in relative_paths}:
            self.make_folder(parent)
        for path in relative_paths:
            self.move(source + path, target + path)

    def copy(self, source: str, target: str) -> None:
        """Copy a file's bytes to a new file, which may be on another file system."""
        output_stream = file_system(self._spark, target).create(
            self._path(target), False
        )
        input_stream = self._raw.open(self._path(source))
        self._class("io.IOUtils").copyBytes(input_stream, output_stream, 1 << 20, True)

    def head(self, path: str, num_bytes: int) -> bytes:
        """Read a file's first ``num_bytes`` bytes, decompressing if its extension matches a codec."""
        file_path = self._path(path)
        codec = self._codecs.getCodec(file_path)
        raw_stream = self._raw.open(file_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(num_bytes))

    @cached_property
    def _raw(self):
        """The raw file system. Bypasses local checksum files, which fail for names with a colon."""
        checksum_fs_class = self._class("fs.ChecksumFileSystem")
        has_checksums = is_instance_of(
            self._spark.sparkContext._gateway, self._system, checksum_fs_class
        )
        return self._system.getRawFileSystem() if has_checksums else self._system

    @cached_property
    def _codecs(self):
        return self._class("io.compress.CompressionCodecFactory")(
            self._system.getConf()
        )

    def _class(self, name: str):
        return getattr(self._spark._jvm, f"org.apache.hadoop.{name}")


def _entry(status) -> FileEntry:
    return FileEntry(status.getPath().toString(), status.isDirectory(), status.getLen())


class ProgressLog:
    """An append-only log of small JSON records that tracks a job's progress.

    Each record is written to a temporary file and then renamed to its sequence number, so an
    interrupted write never leaves a partial record. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = file_system(spark, path)

    def append(self, record: dict) -> None:
        """Append a record, which is durable once this method returns."""
        temp_path = hadoop_path(self.spark, f"{self.path}/draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._entry(self._length())):
            raise OSError(
                f"could not add a record to {self.path}; is another job writing it?"
            )

    def newest_first(self) -> Iterator[dict]:
        """Lazily yield records from newest to oldest."""
        for index in reversed(range(self._length())):
            stream = self._files.open(self._entry(index))
            try:
                content = stream.readAllBytes()
            finally:
                stream.close()
            yield json.loads(content)

    def last(self) -> dict:
        """Return the latest record, or an empty dict if the log is empty."""
        return next(self.newest_first(), {})

    def _entry(self, index: int):
        return hadoop_path(self.spark, f"{self.path}/{index:010d}.json")

    def _length(self) -> int:
        """Count records by binary search, to avoid listing a streaming job's large log directory."""

        def is_missing(index: int) -> bool:
            return not self._files.exists(self._entry(index))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound), True, lo=upper_bound // 2, key=is_missing
        )

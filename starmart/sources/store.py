"""A folder of warehouse tables, all of them plain Parquet.

Spark refuses to overwrite a table it is reading, and a job that dies part way must not leave a half-written
table behind.  Small tables are therefore written to a fresh folder each time; the newest one whose Spark job
committed (it holds ``_SUCCESS``) is current.  Older ones stay readable until an operator removes them.

Large tables, such as the trip fact, are one folder partitioned by a column.  New rows are appended.  Changed
partitions are first written beside the table and then put in its place by Spark's dynamic partition
overwrite; ``recover`` repeats that last step if a stopped job left it unfinished.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v(\d{6,})$")

#: Tables are written once and read often, and most of a load's time goes into moving bytes.
_COMPRESSION = "zstd"

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def _unsorted_writes(spark: SparkSession, files: int = 50) -> Iterator[None]:
    """Let a task keep up to ``files`` partitions open at once, instead of sorting all its rows by partition first."""
    before = spark.conf.get(_OPEN_FILES, None)
    spark.conf.set(_OPEN_FILES, str(files))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_OPEN_FILES)
        else:
            spark.conf.set(_OPEN_FILES, before)


class TableStore:
    """Parquet tables under one root folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- file-system helpers -------------------------------------------------------------------
    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _versions(self, name: str) -> list[tuple[int, bool]]:
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                committed = self._fs.exists(self._Path(status.getPath(), "_SUCCESS"))
                found.append((int(m.group(1)), committed))
        return sorted(found)

    # -- versioned tables ----------------------------------------------------------------------
    def path(self, name: str) -> str | None:
        """Folder of the current committed version of ``name``, or None."""
        committed = [v for v, ok in self._versions(name) if ok]
        return f"{self.root}/{name}/v{committed[-1]:06d}" if committed else None

    def has(self, name: str) -> bool:
        return self.path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        p = self.path(name)
        return self.spark.read.parquet(p) if p else None

    def write(
        self, name: str, df: DataFrame, partition_by: list[str] | None = None, tags: list[str] | None = None
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and return the table read back.

        ``tags`` are recorded as empty marker files in the committed version (for example the
        batches a dimension version has applied); ``tags`` lists them back without a Spark job.
        """
        versions = self._versions(name)
        nxt = (versions[-1][0] + 1) if versions else 1
        target = f"{self.root}/{name}/v{nxt:06d}"
        writer = df.write.mode("errorifexists").option("compression", _COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        for tag in tags or []:
            self.mark(f"{name}/v{nxt:06d}/_tag_{tag}")
        return self.spark.read.parquet(target)

    def tags(self, name: str) -> set[str]:
        """Tags recorded on any committed version of ``name``."""
        found: set[str] = set()
        for version, committed in self._versions(name):
            if not committed:
                continue
            folder = self._Path(f"{self.root}/{name}/v{version:06d}")
            for status in self._fs.listStatus(folder):
                n = status.getPath().getName()
                if n.startswith("_tag_"):
                    found.add(n[len("_tag_"):])
        return found

    # -- partitioned tables --------------------------------------------------------------------
    def write_partitions(self, name: str, df: DataFrame, column: str, replace: bool = False, replaced: list | None = None) -> None:
        """Append ``df`` to the table partitioned by ``column``, or replace the partitions it has rows for.

        Partitions in ``replaced`` for which ``df`` has no row become empty.
        """
        if not replace:
            with _unsorted_writes(self.spark):
                df.write.mode("append").option("compression", _COMPRESSION).partitionBy(column).parquet(self.folder(name))
            return
        df.write.mode("overwrite").option("compression", _COMPRESSION).parquet(self._next(name))
        self._put_in_place(name, column, replaced or [])

    def create_partitions(self, name: str, schema: StructType, column: str) -> None:
        """Create an empty table partitioned by ``column``, unless it exists."""
        if not self.partition_folders(name):
            rows = self.spark.createDataFrame([], schema).drop(column)
            rows.write.mode("overwrite").parquet(f"{self.folder(name)}/{column}=__HIVE_DEFAULT_PARTITION__")

    def partition_folders(self, name: str) -> dict[str, str]:
        """Folder of each partition of a table by the partition's value."""
        folder = self._Path(self.folder(name))
        parts = self._fs.listStatus(folder) if self._fs.exists(folder) else []
        names = [(p.getPath().getName(), p.getPath().toString()) for p in parts if p.isDirectory()]
        return {n.split("=", 1)[1]: path for n, path in names if "=" in n}

    def _next(self, name: str) -> str:
        return self.folder(f"_next_{name}")

    def _put_in_place(self, name: str, column: str, replaced: list) -> None:
        rows = self.spark.read.parquet(self._next(name))
        with _unsorted_writes(self.spark):
            writer = rows.write.mode("overwrite").option("compression", _COMPRESSION).option("partitionOverwriteMode", "dynamic")
            writer.partitionBy(column).parquet(self.folder(name))
        if replaced:
            filled = {r[0] for r in rows.select(column).where(F.col(column).isin(replaced)).distinct().collect()}
            stored = self.partition_folders(name)
            for value in {v for v in replaced if str(v) in stored} - filled:
                rows.limit(0).drop(column).write.mode("overwrite").parquet(f"{self.folder(name)}/{column}={value}")
        self.mark(f"_next_{name}/_in_place")

    def recover(self, name: str, column: str) -> None:
        """Finish a replacement of partitions that a stopped job had written but not put in place."""
        written = self._next(name)
        if self.exists(f"{written}/_SUCCESS") and not self.exists(f"{written}/_in_place"):
            self._put_in_place(name, column, [])

    def read_partitions(
        self, name: str, column: str, values: list | None = None, schema: StructType | None = None
    ) -> DataFrame | None:
        """A partitioned table, or only the partitions in ``values``; None if nothing was written yet.

        With a ``schema``, columns that older files lack are NULL.
        """
        if not self.partition_folders(name):
            return None
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        rows = reader.parquet(self.folder(name))
        return rows if values is None else rows.where(F.col(column).isin(values))

    # -- plain folders -------------------------------------------------------------------------
    def folder(self, name: str) -> str:
        return f"{self.root}/{name}"

    def mark(self, name: str) -> None:
        """Create an empty marker file (used to record that a whole job finished)."""
        out = self._fs.create(self._Path(f"{self.root}/{name}"), True)
        out.close()

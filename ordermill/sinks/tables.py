"""Layered Parquet tables with atomic whole-table replacement.

A *replaced* table (curated and mart tables, the batch staging table) keeps
each write in its own snapshot folder; readers take the newest snapshot whose
write committed (Spark's commit protocol leaves ``_SUCCESS`` only then).  A
failed run therefore leaves the old content visible, never a mix, and no
file is ever deleted.  An *appended* table is a plain folder that grows by
whole committed jobs, one per micro-batch or batch run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SNAPSHOT_PREFIX = "_snapshot_"


class TableStore:
    """Tables under one root folder, addressed as ``layer/name``.

    ``on_change``, if given, is called with the store and the table's name after each write.
    """

    def __init__(self, spark: SparkSession, root: str, on_change: Callable[[TableStore, str], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._on_change = on_change

    def _changed(self, table: str) -> None:
        if self._on_change:
            self._on_change(self, table)

    # -- paths and listing -------------------------------------------------
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def exists(self, table: str) -> bool:
        fs, hpath = self._fs(self.path(table))
        return bool(fs.exists(hpath))

    def _committed_snapshots(self, table: str) -> list[str]:
        fs, _ = self._fs(self.path(table))
        jvm = self.spark.sparkContext._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path(table)}/{_SNAPSHOT_PREFIX}*/_SUCCESS")
        found = fs.globStatus(pattern) or []
        return sorted(str(s.getPath().getParent().toString()) for s in found)

    # -- replaced tables ---------------------------------------------------
    def replace(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as the table's new whole content and return it read back."""
        version = f"{time.time_ns():020d}_{uuid.uuid4().hex[:8]}"
        target = f"{self.path(table)}/{_SNAPSHOT_PREFIX}{version}"
        _write(df, target, "errorifexists", partition_by, sort_within)
        self._changed(table)
        return self.read(table, df.schema)

    def current(self, table: str) -> str | None:
        """Folder of the newest committed snapshot, or None."""
        snaps = self._committed_snapshots(table)
        return snaps[-1] if snaps else None

    # -- appended tables ---------------------------------------------------
    def append(
        self,
        df: DataFrame,
        table: str,
        partition_by: Sequence[str] = (),
        sort_within: Sequence[str] = (),
    ) -> None:
        """Add ``df``'s rows to the table in one committed job."""
        _write(df, self.path(table), "append", partition_by, sort_within)
        self._changed(table)

    def append_new(self, df: DataFrame, table: str, key: str) -> None:
        """Add the rows of ``df`` whose integer ``key`` the table doesn't hold yet.

        Repeating a write, whole or after a crash, therefore adds nothing
        twice.  Only keys between the smallest and largest of ``df`` are read
        back, and that range is pushed to the scan.  Rows without a key are
        always added.  One writer at a time may use a table this way.
        """
        if self.exists(table):
            low, high = df.agg(F.min(key), F.max(key)).first()
            if low is not None:
                held = self.read(table, df.schema).where(F.col(key).between(low, high)).select(key)
                df = df.join(held, key, "left_anti")
        self.append(df, table)

    def create_if_absent(self, table: str, schema: T.StructType) -> bool:
        """Create an empty appended table with ``schema`` unless it exists; tells whether it did."""
        if self.exists(table):
            return False
        self.append(self.spark.createDataFrame([], schema), table)
        return True

    def create_folder(self, table: str) -> bool:
        """Create the folder of a table that consists of folders, unless it exists; tells whether it did."""
        fs, hpath = self._fs(self.path(table))
        if fs.exists(hpath):
            return False
        if not fs.mkdirs(hpath):
            raise OSError(f"cannot create {self.path(table)}")
        self._changed(table)
        return True

    # -- reading -----------------------------------------------------------
    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows: the newest committed snapshot, else the appended folder."""
        location = self.current(table) or self.path(table)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(location)


def _write(df, target, mode, partition_by, sort_within):
    if partition_by:
        # Rebalance on the layout keys: rows of one date meet in one task, and
        # adaptive execution splits a date that is too large for one task, so
        # a hot date never lands whole on one writer and small dates share.
        df = df.hint("rebalance", *partition_by)
    if partition_by or sort_within:
        df = df.sortWithinPartitions(*partition_by, *sort_within)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)

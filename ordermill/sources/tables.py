"""The raw input tables, read with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill import schema as S


class RawTables:
    """Raw tables stored as ``<folder>/<name>.parquet``.

    ``order_snapshot`` is a full read of the source database table,
    ``order_events`` the messages of the order topic, ``upload_objects`` the
    write notifications of the upload bucket with each file's content, and
    ``product_catalog`` the products offered.  ``lookup_commits`` is the log of
    the writer that keeps the customer-per-day lookup.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """A glob naming the table, which the streaming file source accepts
        whether the table is one file or a folder of files."""
        return f"{self.folder}/{name}.parque[t]"

    def _read(self, name, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    def order_snapshot(self) -> DataFrame:
        return self._read("order_snapshot", S.SNAPSHOT)

    def order_events(self) -> DataFrame:
        return self._read("order_events", S.MESSAGES)

    def lookup_commits(self) -> DataFrame:
        return self._read("lookup_commits", S.LOOKUP_COMMITS)

    def upload_objects(self) -> DataFrame:
        return self._read("upload_objects", S.UPLOAD_OBJECTS)

    def product_catalog(self) -> DataFrame:
        return self._read("product_catalog", S.PRODUCT_CATALOG)


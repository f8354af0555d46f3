"""The three staging tables: creating those that are missing, and reading them as they are now."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermill.plans import layout as L
from ordermill.plans.events import STAGING
from ordermill.plans.uploads import read_upload_staging
from ordermill.schema import CANONICAL
from ordermill.sinks.tables import TableStore

STAGING_TABLES = (L.BATCH_STAGING, L.STREAM_STAGING, L.UPLOAD_STAGING)


def ensure_staging_tables(store: TableStore) -> list[str]:
    """Create the staging tables that are missing, empty; returns their names.

    Existing tables are left alone.  A table that cannot be created raises the storage's error.
    """
    created = {
        L.BATCH_STAGING: store.create_if_absent(L.BATCH_STAGING, CANONICAL),
        L.STREAM_STAGING: store.create_if_absent(L.STREAM_STAGING, STAGING),
        L.UPLOAD_STAGING: store.create_folder(L.UPLOAD_STAGING),
    }
    return [table for table, is_new in created.items() if is_new]


def read_staging(store: TableStore, table: str) -> DataFrame:
    """The rows of one of the staging tables, in the canonical columns."""
    return read_upload_staging(store) if table == L.UPLOAD_STAGING else store.read(table, CANONICAL)

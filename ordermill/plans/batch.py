"""Batch route: snapshot -> quality filter -> latest version -> canonical rows -> staging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.batch_rules import batch_quality_filter
from ordermill.operators.dedup import dedup_latest_update
from ordermill.operators.enrich import batch_enrich
from ordermill.plans.layout import BATCH_STAGING
from ordermill.schema import CANONICAL
from ordermill.sinks.tables import TableStore

def batch_staging_rows(snapshot: DataFrame, run_time: datetime) -> DataFrame:
    """Canonical batch rows: invalid rows dropped first, then one latest version per order."""
    return batch_enrich(dedup_latest_update(batch_quality_filter(snapshot)), F.lit(run_time))


def batch_ingest(
    snapshot: DataFrame, store: TableStore, run_time: datetime
) -> DataFrame:
    """Replace the batch staging table whole with this run's rows; returns the table."""
    return store.replace(batch_staging_rows(snapshot, run_time), BATCH_STAGING)


def read_batch_staging(store: TableStore) -> DataFrame:
    return store.read(BATCH_STAGING, CANONICAL)

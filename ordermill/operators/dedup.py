"""Keep one row per key: the latest version by a list of ordering columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Tie-break order for the batch route: after updated_at, every other column.
SNAPSHOT_VERSION_ORDER = (
    "updated_at", "customer_id", "product_id", "quantity", "unit_price",
    "order_status", "region", "created_at",
)

# Ranking of the curated orders: ingestion time first, then every other column.
CURATED_VERSION_ORDER = (
    "ingested_at", "updated_at", "source", "customer_id", "product_id", "quantity",
    "unit_price", "order_status", "region", "created_at", "order_date",
)


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order``, each column descending, nulls last.

    Rows with a NULL key form one group.  Because ``order`` lists every
    non-key column that can differ, remaining ties are fully equal rows and
    the pick cannot change the result.  The planner turns the rank-1 filter
    into a per-partition group limit ahead of the shuffle, so a hot key sends
    at most one row per map task.
    """
    window = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(window)).filter(F.col("_rank") == 1).drop("_rank")


def dedup_latest_update(valid_snapshot: DataFrame) -> DataFrame:
    """The latest valid version of each order of the snapshot."""
    return latest_per_key(valid_snapshot, "order_id", SNAPSHOT_VERSION_ORDER)

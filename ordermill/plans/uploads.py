"""Upload route: every pending file is accepted whole or rejected whole.

One run reads the ledger, decides each pending (object_name, generation)
inside its own row, then writes, all tagged with the run's id: the staging
rows of accepted files into the run's own folder of the staging table
(``run_id=<id>/order_date=<date>/``), the
quarantine copies and log of rejected files, the verdict log, and last the
ledger.  The ledger append is the commit: readers take staging rows,
verdicts and quarantine entries only of runs the ledger names, so a run that
dies half-way leaves nothing visible and its files stay pending.  Files in
the ledger are never looked at again, so a rerun adds nothing, while a new
generation of a known path loads anew.
"""

from __future__ import annotations

import time
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.operators.csv_rules import checked_files, csv_file_verdict
from ordermill.operators.dedup import latest_per_key
from ordermill.operators.enrich import upload_enrich
from ordermill.plans.layout import QUARANTINE, UPLOAD_LEDGER, UPLOAD_MERGES, UPLOAD_STAGING, UPLOAD_VERDICTS
from ordermill.schema import CANONICAL
from ordermill.sinks.tables import TableStore
from ordermill.sources.uploads import FILE_KEY, REJECTED_PREFIX, UPLOAD_PREFIX, pending_uploads

LEDGER_SCHEMA = T.StructType([
    T.StructField("object_name", T.StringType()),
    T.StructField("generation", T.LongType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

# Partitions that a merge replaced, and the run that holds their rows now.
MERGES_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("merged_into", T.StringType()),
])

# The upload staging table is laid out by order date and clustered by these.
LAYOUT_PARTITION = ("order_date",)
LAYOUT_CLUSTER = ("region", "order_status")


def read_ledger(store: TableStore) -> DataFrame | None:
    return store.read(UPLOAD_LEDGER, LEDGER_SCHEMA) if store.exists(UPLOAD_LEDGER) else None


def quarantine_path(object_name):
    """raw/rejected/ + the path below raw/uploads/, so equal base names never collide."""
    return F.concat(F.lit(REJECTED_PREFIX), F.substring(object_name, len(UPLOAD_PREFIX) + 1, 1 << 30))


def accepted_records(checked: DataFrame) -> DataFrame:
    """One row per record of accepted files, with its file key and fields.

    Rejected files explode an empty list instead of being filtered out: a
    filter on ``accepted`` would be pushed below the parsing and repeat it.
    """
    records = F.when(F.col("accepted"), F.col("body"))
    return checked.select(
        *FILE_KEY, "uploaded_at", "header", "pos_order_id", "pos_customer_id", "pos_product_id",
        "pos_quantity", "pos_unit_price", "pos_order_status", "pos_region",
        "pos_created_at", "pos_updated_at", F.explode(records).alias("fields"),
    )


def upload_staging_rows(checked: DataFrame) -> DataFrame:
    return upload_enrich(accepted_records(checked))


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """Rejected files with their quarantine path, reason and bytes."""
    return checked.filter(~F.col("accepted")).select(
        *FILE_KEY,
        quarantine_path(F.col("object_name")).alias("quarantine_path"),
        "reject_reason",
        "content",
    )


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _run_folder(run_id: str) -> str:
    return f"{UPLOAD_STAGING}/run_id={run_id}"


def upload_ingest(objects: DataFrame, store: TableStore, run_id: str | None = None) -> DataFrame:
    """Handle every pending upload once; returns the upload staging table."""
    run_id = run_id or new_run_id()
    tag = F.lit(run_id).alias("run_id")
    # Four outputs read the decided files; keep them so each file is parsed once.
    checked = checked_files(pending_uploads(objects, read_ledger(store))).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        store.append(
            upload_staging_rows(checked), _run_folder(run_id),
            partition_by=LAYOUT_PARTITION, sort_within=LAYOUT_CLUSTER,
        )
        store.append(quarantine_rows(checked).select("*", tag), QUARANTINE)
        store.append(csv_file_verdict(checked).select("*", tag), UPLOAD_VERDICTS)
        ledger_rows = checked.select(
            *FILE_KEY, "size_bytes", "uploaded_at",
            F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
            tag,
        )
        store.append(ledger_rows, UPLOAD_LEDGER)
    finally:
        checked.unpersist()
    return read_upload_staging(store)


def _loaded_runs(store: TableStore) -> list[str]:
    """Ids of committed runs that loaded rows (one per run, a short list).

    Runs are committed when the ledger names them; a run whose files were all
    rejected or empty wrote no staging rows and is left out.
    """
    if read_ledger(store) is None:
        return []
    loaded = read_verdicts(store, keep_run=True).filter(F.col("row_count") > 0)
    return sorted(r.run_id for r in loaded.select("run_id").distinct().collect())


def _live_runs(store: TableStore) -> dict[str, set]:
    """Runs and merges whose folders make up the upload staging table, each with the order dates merged away since."""
    live = {run: set() for run in _loaded_runs(store)}
    if store.exists(UPLOAD_MERGES):
        for row in store.read(UPLOAD_MERGES, MERGES_SCHEMA).distinct().collect():
            live.setdefault(row.run_id, set()).add(row.order_date)
            live.setdefault(row.merged_into, set())
    return live


def _partitions(live: dict[str, set]) -> str:
    parts = []
    for run, merged in sorted(live.items()):
        gone = " OR ".join(f"order_date <=> {f"DATE'{day}'" if day else 'NULL'}" for day in sorted(merged, key=str))
        parts.append(f"(run_id = '{run}'" + (f" AND NOT ({gone})" if gone else "") + ")")
    return " OR ".join(parts)


def upload_partitions(store: TableStore) -> str | None:
    """The partitions that make up the upload staging table, as a condition on run_id and order_date.

    They are those of committed runs, and of merges in place of what these merged.  NULL if there are none.
    """
    return _partitions(_live_runs(store)) or None


def _upload_files(store: TableStore) -> DataFrame:
    """Rows of the upload staging table with their run_id; the condition on partitions prunes the scan.

    Only folders of committed runs are listed, so nothing that a crashed run left can disturb the read.
    """
    schema = T.StructType([*CANONICAL.fields, T.StructField("run_id", T.StringType())])
    live = _live_runs(store)
    if not live:
        return store.spark.createDataFrame([], schema)
    reader = store.spark.read.schema(schema).option("basePath", store.path(UPLOAD_STAGING))
    return reader.parquet(*[store.path(_run_folder(run)) for run in sorted(live)]).where(_partitions(live))


def read_upload_staging(store: TableStore) -> DataFrame:
    """The upload staging table: rows of committed runs, partitioned by order_date."""
    return _upload_files(store).select(*[f.name for f in CANONICAL.fields])


def upload_partition_files(store: TableStore) -> DataFrame:
    """Per order_date: rows stored for it, and the data files that hold them."""
    return _upload_files(store).groupBy("order_date").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("_metadata.file_path").alias("files")
    )


def merge_uploads(store: TableStore, file_bytes: int = 128 << 20) -> int:
    """Merge the files that several runs left for one order date; returns how many partitions were merged.

    The merged rows are written beside the old files.  Appending to the list of merges then puts them in
    place of the old ones in one step: until then, and if the merge fails, readers see the old files.
    Files no longer in the table stay in storage for whoever is still reading them.  A date whose rows
    are in one file, or come from one run and fill several, is left as it is.
    """
    current = _upload_files(store)
    files = current.select("order_date", "run_id", "_metadata.file_path", "_metadata.file_size").distinct()
    dates = files.groupBy("order_date").agg(
        F.collect_set("run_id").alias("runs"), F.count(F.lit(1)).alias("files"), F.sum("file_size").alias("bytes")
    ).where((F.col("files") > 1) & ((F.size("runs") > 1) | (F.col("bytes") < file_bytes)))
    # One row per calendar date.
    todo = dates.select("order_date", "runs", F.ceil(F.col("bytes") / file_bytes).cast("int").alias("parts")).collect()
    if not todo:
        return 0
    merged_into = new_run_id()
    days = store.spark.createDataFrame([(r.order_date, r.parts) for r in todo], "of_date date, parts int")
    rows = current.join(F.broadcast(days), F.col("order_date").eqNullSafe(F.col("of_date")))
    part = F.pmod(F.xxhash64("order_id"), F.col("parts"))
    rows = rows.repartition("order_date", part).select(*[f.name for f in CANONICAL.fields])
    rows.sortWithinPartitions(*LAYOUT_PARTITION, *LAYOUT_CLUSTER).write.partitionBy(*LAYOUT_PARTITION).parquet(store.path(_run_folder(merged_into)))
    replaced = [(run, row.order_date, merged_into) for row in todo for run in row.runs]
    store.append(store.spark.createDataFrame(replaced, MERGES_SCHEMA).coalesce(1), UPLOAD_MERGES)
    return len(replaced)


def _committed(store: TableStore, table: str, keep_run: bool = False) -> DataFrame:
    log = store.read(table)
    runs = read_ledger(store).select("run_id").distinct()
    kept = log.join(runs, "run_id", "left_semi")
    return kept if keep_run else kept.drop("run_id")


def read_verdicts(store: TableStore, keep_run: bool = False) -> DataFrame:
    """Verdicts of committed runs, one row per handled file version."""
    return _committed(store, UPLOAD_VERDICTS, keep_run)


def read_quarantine_log(store: TableStore) -> DataFrame:
    """Rejections of committed runs with quarantine path, reason and bytes."""
    return _committed(store, QUARANTINE)


def read_quarantine(store: TableStore) -> DataFrame:
    """The rejected folder: per quarantine path, the newest rejected generation."""
    return latest_per_key(read_quarantine_log(store), "quarantine_path", ("generation", "object_name"))

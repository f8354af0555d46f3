"""Uploaded CSV files: discovery against the ledger, then per-file parsing.

A file is the unit of acceptance, so each pending file stays one row while
it is split into records and fields: no shuffle is needed to decide a file,
and one file's faults can never reach another.  Files are bounded in size
(they arrive whole in one notification row), so a row per file is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import csv_text
from ordermill.functions.text import decode_utf8, drop_bom

UPLOAD_PREFIX = "raw/uploads/"
REJECTED_PREFIX = "raw/rejected/"
FILE_KEY = ("object_name", "generation")


def upload_versions(objects: DataFrame) -> DataFrame:
    """Each written (object_name, generation) once.

    Repeated notifications of one version are whole-row copies, so removing
    repeated rows (a hash aggregation combined map-side) is enough.
    """
    return objects.distinct()


def in_upload_folder(objects: DataFrame) -> DataFrame:
    """Objects under raw/uploads/ (case-sensitive, any depth, any extension)."""
    return objects.filter(F.col("object_name").startswith(UPLOAD_PREFIX))


def pending_uploads(objects: DataFrame, ledger: DataFrame | None) -> DataFrame:
    """File versions under raw/uploads/ not yet recorded in ``ledger``, each once.

    The anti join is left to the planner: adaptive execution broadcasts the
    ledger only when its measured size is under the broadcast threshold and
    otherwise shuffles both sides on the file key.  Repeated notifications
    are dropped afterwards by that same key, so a shuffled join and the
    de-duplication share one exchange and file contents move once.
    """
    pending = in_upload_folder(objects)
    if ledger is not None:
        pending = pending.join(ledger.select(*FILE_KEY), list(FILE_KEY), "left_anti")
    return pending.dropDuplicates(list(FILE_KEY))


def parse_files(files: DataFrame) -> DataFrame:
    """Split each file into records and raw fields, keeping one row per file.

    Adds ``text`` (NULL when the bytes are not UTF-8; a leading byte-order
    mark dropped), ``header`` (unquoted names of the first record) and
    ``body`` (raw fields of each later record, in file order).
    """
    text = drop_bom(decode_utf8(F.col("content")))
    records = csv_text.split_records(F.col("text"))
    return (
        files.withColumn("text", text)
        .withColumn("_records", F.coalesce(records, F.array().cast("array<string>")))
        .withColumn(
            "header",
            F.when(
                F.size("_records") > 0,
                F.transform(csv_text.split_fields(F.try_element_at("_records", F.lit(1))), csv_text.unquote),
            ).otherwise(F.array().cast("array<string>")),
        )
        .withColumn(
            "body",
            F.transform(
                F.slice("_records", 2, F.greatest(F.size("_records") - 1, F.lit(0))),
                csv_text.split_fields,
            ),
        )
        .drop("_records")
    )


def csv_header_scan(files: DataFrame) -> DataFrame:
    """One row per record after the header: its number (from 2) and a name -> text map.

    Names are the file's own header; a repeated name keeps its later field
    (the earlier one when the record is too short to reach the later),
    a short record lacks the names it has no field for, fields beyond the
    header are ignored, and an empty field maps to NULL.  Undecodable and
    empty files have no records, so they give no rows.
    """
    parsed = parse_files(files)
    exploded = parsed.select(
        *FILE_KEY, "header", F.posexplode("body").alias("pos", "fields")
    )

    def entry(name, i):
        return F.struct(name.alias("key"), csv_text.field_value(F.col("fields"), i + 1).alias("value"))

    def keep(e, i):
        # A later name only wins if the record reaches it with a field.
        later = F.slice(F.col("header"), i + 2, F.greatest(F.size("fields") - i - 1, F.lit(0)))
        return (i < F.size("fields")) & ~F.array_contains(later, e["key"])

    entries = F.filter(F.transform("header", entry), keep)
    return exploded.select(
        *FILE_KEY,
        (F.col("pos") + 2).cast("int").alias("record_no"),
        F.map_from_entries(entries).alias("fields"),
    )

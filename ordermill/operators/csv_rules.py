"""Upload rules: header check, ordered record rules and the whole-file verdict."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions import csv_text
from ordermill.functions.money import price_from_text, total_too_large
from ordermill.functions.text import strip_whitespace
from ordermill.functions.timestamps import ISO_DATE_TIME, parse_instant
from ordermill.schema import STATUSES, UPLOAD_REQUIRED_COLUMNS
from ordermill.sources.uploads import FILE_KEY, parse_files

_SIGNED_DIGITS = "^\\s*[+-]?[0-9]+\\s*$"


def header_reason(text: Column, header: Column, records_present: Column) -> tuple[Column, Column]:
    """(reject_reason, missing_columns) of a file's header check."""
    missing = F.array_compact(F.array(*[
        F.when(~F.array_contains(header, F.lit(c)), F.lit(c)) for c in sorted(UPLOAD_REQUIRED_COLUMNS)
    ]))
    reason = (
        F.when(text.isNull(), F.lit("undecodable"))
        .when(~records_present, F.lit("no_header"))
        .when(F.size(missing) > 0, F.lit("missing_columns"))
    )
    return reason, F.when(reason == "missing_columns", missing)


def with_header_check(parsed: DataFrame) -> DataFrame:
    """Add header_ok, reject_reason and missing_columns to parsed files."""
    records_present = F.size(F.col("header")) > 0
    reason, missing = header_reason(F.col("text"), F.col("header"), records_present)
    return (
        parsed.withColumn("reject_reason", reason)
        .withColumn("missing_columns", missing)
        .withColumn("header_ok", F.col("reject_reason").isNull())
    )


def csv_header_check(files: DataFrame) -> DataFrame:
    """One row per file: header_ok, reject_reason and the sorted missing columns."""
    return with_header_check(parse_files(files)).select(
        *FILE_KEY, "header_ok", "reject_reason", "missing_columns"
    )


def with_positions(parsed: DataFrame) -> DataFrame:
    """Add ``pos_<column>``: where each required column sits in the file's header."""
    return parsed.select(
        "*", *[csv_text.last_position(F.col("header"), c).alias(f"pos_{c}") for c in UPLOAD_REQUIRED_COLUMNS]
    )


def record_texts(fields: Column) -> Column:
    """struct of the text of each required column in one record (NULL when empty or absent)."""
    return F.struct(*[
        csv_text.field_value(
            fields, csv_text.reached_position(F.col("header"), fields, F.col(f"pos_{c}"), c)
        ).alias(c)
        for c in UPLOAD_REQUIRED_COLUMNS
    ])


def whole_number(text: Column) -> Column:
    return F.when(text.rlike(_SIGNED_DIGITS), strip_whitespace(text).try_cast("bigint"))


def typed_record(texts: Column) -> Column:
    """struct of the record's converted values (NULL where a value does not convert)."""
    return F.struct(
        whole_number(texts["quantity"]).alias("quantity"),
        texts["order_status"].alias("order_status"),
        price_from_text(texts["unit_price"]).alias("unit_price"),
        parse_instant(texts["created_at"], ISO_DATE_TIME).alias("created_at"),
        parse_instant(texts["updated_at"], ISO_DATE_TIME).alias("updated_at"),
    )


def record_reason(typed: Column) -> Column:
    """The first failed rule of a converted record, in the upload route's order, or NULL."""
    quantity, status = typed["quantity"], typed["order_status"]
    return F.coalesce(
        F.when(quantity.isNull(), F.lit("bad_quantity")),
        F.when(quantity <= 0, F.lit("nonpositive_quantity")),
        F.when(status.isNull() | ~status.isin(*STATUSES), F.lit("bad_status")),
        F.when(typed["unit_price"].isNull(), F.lit("bad_price")),
        F.when(typed["created_at"].isNull(), F.lit("bad_created_at")),
        F.when(typed["updated_at"].isNull(), F.lit("bad_updated_at")),
        F.when(total_too_large(quantity, typed["unit_price"]), F.lit("total_too_large")),
    )


def checked_files(files: DataFrame) -> DataFrame:
    """Parsed files with the header check, header positions and the file verdict.

    The record rules run inside each file's row (a higher-order ``transform``
    over its records), and the verdict takes the lowest failing record.
    """
    parsed = with_positions(with_header_check(parse_files(files)))
    texts = F.transform("body", record_texts)
    typed = F.transform(texts, typed_record)
    outcomes = F.transform(
        typed,
        lambda t, i: F.struct((i + 2).cast("int").alias("record_no"), record_reason(t).alias("reason")),
    )
    first_bad = F.try_element_at(F.filter(outcomes, lambda o: o["reason"].isNotNull()), F.lit(1))
    header_failed = ~F.col("header_ok")
    return (
        parsed.withColumn("_first_bad", F.when(F.col("header_ok"), first_bad))
        .withColumn("accepted", F.col("header_ok") & F.col("_first_bad").isNull())
        .withColumn(
            "reject_reason",
            F.when(header_failed, F.col("reject_reason")).otherwise(F.col("_first_bad.reason")),
        )
        .withColumn("record_no", F.when(~header_failed, F.col("_first_bad.record_no")))
        .withColumn("row_count", F.when(F.col("accepted"), F.size("body").cast("bigint")))
        .drop("_first_bad")
    )


def csv_file_verdict(checked: DataFrame) -> DataFrame:
    """One row per file: accepted, row_count, reject_reason and record_no."""
    return checked.select(*FILE_KEY, "accepted", "row_count", "reject_reason", "record_no")


def csv_row_validate(files: DataFrame) -> DataFrame:
    """One row per record of each file that passes the header check: ok and reject_reason."""
    parsed = with_positions(with_header_check(parse_files(files)))
    well_headed = F.when(F.col("header_ok"), F.col("body"))
    exploded = parsed.select("*", F.posexplode(well_headed).alias("pos", "fields"))
    judged = (
        exploded.withColumn("_texts", record_texts(F.col("fields")))
        .withColumn("_typed", typed_record(F.col("_texts")))
        .withColumn("_reason", record_reason(F.col("_typed")))
    )
    return judged.select(
        *FILE_KEY,
        (F.col("pos") + 2).cast("int").alias("record_no"),
        F.col("_reason").isNull().alias("ok"),
        F.col("_reason").alias("reject_reason"),
    )

"""Order messages: the topic read as a table or as a stream, and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schema as S
from ordermill.functions.text import decode_utf8, strip_whitespace


#: Files that one micro-batch reads at most.
FILES_PER_TRIGGER = 1000
#: Messages in each file of a replayed backlog, about.
MESSAGES_PER_FILE = 100_000


def distinct_messages(rows: DataFrame) -> DataFrame:
    """Each message_id once: a redelivery repeats the whole row and adds nothing.

    ``rows`` carry message_id and are derived from the message row alone, so
    rows with equal message_id are equal throughout and removing repeated
    rows is enough.  That is a hash aggregation on the whole row, combined
    map-side, instead of the sort-based ``first()`` aggregation that
    ``dropDuplicates`` plans for wide rows.
    """
    return rows.distinct()


def message_stream(
    spark: SparkSession, location: str, max_files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """The order topic as an unbounded stream of (message_id, publish_time, payload).

    ``location`` is a folder (or glob) that message files land in; each
    micro-batch takes the files that arrived since the last one, and the
    query's checkpoint records which files were read.  A backlog is read in
    micro-batches of ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.schema(S.MESSAGES).option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(location)


def land_messages(messages: DataFrame, folder: str, batches: int) -> int:
    """Replay a table of messages into ``folder``, to be read in so many micro-batches.

    Returns the number of files in each, for ``max_files_per_trigger``.  A
    larger backlog makes more files, which are read in parallel, and not more
    micro-batches: each compares its messages with those already in the
    tables, so their number must not grow with the backlog.
    """
    files = max(1, round(messages.count() / batches / MESSAGES_PER_FILE))
    messages.repartition(batches * files).write.mode("errorifexists").parquet(folder)
    return files


def event_log_scan(messages: DataFrame) -> DataFrame:
    """The event log as stripped text lines, blank lines skipped.

    Each distinct message is one line.  A payload that is not UTF-8 keeps
    its row with a NULL line, so the screen can report it.
    """
    from ordermill.operators.select import rows_where

    lines = messages.select("message_id", strip_whitespace(decode_utf8(F.col("payload"))).alias("line"))
    kept = rows_where(lines, F.col("line").isNull() | (F.col("line") != ""), ["message_id", "line"])
    return distinct_messages(kept)

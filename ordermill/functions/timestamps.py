"""ISO-8601 guards, instant parsing and UTC dates, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stream event time: 'YYYY-MM-DDTHH:MM:SS', optional fraction, UTC marker.
STREAM_EVENT_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|\\+00:00)\\z"

# The same with a space for the 'T', and any UTC offset or none.
ZONED_EVENT_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\\z"

# Date and time with 'T' or a space between, optional seconds and fraction,
# and an optional 'Z' or +/-HH:MM offset.  Compact forms such as
# 20260301T100000Z and slashed dates do not match.
ISO_DATE_TIME = (
    "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]+)?)?"
    "(Z|[+-][0-9]{2}:[0-9]{2})?\\z"
)

_MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column, pattern: str = ISO_DATE_TIME) -> Column:
    """The instant ``text`` names, NULL unless it matches ``pattern`` and is a real time.

    Text without an offset is read as UTC, never in the session zone.
    ``text`` should be a plain column or field: it is referenced twice.
    """
    utc_if_naive = F.regexp_replace(
        text, "^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9:.]+)$", "$1T$2Z"
    )
    with_t = F.regexp_replace(utc_if_naive, "^([0-9]{4}-[0-9]{2}-[0-9]{2}) ", "$1T")
    return F.when(text.rlike(pattern), with_t.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def written_date(text: Column) -> Column:
    """The date as written at the start of an ISO-8601 text, in its own offset."""
    return F.to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def utc_day_text(ts: Column) -> Column:
    """The UTC date of an instant as 'yyyy-MM-dd'."""
    return utc_date(ts).cast("string")

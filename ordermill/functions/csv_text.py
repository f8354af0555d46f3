"""RFC 4180 record and field splitting with built-in regular expressions.

A whole file is one text value.  ``split_records`` cuts it into records
(double-quoted fields may hold commas, doubled quotes and line breaks; LF or
CRLF ends a record; blank lines vanish) and ``split_fields`` cuts a record
into raw fields, which ``field_value`` unquotes.  Possessive quantifiers keep
the JVM regex engine linear and its stack flat on long quoted fields.

Broken quotes lose nothing: text after a closing quote belongs to the field,
and a quote that never closes runs to the end of the file.  A CR inside an
unquoted field is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPEN_QUOTED = '"(?:[^"]++|"")*+'
_FILE_TEXT = r"(?:[^,\r\n]++|\r(?!\n|\z))*+"
# A field inside a file: quoted, or unquoted text up to a comma or line end.
_FILE_FIELD = f'(?:{_OPEN_QUOTED}(?:"{_FILE_TEXT})?+|(?!"){_FILE_TEXT})'
RECORD_PATTERN = f"{_FILE_FIELD}(?:,{_FILE_FIELD})*+"
# A field inside one record, matched together with the comma before it.
FIELD_PATTERN = f',({_OPEN_QUOTED}(?:"[^,]*+)?+|(?!")[^,]*+)'


def split_records(text: Column) -> Column:
    """array<string> of the records of a CSV text, blank lines skipped."""
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0), lambda r: r != "")


def split_fields(record: Column) -> Column:
    """array<string> of the raw (still quoted) fields of one record."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)


def unquote(raw: Column) -> Column:
    """Remove the quotes around a field, undouble those inside, and keep what follows the closing one."""
    inside = F.regexp_extract(raw, f"^{_OPEN_QUOTED}", 0)
    after = F.regexp_extract(raw, f'(?s)^{_OPEN_QUOTED}"(.*)$', 1)
    return F.when(
        raw.startswith('"'),
        F.concat(F.replace(F.substring(inside, 2, 2**31 - 1), F.lit('""'), F.lit('"')), after),
    ).otherwise(raw)


def field_value(fields: Column, position: Column) -> Column:
    """Unquoted text of the 1-based ``position``; NULL when empty or absent."""
    raw = F.when(position > 0, F.try_element_at(fields, position))
    return F.nullif(unquote(raw), F.lit(""))


def last_position(names: Column, name: str) -> Column:
    """1-based position of the last occurrence of ``name`` (0 if absent): a repeated header name binds its later field."""
    from_end = F.array_position(F.reverse(names), F.lit(name)).cast("int")
    return F.when(from_end > 0, F.size(names) - from_end + 1).otherwise(F.lit(0)).cast("int")


def reached_position(header: Column, fields: Column, position: Column, name: str) -> Column:
    """Where ``name`` binds in one record: its last header position if the record reaches it,
    else the last earlier position the record reaches (0 if none)."""
    reached = F.slice(header, 1, F.least(F.size(fields), F.size(header)))
    return F.when(position <= F.size(fields), position).otherwise(last_position(reached, name))

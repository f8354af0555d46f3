"""Text decoding and white-space handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() treats as white space: the ASCII controls
# TAB..CR and FS..US, space, NEL, NBSP and the Unicode space separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)


def decode_utf8(binary: Column) -> Column:
    """Bytes as UTF-8 text, or NULL when the bytes are not valid UTF-8."""
    text = binary.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing white space, keeping inner text as is."""
    return F.regexp_replace(text, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def drop_bom(text: Column) -> Column:
    """Drop one leading byte-order mark."""
    return F.regexp_replace(text, "^\\x{FEFF}", "")

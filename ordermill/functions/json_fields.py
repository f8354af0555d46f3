"""Typed access to JSON message fields through Spark's VARIANT type.

``try_parse_json`` keeps each value's JSON type, which lets the rules tell
the number 2.9 from the string "2.9" and a null value from an absent key --
distinctions a schema-driven ``from_json`` erases.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.money import DECIMAL_TEXT
from ordermill.schema import PRICE

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_SIGNED_DIGITS = "^[+-]?[0-9]+\\z"


def field(doc: Column, key: str) -> Column:
    """The value under ``key`` as a VARIANT; SQL NULL when the key is absent."""
    return F.try_variant_get(doc, f"$.{key}", "variant")


def kind(value: Column) -> Column:
    """JSON type name of a VARIANT value: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID, OBJECT..., ARRAY..."""
    return F.schema_of_variant(value)


def text(value: Column) -> Column:
    """A JSON scalar as text (numbers are rendered); NULL for JSON null."""
    return F.try_variant_get(value, "$", "string")


def string_value(value: Column) -> Column:
    """The value if it is a JSON string, else NULL."""
    return F.when(kind(value) == "STRING", text(value))


def whole_quantity(value: Column) -> Column:
    """A JSON quantity as a 64-bit integer, or NULL when it is not one.

    Integers pass; other JSON numbers are truncated toward zero (2.9 -> 2);
    strings must be an optional sign and digits ("3", not "2.9").  Booleans,
    null and values beyond 64 bits give NULL.
    """
    t = kind(value)
    return (
        F.when(t.isin(*_INTEGER_TYPES), F.try_variant_get(value, "$", "bigint"))
        .when(t.startswith("DECIMAL"),
              F.try_variant_get(value, "$", "decimal(38,18)").try_cast("bigint"))
        .when(t.isin("DOUBLE", "FLOAT"),
              F.try_variant_get(value, "$", "double").try_cast("bigint"))
        .when((t == "STRING") & text(value).rlike(_SIGNED_DIGITS), text(value).try_cast("bigint"))
    )


def finite_price(value: Column) -> Column:
    """A JSON price as an exact decimal, or NULL unless a finite number.

    JSON numbers and strings holding a decimal number pass; null, booleans,
    "abc" and non-finite values give NULL.  Negative prices pass.
    """
    t = kind(value)
    as_double = F.try_variant_get(value, "$", "double")
    return (
        F.when(t.isin(*_INTEGER_TYPES) | t.startswith("DECIMAL"),
               F.try_variant_get(value, "$", "decimal(38,18)").try_cast(PRICE))
        .when(t.isin("DOUBLE", "FLOAT") & ~F.isnan(as_double)
              & (F.abs(as_double) != F.lit(float("inf"))),
              as_double.try_cast(PRICE))
        .when((t == "STRING") & text(value).rlike(DECIMAL_TEXT),
              F.trim(text(value)).try_cast(PRICE))
    )

"""Money arithmetic in exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.schema import MONEY, PRICE

# A decimal number as text: optional sign, digits with an optional point,
# optional exponent, surrounding white space allowed.  Excludes "nan",
# "inf", grouping commas ("12,50") and underscores.
DECIMAL_TEXT = "^\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$"


def order_total(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price rounded half up to cents (1 x 2.675 = 2.68).

    Both factors are exact decimals, so no binary-float rounding creeps in.
    A total that does not fit the money type is NULL: routes that can set rows
    aside reject it (``total_too_large``), the others use ``checked_total``.
    """
    product = quantity.cast("decimal(20,0)") * unit_price.cast(PRICE)
    return F.round(product, 2).try_cast(MONEY)


def total_too_large(quantity: Column, unit_price: Column) -> Column:
    """Whether both factors are known but their product does not fit the money type."""
    return quantity.isNotNull() & unit_price.isNotNull() & order_total(quantity, unit_price).isNull()


def checked_total(quantity: Column, unit_price: Column) -> Column:
    """The order total; one that does not fit the money type stops the job."""
    problem = F.concat_ws(" ", F.lit("order total does not fit the money type:"), quantity, F.lit("x"), unit_price)
    return F.when(total_too_large(quantity, unit_price), F.raise_error(problem)).otherwise(order_total(quantity, unit_price))


def price_from_text(text: Column) -> Column:
    """A written decimal as a price, NULL unless it is a finite number."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast(PRICE))


def cents_text(amount: Column) -> Column:
    """Money as text with exactly two decimals: 180 -> '180.00'."""
    return amount.cast(MONEY).cast("string")

"""Order analytics on Spark.

Orders arrive by three routes -- a database snapshot, a message stream and
uploaded CSV files.  Each route validates and shapes them into one canonical
order row; the curated layer keeps the most recently ingested version of each
order, and the marts summarise sales by day, region, product and customer.

Everything is expressed with DataFrames and built-in column expressions so
that Catalyst plans it and the work scales out with the data.
"""

from ordermill.schema import CANONICAL, CANONICAL_COLUMNS, STATUSES

__all__ = ["CANONICAL", "CANONICAL_COLUMNS", "STATUSES"]

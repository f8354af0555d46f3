"""Choosing rows by a condition computed in the same step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, columns: Sequence[Column | str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``, in one pass.

    Written as the explosion of a zero-or-one element list instead of a
    filter: the optimizer pushes a filter below the projection that computes
    its condition and inlines that projection's expressions, so an expensive
    condition (parsing JSON, decoding files) would run again for every
    column that depends on it.  The explosion keeps each expression
    computed once per row.
    """
    packed = F.struct(*[F.col(c) if isinstance(c, str) else c for c in columns])
    chosen = df.select(F.explode(F.when(condition, F.array(packed))).alias("_row"))
    return chosen.select("_row.*")

"""Small helpers for intermediate tables and for callers' columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.session import new_workspace

#: Whether shuffle files are deleted when the query that made them ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it from there.

    What follows then neither repeats the work nor depends on any executor staying alive.  So the shuffle
    files of the work go at once, not when the driver happens to collect its garbage.
    """
    path = f"{new_workspace(df.sparkSession, f'llm/{label}')}/rows"
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, None)
    conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        conf.set(CLEANUP, before) if before else conf.unset(CLEANUP)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame) -> DataFrame:
    """Each row whole in column ``row``, so that a caller's column names can't clash with ours."""
    return docs.select(F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("row"))


def unpacked(df: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` back from column ``row``."""
    return df.select(*(F.col("row")[c].alias(c) for c in docs.columns))


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def with_text(docs: DataFrame, text: str) -> Column:
    """Column ``row`` with the text of column ``text`` and, if the rows hold one, its length."""
    row = F.col("row").withField("text", F.col(text))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return row.alias("row")

"""How long a published order takes to become readable in the lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.percentiles import ranked_values, share


def stream_lookup_latency(accepted: DataFrame, commits: DataFrame) -> DataFrame:
    """Per micro-batch: messages it made readable, and percentiles of their latency in milliseconds.

    ``accepted`` holds the staging rows of messages with their ``message_id``, repeated ones included;
    ``commits`` tells which batch handled a message and when its writes became readable.  A message
    counts for its earliest commit, once.  Messages without a customer have no lookup row, and those
    without a commit are not readable yet.  A batch whose clock runs behind has negative latencies.
    """
    published = F.when(F.col("customer_id").isNotNull(), F.col("ingested_at")).alias("published")
    published = accepted.select("message_id", published, F.lit(None).alias("commit"))
    handled = commits.select("message_id", F.lit(None).alias("published"), F.struct("committed_at", "batch_id").alias("commit"))
    # Both tables meet in one aggregation, which drops copies and replays before the shuffle.
    messages = published.unionByName(handled).groupBy("message_id").agg(F.min("published").alias("published"), F.min("commit").alias("commit"))
    readable = messages.where("published is not null and commit is not null").select(
        "commit.batch_id", F.expr("(unix_micros(commit.committed_at) - unix_micros(published)) div 1000").alias("waited")
    )
    found = ranked_values(readable, "batch_id", "waited", {"p50_ms": share(50), "p95_ms": share(95), "max_ms": share(100)})
    return found.withColumnRenamed("n", "messages")

"""Hourly request counts from a live attempt log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.store import CommitLog


def hourly_attempts(attempts: DataFrame) -> DataFrame:
    """Attempts and failures per feed and tumbling hour of ``requested_at`` (start inclusive).

    Works on a stream or a table. On a stream it keeps one row of state per
    feed and hour, so late events still update their hour.
    """
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    return (
        attempts.groupBy("feed_id", F.window("requested_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("attempts"), F.count(F.when(failed, 1)).alias("failures"))
        .select("feed_id", F.col("w.start").alias("window_start"), "attempts", "failures")
    )


def start_monitor(attempts: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Keep the hourly counts of an attempt stream in ``sink``, rewritten after every batch.

    Complete mode holds every hour in the state store, so an event however
    late updates its hour instead of being dropped by a watermark; the state
    grows with feeds times hours, not with events.
    """

    log = CommitLog(attempts.sparkSession, sink)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each batch holds the whole table; the latest commit is the current one.
        target = log.new_path("counts")
        batch.write.parquet(target)
        log.commit("counts", target)

    writer = (
        hourly_attempts(attempts)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_counts(spark, sink: str) -> DataFrame:
    """The hourly counts as of the latest completed batch."""
    return spark.read.parquet(*CommitLog(spark, sink).latest())

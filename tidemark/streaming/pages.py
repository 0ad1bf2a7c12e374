"""Parsing landed pages continuously.

Each micro-batch picks the last-landed copy of every page it holds, parses
it, writes the records to a new folder and commits that folder under the
batch id. A batch replayed after a restart writes and commits again; readers
take one commit per batch id, so nothing is lost or counted twice, and the
checkpoint ensures every batch is processed. When reading
the result, each page keeps only the records of its newest copy across all
batches, so a later copy replaces an earlier one however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import RECORD_FIELDS
from tidemark.sources.bronze import PAGE_KEYS, RUN_KEYS, counted_pages, page_records, typed_records
from tidemark.sources.store import CommitLog


def parse_batch(pages: DataFrame) -> DataFrame:
    """Typed records of the newest copy of every page in ``pages``, with the copy's stamps."""
    counted = counted_pages(pages)
    return typed_records(page_records(counted)).select(
        *PAGE_KEYS, "landed_at", "requested_at", F.col("position").cast("int"), *RECORD_FIELDS
    )


def start_page_parser(pages: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Start a streaming query that parses a stream of raw pages into ``sink``."""

    log = CommitLog(pages.sparkSession, sink)
    copies = _copy_log(pages.sparkSession, sink)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"batch{batch_id:09d}"
        landed = batch.groupBy(*PAGE_KEYS).agg(F.max(F.struct("landed_at", "requested_at")).alias("c"))
        landed = landed.select(*PAGE_KEYS, "c.landed_at", "c.requested_at")
        # Records first: they stay hidden until their page's copy is committed.
        for rows, to in ((parse_batch(batch), log), (landed, copies)):
            target = to.new_path(name)
            rows.withColumn("batch", F.lit(batch_id)).write.parquet(target)
            to.commit(name, target)

    writer = pages.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _copy_log(spark: SparkSession, sink: str) -> CommitLog:
    """Every landed copy of a page, also those that hold no record."""
    return CommitLog(spark, f"{sink}/copies")


def parsed_records(spark: SparkSession, sink: str) -> DataFrame:
    """Records of the newest copy of each page across all batches written to ``sink``.

    A newest copy without records leaves the page without rows.
    """
    paths, copies = CommitLog(spark, sink).latest(), _copy_log(spark, sink).latest()
    if not copies:
        return None
    records = spark.read.parquet(*paths)
    newest = spark.read.parquet(*copies).groupBy(*PAGE_KEYS).agg(
        F.max(F.struct("landed_at", "requested_at", "batch")).alias("_w")
    ).select(*PAGE_KEYS, F.col("_w.landed_at").alias("landed_at"), F.col("_w.requested_at").alias("requested_at"),
             F.col("_w.batch").alias("batch"))
    return records.join(newest, [*PAGE_KEYS, "landed_at", "requested_at", "batch"], "left_semi")


def published_records(records: DataFrame, published: DataFrame) -> DataFrame:
    """Only records of published runs, as the batch scan returns them."""
    return records.join(published.select(*RUN_KEYS), RUN_KEYS, "left_semi").select(
        *PAGE_KEYS, "position", *RECORD_FIELDS
    )

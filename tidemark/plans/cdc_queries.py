"""Change-set and merge reports of each feed's latest published run against the stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.plans.context import FeedData
from tidemark.schema import (
    DELETE,
    INSERT,
    REINSTATE,
    STATE_COLUMNS,
    STILL_DELETED,
    UNCHANGED,
    UPDATE,
    VALUE_COLUMNS,
)


def _diff(d: FeedData, keep_unchanged: bool = False) -> DataFrame:
    return cdc.diff(d.snapshot, d.state, d.latest, keep_unchanged=keep_unchanged)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """The change set of each feed's latest published run: one row per key needing action.

    ``change_type`` is insert, update, reinstate, delete or still_deleted; the
    values come from the snapshot record (NULL when the key left it).
    """
    d = FeedData(spark, root)
    return _diff(d).select("feed_id", "id", "change_type", *VALUE_COLUMNS)


def diff_filter(spark: SparkSession, root: str) -> DataFrame:
    """Keys needing an action: one side missing, a tombstone returning, or a value changed."""
    return _diff(FeedData(spark, root)).select("feed_id", "id")


def route_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change rows per feed and action of the latest run."""
    return (
        _diff(FeedData(spark, root))
        .groupBy("feed_id", "change_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def no_change_gate(spark: SparkSession, root: str) -> DataFrame:
    """Per feed with a published run: how many actions its latest run needs, and whether any."""
    d = FeedData(spark, root)
    return change_gate(d.latest, _diff(d))


def change_gate(latest: DataFrame, changes: DataFrame) -> DataFrame:
    """``(feed_id, run_id, changes, changed)`` from a change set; still_deleted is no change."""
    counts = (
        changes.where(F.col("change_type") != STILL_DELETED)
        .groupBy("feed_id")
        .agg(F.count(F.lit(1)).alias("changes"))
    )
    return (
        latest.select("feed_id", "run_id")
        .join(counts, "feed_id", "left")
        .select("feed_id", "run_id", F.coalesce("changes", F.lit(0)).cast("bigint").alias("changes"))
        .withColumn("changed", F.col("changes") > 0)
    )


def change_flags(spark: SparkSession, root: str) -> DataFrame:
    """The four change flags of every key in the latest run or the state of a feed with a run."""
    keyed = _diff(FeedData(spark, root), keep_unchanged=True)
    ct = F.col("change_type")
    return keyed.select(
        "feed_id",
        "id",
        (ct == INSERT).alias("new_record"),
        (ct == DELETE).alias("deleted_record"),
        (ct == REINSTATE).alias("reinserted_record"),
        ct.isin(UPDATE, UNCHANGED).alias("updated_record"),
    )


def snapshot_outer_join(spark: SparkSession, root: str) -> DataFrame:
    """Each key of the latest run or the state, with the sides that hold it."""
    keyed = _diff(FeedData(spark, root), keep_unchanged=True)
    ct = F.col("change_type")
    return keyed.select(
        "feed_id",
        "id",
        ~ct.isin(DELETE, STILL_DELETED).alias("in_snapshot"),
        (ct != INSERT).alias("in_state"),
        "state_deleted",
    )


def row_changed(spark: SparkSession, root: str) -> DataFrame:
    """For keys in both the latest run and the state: how many compared values differ.

    A key stored twice takes the smaller count of its copies.
    """
    d = FeedData(spark, root)
    rows = cdc.aligned_rows(d.snapshot, d.state, d.latest).where("_in_snapshot")
    return (
        rows.groupBy("feed_id", F.col("_key").alias("id"))
        .agg(F.min("changed_columns").cast("int").alias("changed_columns"))
        .withColumn("changed", F.col("changed_columns") > 0)
    )


def _rows_of(change_type: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        d = FeedData(spark, root)
        return cdc.changed_rows(d.snapshot, d.state, d.latest, change_type).select(*STATE_COLUMNS)

    return query


def cdc_update(spark: SparkSession, root: str) -> DataFrame:
    """Changed live rows rewritten with the snapshot's values and the run time."""
    return _rows_of(UPDATE)(spark, root)


def cdc_soft_delete(spark: SparkSession, root: str) -> DataFrame:
    """Live rows whose key left the latest snapshot, tombstoned at the run time with values kept."""
    return _rows_of(DELETE)(spark, root)


def cdc_reinstate(spark: SparkSession, root: str) -> DataFrame:
    """Tombstoned rows whose key returned, revived with the snapshot's values."""
    return _rows_of(REINSTATE)(spark, root)


def cdc_insert(spark: SparkSession, root: str) -> DataFrame:
    """Keys new to each feed, as state rows stamped with the run time."""
    d = FeedData(spark, root)
    return cdc.insert_rows(d.snapshot, d.state, d.latest).select(*STATE_COLUMNS)


def cdc_merge(spark: SparkSession, root: str) -> DataFrame:
    """The next state of every feed: inserts, updates, soft deletes and reinstatements in one step."""
    d = FeedData(spark, root)
    return cdc.merge(d.snapshot, d.state, d.latest).select(*STATE_COLUMNS)


def append_by_name(spark: SparkSession, root: str) -> DataFrame:
    """The stored rows plus the new keys' rows, matched by column name (a bag union)."""
    d = FeedData(spark, root)
    inserts = cdc.insert_rows(d.snapshot, d.state, d.latest)
    new_rows = inserts.select("id", "feed_id", *VALUE_COLUMNS, "created_at", "updated_at")
    return d.state.unionByName(new_rows, allowMissingColumns=True).select(*STATE_COLUMNS)


def update_from_join(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows whose key is in the latest run take its values, NULLs included."""
    d = FeedData(spark, root)
    return cdc.update_values(d.snapshot, d.state).select(*STATE_COLUMNS)


def contract_projection(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's latest published snapshot: the key and the fifteen compared columns."""
    d = FeedData(spark, root)
    return d.snapshot.select("feed_id", "id", *VALUE_COLUMNS)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Counted pages of each feed's latest published run, bodies unchanged."""
    d = FeedData(spark, root)
    return d.latest_pages.select("feed_id", "run_id", "page", "body")


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: stored rows, live rows and the size of the latest change set."""
    d = FeedData(spark, root)
    sizes = d.state.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("state_rows"),
        F.count(F.when(F.col("deleted_at").isNull(), 1)).alias("live_rows"),
    )
    changes = _diff(d).groupBy("feed_id").agg(F.count(F.lit(1)).alias("change_rows"))
    feeds = sizes.select("feed_id").unionByName(d.latest.select("feed_id")).distinct()
    return (
        feeds.join(sizes, "feed_id", "left")
        .join(changes, "feed_id", "left")
        .select(
            "feed_id",
            F.coalesce("state_rows", F.lit(0)).cast("bigint").alias("state_rows"),
            F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows"),
            F.coalesce("change_rows", F.lit(0)).cast("bigint").alias("change_rows"),
        )
    )

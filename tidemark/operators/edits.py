"""Key picks and edits of a state or snapshot: the smallest keys of a feed, slices, and scenario edits.

Picking the first n keys of a feed uses ``row_number() <= n`` over a window
per feed. Spark plans this with a partial group limit before the shuffle, so
each task sends at most n rows per feed however large the feed is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.operators.aggregates import active
from tidemark.schema import STATE_COLUMNS


def first_keys(df: DataFrame, n: int, skip: int = 0, key: str = "id", by: str = "feed_id") -> DataFrame:
    """Distinct non-NULL keys ``skip+1 .. skip+n`` of each feed in binary text order, with ``position``."""
    keys = df.where(F.col(key).isNotNull()).select(by, key).distinct()
    w = Window.partitionBy(by).orderBy(key)
    ranked = keys.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= skip + n)
    return ranked.where(F.col("_rn") > skip).select(by, key, (F.col("_rn") - 1).alias("position"))


def delete_by_keys(state: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``state`` whose ``(feed_id, id)`` is not among ``keys`` (an anti join)."""
    return state.join(keys.select("feed_id", "id"), ["feed_id", "id"], "left_anti")


def prefix_by_keys(state: DataFrame, keys: DataFrame, prefixes: dict[str, str]) -> DataFrame:
    """Rows whose ``(feed_id, id)`` is among ``keys`` get text prefixes; NULL stays NULL."""
    hit = keys.select("feed_id", "id", F.lit(True).alias("_hit"))
    joined = state.join(hit, ["feed_id", "id"], "left")
    cols = [
        F.when(F.col("_hit"), F.concat(F.lit(prefixes[c]), F.col(c))).otherwise(F.col(c)).alias(c)
        if c in prefixes
        else F.col(c)
        for c in state.columns
    ]
    return joined.select(*cols)


# Prefixes the update scenario writes into name and state.
UPDATE_PREFIXES = {"name": "TEST_UPDATED_", "state": "TEST_STATE_"}


def inject_changes(state: DataFrame, run_ts) -> tuple[DataFrame, DataFrame, DataFrame]:
    """A snapshot and state pair altered so that every change kind occurs.

    Per feed, both start as the live rows whose lower-cased id occurs once,
    ordered by id (feeds with fewer than 17 are skipped). Then: the first 2
    state rows are dropped (2 inserts); the next 2 get prefixed name and state
    (2 updates); the snapshot loses the 2 keys at offset 5 of the remaining
    state (2 deletes); the state tombstones the 3 keys at offset 12 of the
    remaining snapshot (3 reinstatements). Only the first 17 positions of a
    feed are ranked; every other row is carried as is.

    Returns ``(snapshot, state, runs)`` ready for :func:`cdc.diff`.
    """
    live = active(state).where(F.col("id").isNotNull()).withColumn("id", F.lower("id"))
    counts = live.groupBy("feed_id", "id").agg(F.count(F.lit(1)).alias("_n"))
    unique = live.join(counts.where(F.col("_n") == 1).select("feed_id", "id"), ["feed_id", "id"], "left_semi")
    sizes = unique.groupBy("feed_id").agg(F.count(F.lit(1)).alias("_size")).where(F.col("_size") >= 17)
    base = unique.join(sizes.select("feed_id"), "feed_id", "left_semi")
    head = first_keys(base, 17)
    rows = base.join(head, ["feed_id", "id"], "left")
    pos = F.col("position")
    state_rows = rows.where(~pos.isin(0, 1) | pos.isNull())
    state_rows = state_rows.select(
        *[
            F.when(pos.isin(2, 3), F.concat(F.lit(UPDATE_PREFIXES[c]), F.col(c))).otherwise(F.col(c)).alias(c)
            if c in UPDATE_PREFIXES
            else (
                F.when(pos.isin(14, 15, 16), F.lit(run_ts).cast("timestamp_ntz")).otherwise(F.col(c)).alias(c)
                if c == "deleted_at"
                else F.col(c)
            )
            for c in STATE_COLUMNS
        ]
    )
    ts = F.lit(run_ts).cast("timestamp_ntz")
    snapshot = rows.where(~pos.isin(7, 8) | pos.isNull()).select(
        "feed_id", "id", F.lit("scenario").alias("run_id"), ts.alias("run_ts"),
        *[c for c in STATE_COLUMNS if c not in ("id", "feed_id", "created_at", "updated_at", "deleted_at")],
    )
    runs = sizes.select("feed_id", F.lit("scenario").alias("run_id"), ts.alias("run_ts"))
    return snapshot, state_rows, runs


def scenario_counts(state: DataFrame, run_ts) -> DataFrame:
    """Change rows per feed and type after :func:`inject_changes`."""
    snapshot, altered, runs = inject_changes(state, run_ts)
    return (
        cdc.diff(snapshot, altered, runs)
        .groupBy("feed_id", "change_type")
        .agg(F.count(F.lit(1)).alias("rows"))
    )

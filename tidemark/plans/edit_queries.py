"""Key picks and scenario edits of the stored state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import edits
from tidemark.operators.aggregates import active
from tidemark.plans.context import FeedData
from tidemark.schema import STATE_COLUMNS

# Keys taken by the pick reports: the first 2, and 2 after skipping 5.
LIMIT_N = 2
OFFSET_M = 5

# Run time stamped on the tombstones of the change scenario.
SCENARIO_TS = dt.datetime(2026, 6, 5, 0, 0, 0)


def delete_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """The stored state without the two smallest keys of each feed (the insert scenario)."""
    state = FeedData(spark, root).state
    return edits.delete_by_keys(state, edits.first_keys(state, LIMIT_N)).select(*STATE_COLUMNS)


def update_by_keys(spark: SparkSession, root: str) -> DataFrame:
    """The stored state with name and state prefixed on the two smallest live keys of each feed."""
    state = FeedData(spark, root).state
    keys = edits.first_keys(active(state), LIMIT_N)
    return edits.prefix_by_keys(state, keys, edits.UPDATE_PREFIXES).select(*STATE_COLUMNS)


def limit_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first two live keys of each feed in key order."""
    state = FeedData(spark, root).state
    return edits.first_keys(active(state), LIMIT_N).select("feed_id", "id")


def limit_offset(spark: SparkSession, root: str) -> DataFrame:
    """Keys 6 and 7 of each feed in key order, tombstones included."""
    state = FeedData(spark, root).state
    return edits.first_keys(state, LIMIT_N, skip=OFFSET_M).select("feed_id", "id")


def inject_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change counts after altering a copy of each feed's state so every change kind occurs."""
    state = FeedData(spark, root).state
    return edits.scenario_counts(state, SCENARIO_TS).select("feed_id", "change_type", F.col("rows").cast("bigint"))

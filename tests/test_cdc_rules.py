"""Change rules on small hand-built snapshots and states, including awkward rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.operators.snapshot import accept_keys, rejected_records
from tidemark.schema import RECORD_FIELDS, STATE_SCHEMA, VALUE_COLUMNS

T0 = dt.datetime(2026, 5, 1)
T1 = dt.datetime(2026, 6, 1, 2, 0, 0)
# Made-up listing keys for the tests.
K = [f"{i:08x}-0000-4000-8000-{i:012x}" for i in range(1, 10)]


def state_row(key, name, deleted=None, feed=1, lat=1.0):
    values = {c: None for c in VALUE_COLUMNS}
    values.update(name=name, latitude=lat, longitude=2.0, state="Utah")
    return (key, feed, *[values[c] for c in VALUE_COLUMNS], T0, T0, deleted)


def snap_row(key, name, feed=1, lat=1.0):
    values = {c: None for c in VALUE_COLUMNS}
    values.update(name=name, latitude=lat, longitude=2.0, state="Utah")
    return (feed, key, "20260601-020000", T1, *[values[c] for c in VALUE_COLUMNS])


@pytest.fixture()
def case(spark):
    snap_schema = "feed_id bigint, id string, run_id string, run_ts timestamp_ntz, " + ", ".join(
        f"{c} {'double' if c in ('longitude', 'latitude') else 'string'}" for c in VALUE_COLUMNS
    )
    snapshot = spark.createDataFrame(
        [
            snap_row(K[0], "same"),  # unchanged
            snap_row(K[1], "new name"),  # update
            snap_row(K[2], "back"),  # reinstate
            snap_row(K[4], "fresh"),  # insert
            snap_row(K[5], "nan", lat=float("nan")),  # NaN equals NaN: unchanged
            snap_row(K[6], "b"),  # stored twice, one copy agrees: unchanged
        ],
        snap_schema,
    )
    state = spark.createDataFrame(
        [
            state_row(K[0], "same"),
            state_row(K[1], "old name"),
            state_row(K[2], "back", deleted=T0),
            state_row(K[3].upper(), "gone"),  # delete; stored in upper case
            state_row(K[5], "nan", lat=float("nan")),
            state_row(K[6], "a"),
            state_row(K[6], "b"),
            state_row(K[7], "long gone", deleted=T0),  # still deleted
            state_row(None, "blank"),  # NULL id passes through
            state_row(K[8], "other feed", feed=2),  # feed without a run
        ],
        STATE_SCHEMA,
    )
    runs = spark.createDataFrame([(1, "20260601-020000", T1)], "feed_id bigint, run_id string, run_ts timestamp_ntz")
    return snapshot, state, runs


def test_change_types(case):
    snapshot, state, runs = case
    got = {r["id"]: r["change_type"] for r in cdc.diff(snapshot, state, runs, keep_unchanged=True).collect()}
    assert got == {
        K[0]: "unchanged",
        K[1]: "update",
        K[2]: "reinstate",
        K[3]: "delete",
        K[4]: "insert",
        K[5]: "unchanged",
        K[6]: "unchanged",
        K[7]: "still_deleted",
    }


def test_merge_stamps_and_keeps_rows(case):
    snapshot, state, runs = case
    merged = {(r["id"], r["name"]): r for r in cdc.merge(snapshot, state, runs).collect()}
    assert len(merged) == 11
    assert merged[(K[1], "new name")]["updated_at"] == T1 and merged[(K[1], "new name")]["created_at"] == T0
    assert merged[(K[2], "back")]["deleted_at"] is None and merged[(K[2], "back")]["updated_at"] == T1
    assert merged[(K[3], "gone")]["deleted_at"] == T1 and merged[(K[3], "gone")]["updated_at"] == T1
    assert merged[(K[4], "fresh")]["created_at"] == T1 and merged[(K[4], "fresh")]["deleted_at"] is None
    assert merged[(K[0], "same")]["updated_at"] == T0
    assert merged[(K[7], "long gone")]["deleted_at"] == T0
    assert merged[(None, "blank")]["updated_at"] == T0
    assert merged[(K[8], "other feed")]["updated_at"] == T0


def test_merge_laws(case):
    """Live keys of a merged feed equal the snapshot keys; merging again changes nothing."""
    snapshot, state, runs = case
    once = cdc.merge(snapshot, state, runs).cache()
    live = {r["id"] for r in once.where("feed_id = 1 AND deleted_at IS NULL AND id IS NOT NULL").collect()}
    assert live == {r["id"] for r in snapshot.collect()}
    again = cdc.diff(snapshot, once, runs)
    assert again.where(F.col("change_type") != "still_deleted").count() == 0


def test_null_wins_over_a_stored_value(spark, case):
    snapshot, state, runs = case
    blanked = snapshot.withColumn("state", F.when(F.col("id") == K[0], F.lit(None)).otherwise(F.col("state")))
    got = {r["id"]: r for r in cdc.merge(blanked, state, runs).collect() if r["id"] == K[0]}
    assert got[K[0]]["state"] is None and got[K[0]]["updated_at"] == T1


def _records(spark, rows):
    schema = "feed_id bigint, run_id string, page int, position int, " + ", ".join(
        f"{c} {'double' if c in ('longitude', 'latitude') else 'string'}" for c in RECORD_FIELDS
    )
    df = spark.createDataFrame(rows, schema)
    return df.withColumn("key", F.lower(F.trim("id")))


def rec(page, pos, raw_id, name, lat=1.0):
    values = {c: None for c in RECORD_FIELDS}
    values.update(id=raw_id, name=name, latitude=lat)
    return (1, "r1", page, pos, *[values[c] for c in RECORD_FIELDS])


def test_key_acceptance(spark):
    rows = [
        rec(1, 0, K[0], "a"),
        rec(2, 0, K[0].upper(), "a"),  # an equal copy in upper case: counted once
        rec(1, 1, K[1], "x"),
        rec(2, 1, K[1], "y"),  # copies differ: conflict
        rec(1, 2, None, "null id"),
        rec(1, 3, "n/a", "malformed"),
        rec(1, 4, f"  {K[2]} ", "padded"),
    ]
    records = _records(spark, rows)
    accepted = {r["id"]: r["copies"] for r in accept_keys(records).collect()}
    assert accepted == {K[0]: 2, K[2]: 1}
    reasons = sorted((r["page"], r["position"], r["reason"]) for r in rejected_records(records).collect())
    assert reasons == [(1, 1, "conflict"), (1, 2, "null"), (1, 3, "malformed"), (2, 1, "conflict")]


def test_a_merge_passes_over_the_rows_of_a_key_only_a_few_times(spark):
    state = spark.createDataFrame([], STATE_SCHEMA)
    runs = spark.createDataFrame([], "feed_id long, run_id string, run_ts timestamp_ntz")
    snapshot = state.select("*", F.lit("").alias("run_id"), F.lit(None).cast("timestamp_ntz").alias("run_ts"))
    plan = cdc.classified(snapshot, state, runs)._jdf.queryExecution().analyzed().toString()
    assert 0 < sum(line.lstrip(" :+-").startswith("Window [") for line in plan.splitlines()) <= 3

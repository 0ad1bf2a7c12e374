"""Laws of the merge on random small snapshots and states."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators import cdc
from tidemark.operators.aggregates import dimension_counts
from tidemark.schema import STATE_SCHEMA, VALUE_COLUMNS

T0 = dt.datetime(2026, 5, 1)
T1 = dt.datetime(2026, 6, 1)
# Made-up keys; upper-case copies and NULL ids are drawn too.
KEYS = [f"{i:08x}-0000-4000-8000-{i:012x}" for i in range(8)]

names = st.sampled_from(["a", "b", None, " a"])
snapshot_rows = st.dictionaries(st.sampled_from(KEYS), names, max_size=8)
state_rows = st.lists(
    st.tuples(st.sampled_from(KEYS + [None]), st.booleans(), names, st.booleans()), max_size=10
)


def _state(spark, rows):
    out = []
    for key, upper, name, deleted in rows:
        values = {c: None for c in VALUE_COLUMNS}
        values.update(name=name, state=name)
        raw = key.upper() if key and upper else key
        out.append((raw, 1, *[values[c] for c in VALUE_COLUMNS], T0, T0, T0 if deleted else None))
    return spark.createDataFrame(out, STATE_SCHEMA)


def _snapshot(spark, rows):
    schema = "feed_id bigint, id string, run_id string, run_ts timestamp_ntz, " + ", ".join(
        f"{c} {'double' if c in ('longitude', 'latitude') else 'string'}" for c in VALUE_COLUMNS
    )
    data = []
    for key, name in rows.items():
        values = {c: None for c in VALUE_COLUMNS}
        values.update(name=name, state=name)
        data.append((1, key, "r1", T1, *[values[c] for c in VALUE_COLUMNS]))
    return spark.createDataFrame(data, schema)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(snap=snapshot_rows, stored=state_rows)
def test_merge_laws(spark, snap, stored):
    snapshot, state = _snapshot(spark, snap), _state(spark, stored)
    runs = spark.createDataFrame([(1, "r1", T1)], "feed_id bigint, run_id string, run_ts timestamp_ntz")
    merged = cdc.merge(snapshot, state, runs).cache()
    rows = merged.collect()
    live = {r["id"] for r in rows if r["id"] is not None and r["deleted_at"] is None}
    assert live == set(snap)
    assert len(rows) == len(stored) + len(set(snap) - {k.lower() for k, *_ in stored if k})
    assert {k.lower() for k, *_ in stored if k} <= {r["id"] for r in rows if r["id"]}
    assert all(r["created_at"] == T0 for r in rows if r["id"] not in set(snap) - {k for k, *_ in stored if k})
    again = cdc.diff(snapshot, merged, runs).where(F.col("change_type") != "still_deleted")
    assert again.count() == 0
    counts = {}
    for r in dimension_counts(merged).collect():
        counts[r["dimension"]] = counts.get(r["dimension"], 0) + r["total_count"]
    live_rows = sum(1 for r in rows if r["deleted_at"] is None)
    assert all(total == live_rows for total in counts.values())
    merged.unpersist()

"""Stores round-trip awkward partition values, replace versions whole, and streams equal batches."""


from pyspark.sql import functions as F

from tests.conftest import assert_same_bag, spark_rows
from tidemark.operators.quality import text_cleanup
from tidemark.schema import STATE_SCHEMA, VALUE_COLUMNS
from tidemark.sources import store

AWKWARD = [None, "", " Utah", "a/b", "007", "Ærvik", "North/South Pell", "x=y", "50%"]


def _state(spark, states):
    rows = []
    for i, s in enumerate(states):
        values = {c: None for c in VALUE_COLUMNS}
        values.update(name=f"n{i}", state=s, city=s, country=s)
        rows.append((f"id{i}", 1, *[values[c] for c in VALUE_COLUMNS], None, None, None))
    return spark.createDataFrame(rows, STATE_SCHEMA)


def test_partition_values_round_trip(spark, tmp_path):
    df = _state(spark, AWKWARD)
    for cols in (["state"], ["country", "state", "city"]):
        path = str(tmp_path / "_".join(cols))
        store.write_partitioned(df, path, cols)
        assert_same_bag(spark_rows(store.read_partitioned(spark, path, STATE_SCHEMA, cols)), spark_rows(df))


def test_new_version_leaves_no_stale_rows(spark, tmp_path):
    versions = store.VersionedStore(spark, str(tmp_path / "state"), ["state"])
    versions.write(_state(spark, ["Utah", "Ohio"]))
    moved = _state(spark, ["Ohio", "Ohio"])
    versions.write(moved)
    assert_same_bag(spark_rows(versions.read()), spark_rows(moved))
    assert versions.read(1).where(F.col("state") == "Utah").count() == 1


def test_unpublished_version_is_invisible(spark, tmp_path):
    versions = store.VersionedStore(spark, str(tmp_path / "state"), ["state"])
    versions.write(_state(spark, ["Utah"]))
    # A half-written next version: data written, manifest row never appended.
    store.write_partitioned(_state(spark, ["Ohio"]), f"{versions.root}/v000002", ["state"])
    assert versions.current_version() == 1
    assert [r["state"] for r in versions.read().collect()] == ["Utah"]


def test_manifest_is_append_only(spark, tmp_path):
    path = str(tmp_path / "manifest")
    rows = spark.createDataFrame([(1, "a"), (1, "b")], "feed_id bigint, run_id string")
    assert store.append_manifest(rows, path, ["feed_id", "run_id"]) == 2
    more = spark.createDataFrame([(1, "b"), (1, "c")], "feed_id bigint, run_id string")
    assert store.append_manifest(more, path, ["feed_id", "run_id"]) == 1
    assert sorted(r["run_id"] for r in spark.read.parquet(path).collect()) == ["a", "b", "c"]


def test_text_cleanup_is_idempotent(spark):
    df = _state(spark, ["  a  b ", " x y\t", "", None, "plain"])
    once = text_cleanup(df)
    assert [r["state"] for r in once.orderBy("id").collect()] == ["a b", "x y", "", None, "plain"]
    assert_same_bag(spark_rows(text_cleanup(once)), spark_rows(once))

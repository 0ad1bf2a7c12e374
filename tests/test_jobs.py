"""The stage jobs: contract refusal, no-change skips, quarantine, versions and the day's order."""

import shutil

import pytest
from pyspark.sql import functions as F

from tests.conftest import FEED_TABLES, assert_same_bag, spark_rows
from tidemark.operators.aggregates import count_by
from tidemark.plans import jobs
from tidemark.plans.context import FeedData
from tidemark.schema import STATE_COLUMNS
from tidemark.sources import store


def copy_folder(src: str, dst) -> str:
    dst.mkdir(parents=True, exist_ok=True)
    for t in FEED_TABLES:
        shutil.copyfile(f"{src}/{t}.parquet", dst / f"{t}.parquet")
    return str(dst)


def test_drifted_runs_leave_the_state_unchanged(spark, data_dir, tmp_path):
    root = copy_folder(f"{data_dir}/sf0.001", tmp_path / "in")
    contract = spark.read.parquet(f"{data_dir}/sf0.001/schema_contract.parquet")
    # Demand a field no run carries, so every run drifts.
    extra = contract.where("contract = 'snapshot'").limit(1).withColumn("column_name", F.lit("not_sent"))
    drifted = contract.unionByName(extra).toPandas()
    drifted.to_parquet(f"{root}/schema_contract.parquet", index=False)
    result = jobs.silver(FeedData(spark, root), jobs.Warehouse(str(tmp_path / "wh")))
    assert not result.changed and result.version is None
    drift = spark.read.parquet(jobs.Warehouse(str(tmp_path / "wh")).drift)
    refused = {row.run_id for row in drift.where("column_name = 'not_sent' and issue = 'missing'").collect()}
    assert refused == {row.run_id for row in FeedData(spark, root).latest.collect()}
    assert_same_bag(spark_rows(result.state), spark_rows(FeedData(spark, root).state.select(*STATE_COLUMNS)))


def test_second_merge_of_the_same_run_writes_nothing(spark, sf01, tmp_path):
    d = FeedData(spark, sf01)
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    first = jobs.silver(d, wh)
    assert first.changed and first.version == 1
    again = jobs.silver(d, wh, base=first.state)
    assert not again.changed and again.version == 1


def test_rejected_keys_are_quarantined(spark, sf01, tmp_path):
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    jobs.silver(FeedData(spark, sf01), wh)
    reasons = {r["reason"] for r in store.read_quarantine(spark, wh.quarantine).collect()}
    assert reasons and reasons <= {"null", "malformed", "conflict", "contract"}


def test_failed_write_keeps_the_previous_version(spark, tmp_path):
    from tidemark.schema import STATE_SCHEMA

    versions = store.VersionedStore(spark, str(tmp_path / "state"), ["state"])
    good = spark.createDataFrame([("a", 1, "Utah")], "id string, feed_id bigint, state string")
    rows = spark.createDataFrame([], STATE_SCHEMA).unionByName(good, allowMissingColumns=True)
    versions.write(rows)
    failing = rows.withColumn("name", F.raise_error(F.lit("write interrupted")).cast("string"))
    with pytest.raises(Exception, match="write interrupted"):
        versions.write(failing)
    assert versions.current_version() == 1
    assert [r["id"] for r in versions.read().collect()] == ["a"]


def test_day_runs_stages_in_order_and_gold_counts_the_new_state(spark, data_dir, tmp_path):
    d = FeedData(spark, f"{data_dir}/sf0.001")
    wh = jobs.Warehouse(str(tmp_path / "wh"))
    day = jobs.run_day(d, wh)
    assert day.changed
    assert spark.read.parquet(wh.manifest).count() == d.published.count()
    new_state = store.VersionedStore(spark, wh.silver, ["state"]).read()
    got = {(r["dimension"], r["value"]): r["total_count"] for r in day.aggregates.collect()}
    for dim in ("state", "brewery_type"):
        exact = {r[dim]: r["total_count"] for r in count_by(new_state, [dim]).collect()}
        assert {v: c for (d2, v), c in got.items() if d2 == dim} == exact


def test_gold_is_skipped_when_nothing_changed(spark, data_dir, tmp_path):
    src = f"{data_dir}/sf0.001"
    d = FeedData(spark, src)
    settled = jobs.silver(d, jobs.Warehouse(str(tmp_path / "first"))).state
    root = copy_folder(src, tmp_path / "in")
    settled.write.mode("overwrite").parquet(f"{root}/current_values.parquet")
    row = jobs.gold_skip_when_unchanged(spark, root).collect()[0]
    assert (row["changed"], row["gold_written"], row["rows"]) == (False, False, None)


def test_an_aggregate_replaces_the_one_before_at_its_path(spark, tmp_path):
    path = tmp_path / "gold"
    for names in (["a", "b"], ["c"], []):
        rows = spark.createDataFrame([(name, 1) for name in names], "state string, total_count long")
        store.write_aggregate(rows, str(path))
        assert [row.state for row in spark.read.parquet(str(path)).orderBy("state").collect()] == names
        assert [file.name for file in path.iterdir() if not file.name.startswith(".")] == ["aggregate.parquet"]


def test_full_replace_leaves_no_row_of_the_version_before(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    assert_same_bag(spark_rows(jobs.full_replace(spark, root)), spark_rows(jobs.silver_job(spark, root)))

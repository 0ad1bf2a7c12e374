"""Days that follow each other in one warehouse, and the records they refuse."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_bag, spark_rows
from tidemark.operators.contracts import SchemaDriftError
from tidemark.plans import jobs
from tidemark.plans.bronze_queries import key_validation, run_summary
from tidemark.plans.context import FeedData, LandedData
from tidemark.session import scratch_path
from tidemark.sources import store


def test_a_strict_merge_names_the_drifted_columns(spark, data_dir):
    d = FeedData(spark, f"{data_dir}/sf0.001")
    extra = spark.createDataFrame([("snapshot", "not_sent", "VARCHAR")], "contract string, column_name string, type_name string")
    d.tables._cache["schema_contract"] = d.tables.schema_contract.unionByName(extra, allowMissingColumns=True)
    with pytest.raises(SchemaDriftError, match="not_sent \\(missing\\)"):
        jobs.silver(d, jobs.Warehouse(scratch_path(spark, "strict")), strict=True)


def test_refused_records_are_stored_once(spark, sf01):
    d, path = FeedData(spark, sf01), scratch_path(spark, "quarantine")
    refused = d.spark.createDataFrame([(1, "r1", 1, 0, None, "null"), (1, "r2", 1, 0, "x", "malformed")], store.REFUSED_SCHEMA)
    runs = refused.select("feed_id", "run_id")
    store.quarantine(refused, runs.where("run_id = 'r1'"), path)
    store.quarantine(refused, runs, path)
    assert_same_bag(spark_rows(store.read_quarantine(spark, path)), spark_rows(refused))



def test_a_day_opens_only_its_own_pages(spark, data_dir, tmp_path):
    d = FeedData(spark, f"{data_dir}/sf0.001")
    store.land_pages(d.counted, str(tmp_path / "pages"))
    day = d.published.agg(F.max(F.to_date("run_ts"))).first()[0]
    landed = LandedData(FeedData(spark, d.root, day), str(tmp_path / "pages"), "").counted
    plan = landed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(p_run_id" in plan and f"v{day:%Y%m%d}-" in plan
    assert landed.count() == d.counted.where(F.col("run_id").startswith(f"{day:%Y%m%d}-")).count() > 0

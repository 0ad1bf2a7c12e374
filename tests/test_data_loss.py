"""Odd input that must not cost other rows. All records here are made up for the test."""

import datetime as dt

import pytest

from tidemark.operators.contracts import SchemaDriftError, enforce_table
from tidemark.plans.bronze_queries import schema_enforce
from tidemark.session import scratch_path
from tidemark.sources.bronze import page_records, typed_records
from tidemark.sources.store import STATE_SCHEMA, VersionedStore, land_pages, read_landed
from tidemark.streaming.pages import parsed_records, start_page_parser


def test_a_record_that_repeats_a_field_keeps_its_page(spark):
    bodies = ['[{"id":"a","name":"x"},{"id":"b","name":"y","name":"z"},7]', '[{"id":"c"},{"id":', "", '{"id":"d"}']
    pages = spark.createDataFrame([(n, body) for n, body in enumerate(bodies)], "page int, body string")
    rows = typed_records(page_records(pages)).select("page", "position", "id").collect()
    assert [tuple(row) for row in rows] == [(0, 0, "a"), (0, 1, "b")]


def test_an_empty_state_can_be_stored(spark):
    store = VersionedStore(spark, scratch_path(spark, "empty"))
    assert store.write(spark.createDataFrame([], STATE_SCHEMA)) == 1
    assert store.read().count() == 0


def test_the_stored_state_shows_its_added_column(spark, sf01):
    row = schema_enforce(spark, sf01).where("feed_id is null").first()
    assert (row.added, row.passed) == (1, False)


PAGES = "feed_id long, run_id string, page int, requested_at timestamp_ntz, landed_at timestamp_ntz, body string"


def copy_of_page(spark, hour, body, page=1):
    at = dt.datetime(2026, 6, 1, hour)
    return spark.createDataFrame([(1, "20260601-000000", page, at, at, body)], PAGES)


def test_a_later_copy_of_a_landed_page_counts(spark):
    path = scratch_path(spark, "landed")
    for hour, body in ((1, "[1]"), (2, "[2]"), (1, "[1]")):
        land_pages(copy_of_page(spark, hour, body), path)
    assert [row.body for row in read_landed(spark, path).collect()] == ["[2]"]


def test_a_later_copy_without_records_empties_the_page(spark):
    source, sink = scratch_path(spark, "pages"), scratch_path(spark, "records")
    copy_of_page(spark, 1, '[{"id":"a"}]').write.parquet(source)
    copy_of_page(spark, 1, '[{"id":"b"}]', page=2).write.mode("append").parquet(source)
    copy_of_page(spark, 2, "[]").write.mode("append").parquet(source)
    stream = spark.readStream.schema(PAGES).option("maxFilesPerTrigger", 1).parquet(source)
    start_page_parser(stream, sink, scratch_path(spark, "progress")).awaitTermination()
    assert [row.id for row in parsed_records(spark, sink).collect()] == ["b"]


def test_a_retyped_column_is_named(spark):
    contract = spark.createDataFrame([("id", "UUID"), ("latitude", "DOUBLE")], "column_name string, type_name string")
    table = spark.createDataFrame([("a", 1, 2.0)], "id string, feed_id long, latitude double")
    enforce_table(table, contract, allowed=["feed_id"])
    with pytest.raises(SchemaDriftError, match="latitude"):
        enforce_table(table.withColumn("latitude", table.latitude.cast("string")), contract, allowed=["feed_id"])


def test_pages_of_a_run_share_files(spark):
    path = scratch_path(spark, "landed")
    pages = spark.range(1, 251).selectExpr(
        "1L as feed_id", "'20260601-000000' as run_id", "cast(id as int) as page",
        "timestamp_ntz'2026-06-01' as landed_at", "concat('[', id, ']') as body",
    )
    land_pages(pages, path)
    assert len(spark.read.parquet(path).inputFiles()) == 3
    assert {row.page: row.body for row in read_landed(spark, path).collect()} == {n: f"[{n}]" for n in range(1, 251)}

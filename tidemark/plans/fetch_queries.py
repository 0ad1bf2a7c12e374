"""The bronze stage on a live source: fetch feeds, resume interrupted runs, publish finished ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import format_run_id, json_total, page_count, parse_run_id
from tidemark.operators import ingest
from tidemark.plans.context import FeedData
from tidemark.plans.warehouse import Warehouse
from tidemark.session import scratch_path, stored
from tidemark.sources import store
from tidemark.sources.bronze import PAGE_KEYS, RUN_KEYS, run_sessions
from tidemark.sources.fetching import AT_ONCE, Answer, Pace, as_recorded, fetch, fetch_and_land, over_http, with_recorded

METADATA_SCHEMA = "feed_id long, run_id string, meta_body string"
MANIFEST_SCHEMA = "feed_id long, run_id string, run_ts timestamp_ntz, committed_at timestamp_ntz, pages int, records long"


def page_requests(metadata: DataFrame, feeds: DataFrame) -> DataFrame:
    """A request for every page that runs with usable metadata (feed_id, run_id, meta_body) need."""
    sized = metadata.withColumn("total", json_total("meta_body")).where("total > 0").join(feeds, "feed_id")
    sized = sized.withColumn("pages", page_count("total", "per_page")).where("pages > 0")
    page = F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page")
    return sized.select(*RUN_KEYS, page, F.col("list_url").alias("url"), "per_page", F.col("sort_by").alias("sort"))


def publish(runs: DataFrame, wh: Warehouse) -> None:
    """Add finished runs to the manifest, with the number of their landed pages and records."""
    spark = runs.sparkSession
    if runs.isEmpty():
        return
    pages = store.read_landed(spark, wh.raw).join(runs.select(*RUN_KEYS), RUN_KEYS, "left_semi")
    stats = ingest.run_page_stats(ingest.page_health(pages))
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    rows = stats.select(*RUN_KEYS, parse_run_id("run_id").alias("run_ts"), now.alias("committed_at"), "pages", "records")
    store.append_manifest(rows, wh.manifest, RUN_KEYS)


def fetch_feeds(
    feeds: DataFrame, wh: Warehouse, started: dt.datetime, answer: Answer = over_http, pace: Pace = Pace()
) -> DataFrame:
    """Fetch every feed as a new run: metadata first, then its pages; publish the runs whose page loop ended.

    Returns feed_id, run_id, status and error. ``unusable``: the metadata request failed, or its total isn't above 0.
    ``failed``: a page request failed or the first page was empty. ``truncated``: a later page was empty, which ends
    the loop. ``finished``: all pages came. Only the last two are published; failed runs can be resumed.
    """
    spark = feeds.sparkSession
    run = F.lit(started).cast("timestamp_ntz")
    asked = feeds.select(
        "feed_id", format_run_id(run).alias("run_id"), F.lit(0).alias("page"), F.col("meta_url").alias("url"), "per_page", F.col("sort_by").alias("sort")
    )
    metadata = stored(spark, fetch(asked, answer, pace), "metadata")
    received = metadata.select(*RUN_KEYS, F.col("body").alias("meta_body"))
    store.append_manifest(received.where("meta_body is not null"), wh.metadata, RUN_KEYS)

    outcomes = fetch_and_land(page_requests(received, feeds), wh.raw, answer, pace)
    ends = outcomes.groupBy(*RUN_KEYS).agg(F.min(F.when(~F.col("is_text"), F.struct("page", "error"))).alias("end"))
    status = (
        F.when(F.col("end.page").isNull(), "finished")
        .when((F.col("end.page") > 1) & F.col("end.error").isNull(), "truncated")
        .otherwise("failed")
    )
    ends = ends.select(*RUN_KEYS, status.alias("status"), F.col("end.error").alias("page_error"))
    report = metadata.select(*RUN_KEYS, "error").join(ends, RUN_KEYS, "left")
    report = report.select(*RUN_KEYS, F.coalesce("status", F.lit("unusable")).alias("status"), F.coalesce("page_error", "error").alias("error"))
    report = stored(spark, report, "fetched-runs")
    publish(report.where("status in ('finished', 'truncated')"), wh)
    return report


def resume(feeds: DataFrame, wh: Warehouse, answer: Answer = over_http, pace: Pace = Pace(), prepare=lambda requests: requests) -> DataFrame:
    """Request the pages that unpublished runs still lack, land them, and publish the runs that are whole then.

    Unpublished runs are those with stored metadata that the manifest doesn't list. Landed pages with text are kept.
    ``prepare`` may add columns that ``answer`` reads to the requests. Returns one row for each page such a run
    needs: status (``kept``, ``fetched`` or ``absent``), its body, and whether the run is published now.
    """
    spark = feeds.sparkSession
    listed = store.read_manifest(spark, wh.manifest, MANIFEST_SCHEMA).select(*RUN_KEYS)
    metadata = store.read_manifest(spark, wh.metadata, METADATA_SCHEMA).join(listed, RUN_KEYS, "left_anti")
    needed = stored(spark, page_requests(metadata, feeds), "needed-pages")

    def landed() -> DataFrame:
        if not store.path_exists(spark, wh.raw):
            return spark.createDataFrame([], store.RAW_SCHEMA)
        return store.read_landed(spark, wh.raw).where("body <> ''").join(needed.select(*PAGE_KEYS), PAGE_KEYS, "left_semi")

    kept = stored(spark, landed().select(*PAGE_KEYS), "kept-pages")
    fetch_and_land(prepare(needed.join(kept, PAGE_KEYS, "left_anti")), wh.raw, answer, pace)
    pages = needed.select(*PAGE_KEYS).join(landed().select(*PAGE_KEYS, "body"), PAGE_KEYS, "left")
    pages = pages.join(kept.withColumn("was_kept", F.lit(True)), PAGE_KEYS, "left")
    status = F.when(F.col("body").isNull(), "absent").when(F.col("was_kept"), "kept").otherwise("fetched")
    pages = stored(spark, pages.select(*PAGE_KEYS, status.alias("status"), "body"), "resumed-pages")
    whole = pages.groupBy(*RUN_KEYS).agg(F.every(F.col("status") != "absent").alias("published"))
    publish(whole.where("published"), wh)
    return pages.join(whole, RUN_KEYS)


def resume_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Finish the interrupted runs on record: request only absent pages, land them and publish whole runs.

    Recorded pages stand for the source, which answers with what the feed's next run brought.
    """
    d = FeedData(spark, root)
    wh = Warehouse(scratch_path(spark, "warehouse"))
    interrupted = run_sessions(d.tables.fetch_runs).where("not published").select(*RUN_KEYS)
    metadata = ingest.run_metadata(d.tables.fetch_runs).join(interrupted, RUN_KEYS, "left_semi")
    store.append_manifest(metadata.where("meta_body is not null").select(*RUN_KEYS, "meta_body"), wh.metadata, RUN_KEYS)
    store.land_pages(d.counted.join(interrupted, RUN_KEYS, "left_semi"), wh.raw)
    answers = lambda requests: with_recorded(requests, d.counted, "recorded_run > run_id")
    return resume(d.tables.feeds, wh, as_recorded, AT_ONCE, answers)


def paged_source(spark: SparkSession, root: str) -> DataFrame:
    """Every feed's pages, fetched one request each with its page size and order, and the attempts each took.

    Recorded pages of the feed's latest published run stand for the source.
    """
    d = FeedData(spark, root)
    metadata = ingest.run_metadata(d.tables.fetch_runs).join(d.latest.select(*RUN_KEYS), RUN_KEYS, "left_semi")
    requests = with_recorded(page_requests(metadata, d.tables.feeds), d.counted, "recorded_run = run_id")
    return fetch(requests, as_recorded, AT_ONCE)

"""Raw-layer bookkeeping: page plans, page health, request history and the run manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import format_run_id, json_total, page_count, parse_run_id
from tidemark.sources.bronze import PAGE_KEYS, RUN_KEYS
from tidemark.sources.page_json import page_contents


def run_metadata(fetch_runs: DataFrame) -> DataFrame:
    """One row per run with the metadata body to use and its ``total``.

    Sessions with a body come first; among them the latest session wins.
    """
    latest_body = F.max(F.when(F.col("meta_body").isNotNull(), F.struct("started_at", "meta_body")))
    return (
        fetch_runs.groupBy(*RUN_KEYS)
        .agg(latest_body.alias("_m"))
        .select(*RUN_KEYS, F.col("_m.meta_body").alias("meta_body"))
        .withColumn("total", json_total("meta_body"))
    )


def meta_totals(fetch_runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """``(feed_id, run_id, total, pages, usable)`` from each run's metadata response."""
    per_page = feeds.select("feed_id", "per_page")
    return (
        run_metadata(fetch_runs)
        .join(per_page, "feed_id", "left")
        .select(
            *RUN_KEYS,
            "total",
            page_count("total", "per_page").alias("pages"),
            (F.col("total").isNotNull() & (F.col("total") > 0)).alias("usable"),
        )
    )


def page_plan(fetch_runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per page each run must request: 1 .. ceil(total / per_page).

    Runs with no usable total plan nothing; the guard matters because
    ``sequence(1, 0)`` would count down.
    """
    plans = meta_totals(fetch_runs, feeds).where(F.col("usable") & (F.col("pages") > 0))
    return plans.select(*RUN_KEYS, F.explode(F.sequence(F.lit(1), F.col("pages"))).alias("page"))


def page_health(counted: DataFrame) -> DataFrame:
    """Per counted page: whether its body is empty text, whether it is a JSON array, and its objects."""
    return page_contents(counted.select(*PAGE_KEYS, "body"))


def run_page_stats(health: DataFrame, plans: DataFrame | None = None) -> DataFrame:
    """Per run: counted pages, records and, given ``pages`` planned per run, the good planned pages."""
    aggs = [
        F.count(F.lit(1)).cast("int").alias("pages"),
        F.sum("objects").cast("bigint").alias("records"),
    ]
    if plans is None:
        return health.groupBy(*RUN_KEYS).agg(*aggs)
    joined = health.join(plans.select(*RUN_KEYS, F.col("pages").alias("_planned")), RUN_KEYS, "left")
    good = (F.col("page") >= 1) & (F.col("page") <= F.col("_planned")) & F.col("is_array") & ~F.col("is_empty")
    return joined.groupBy(*RUN_KEYS).agg(*aggs, F.count(F.when(good, 1)).alias("good_pages"))


def completeness(counted: DataFrame, published: DataFrame) -> DataFrame:
    """Per published run: the first page whose body is empty text and where the run is cut.

    status is 'failed' when page 1 is empty, 'truncated' when a later page is,
    else 'ok'; ``kept_pages`` counts the counted pages below the cut.
    """
    first_empty = counted.groupBy(*RUN_KEYS).agg(
        F.min(F.when(F.col("body") == "", F.col("page"))).alias("first_empty_page")
    )
    pages = counted.select(*PAGE_KEYS).join(first_empty, RUN_KEYS)
    kept = pages.groupBy(*RUN_KEYS, "first_empty_page").agg(
        F.count(
            F.when(F.col("first_empty_page").isNull() | (F.col("page") < F.col("first_empty_page")), 1)
        ).alias("kept_pages")
    )
    fe = F.col("first_empty_page")
    return (
        published.select(*RUN_KEYS)
        .join(kept, RUN_KEYS, "left")
        .select(
            *RUN_KEYS,
            fe.cast("int").alias("first_empty_page"),
            F.coalesce("kept_pages", F.lit(0)).cast("int").alias("kept_pages"),
            F.when(fe == 1, "failed").when(fe.isNotNull(), "truncated").otherwise("ok").alias("status"),
        )
    )


def request_history(attempts: DataFrame) -> DataFrame:
    """Per requested page (page 0 is the metadata): attempts, outcome, last error and time span."""
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    return attempts.groupBy(*PAGE_KEYS).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.coalesce(F.max(F.col("http_status") == 200), F.lit(False)).alias("succeeded"),
        F.max_by("error", F.when(failed, F.col("requested_at"))).alias("last_error"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def retry_stats(attempts: DataFrame, exhausted_after: int = 5) -> DataFrame:
    """Request reliability per feed and day of ``requested_at``.

    Aggregated twice: per requested page of the day (partial counts before the
    shuffle), then per feed and day.
    """
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    per_page = attempts.withColumn("day", F.to_date("requested_at")).groupBy("feed_id", "day", "run_id", "page").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.count(F.when(failed, 1)).alias("_failures"),
        F.max(F.col("attempt") > 1).alias("_retried"),
        F.max(F.col("http_status") == 200).alias("_succeeded"),
        F.max("elapsed_ms").alias("_max_elapsed"),
    )
    exhausted = (F.col("_failures") >= exhausted_after) & ~F.coalesce(F.col("_succeeded"), F.lit(False))
    return per_page.groupBy("feed_id", "day").agg(
        F.sum("_attempts").cast("bigint").alias("attempts"),
        F.sum("_failures").cast("bigint").alias("failures"),
        F.count(F.when(F.col("_retried"), 1)).cast("bigint").alias("retried"),
        F.count(F.when(exhausted, 1)).cast("bigint").alias("exhausted"),
        F.max("_max_elapsed").cast("int").alias("max_elapsed_ms"),
    )


def run_bounds(fetch_runs: DataFrame, raw_pages: DataFrame) -> DataFrame:
    """Per run id seen in either table: its end and the start of the feed's next run.

    The window runs per feed over run ids only (one row per run), never over pages.
    """
    sessions = fetch_runs.groupBy(*RUN_KEYS).agg(
        F.max("ended_at").alias("run_end"), F.min("started_at").alias("_start")
    )
    ids = raw_pages.select(*RUN_KEYS).distinct().unionByName(fetch_runs.select(*RUN_KEYS)).distinct()
    runs = ids.join(sessions, RUN_KEYS, "left")
    later = Window.partitionBy("feed_id").orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    return runs.withColumn("next_start", F.min("_start").over(later)).drop("_start")


def late_pages(raw_pages: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Landed pages after their run ended or after the feed's next run started (repeats each count)."""
    bounds = run_bounds(fetch_runs, raw_pages)
    rows = raw_pages.select(*PAGE_KEYS, "landed_at").join(bounds, RUN_KEYS, "left")
    late = (F.col("landed_at") > F.col("run_end")) | (F.col("landed_at") > F.col("next_start"))
    return rows.where(late).select(
        *PAGE_KEYS,
        "landed_at",
        F.timestamp_diff("SECOND", F.col("run_end"), F.col("landed_at")).cast("bigint").alias("lateness_s"),
    )


def unpublished_pages(raw_pages: DataFrame, published: DataFrame) -> DataFrame:
    """Pages landed by runs that never published (or have no session row)."""
    return (
        raw_pages.join(published.select(*RUN_KEYS), RUN_KEYS, "left_anti")
        .groupBy(*RUN_KEYS)
        .agg(
            F.countDistinct("page").cast("int").alias("pages"),
            F.count(F.lit(1)).cast("bigint").alias("landed_rows"),
        )
    )


def run_ids(fetch_runs: DataFrame) -> DataFrame:
    """Distinct run ids with their time, and whether formatting the time gives the id back."""
    runs = fetch_runs.select(*RUN_KEYS).distinct().withColumn("run_ts", parse_run_id("run_id"))
    valid = F.coalesce(format_run_id("run_ts") == F.col("run_id"), F.lit(False))
    return runs.withColumn("valid", valid)

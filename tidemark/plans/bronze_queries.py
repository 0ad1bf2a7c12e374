"""Reports on the raw layer: runs, pages, requests, records and their contracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import contracts, ingest, quality
from tidemark.operators.snapshot import rejected_records
from tidemark.plans.context import FeedData
from tidemark.schema import RECORD_FIELDS, STATE_COLUMNS
from tidemark.session import scratch_path
from tidemark.sources import store
from tidemark.sources.bronze import PAGE_KEYS, RUN_KEYS, run_sessions, typed_records

MANIFEST_KEYS = RUN_KEYS


def page_plan(spark: SparkSession, root: str) -> DataFrame:
    """The pages each fetch run must request, from the total in its metadata response."""
    d = FeedData(spark, root)
    return ingest.page_plan(d.tables.fetch_runs, d.tables.feeds).select(*RUN_KEYS, F.col("page").cast("int"))


def meta_total(spark: SparkSession, root: str) -> DataFrame:
    """Each run's record total from its metadata response, and the page count it implies."""
    d = FeedData(spark, root)
    return ingest.meta_totals(d.tables.fetch_runs, d.tables.feeds)


def run_id_format(spark: SparkSession, root: str) -> DataFrame:
    """Run ids read as times, and whether they are in the sortable yyyyMMdd-HHmmss form."""
    return ingest.run_ids(FeedData(spark, root).tables.fetch_runs)


def fetch_with_retry(spark: SparkSession, root: str) -> DataFrame:
    """Each page request's retry history: attempts used, outcome and last error."""
    return ingest.request_history(FeedData(spark, root).tables.fetch_attempts)


def retry_stats(spark: SparkSession, root: str) -> DataFrame:
    """Request reliability per feed and day."""
    return ingest.retry_stats(FeedData(spark, root).tables.fetch_attempts)


def late_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages landed after their run ended or after the feed's next run started."""
    d = FeedData(spark, root)
    return ingest.late_pages(d.tables.raw_pages, d.tables.fetch_runs)


def unpublished_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages of runs that never published, which later stages ignore."""
    d = FeedData(spark, root)
    return ingest.unpublished_pages(d.tables.raw_pages, d.published)


def page_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Each published run's first empty page and where the run is cut."""
    d = FeedData(spark, root)
    return ingest.completeness(d.counted.select(*PAGE_KEYS, "body"), d.published)


def _published_stats(d: FeedData) -> DataFrame:
    return ingest.run_page_stats(d.health.join(d.published.select(*RUN_KEYS), RUN_KEYS))


def manifest_rows(d: FeedData) -> DataFrame:
    """One manifest row per published run: time, commit time, counted pages and records."""
    return d.published.join(_published_stats(d), RUN_KEYS, "left").select(
        *RUN_KEYS,
        "run_ts",
        "committed_at",
        F.coalesce("pages", F.lit(0)).cast("int").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    )


def run_commit(spark: SparkSession, root: str) -> DataFrame:
    """Append one manifest row per published run and read the manifest back."""
    d = FeedData(spark, root)
    rows = manifest_rows(d)
    path = scratch_path(spark, "run-manifest")
    store.append_manifest(rows, path, MANIFEST_KEYS)
    return store.read_manifest(spark, path, rows.schema)


def run_summary(d: FeedData) -> DataFrame:
    """One row per run of the session log: publication, metadata total, pages, records, completeness."""
    sessions = run_sessions(d.tables.fetch_runs)
    totals = ingest.meta_totals(d.tables.fetch_runs, d.tables.feeds).select(
        *RUN_KEYS, "total", F.col("pages").alias("_planned")
    )
    landed = d.tables.raw_pages.groupBy(*RUN_KEYS).agg(F.countDistinct("page").cast("int").alias("pages"))
    stats = ingest.run_page_stats(d.health, totals.withColumnRenamed("_planned", "pages"))
    out = (
        sessions.join(totals, RUN_KEYS, "left")
        .join(landed, RUN_KEYS, "left")
        .join(stats.select(*RUN_KEYS, F.col("records"), "good_pages"), RUN_KEYS, "left")
    )
    complete = (
        F.col("published")
        & F.coalesce(F.col("total") > 0, F.lit(False))
        & F.coalesce(F.col("good_pages") == F.col("_planned"), F.lit(False))
    )
    return out.select(
        *RUN_KEYS,
        "run_ts",
        "published",
        "total",
        F.coalesce("pages", F.lit(0)).cast("int").alias("pages"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        complete.alias("complete"),
    )


def json_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed snapshot records of every published run, one per JSON object."""
    d = FeedData(spark, root)
    return typed_records(d.published_records).select(*PAGE_KEYS, F.col("position").cast("int"), *RECORD_FIELDS)


def raw_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the counted copy of every page unparsed, partitioned by feed, run and page; read it back."""
    d = FeedData(spark, root)
    path = scratch_path(spark, "raw-pages")
    store.land_pages(d.counted, path)
    return store.read_landed(spark, path)


def key_validation(spark: SparkSession, root: str) -> DataFrame:
    """Records of published runs rejected for a NULL, malformed or conflicting key."""
    d = FeedData(spark, root)
    d.keep_records()
    rejected = rejected_records(typed_records(d.published_records))
    return rejected.select(*PAGE_KEYS, F.col("position").cast("int"), F.col("id").alias("raw_id"), "reason")


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys found more than once within a published run."""
    return quality.duplicate_keys(typed_records(FeedData(spark, root).published_records))


def page_shift_detection(spark: SparkSession, root: str) -> DataFrame:
    """Keys duplicated across pages of a published run by shifting offset pages."""
    return quality.page_shifts(typed_records(FeedData(spark, root).published_records))


def run_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Metadata claims of each published run against the records landed."""
    d = FeedData(spark, root)
    records = typed_records(d.published_records)
    meta = ingest.run_metadata(d.tables.fetch_runs)
    return quality.reconcile(records, meta, d.published).select(
        *RUN_KEYS, "dimension", "value", "claimed", "observed", "difference"
    )


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULLs of every contract field in each published run."""
    d = FeedData(spark, root)
    return quality.null_profile(d.published_records, d.published)


def quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The proposed data tests on each published run."""
    d = FeedData(spark, root)
    return quality.run_checks(quality.null_profile(d.published_records, d.published))


def coordinate_checks(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows with implausible coordinates."""
    return quality.coordinate_flags(FeedData(spark, root).state)


def text_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """The stored state with text trimmed and inner white space collapsed."""
    return quality.text_cleanup(FeedData(spark, root).state).select(*STATE_COLUMNS)


def schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Observed fields and JSON types of each published run's records."""
    return contracts.profile(FeedData(spark, root).published_records)


def run_drift(d: FeedData) -> DataFrame:
    """Drift of every published run from the snapshot contract."""
    observed = contracts.profile(d.published_records)
    contract = contracts.contract_columns(d.tables.schema_contract, "snapshot")
    return contracts.drift(observed, d.published, contract)


def schema_diff(spark: SparkSession, root: str) -> DataFrame:
    """Each published run's missing, added and mistyped columns."""
    return run_drift(FeedData(spark, root))


def contract_report(d: FeedData) -> DataFrame:
    """Per published run, and for the stored state, counts of drift and whether it passes."""
    runs = contracts.drift_summary(run_drift(d), d.published)
    state_contract = contracts.contract_columns(d.tables.schema_contract, "state")
    state_issues = contracts.table_drift(d.state, state_contract).select(
        F.lit(None).cast("bigint").alias("feed_id"), F.lit("state").alias("run_id"), "column_name", "issue"
    )
    state_row = d.spark.createDataFrame([(None, "state")], "feed_id bigint, run_id string")
    state = contracts.drift_summary(state_issues, state_row)
    return runs.unionByName(state)


def schema_enforce(spark: SparkSession, root: str) -> DataFrame:
    """Contract check of every published run and of the stored state.

    The report is returned as is; :func:`tidemark.operators.contracts.enforce`
    raises on it when a run must be stopped.
    """
    return contract_report(FeedData(spark, root)).select(*RUN_KEYS, "missing", "added", "mismatched", "passed")


# Fields a run may add without being refused.
ALLOWED_ADDITIONS = ("rating_hint",)


def evolution(d: FeedData, allowed=ALLOWED_ADDITIONS) -> DataFrame:
    """Per published run: accepted when its only drift is allowed added fields."""
    issues = run_drift(d)
    per_run = issues.groupBy(*RUN_KEYS).agg(
        F.count(F.when(F.col("issue").isin("missing", "type_mismatch"), 1)).alias("_bad"),
        F.array_sort(F.collect_list(F.when(F.col("issue") == "added", F.col("column_name")))).alias("_added"),
    )
    out = d.published.select(*RUN_KEYS).join(per_run, RUN_KEYS, "left")
    added = F.coalesce(F.col("_added"), F.array().cast("array<string>"))
    allowed_arr = F.array(*[F.lit(a) for a in allowed])
    accepted = (F.coalesce(F.col("_bad"), F.lit(0)) == 0) & (F.size(F.array_except(added, allowed_arr)) == 0)
    return out.select(*RUN_KEYS, accepted.alias("accepted"), added.alias("added_columns"))


def schema_evolution(spark: SparkSession, root: str) -> DataFrame:
    """Runs accepted with allowed added fields, and the fields they add."""
    return evolution(FeedData(spark, root))

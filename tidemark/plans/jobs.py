"""The daily stages as jobs that write their stores: bronze, silver, gold, and the three in order.

Every job takes the input folder and a work folder on shared storage. The
stores it writes are described in :mod:`tidemark.sources.store`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cdc, contracts, ingest
from tidemark.operators.aggregates import count_by
from tidemark.operators.snapshot import refused_records
from tidemark.plans import bronze_queries
from tidemark.plans.context import FeedData, LandedData
from tidemark.plans.gold_queries import GOLD_DIMENSIONS
from tidemark.plans.warehouse import Warehouse
from tidemark.schema import ACTIONS, STATE_COLUMNS, STATE_SCHEMA, STILL_DELETED
from tidemark.session import scratch_path
from tidemark.session import stored as stored_rows
from tidemark.sources import store
from tidemark.sources.bronze import RUN_KEYS, typed_records

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("total_count", T.LongType()),
    ]
)


# Bronze ---------------------------------------------------------------------


def bronze(d: FeedData, wh: Warehouse) -> DataFrame:
    """Land every run's counted pages and metadata unparsed, then publish finished runs.

    The recorded responses stand for the source. Pages already landed are
    skipped, so a restart never lands a page twice; the manifest is appended
    last and only with runs whose page loop ended. Returns the run summary.
    """
    store.land_pages(d.counted, wh.raw, d.run_prefix)
    # The manifest and the summary both need to know what the pages hold: the landed bodies are parsed once.
    d.health = stored_rows(d.spark, ingest.page_health(store.read_landed(d.spark, wh.raw, d.run_prefix)), "page-health")
    meta = ingest.run_metadata(d.tables.fetch_runs).where(F.col("meta_body").isNotNull())
    store.append_manifest(meta.select(*RUN_KEYS, "meta_body"), wh.metadata, RUN_KEYS)
    store.append_manifest(bronze_queries.manifest_rows(d), wh.manifest, RUN_KEYS)
    return bronze_queries.run_summary(d)


def bronze_job(spark: SparkSession, root: str) -> DataFrame:
    """Land pages and metadata, publish the run manifest, and report every run."""
    return bronze(FeedData(spark, root), Warehouse(scratch_path(spark, "warehouse")))


# Silver ---------------------------------------------------------------------


@dataclass
class SilverResult:
    state: DataFrame
    changed: bool
    version: int | None


def silver(d: FeedData, wh: Warehouse, base: DataFrame | None = None, strict: bool = False) -> SilverResult:
    """Merge each feed's latest published run into the state and store the new version.

    The state is ``base``, else the last version stored here, else the folder's
    stored state. A state whose columns differ from the state contract raises an
    error. Feeds whose latest run drifts from the snapshot contract keep their
    state, and their drifted columns are stored (with ``strict``, an error names
    them instead); refused records are quarantined. When no feed has a change the state is not
    rewritten. A version after the first is stored as its changed rows, beside
    what they do to the live counts. It is published only after it is fully written.
    """
    state = store.VersionedStore(d.spark, wh.silver, ["state"]).read() if base is None else base
    stored = base is None and state is not None
    state = d.state if state is None else state
    # The latest run's records feed the contract check, the quarantine and the merge: its pages are parsed once.
    d.latest_raw_records = stored_rows(d.spark, d.latest_raw_records, "records")
    # The state also names the feed of each row, which its contract doesn't list.
    contracts.enforce_table(state, contracts.contract_columns(d.tables.schema_contract, "state"), allowed=["feed_id"])
    contract = contracts.contract_columns(d.tables.schema_contract, "snapshot")
    drift = contracts.drift(contracts.profile(d.latest_raw_records), d.latest, contract)
    if strict:
        contracts.enforce(drift)
    drift = stored_rows(d.spark, drift, "drift")
    store.append_manifest(drift, wh.drift, [*RUN_KEYS, "column_name", "issue"])
    # One row per feed: stored once, as every later step reads it.
    checked = scratch_path(d.spark, "passing-runs")
    passing = contracts.drift_summary(drift, d.latest).where("passed")
    d.latest.join(passing.select(*RUN_KEYS), RUN_KEYS, "left_semi").write.parquet(checked)
    runs = d.spark.read.parquet(checked)
    snapshot = d.snapshot.join(runs.select("feed_id"), "feed_id", "left_semi")
    store.quarantine(refused_records(d.latest_records, runs.select(*RUN_KEYS)), d.latest, wh.quarantine)

    # The classified rows feed both the change gate and the new version. One stored as changes needs no other rows.
    actions = F.col("change_type").isin(*ACTIONS)
    rows = cdc.classified(snapshot, state, runs)
    rows = (rows.where(actions) if stored else rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        changed = rows.where(actions).limit(1).count() > 0
        versions = store.VersionedStore(d.spark, wh.silver, ["state"])
        if not changed:
            unchanged = state.select(*STATE_COLUMNS).withColumn("id", F.lower("id"))
            return SilverResult(unchanged, False, versions.current_version())
        if stored:
            v = versions.write_changes(cdc.changed_state(rows))
            log = store.CommitLog(d.spark, wh.movements)
            target = log.new_path(f"{v:06d}")
            cdc.movements(rows, GOLD_DIMENSIONS).write.parquet(target)
            log.commit(f"{v:06d}", target)
        else:
            v = versions.write(cdc.merge(snapshot, state, runs, rows))
    finally:
        rows.unpersist()
    return SilverResult(versions.read(v), True, v)


def silver_job(spark: SparkSession, root: str) -> DataFrame:
    """The next state after the contract check, merge and versioned write."""
    return silver(FeedData(spark, root), Warehouse(scratch_path(spark, "warehouse"))).state


# Gold -----------------------------------------------------------------------


def gold(state: DataFrame, wh: Warehouse) -> DataFrame:
    """Store live counts by state and by brewery type, each as its own table; read both back."""
    spark = state.sparkSession
    for dim in GOLD_DIMENSIONS:
        store.write_aggregate(count_by(state, [dim]), wh.gold(dim))
    parts = [
        store.read_aggregate(spark, wh.gold(dim)).select(
            F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("value"), "total_count"
        )
        for dim in GOLD_DIMENSIONS
    ]
    return parts[0].unionByName(parts[1])


def gold_job(spark: SparkSession, root: str) -> DataFrame:
    """Live counts of the stored state by state and by brewery type, stored and read back."""
    return gold(FeedData(spark, root).state, Warehouse(scratch_path(spark, "warehouse")))


# The day --------------------------------------------------------------------


@dataclass
class DayResult:
    runs: DataFrame
    changed: bool
    aggregates: DataFrame


def run_day(d: FeedData, wh: Warehouse) -> DayResult:
    """Bronze, then silver, then gold; an exception in a stage stops the later ones.

    Silver reads the pages and the manifest that bronze stored, and continues from the state that it
    stored last. Gold runs even when silver changed nothing; ``changed`` reports whether it did.
    """
    runs = bronze(d, wh)
    result = silver(LandedData(d, wh.raw, wh.manifest), wh)
    aggregates = gold(result.state, wh)
    return DayResult(runs, result.changed, aggregates)


def daily_run(spark: SparkSession, root: str) -> DataFrame:
    """The stored aggregates of the state after the day's bronze, silver and gold stages."""
    return run_day(FeedData(spark, root), Warehouse(scratch_path(spark, "warehouse"))).aggregates


def backfill(spark: SparkSession, root: str, wh: Warehouse) -> DataFrame:
    """The day's stages for every date with a published run, oldest first; returns every date's aggregates.

    A date's aggregates are committed under the date. A backfill that runs again repeats the last
    committed date, which changes nothing, and goes on with later ones.
    """
    log = store.CommitLog(spark, wh.daily_counts)
    last = log.last_name() or ""
    # One row per date ever fetched.
    dates = FeedData(spark, root).published.select(F.to_date("run_ts").alias("day")).where("day is not null").distinct()
    for day in sorted(row["day"] for row in dates.collect() if row["day"].isoformat() >= last):
        counts = run_day(FeedData(spark, root, day), wh).aggregates
        target = log.new_path(day.isoformat())
        counts.select(F.lit(day).alias("run_date"), "*").write.parquet(target)
        log.commit(day.isoformat(), target)
    paths = log.latest()
    schema = T.StructType([T.StructField("run_date", T.DateType()), *GOLD_SCHEMA.fields])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def daily_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Live counts after every date on record, each date continuing from the state of the one before."""
    return backfill(spark, root, Warehouse(scratch_path(spark, "warehouse")))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Refused records per feed, run and reason over all published runs, counted from the quarantine store."""
    from tidemark.plans.replay_queries import passing_runs

    d = FeedData(spark, root)
    d.keep_records()
    path = Warehouse(scratch_path(spark, "warehouse")).quarantine
    refused = refused_records(typed_records(d.published_records), passing_runs(d).select(*RUN_KEYS))
    store.quarantine(refused, d.published, path)
    return store.read_quarantine(spark, path).groupBy(*RUN_KEYS, "reason").agg(F.count(F.lit(1)).alias("records"))


def gold_skip_when_unchanged(spark: SparkSession, root: str) -> DataFrame:
    """Run silver, and store the aggregates only when it changed the state.

    Stored aggregates stay untouched when nothing changed.
    """
    d = FeedData(spark, root)
    wh = Warehouse(scratch_path(spark, "warehouse"))
    result = silver(d, wh)
    rows = None
    if result.changed:
        rows = gold(result.state, wh).count()
    return spark.createDataFrame(
        [(result.changed, result.changed, rows)], "changed boolean, gold_written boolean, rows bigint"
    )


# Sinks ----------------------------------------------------------------------


def partitioned_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole state, tombstones included, partitioned by state; read it back."""
    path = scratch_path(spark, "state-by-state")
    store.write_partitioned(FeedData(spark, root).state.select(*STATE_COLUMNS), path, ["state"])
    return store.read_partitioned(spark, path, STATE_SCHEMA, ["state"])


def partitioned_scan(spark: SparkSession, root: str) -> DataFrame:
    """Read a state store partitioned by state, with the partition column as stored."""
    return partitioned_sink(spark, root)


def location_partitioned_sink(spark: SparkSession, root: str) -> DataFrame:
    """Write the state partitioned by country, state and city; read it back intact."""
    path = scratch_path(spark, "state-by-location")
    cols = ["country", "state", "city"]
    store.write_partitioned(FeedData(spark, root).state.select(*STATE_COLUMNS), path, cols)
    return store.read_partitioned(spark, path, STATE_SCHEMA, cols)


def full_replace(spark: SparkSession, root: str) -> DataFrame:
    """Store the state as version 1 and the silver result as version 2; read the current version."""
    d = FeedData(spark, root)
    wh = Warehouse(scratch_path(spark, "warehouse"))
    versions = store.VersionedStore(spark, wh.silver, ["state"])
    versions.write(d.state.select(*STATE_COLUMNS))
    result = silver(d, wh, base=versions.read(1))
    if not result.changed:
        versions.write(result.state)
    return versions.read()


def aggregate_sink(spark: SparkSession, root: str) -> DataFrame:
    """Store the gold aggregates twice at fixed paths; the second write replaces the first."""
    wh = Warehouse(scratch_path(spark, "warehouse"))
    state = FeedData(spark, root).state
    gold(state, wh)
    return gold(state, wh)


def state_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    """First state of feeds with none: the earliest contract-passing published run's accepted keys."""
    from tidemark.operators.replay import applied_runs, run_snapshots
    from tidemark.plans.replay_queries import passing_runs

    d = FeedData(spark, root)
    new_feeds = d.tables.feeds.select("feed_id").join(d.state.select("feed_id").distinct(), "feed_id", "left_anti")
    runs = applied_runs(d.published.join(new_feeds, "feed_id", "left_semi"), passing_runs(d))
    first = runs.where(F.col("run_seq") == 1)
    snaps = run_snapshots(typed_records(d.published_records), first)
    return snaps.select(
        "id",
        "feed_id",
        *STATE_COLUMNS[2:-3],
        F.col("run_ts").alias("created_at"),
        F.col("run_ts").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
    )


def feed_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: runs, the published run, its records, completeness, contract and changes."""
    from tidemark.operators import history
    from tidemark.plans.replay_queries import history_of

    d = FeedData(spark, root)
    # The summary is read twice below; page bodies are shuffled and parsed for it once.
    summary = stored_rows(spark, bronze_queries.run_summary(d), "run-summary").withColumn("day", F.to_date("run_ts"))
    per_day = summary.groupBy("feed_id", "day").agg(
        F.countDistinct("run_id").cast("int").alias("runs"),
        F.max(F.when(F.col("published"), F.col("run_id"))).alias("published_run"),
    )
    h = history_of(spark, root, d=d)
    check = contracts.drift_summary(bronze_queries.run_drift(d), d.published)
    counted = (
        history.change_counts(h)
        .where(F.col("change_type") != STILL_DELETED)
        .groupBy(*RUN_KEYS)
        .agg(F.sum("rows").alias("_changes"))
    )
    # Applied runs that changed nothing report 0; runs never applied report NULL.
    changes = h.runs.select(*RUN_KEYS).join(counted, RUN_KEYS, "left").select(
        *RUN_KEYS, F.coalesce("_changes", F.lit(0)).cast("bigint").alias("changes")
    )
    run_cols = summary.select(F.col("feed_id"), F.col("run_id").alias("published_run"), "records", "complete")
    return (
        per_day.join(run_cols, ["feed_id", "published_run"], "left")
        .join(check.select("feed_id", F.col("run_id").alias("published_run"), F.col("passed").alias("contract_ok")),
              ["feed_id", "published_run"], "left")
        .join(changes.withColumnRenamed("run_id", "published_run"), ["feed_id", "published_run"], "left")
        .select("feed_id", "day", "runs", "published_run",
                F.when(F.col("published_run").isNotNull(), F.col("records")).alias("records"),
                F.when(F.col("published_run").isNotNull(), F.col("complete")).alias("complete"),
                "contract_ok", "changes")
    )

"""Replaying published runs into the state, oldest first, with every version stored.

Each feed's applied runs are numbered 1, 2, ... in run id order. Step ``k``
merges the k-th run of every feed into the state at once, so the number of
steps is the largest number of runs of one feed, not the number of runs.
Every step writes its state as a new version and a key-level change log, and
rereads the stored version, so lineage stays short and a stopped replay
resumes after the last stored step.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import cdc
from tidemark.operators.snapshot import accept_keys
from tidemark.schema import STATE_COLUMNS, STATE_SCHEMA, UNCHANGED, VALUE_COLUMNS, value_type
from tidemark.sources.bronze import RUN_KEYS, ordered_runs
from tidemark.sources.store import CommitLog, VersionedStore, append_manifest, read_manifest


CHANGE_SCHEMA = T.StructType(
    [T.StructField("feed_id", T.LongType()), T.StructField("id", T.StringType()),
     T.StructField("run_id", T.StringType()), T.StructField("change_type", T.StringType())]
    + [T.StructField(c, value_type(c)) for c in VALUE_COLUMNS]
    + [T.StructField("changed_at", T.TimestampNTZType()), T.StructField("is_deleted", T.BooleanType()),
       T.StructField("step", T.IntegerType())]
)


def applied_runs(published: DataFrame, passing: DataFrame | None = None, as_of=None) -> DataFrame:
    """Runs to replay: published, passing the contract, up to ``as_of``; numbered per feed."""
    runs = published
    if passing is not None:
        runs = runs.join(passing.select(*RUN_KEYS), RUN_KEYS, "left_semi")
    if as_of is not None:
        runs = runs.where(F.col("run_ts") <= F.lit(as_of).cast("timestamp_ntz"))
    return ordered_runs(runs.select(*RUN_KEYS, "run_ts"))


def run_snapshots(records: DataFrame, runs: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Accepted keys of every applied run, with the run's ``run_ts`` and ``run_seq``."""
    recs = records.join(runs.select(*RUN_KEYS, "run_seq"), RUN_KEYS)
    return accept_keys(recs, by=("feed_id", "run_id"), carry=("run_ts", "run_seq"), added=added)


APPLIED_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("run_ts", T.TimestampNTZType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


@dataclass
class Replay:
    """A replay folder: state versions, per-step change logs, and the manifest of applied runs.

    State version ``k`` is the state after step ``k``, stored as what the step
    changed; version 0 is the starting state. A run is recorded as applied only after its step's state
    version is published, so a stopped replay resumes at the first step not
    recorded, and a later call applies only runs that arrived since. A run that
    arrives after later runs of its feed takes the feed back to the version
    before those, and they are applied again after it.

    With ``added``, the state grows by these text columns: versions are stored with them from the first step on,
    and earlier ones are read with NULL in them.
    """

    spark: SparkSession
    root: str
    added: Sequence[str] = ()

    @property
    def states(self) -> VersionedStore:
        grown = T.StructType([*STATE_SCHEMA, *[T.StructField(name, T.StringType()) for name in self.added]])
        return VersionedStore(self.spark, f"{self.root}/state", ["feed_id"], grown)

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    @property
    def applied_path(self) -> str:
        return f"{self.root}/_applied"

    def applied(self) -> DataFrame:
        """``(feed_id, run_id, run_ts, step)`` of every applied run; the last step of a run applied again."""
        last = self._steps().groupBy(*RUN_KEYS, "run_ts").agg(F.max(F.struct("step", "passed")).alias("_last"))
        return last.where("_last.passed").select(*RUN_KEYS, "run_ts", "_last.step")

    def _steps(self) -> DataFrame:
        return read_manifest(self.spark, self.applied_path, APPLIED_SCHEMA)

    def with_repeats(self, due: DataFrame) -> DataFrame:
        """The runs that are due, and the applied runs that come after one of them in their feed."""
        first = due.groupBy("feed_id").agg(F.min("run_id").alias("_first"))
        later = self.applied().join(first, "feed_id").where(F.col("run_id") > F.col("_first"))
        return due.select(*RUN_KEYS, "run_ts").unionByName(later.select(*RUN_KEYS, "run_ts")).distinct()

    def _before(self, pending: DataFrame, done: int) -> DataFrame:
        """The state to apply ``pending`` to: each feed as it stood before any of these runs."""
        again = pending.join(self.applied().select(*RUN_KEYS, "step"), RUN_KEYS)
        back = {r["feed_id"]: r["step"] - 1 for r in again.groupBy("feed_id").agg(F.min("step").alias("step")).collect()}
        current = self.states.read(done)
        if not back:
            return current
        state = current.where(~F.col("feed_id").isin(*back))
        for version in sorted(set(back.values())):
            feeds = [feed for feed, step in back.items() if step == version]
            state = state.unionByName(self.states.read(version).where(F.col("feed_id").isin(*feeds)))
        return state

    def runs(self) -> DataFrame:
        return self.applied()

    def done_steps(self) -> int:
        return self._steps().agg(F.max("step")).collect()[0][0] or 0

    @property
    def change_log(self) -> CommitLog:
        return CommitLog(self.spark, self.changes_path)

    def changes(self) -> DataFrame:
        paths = self.change_log.latest()
        if not paths:
            return self.spark.createDataFrame([], CHANGE_SCHEMA)
        # Changes of a run that was applied again count from its last step only.
        log = self.spark.read.schema(CHANGE_SCHEMA).parquet(*paths)
        return log.join(self.applied().select(*RUN_KEYS, "step"), [*RUN_KEYS, "step"], "left_semi").select(*log.columns)

    def run(self, state: DataFrame, records: DataFrame, runs: DataFrame, again: bool = False) -> DataFrame:
        """Fold every run of ``runs`` not yet applied into the stored state; return the final state.

        ``records`` are typed records of published runs and ``runs`` is
        :func:`applied_runs`. Pending runs of a feed are applied in run id
        order, the k-th pending run of every feed in step ``done + k``. With
        ``again``, all of ``runs`` are applied, also those applied before; they
        must then hold every later applied run of their feeds (see
        :meth:`with_repeats`) and tell in ``passed`` whether a run is still to be
        applied: one that isn't is taken out of the state. ``runs`` may also have the
        columns ``gaps`` and ``given``, see :mod:`tidemark.operators.cdc`.
        """
        spark = self.spark
        done = self.done_steps()
        if done == 0 and self.states.current_version() is None:
            start = VersionedStore(spark, self.states.root, ["feed_id"])
            start.write(state.withColumn("id", F.lower("id")), version=0)
        details = [name for name in ("gaps", "given") if name in runs.columns]
        pending = runs.select(*RUN_KEYS, "run_ts", F.col("passed") if again else F.lit(True).alias("passed"), *details)
        if not again:
            pending = pending.join(self.applied().select(*RUN_KEYS), RUN_KEYS, "left_anti")
        batch = f"{self.root}/batches/{uuid.uuid4().hex[:12]}"
        ordered_runs(pending).write.parquet(f"{batch}/runs")
        pending = spark.read.parquet(f"{batch}/runs")
        steps = pending.agg(F.max("run_seq")).collect()[0][0] or 0
        current = self._before(pending, done)
        if steps == 0:
            return current.withColumn("id", F.lower("id")).select(*STATE_COLUMNS, *self.added)
        run_snapshots(records, pending.where("passed"), self.added).write.partitionBy("run_seq").parquet(f"{batch}/snapshots")
        schema = run_snapshots(records, pending, self.added).schema
        snapshots = spark.read.schema(schema).parquet(f"{batch}/snapshots")
        for k in range(1, steps + 1):
            step = done + k
            of_step = pending.where(F.col("run_seq") == k).select(*RUN_KEYS, "run_ts", F.lit(step).alias("step"), "passed", *details)
            step_runs = of_step.where("passed").select(*RUN_KEYS, "run_ts", *details)
            snap = snapshots.where(F.col("run_seq") == k)
            whole = again and k == 1  # the state may combine feeds of several versions
            # The classified rows feed both the change log and the new version; unchanged ones only a whole version.
            rows = cdc.classified(snap, current, step_runs, self.added)
            rows = (rows if whole else rows.where(F.col("change_type") != UNCHANGED)).persist(StorageLevel.MEMORY_AND_DISK)
            changes = cdc.key_changes(snap, current, step_runs, rows).withColumn("step", F.lit(step))
            name = f"step{step:06d}"
            target = self.change_log.new_path(name)
            changes.write.parquet(target)
            self.change_log.commit(name, target)
            if whole:
                self.states.write(cdc.merge(snap, current, step_runs, rows, self.added), version=step)
            else:
                self.states.write_changes(cdc.changed_state(rows, self.added), version=step)
            rows.unpersist()
            append_manifest(of_step.drop(*details), self.applied_path, RUN_KEYS, check=False)
            current = self.states.read(step)
        return current.withColumn("id", F.lower("id")).select(*STATE_COLUMNS, *self.added)

    def live_before(self) -> DataFrame:
        """Live rows of each feed just before each applied run, from the stored versions."""
        applied = self.applied()
        steps = applied.agg(F.max("step")).collect()[0][0] or 0
        parts = [
            self.states.read(step - 1)
            .where(F.col("deleted_at").isNull())
            .groupBy("feed_id")
            .agg(F.count(F.lit(1)).alias("live_before"))
            .withColumn("step", F.lit(step))
            for step in range(1, steps + 1)
        ]
        if not parts:
            return applied.select(*RUN_KEYS, F.lit(0).cast("bigint").alias("live_before"))
        live = parts[0]
        for p in parts[1:]:
            live = live.unionByName(p)
        return applied.join(live, ["feed_id", "step"], "left").select(
            *RUN_KEYS, F.coalesce("live_before", F.lit(0)).cast("bigint").alias("live_before")
        )


def change_counts(changes: DataFrame) -> DataFrame:
    """Rows per ``(feed_id, run_id, change_type)`` of the change logs."""
    return changes.groupBy("feed_id", "run_id", "change_type").agg(F.count(F.lit(1)).alias("rows"))


def churn(changes: DataFrame, live_before: DataFrame, runs: DataFrame) -> DataFrame:
    """Per applied run: live rows before it, its four action counts and their ratio to the live rows."""
    counts = changes.groupBy(*RUN_KEYS).pivot("change_type", ["insert", "update", "delete", "reinstate"]).agg(
        F.count(F.lit(1))
    )
    out = (
        runs.select(*RUN_KEYS, "run_ts")
        .join(live_before.select(*RUN_KEYS, "live_before"), RUN_KEYS, "left")
        .join(counts, RUN_KEYS, "left")
        .fillna(0, ["live_before", "insert", "update", "delete", "reinstate"])
    )
    total = F.col("insert") + F.col("update") + F.col("delete") + F.col("reinstate")
    return out.select(
        *RUN_KEYS,
        F.to_date("run_ts").alias("run_date"),
        F.col("live_before").cast("bigint").alias("live_before"),
        F.col("insert").cast("bigint").alias("inserts"),
        F.col("update").cast("bigint").alias("updates"),
        F.col("delete").cast("bigint").alias("deletes"),
        F.col("reinstate").cast("bigint").alias("reinstates"),
        F.when(F.col("live_before") > 0, total / F.col("live_before")).alias("churn_rate"),
    )


def flapping(changes: DataFrame) -> DataFrame:
    """Keys soft-deleted and brought back during the replay, with counts and the last such change."""
    moves = changes.where(F.col("change_type").isin("delete", "reinstate"))
    per_key = moves.groupBy("feed_id", "id").agg(
        F.count(F.when(F.col("change_type") == "delete", 1)).cast("int").alias("deletes"),
        F.count(F.when(F.col("change_type") == "reinstate", 1)).cast("int").alias("reinstates"),
        F.max("changed_at").alias("last_change_at"),
    )
    return per_key.where(F.col("reinstates") > 0)


def versions(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every key as a validity interval.

    The first version of a key starts at its stored ``updated_at`` with its
    stored values; each applied change opens a new version at the run time and
    closes the previous one. The window holds one key's versions (at most one
    per run plus one), so it stays small.
    """
    first = (
        state.where(F.col("id").isNotNull())
        .groupBy("feed_id", F.lower("id").alias("id"))
        .agg(F.min(F.struct(*VALUE_COLUMNS, "updated_at", "deleted_at")).alias("_v"))
        .select(
            "feed_id",
            "id",
            F.lit(0).alias("step"),
            F.col("_v.updated_at").alias("valid_from"),
            F.col("_v.deleted_at").isNotNull().alias("is_deleted"),
            *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS],
        )
    )
    later = changes.where(F.col("change_type").isin("insert", "update", "delete", "reinstate")).select(
        "feed_id", "id", "step", F.col("changed_at").alias("valid_from"), "is_deleted", *VALUE_COLUMNS
    )
    all_versions = first.unionByName(later)
    w = Window.partitionBy("feed_id", "id").orderBy("step")
    return all_versions.withColumn("valid_to", F.lead("valid_from").over(w)).select(
        "feed_id", "id", "valid_from", "valid_to", "is_deleted", *VALUE_COLUMNS
    )


def lifetimes(snapshots: DataFrame, runs: DataFrame) -> DataFrame:
    """Each key's first and last sighting over the applied runs, runs present and gaps between."""
    per_key = snapshots.groupBy("feed_id", "id").agg(
        F.min("run_ts").alias("first_seen"),
        F.max("run_ts").alias("last_seen"),
        F.min("run_seq").alias("_first"),
        F.max("run_seq").alias("_last"),
        F.count(F.lit(1)).alias("runs_present"),
    )
    return per_key.select(
        "feed_id",
        "id",
        "first_seen",
        "last_seen",
        F.col("runs_present").cast("int").alias("runs_present"),
        (F.col("_last") - F.col("_first") + 1 - F.col("runs_present")).cast("int").alias("gaps"),
    )

"""Change data capture from full snapshots, with soft deletes.

``snapshot`` is one row per accepted key of each feed's run to apply:
``feed_id, id, run_id, run_ts`` and the fifteen value columns. ``state`` is
the stored table (``STATE_COLUMNS``). ``runs`` names, per feed, the run being
applied (``feed_id, run_id, run_ts``); state rows of other feeds are left as
they are.

The change of a key follows from which side holds it:

======== ============ ============= ===============
snapshot state        values differ change_type
======== ============ ============= ===============
yes      no           -             insert
yes      live         no            unchanged
yes      live         yes           update
yes      tombstone    either        reinstate
no       live         -             delete
no       tombstone    -             still_deleted
======== ============ ============= ===============

State ids are compared lower-cased; rows with a NULL id never match and pass
through unchanged. A key stored twice is tombstoned only if every copy is (so
after a merge the live keys are exactly the snapshot's), and counts as changed
only if every copy differs from the snapshot.

``runs`` may tell two more things about each run. ``gaps`` lists the key ranges
that its lost pages may have held; live keys absent from the run but inside such
a range are unchanged, not deleted. ``given`` lists which of the ``added``
columns (value columns beyond the fifteen) the run's records have; the others
keep their stored values.

The plan stacks snapshot rows and state rows and evaluates one window per
``(feed_id, key)``: each side is shuffled once, by key, and the snapshot is
computed once. Key-level results group on that same partitioning, so no
further shuffle happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import changed_columns, values_differ
from tidemark.schema import (
    ACTIONS,
    DELETE,
    INSERT,
    REINSTATE,
    STATE_COLUMNS,
    STILL_DELETED,
    UNCHANGED,
    UPDATE,
    VALUE_COLUMNS,
)

JOIN_KEYS = ["feed_id", "_key"]
MOVEMENTS = ["opened", "closed", "moved_in", "moved_out"]


def _snapshot_side(snapshot: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    return snapshot.select(
        "feed_id",
        F.col("id").alias("_key"),
        F.col("run_id").alias("_run_id"),
        F.col("run_ts").alias("_run_ts"),
        F.struct(*VALUE_COLUMNS, *added).alias("_b"),
        F.lit(True).alias("_is_b"),
    )


def _state_side(state: DataFrame, runs: DataFrame) -> DataFrame:
    """State rows with a key, of feeds that have a run to apply, carrying that run.

    ``runs`` holds one row per feed; Spark broadcasts it when its measured
    size is small and shuffles it otherwise.
    """
    details = [F.col(c).alias(f"_{c}") for c in ("gaps", "given") if c in runs.columns]
    applied = runs.select("feed_id", F.col("run_id").alias("_run_id"), F.col("run_ts").alias("_run_ts"), *details)
    rows = (
        state.where(F.col("id").isNotNull())
        .join(applied, "feed_id")
        .withColumn("_key", F.lower("id"))
        .withColumn("_is_b", F.lit(False))
    )
    if "gaps" in runs.columns:  # told here, so that the ranges aren't shuffled with every row
        rows = rows.withColumn("_in_gap", F.exists("_gaps", _inside)).drop("_gaps")
    return rows


def _inside(gap: Column) -> Column:
    """Whether a row's key lies between the ends of a gap; an end that is NULL is open."""
    key = F.col("_key")
    return (gap["low"].isNull() | (key > gap["low"])) & (gap["high"].isNull() | (key < gap["high"]))


def _untouched_state(state: DataFrame, runs: DataFrame) -> DataFrame:
    """State rows no run touches: NULL ids, and rows of feeds without a run to apply."""
    feeds = runs.select("feed_id").distinct()
    other_feeds = state.where(F.col("id").isNotNull()).join(feeds, "feed_id", "left_anti")
    return other_feeds.unionByName(state.where(F.col("id").isNull()))


def classified(snapshot: DataFrame, state: DataFrame, runs: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """Snapshot rows and state rows of every key, side by side, with the key's change.

    Both sides are stacked and one window per ``(feed_id, key)`` gives every
    row its key's snapshot values (``_b``), whether the key has state rows,
    whether any copy is tombstoned and whether every copy differs. Each side
    is shuffled once and the snapshot is evaluated once.

    State rows (``_is_b`` false) carry ``change_type`` of their key; snapshot
    rows carry 'insert' when the key has no state row and NULL otherwise.
    """
    b = _snapshot_side(snapshot, added)
    s = _state_side(state, runs).repartition(*JOIN_KEYS)
    rows = b.unionByName(s, allowMissingColumns=True)
    rows = rows.withColumn("_stored_deleted", F.when(~F.col("_is_b"), F.col("deleted_at").isNotNull()))
    # One ordered spec (snapshot row first) and two passes serve every key-level value: Spark sorts once, and buffers a
    # key's rows once for all values of a pass.
    in_order = Window.partitionBy(*JOIN_KEYS).orderBy(F.col("_is_b").desc())
    key = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumns(
        {
            "_snap": F.first("_b", ignorenulls=True).over(key),
            "_has_state": F.max(~F.col("_is_b")).over(key),
            "state_deleted": F.min("_stored_deleted").over(key),
            "_any_deleted": F.max("_stored_deleted").over(key),
            "_key_row": F.row_number().over(in_order) == 1,
        }
    ).drop("_stored_deleted")
    in_snapshot = F.col("_snap").isNotNull()
    # Values are compared as one struct, which costs far less than fifteen comparisons that are added up.
    given = F.struct(*[_snapshot_value(c, added).alias(c) for c in [*VALUE_COLUMNS, *added]]) if added else F.col("_snap")
    differs = F.when(~F.col("_is_b") & in_snapshot, ~given.eqNullSafe(F.struct(*VALUE_COLUMNS, *added)))
    rows = rows.withColumn("_differs", differs).withColumn("key_changed", F.min("_differs").over(key)).drop("_differs")
    in_gap = F.col("_in_gap") if "gaps" in runs.columns else F.lit(False)
    state_change = _change_type(in_snapshot, F.col("state_deleted"), F.col("key_changed"), in_gap)
    return (
        rows.withColumn(
            "change_type",
            F.when(~F.col("_is_b"), state_change).when(~F.col("_has_state"), F.lit(INSERT)),
        )
        .withColumn(
            "_key_change",
            F.when(F.col("_is_b") & ~F.col("_has_state"), F.lit(INSERT)).otherwise(state_change),
        )
        .withColumn("_in_snapshot", in_snapshot)
    )


def aligned_rows(snapshot: DataFrame, state: DataFrame, runs: DataFrame) -> DataFrame:
    """State rows of feeds with a run, each with its key's snapshot values and change type.

    ``changed_columns`` tells how many values differ from the snapshot's; it is NULL for keys that the snapshot lacks.
    """
    rows = classified(snapshot, state, runs).where(~F.col("_is_b"))
    count = changed_columns((F.col(f"_snap.{c}"), F.col(c)) for c in VALUE_COLUMNS)
    return rows.withColumn("changed_columns", F.when(F.col("_in_snapshot"), count))


def _snapshot_value(column: str, added: Sequence[str]) -> Column:
    """The snapshot's value of a row's key; the row's own one for an added column that the run doesn't give."""
    value = F.col(f"_snap.{column}")
    if column not in added:
        return value
    return F.when(F.col("_is_b") | F.array_contains("_given", column), value).otherwise(F.col(column))


def _change_type(in_snapshot: Column, deleted: Column, changed: Column, in_gap: Column) -> Column:
    return (
        F.when(in_snapshot & deleted, F.lit(REINSTATE))
        .when(in_snapshot & changed, F.lit(UPDATE))
        .when(in_snapshot, F.lit(UNCHANGED))
        .when(deleted, F.lit(STILL_DELETED))
        .when(in_gap, F.lit(UNCHANGED))
        .otherwise(F.lit(DELETE))
    )


def diff(snapshot: DataFrame, state: DataFrame, runs: DataFrame, keep_unchanged: bool = False) -> DataFrame:
    """The change set: one row per key needing attention.

    Columns: ``feed_id, id, change_type, run_id, run_ts``, the fifteen snapshot
    values (NULL when the key is absent from the snapshot) and
    ``state_deleted`` (whether some stored copy is tombstoned; NULL for new keys). Unchanged keys are left out unless
    ``keep_unchanged``. One row per key is picked from the classified rows
    (its snapshot row, else its first state row), so no further grouping runs.
    """
    keyed = (
        classified(snapshot, state, runs)
        .where("_key_row")
        .select(
            *JOIN_KEYS, F.col("_key_change").alias("change_type"), "_run_id", "_run_ts",
            F.col("_any_deleted").alias("state_deleted"), "_snap",
        )
        .withColumnRenamed("_run_id", "run_id")
        .withColumnRenamed("_run_ts", "run_ts")
    )
    if not keep_unchanged:
        keyed = keyed.where(F.col("change_type") != UNCHANGED)
    return keyed.select(
        "feed_id",
        F.col("_key").alias("id"),
        "change_type",
        "run_id",
        "run_ts",
        F.when(F.col("change_type") != INSERT, F.col("state_deleted")).alias("state_deleted"),
        *[F.col(f"_snap.{c}").alias(c) for c in VALUE_COLUMNS],
    )


def _next_row(ct: Column, added: Sequence[str] = ()) -> list[Column]:
    """Next-state columns of one classified row (a state row, or a snapshot row of a new key)."""
    is_b = F.col("_is_b")
    takes_snapshot = is_b | ct.isin(UPDATE, REINSTATE)
    ts = F.col("_run_ts")
    values = {c: F.when(takes_snapshot, _snapshot_value(c, added)).otherwise(F.col(c)).alias(c) for c in [*VALUE_COLUMNS, *added]}
    touched = ct.isin(UPDATE, REINSTATE, DELETE)
    return [
        F.col("_key").alias("id"),
        F.col("feed_id"),
        *[values[c] for c in VALUE_COLUMNS],
        F.when(is_b, ts).otherwise(F.col("created_at")).alias("created_at"),
        F.when(is_b | touched, ts).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(is_b | (ct == REINSTATE), F.lit(None).cast("timestamp_ntz"))
        .when(ct == DELETE, ts)
        .otherwise(F.col("deleted_at"))
        .alias("deleted_at"),
        *[values[c] for c in added],
    ]


def insert_rows(snapshot: DataFrame, state: DataFrame, runs: DataFrame) -> DataFrame:
    """New keys as state rows, created and updated at the run time."""
    rows = classified(snapshot, state, runs).where(F.col("change_type") == INSERT)
    return rows.select(*_next_row(F.col("change_type")))


def changed_rows(snapshot: DataFrame, state: DataFrame, runs: DataFrame, change_type: str) -> DataFrame:
    """Rows of one change type, as they read after the change (ids lower-cased)."""
    rows = classified(snapshot, state, runs).where(F.col("change_type") == change_type)
    return rows.select(*_next_row(F.col("change_type")))


def merge(
    snapshot: DataFrame, state: DataFrame, runs: DataFrame, rows: DataFrame | None = None, added: Sequence[str] = ()
) -> DataFrame:
    """The next state: every state row, changed as its key requires, plus new keys.

    One projection of the classified rows (pass ``rows`` when they are
    already computed); snapshot rows of keys already in the state drop out.
    Ids are written lower-cased; rows of feeds without a run pass through
    otherwise unchanged.
    """
    rows = classified(snapshot, state, runs, added) if rows is None else rows
    rows = rows.where(F.col("change_type").isNotNull())
    untouched = _untouched_state(state, runs).withColumn("id", F.lower("id")).select(*STATE_COLUMNS, *added)
    return rows.select(*_next_row(F.col("change_type"), added)).unionByName(untouched)


def changed_state(rows: DataFrame, added: Sequence[str] = ()) -> DataFrame:
    """All rows of the keys that a merge changes, as they read afterwards; ``rows`` are classified."""
    return rows.where(F.col("change_type").isin(*ACTIONS)).select(*_next_row(F.col("change_type"), added))


def movements(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """What a merge does to the live counts of each value of ``dimensions``; ``rows`` are classified.

    Returns dimension, value, opened (rows live only after the merge), closed (live only before), and moved_in and
    moved_out (live rows that changed to or from the value). Only changed rows are counted.
    """
    before = F.struct(*[F.col(name) for name in dimensions], (~F.col("_is_b") & F.col("deleted_at").isNull()).alias("live"))
    after = rows.where(F.col("change_type").isin(*ACTIONS)).select(before.alias("before"), *_next_row(F.col("change_type")))
    was, now = F.col("before.live"), F.col("deleted_at").isNull()
    steps = []
    for name in dimensions:
        old, new = F.col(f"before.{name}"), F.col(name)
        moved = was & now & values_differ(new, old)
        flags = [(old, F.lit(False), was & ~now, F.lit(False), moved), (new, now & ~was, F.lit(False), moved, F.lit(False))]
        for value, *counted in flags:
            parts = [flag.cast("long").alias(kind) for flag, kind in zip(counted, MOVEMENTS)]
            steps.append(F.struct(F.lit(name).alias("dimension"), value.alias("value"), *parts))
    steps = after.select(F.explode(F.array(*steps)).alias("step")).select("step.*")
    sums = steps.groupBy("dimension", "value").agg(*[F.sum(kind).alias(kind) for kind in MOVEMENTS])
    return sums.where(" + ".join(MOVEMENTS) + " > 0")


def key_changes(snapshot: DataFrame, state: DataFrame, runs: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Key-level change log of one merge: each key's change and its values after it.

    Unchanged keys are left out; still_deleted keys are kept with their stored
    values. ``changed_at`` is the key's ``updated_at`` after the change.
    """
    rows = classified(snapshot, state, runs) if rows is None else rows
    rows = rows.where(
        F.col("change_type").isNotNull() & (F.col("change_type") != UNCHANGED)
    )
    after = rows.select("change_type", "_run_id", *_next_row(F.col("change_type")))
    keyed = after.groupBy("feed_id", "id").agg(
        F.first("change_type").alias("change_type"),
        F.first("_run_id").alias("run_id"),
        F.min(F.struct(*VALUE_COLUMNS, "updated_at", "deleted_at")).alias("_v"),
    )
    return keyed.select(
        "feed_id",
        "id",
        "run_id",
        "change_type",
        *[F.col(f"_v.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("_v.updated_at").alias("changed_at"),
        F.col("_v.deleted_at").isNotNull().alias("is_deleted"),
    )


def update_values(snapshot: DataFrame, state: DataFrame) -> DataFrame:
    """Every state row whose lower-cased id is a snapshot key takes the snapshot's values.

    A NULL in the snapshot wins over a stored value. All other columns and all
    other rows are unchanged; no row is added or dropped.
    """
    b = _snapshot_side(snapshot).select(*JOIN_KEYS, "_b")
    keyed = state.where(F.col("id").isNotNull()).withColumn("_key", F.lower("id"))
    joined = keyed.join(b, JOIN_KEYS, "left")
    hit = F.col("_b").isNotNull()
    out = joined.select(
        "id",
        "feed_id",
        *[F.when(hit, F.col(f"_b.{c}")).otherwise(F.col(c)).alias(c) for c in VALUE_COLUMNS],
        *STATE_COLUMNS[-3:],
    )
    return out.unionByName(state.where(F.col("id").isNull()).select(*STATE_COLUMNS))

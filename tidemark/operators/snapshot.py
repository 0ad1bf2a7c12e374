"""Accepting a snapshot's keys.

A record's key is its id trimmed and lower-cased. Records with a NULL or
malformed key are rejected, and so are keys whose copies within one run
disagree on any contract value. Equal copies collapse to one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_uuid
from tidemark.schema import VALUE_COLUMNS
from tidemark.session import stored


def key_groups(
    records: DataFrame, by: Sequence[str] = ("feed_id", "run_id"), carry: Sequence[str] = (), added: Sequence[str] = ()
) -> DataFrame:
    """One row per well-formed key with its copy count and whether the copies agree.

    The least and greatest value structs are a plain aggregate, so copies of a
    hot key collapse map-side before the shuffle; the copies agree when the two
    are equal (NULL equal to NULL).
    """
    valid = records.where(F.col("key").isNotNull() & is_uuid("key"))
    vals = F.struct(*VALUE_COLUMNS, *added)
    carried = [F.max(c).alias(c) for c in carry if c not in by]
    return (
        valid.groupBy(*by, "key")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(vals).alias("_lo"), F.max(vals).alias("_hi"), *carried)
        .withColumn("agree", F.col("_lo").eqNullSafe(F.col("_hi")))
    )


def accept_keys(
    records: DataFrame, by: Sequence[str] = ("feed_id", "run_id"), carry: Sequence[str] = (), added: Sequence[str] = ()
) -> DataFrame:
    """Accepted snapshot: one row per accepted key, ``id`` being the normalised key.

    ``by`` names the grouping (normally feed and run); ``carry`` names columns
    that are constant within a group and are kept. Columns in ``added`` are
    compared and kept like the fifteen value columns.
    """
    groups = key_groups(records, by, carry, added)
    keep = [*by, *[c for c in carry if c not in by]]
    return groups.where("agree").select(
        *keep, F.col("key").alias("id"), *[F.col(f"_lo.{c}").alias(c) for c in [*VALUE_COLUMNS, *added]], "copies"
    )


def refused_records(records: DataFrame, passing: DataFrame) -> DataFrame:
    """Every record the merge leaves out, with its ``reason``.

    All records of a run that isn't in ``passing`` are refused for 'contract'; in other runs the
    reasons are those of :func:`rejected_records`.
    """
    by = ["feed_id", "run_id"]
    drifted = records.join(passing, by, "left_anti").withColumn("reason", F.lit("contract"))
    return rejected_records(records.join(passing, by, "left_semi")).unionByName(drifted)


def rejected_records(records: DataFrame, by: Sequence[str] = ("feed_id", "run_id")) -> DataFrame:
    """Every rejected record with its ``reason``: 'null', 'malformed' or 'conflict'.

    Only keys that a run holds more than once can conflict. They are few and written first, so the values of all
    other records are neither read nor shuffled.
    """
    basic = records.withColumn(
        "reason",
        F.when(F.col("id").isNull(), F.lit("null")).when(~is_uuid("key"), F.lit("malformed")),
    )
    counts = records.where(is_uuid("key")).groupBy(*by, "key").agg(F.count(F.lit(1)).alias("copies"))
    repeated = stored(records.sparkSession, counts.where("copies > 1").drop("copies"), "repeated-keys")
    groups = key_groups(records.join(repeated, [*by, "key"], "left_semi"), by)
    conflicts = stored(records.sparkSession, groups.where(~F.col("agree")).select(*by, "key"), "conflicts")
    flagged = basic.join(conflicts.withColumn("_conflict", F.lit(True)), [*by, "key"], "left")
    return flagged.withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_conflict"), F.lit("conflict")))
    ).where(F.col("reason").isNotNull()).drop("_conflict")

"""What a corrected state changes for the keys of the state it replaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schema import VALUE_COLUMNS


def _status(live: Column) -> Column:
    return F.when(live.isNull(), "absent").when(live, "live").otherwise("deleted")


def corrected_keys(merged: DataFrame, corrected: DataFrame) -> DataFrame:
    """One row per key whose status or values differ between two states.

    A key is 'live' if any of its rows is, 'deleted' if all are tombstones, else 'absent'. Its values differ if some
    combination of the fifteen value columns occurs in one state only. Audit stamps don't count, and rows without
    an id are left out. Equal rows of a key collapse before the shuffle, so many copies cost little.
    """
    key = ["feed_id", F.lower("id").alias("id"), F.struct(*VALUE_COLUMNS).alias("values")]
    live = F.col("deleted_at").isNull()
    unknown = F.lit(None).cast("boolean")
    rows = merged.select(*key, live.alias("was_live"), unknown.alias("is_live")).unionByName(
        corrected.select(*key, unknown.alias("was_live"), live.alias("is_live"))
    )
    sides = [F.max(side).alias(side) for side in ("was_live", "is_live")]
    values = rows.where(F.col("id").isNotNull()).groupBy("feed_id", "id", "values").agg(*sides)
    one_sided = F.col("was_live").isNull() | F.col("is_live").isNull()
    keys = values.withColumn("one_sided", one_sided).groupBy("feed_id", "id").agg(*sides, F.max("one_sided").alias("values_changed"))
    out = keys.select(
        "feed_id", "id", _status(F.col("was_live")).alias("merged_status"), _status(F.col("is_live")).alias("corrected_status"),
        "values_changed",
    )
    return out.where(F.col("values_changed") | (F.col("merged_status") != F.col("corrected_status")))

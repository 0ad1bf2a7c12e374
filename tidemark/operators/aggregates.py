"""Counts of live rows, the published aggregates and their display order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def active(state: DataFrame) -> DataFrame:
    """Live rows: tombstones (``deleted_at`` set) hidden. The filter reaches the Parquet scan."""
    return state.where(F.col("deleted_at").isNull())


def count_by(state: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Live rows per distinct value of ``dims``; NULL is a group, repeats count.

    A partial count runs before the shuffle, so a hot value sends one row per
    task, not its rows.
    """
    return active(state).groupBy(*dims).agg(F.count(F.lit(1)).alias("total_count"))


def dimension_counts(state: DataFrame, dims: Sequence[str] = ("state", "brewery_type")) -> DataFrame:
    """``(dimension, value, total_count)`` for each single-column dimension.

    One scan feeds every dimension: each live row is expanded into one
    ``(dimension, value)`` pair per dimension before a single aggregation.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dims])
    )
    return (
        active(state)
        .select(pairs.alias("p"))
        .groupBy(F.col("p.dimension").alias("dimension"), F.col("p.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("total_count"))
    )


def ranked(report: DataFrame, by: str = "dimension", value: str = "value") -> DataFrame:
    """Adds ``rank``: 1-based position within ``by`` by binary text order of ``value``, NULL last.

    Each window partition is one dimension's groups, which are already
    aggregated, so it holds at most one row per distinct value.
    """
    w = Window.partitionBy(by).orderBy(F.col(value).asc_nulls_last())
    return report.withColumn("rank", F.row_number().over(w))


def ordered(report: DataFrame, by: str = "dimension", value: str = "value") -> DataFrame:
    """The report sorted for display: by dimension, then value ascending with NULL last."""
    return report.orderBy(F.col(by), F.col(value).asc_nulls_last())

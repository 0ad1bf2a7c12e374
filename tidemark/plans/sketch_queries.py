"""Approximate and sampled reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sketches
from tidemark.plans.context import FeedData
from tidemark.schema import STATE_COLUMNS
from tidemark.sources.bronze import typed_records


def approx_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys each feed has shown across its published runs; 0 for runs without a valid key."""
    d = FeedData(spark, root)
    found = sketches.distinct_keys(typed_records(d.published_records))
    keys = F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys")
    return d.published.select("feed_id").distinct().join(found, "feed_id", "left").select("feed_id", keys)


def approx_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated p50, p95 and p99 response times of successful requests per feed."""
    return sketches.latency_quantiles(FeedData(spark, root).tables.fetch_attempts)


def approx_top_states(spark: SparkSession, root: str) -> DataFrame:
    """States holding at least 1% of live stored rows, with their counts."""
    return sketches.heavy_states(FeedData(spark, root).state)


def sample_audit(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 1% sample of live stored rows for manual review."""
    return sketches.audit_sample(FeedData(spark, root).state).select(*STATE_COLUMNS)

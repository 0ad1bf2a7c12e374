"""Approximate and sampled views: distinct keys, latency quantiles, heavy-hitter states, audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import is_uuid
from tidemark.operators.aggregates import active

# HLL sketch size (2^14 buckets): about 0.8% relative standard error.
HLL_LG_K = 14


def distinct_keys(records: DataFrame) -> DataFrame:
    """Estimated distinct well-formed keys per feed over all given runs.

    One HLL sketch per run is built with partial aggregation and the run
    sketches are unioned per feed, so a feed's keys never meet in one task.
    Small sets are held as exact coupon lists by the sketch.
    """
    keys = records.where(F.col("key").isNotNull() & is_uuid("key"))
    per_run = keys.groupBy("feed_id", "run_id").agg(F.hll_sketch_agg("key", HLL_LG_K).alias("sketch"))
    return per_run.groupBy("feed_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("distinct_keys")
    )


def latency_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 95th and 99th percentile ``elapsed_ms`` of successful requests per feed.

    ``percentile_approx`` keeps a bounded summary per task and merges them; the
    rank error is at most 1 / ``accuracy`` of the row count.
    """
    ok = attempts.where((F.col("http_status") == 200) & F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return ok.groupBy("feed_id").agg(q.alias("q")).select(
        "feed_id",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_states(state: DataFrame, share: float = 0.01) -> DataFrame:
    """States holding at least ``share`` of live rows, with their counts.

    Counting is a partial aggregate, so a hot state costs one row per task.
    The live row count is one number, computed first and used as a literal.
    """
    live = active(state)
    n = live.agg(F.count(F.lit(1))).collect()[0][0]
    counts = live.groupBy("state").agg(F.count(F.lit(1)).alias("estimated_count"))
    return counts.where(F.col("estimated_count") >= F.lit(n * share)).select(
        "state", F.col("estimated_count").cast("bigint")
    )


# Seed of the audit sample; changing it draws a different sample.
AUDIT_SEED = 20260601


def audit_sample(state: DataFrame, fraction: float = 0.01, seed: int = AUDIT_SEED) -> DataFrame:
    """Live rows kept with probability ``fraction``, decided only by the id and the seed.

    Reruns keep the same ids, and rows sharing an id are kept or dropped together.
    """
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(buckets))
    return active(state).where(draw < F.lit(int(fraction * buckets)))

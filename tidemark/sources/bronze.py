"""The raw layer: fetch runs, landed pages and the records inside them.

A run is published once its page loop ended (some fetch session of it has
``ended_at``). A page may land more than once (a resumed run, a repeat); the
copy that landed last is the one that counts. Page bodies stay unparsed text
until a later stage parses them, one JSON array of listing objects per page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import normalize_key, parse_run_id
from tidemark.schema import DOUBLE_COLUMNS, RECORD_FIELDS
from tidemark.session import stored
from tidemark.sources.page_json import parse_pages

RUN_KEYS = ["feed_id", "run_id"]
PAGE_KEYS = ["feed_id", "run_id", "page"]


def run_sessions(fetch_runs: DataFrame) -> DataFrame:
    """One row per run: its sessions folded, with ``run_ts`` and publication state.

    ``committed_at`` is the latest end of any session, NULL while no session
    finished its page loop; ``published`` tells whether one did.
    """
    return (
        fetch_runs.groupBy(*RUN_KEYS)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("committed_at"),
        )
        .withColumn("run_ts", parse_run_id("run_id"))
        .withColumn("published", F.col("committed_at").isNotNull())
    )


def published_runs(fetch_runs: DataFrame) -> DataFrame:
    """``(feed_id, run_id, run_ts, committed_at)`` of every published run."""
    return (
        run_sessions(fetch_runs)
        .where("published")
        .select(*RUN_KEYS, "run_ts", "committed_at")
    )


def latest_runs(published: DataFrame) -> DataFrame:
    """The latest published run of each feed (greatest run id; its text sorts in time order)."""
    return published.groupBy("feed_id").agg(F.max("run_id").alias("run_id")).join(
        published, RUN_KEYS
    )


def ordered_runs(published: DataFrame) -> DataFrame:
    """Published runs numbered 1, 2, ... per feed in run id order, as ``run_seq``.

    The window is partitioned by feed and holds one row per run, so it stays
    small however large the feeds are.
    """
    w = Window.partitionBy("feed_id").orderBy("run_id")
    return published.withColumn("run_seq", F.row_number().over(w))


def counted_pages(raw_pages: DataFrame) -> DataFrame:
    """The copy of each ``(feed_id, run_id, page)`` that landed last.

    Ties on ``landed_at`` (exact repeats) are broken by request time and then
    by the body itself, so the choice is deterministic. ``max`` over a struct
    is a plain aggregate: repeats collapse map-side before the shuffle.
    """
    best = F.max(F.struct("landed_at", "requested_at", "body")).alias("best")
    return raw_pages.groupBy(*PAGE_KEYS).agg(best).select(
        *PAGE_KEYS,
        F.col("best.landed_at").alias("landed_at"),
        F.col("best.requested_at").alias("requested_at"),
        F.col("best.body").alias("body"),
    )


def counted_in_place(raw_pages: DataFrame) -> DataFrame:
    """:func:`counted_pages` of a stored table, without shuffling the bodies of pages that landed only once.

    Nearly all pages did. The keys of the others are written first, so that Spark knows how few they are and
    broadcasts them; where they are many, it shuffles.
    """
    spark = raw_pages.sparkSession
    pages = raw_pages.select(*PAGE_KEYS, "landed_at", "requested_at", "body")
    copies = pages.groupBy(*PAGE_KEYS).agg(F.count(F.lit(1)).alias("copies"))
    repeated = stored(spark, copies.where("copies > 1").select(*PAGE_KEYS), "repeated-pages").alias("r")
    same = F.expr(" and ".join(f"l.{key} <=> r.{key}" for key in PAGE_KEYS))
    once, more = (pages.alias("l").join(repeated, same, side) for side in ("left_anti", "left_semi"))
    # One task may have to read a whole file, so the pages of few files are dealt out before they are parsed.
    if len(raw_pages.inputFiles()) < spark.sparkContext.defaultParallelism:
        once = once.repartition(*PAGE_KEYS)
    return once.unionByName(counted_pages(more))


def published_pages(raw_pages: DataFrame, published: DataFrame) -> DataFrame:
    """Counted pages of published runs, with the run's ``run_ts``.

    ``published`` is one row per run; Spark broadcasts it when its measured
    size is small and shuffles otherwise.
    """
    runs = published.select(*RUN_KEYS, "run_ts")
    return counted_pages(raw_pages).join(runs, RUN_KEYS)


def page_records(pages: DataFrame) -> DataFrame:
    """The records in the bodies of ``pages``, one row each; see :func:`tidemark.sources.page_json.parse_pages`."""
    return parse_pages(pages)


def field_value(fields: Column, field: str) -> Column:
    """A contract field of a record: doubles read from their number text, text as given.

    A JSON number in a text field becomes its text; a missing field or JSON
    null becomes NULL; text that is not a number in a double field becomes NULL.
    """
    value = fields.getField(field)
    return value.try_cast("double") if field in DOUBLE_COLUMNS else value


def typed_records(records: DataFrame) -> DataFrame:
    """Records with the sixteen contract fields as typed columns and the ``key``.

    ``key`` is the id trimmed and lower-cased; the raw ``id`` is kept as written.
    Fields outside the contract are dropped.
    """
    base = [c for c in records.columns if c not in ("fields", "extra", "shape")]
    fields = [field_value(F.col("fields"), f).alias(f) for f in RECORD_FIELDS]
    return records.select(*base, *fields).withColumn("key", normalize_key("id"))

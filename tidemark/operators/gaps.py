"""Lost pages of a run, and the keys they may have held.

Pages list keys in ascending order, so a lost page can only hold keys that come after every key on lower pages and
before every key on higher ones. A listing absent from the run is doubtful, not gone, if its key lies there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.snapshot import accept_keys
from tidemark.session import stored
from tidemark.sources.bronze import PAGE_KEYS, RUN_KEYS, counted_pages
from tidemark.sources.page_json import page_contents


def unread_pages(raw_pages: DataFrame, landed: DataFrame, records: DataFrame) -> DataFrame:
    """``(feed_id, run_id, page)`` of the ``landed`` pages whose counted body is no JSON array.

    A page that gave ``records`` is one, so only the bodies of the others, few in a sound feed, are looked at.
    """
    spark = raw_pages.sparkSession
    silent = stored(spark, landed.join(records.select(*PAGE_KEYS), PAGE_KEYS, "left_anti"), "pages-without-records")
    bodies = counted_pages(raw_pages.join(silent, PAGE_KEYS, "left_semi")).select(*PAGE_KEYS, "body")
    return page_contents(bodies).where(~F.col("is_array")).select(*PAGE_KEYS)


def lost_pages(runs: DataFrame, landed: DataFrame, unread: DataFrame, totals: DataFrame) -> DataFrame:
    """``(feed_id, run_id, page)`` of the pages of ``runs`` that are due or landed, but aren't a JSON array.

    ``landed`` names each landed page once, ``unread`` those of them that are no array, and ``totals`` says how many
    each run should have. Where a run's metadata doesn't tell, the page after the last landed one is due, as nobody
    knows whether the run ended there.
    """
    last = landed.groupBy(*RUN_KEYS).agg(F.max("page").alias("last"))
    known = F.col("usable") & (F.col("pages") > 0)
    due = F.when(known, F.sequence(F.lit(1), F.col("pages"))).otherwise(F.array(F.coalesce("last", F.lit(0)) + 1))
    planned = runs.select(*RUN_KEYS).join(totals, RUN_KEYS, "left").join(last, RUN_KEYS, "left")
    wanted = planned.select(*RUN_KEYS, F.explode(due).alias("page"))
    return wanted.join(landed, PAGE_KEYS, "left_anti").unionByName(unread)


def key_gaps(lost: DataFrame, records: DataFrame) -> DataFrame:
    """``(feed_id, run_id, gaps)``: the key ranges that each run's lost pages may have held.

    A range is ``low`` and ``high``, both exclusive, NULL where no accepted key bounds it. A run has at most one
    for each lost page. The window holds one row for each page of a run.
    """
    runs = lost.select(*RUN_KEYS).distinct()
    found = records.join(runs, RUN_KEYS, "left_semi")
    accepted = accept_keys(found).select(*RUN_KEYS, F.col("id").alias("key"))
    ends = (
        found.select(*PAGE_KEYS, "key")
        .join(accepted, [*RUN_KEYS, "key"], "left_semi")
        .groupBy(*PAGE_KEYS)
        .agg(F.min("key").alias("first"), F.max("key").alias("last"))
    )
    pages = ends.unionByName(lost.select(*PAGE_KEYS, F.lit(True).alias("lost")), allowMissingColumns=True)
    in_order = Window.partitionBy(*RUN_KEYS).orderBy("page")
    low = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    high = F.min("first").over(in_order.rowsBetween(1, Window.unboundedFollowing))
    ranges = pages.select(*RUN_KEYS, "lost", low.alias("low"), high.alias("high")).where("lost")
    possible = F.coalesce(F.col("low") < F.col("high"), F.lit(True))
    return ranges.where(possible).groupBy(*RUN_KEYS).agg(F.collect_set(F.struct("low", "high")).alias("gaps"))

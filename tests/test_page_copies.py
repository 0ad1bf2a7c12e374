"""Choosing the copy of a page that counts, without moving the bodies of pages that landed once."""

from __future__ import annotations

import datetime as dt

from tidemark.session import scratch_path
from tidemark.sources.bronze import counted_in_place, counted_pages
from tidemark.sources.store import land_pages, read_landed


def _pages(spark, copies):
    day = dt.datetime(2026, 6, 1)
    rows = [(1, "20260601-000000", page, day, day + dt.timedelta(hours=hour), body) for page, hour, body in copies]
    return spark.createDataFrame(
        rows, "feed_id long, run_id string, page int, requested_at timestamp_ntz, landed_at timestamp_ntz, body string"
    )


def test_each_page_counts_once_with_its_last_copy(spark):
    pages = _pages(spark, [(1, 1, "[1]"), (2, 1, "[2]"), (2, 3, "[22]"), (3, 1, "[3]"), (3, 1, "[9]"), (None, 1, "[4]"), (None, 2, "[5]")])
    counted = counted_in_place(pages)
    assert sorted(row.body for row in counted.collect()) == ["[1]", "[22]", "[5]", "[9]"]
    assert counted.exceptAll(counted_pages(pages)).isEmpty()


def test_landed_bodies_are_read_without_a_shuffle(spark):
    path = scratch_path(spark, "pages")
    land_pages(_pages(spark, [(1, 1, "[1]"), (2, 1, "[2]")]), path)
    land_pages(_pages(spark, [(2, 1, "[2]"), (2, 3, "[22]")]), path)
    landed = read_landed(spark, path)
    assert sorted(row.body for row in landed.collect()) == ["[1]", "[22]"]
    assert "hashpartitioning" not in landed._jdf.queryExecution().executedPlan().toString()

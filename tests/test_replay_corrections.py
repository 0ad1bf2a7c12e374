"""Replays that mind lost pages, new fields and late pages, on small feeds made up for each test."""

import datetime as dt
import json

import pytest
from tidemark.plans import jobs
from tidemark.schema import DOUBLE_COLUMNS, RECORD_FIELDS, STATE_COLUMNS, STATE_SCHEMA
from tidemark.session import scratch_path

BEFORE = dt.datetime(2026, 5, 31)
MISSING = object()  # a page that never landed


def key(n, end=0):
    return f"{n:08x}-0000-0000-0000-{end:012x}"


def record(n, name="same", end=0, **more):
    return {**dict.fromkeys(RECORD_FIELDS), "id": key(n, end), "name": name, **more}


def run_time(run):
    return dt.datetime(2026, 6, run)


def feed_folder(spark, state, runs):
    """Tables of feeds with two records a page; ``runs`` maps (feed, run) to its total and to page bodies.

    A page is a list of records or a text, or a list of (hours after publication, body) if it landed several times.
    """
    root = scratch_path(spark, "feeds")
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    save("feeds", [(feed, 2) for feed in {feed for feed, _ in runs}], "feed_id long, per_page int")
    kinds = {"id": "UUID", **dict.fromkeys(DOUBLE_COLUMNS, "DOUBLE")}
    save("schema_contract", [("snapshot", name, kinds.get(name, "VARCHAR")) for name in RECORD_FIELDS],
         "contract string, column_name string, type_name string")
    rows = [{"id": key(n, end), "feed_id": feed, "name": "same", "created_at": BEFORE, "updated_at": BEFORE} for feed, n, end in state]
    save("current_values", [tuple(row.get(name) for name in STATE_COLUMNS) for row in rows], STATE_SCHEMA)
    sessions, pages = [], []
    for (feed, run), (total, bodies) in runs.items():
        start, run_id = run_time(run), f"{run_time(run):%Y%m%d-%H%M%S}"
        end = start + dt.timedelta(hours=1)
        sessions.append((feed, run_id, start, end, total and json.dumps({"total": total})))
        for page, body in enumerate(bodies, 1):
            copies = body if isinstance(body, list) and body and isinstance(body[0], tuple) else [(0, body)]
            for hours, text in copies:
                if text is not MISSING:
                    text = text if isinstance(text, str) else json.dumps(text)
                    pages.append((feed, run_id, page, end + dt.timedelta(hours=hours), start, text))
    save("fetch_runs", sessions, "feed_id long, run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, meta_body string")
    save("raw_pages", pages, "feed_id long, run_id string, page int, landed_at timestamp_ntz, requested_at timestamp_ntz, body string")
    return root


@pytest.fixture
def deleted_on():
    def found(df):
        return {(row.feed_id, row.id): row.deleted_at and row.deleted_at.day for row in df.collect()}

    return found


def test_daily_report_reads_no_page_twice(spark):
    root = feed_folder(spark, [(1, 1, 0)], {(1, 1): (1, [[record(1), record(2)]])})
    report = jobs.feed_daily_report(spark, root)
    assert [(row.records, row.complete, row.changes) for row in report.collect()] == [(2, True, 1)]
    assert not [name for name in report.inputFiles() if "raw_pages" in name]

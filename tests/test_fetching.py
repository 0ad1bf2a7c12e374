"""Fetching with made-up answers in place of a source, and resuming of interrupted runs."""

import datetime as dt
import http.client

import pytest

from tidemark.plans import fetch_queries
from tidemark.sources.fetching import Pace, fetch_and_land

STARTED = dt.datetime(2026, 6, 5, 2, 0, 0)
RUN = "20260605-020000"


def feeds(spark, count):
    rows = [(n, f"list/{n}", f"meta/{n}", 10, "id:asc") for n in range(1, count + 1)]
    return spark.createDataFrame(rows, "feed_id long, list_url string, meta_url string, per_page int, sort_by string")


def source(request, pace):
    """Feed 1 is sound, 2 fails at page 3, 3 ends at page 2, 4 has an empty first page, 5 no usable total, 6 no answer."""
    feed, page = request["feed_id"], request["page"]
    if feed == 6:
        raise http.client.IncompleteRead(b"[")
    if page == 0:
        return 200, "busy" if feed == 5 else '{"total": "35"}'
    if (feed, page) == (2, 3):
        return 503, "busy"
    return 200, "" if (feed, page) in ((3, 2), (4, 1)) else f'[{{"id":"{feed}-{page}-{request["per_page"]}-{request["sort"]}"}}]'


def mended(request, pace):
    """The source when it works again; it must not be asked for what has already landed."""
    if (request["feed_id"], request["page"]) in ((2, 1), (2, 2)) or request["feed_id"] in (1, 3):
        raise AssertionError(f"asked again for {request}")
    return 200, "[]"


def test_waits_and_attempts(spark, tmp_path):
    log = tmp_path / "log"

    def slow(request, pace):
        with open(log, "a") as lines:
            lines.write(f"{request['page']}\n")
        return (429, "") if log.read_text().count(f"{request['page']}\n") < 3 else (200, "[]")

    requests = spark.createDataFrame([(1, RUN, page, "x", 10, "id") for page in (2, 1)], "feed_id long, run_id string, page int, url string, per_page int, sort string")
    start = dt.datetime.now()
    rows = fetch_and_land(requests, str(tmp_path / "pages"), slow, Pace(retry_delay=0.2, page_delay=0.5)).orderBy("page").collect()
    assert [(row.page, row.attempts, row.is_text) for row in rows] == [(1, 3, True), (2, 3, True)]
    assert log.read_text().split() == ["1"] * 3 + ["2"] * 3
    assert dt.datetime.now() - start >= dt.timedelta(seconds=1.8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resumed_runs_on_record(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = {(r.feed_id, r.run_id, r.page): r for r in fetch_queries.resume_fetch(spark, root).collect()}
    sessions = spark.read.parquet(f"{root}/fetch_runs.parquet").collect()
    ended = {(s.feed_id, s.run_id) for s in sessions if s.ended_at}
    counted = {}
    for page in sorted(spark.read.parquet(f"{root}/raw_pages.parquet").collect(), key=lambda page: page.landed_at):
        counted[page.feed_id, page.run_id, page.page] = page.body
    assert rows and not {key[:2] for key in rows} & ended
    for feed, run in {key[:2] for key in rows}:
        pages = sorted(page for f, r, page in rows if (f, r) == (feed, run))
        assert pages == list(range(1, len(pages) + 1))
        stopped = False
        for page in pages:
            later = sorted(r for f, r, p in counted if (f, p) == (feed, page) and r > run and counted[f, r, p])
            if counted.get((feed, run, page)):
                want = "kept", counted[feed, run, page]
            elif later and not stopped:
                want = "fetched", counted[feed, later[0], page]
            else:
                want, stopped = ("absent", None), True
            assert (rows[feed, run, page].status, rows[feed, run, page].body) == want
            assert rows[feed, run, page].published == all(rows[feed, run, p].status != "absent" for p in pages)

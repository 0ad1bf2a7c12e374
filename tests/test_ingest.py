"""Page plans, metadata totals, run ids and the paged source's retry policy."""

import datetime as dt

import pytest

from tidemark.functions import format_run_id, json_total, parse_run_id
from tidemark.operators import ingest
from tidemark.sources.paged import FetchError, fetch_with_retry


@pytest.mark.parametrize(
    "body,total,pages",
    [
        ('{"total": 1}', 1, 1),
        ('{"total": 200}', 200, 1),
        ('{"total": 201}', 201, 2),
        ('{"total": "201"}', 201, 2),
        ('{"total": 0}', 0, None),
        ('{"other": 5}', None, None),
        ("<html>busy</html>", None, None),
        ("", None, None),
        (None, None, None),
        ("[1, 2]", None, None),
    ],
)
def test_page_plan_from_metadata(spark, body, total, pages):
    runs = spark.createDataFrame(
        [(1, "20260601-020000", dt.datetime(2026, 6, 1), None, 200, body)],
        "feed_id bigint, run_id string, started_at timestamp_ntz, ended_at timestamp_ntz, meta_status int, meta_body string",
    )
    feeds = spark.createDataFrame([(1, 200)], "feed_id bigint, per_page int")
    row = ingest.meta_totals(runs, feeds).collect()[0]
    assert row["total"] == total
    plan = [r["page"] for r in ingest.page_plan(runs, feeds).orderBy("page").collect()]
    assert plan == (list(range(1, pages + 1)) if pages else [])


def test_run_id_round_trip(spark):
    df = spark.createDataFrame([("20260601-020117",), ("20261301-000000",), ("bad",)], "run_id string")
    out = df.select(parse_run_id("run_id").alias("ts")).select("ts", format_run_id("ts").alias("back")).collect()
    assert out[0]["ts"] == dt.datetime(2026, 6, 1, 2, 1, 17) and out[0]["back"] == "20260601-020117"
    assert out[1]["ts"] is None and out[2]["ts"] is None


def test_json_total_accepts_numbers_and_digit_strings(spark):
    df = spark.createDataFrame([('{"total": 7}',), ('{"total": "12"}',), ('{"total": "x"}',)], "b string")
    assert [r[0] for r in df.select(json_total("b")).collect()] == [7, 12, None]


def test_retry_until_success():
    calls = []

    def flaky():
        calls.append(1)
        return (503, "") if len(calls) < 5 else (200, "[]")

    waits = []
    body, attempts, status = fetch_with_retry(flaky, attempts=5, delay=3, sleep=waits.append)
    assert (body, attempts, status) == ("[]", 5, 200)
    assert waits == [3, 3, 3, 3]


def test_retry_gives_up_after_five_failures():
    def down():
        raise OSError("connection refused")

    with pytest.raises(FetchError, match="5 attempts"):
        fetch_with_retry(down, attempts=5, delay=0, sleep=lambda s: None)


def test_paged_source_reads_recorded_pages(spark, tmp_path):
    from tidemark.sources.paged import register

    for page in (1, 2, 3):
        folder = tmp_path / f"page={page}"
        folder.mkdir()
        (folder / "part-0.txt").write_text(f'[{{"id": "{page}"}}]\n')
    register(spark)
    df = (
        spark.read.format("paged_json")
        .option("pages", 3)
        .option("partitions", 2)
        .option("transport", "files")
        .option("files_root", str(tmp_path))
        .option("retry_delay", 0)
        .load()
    )
    rows = sorted((r["page"], r["body"], r["attempts"]) for r in df.collect())
    assert rows == [(1, '[{"id": "1"}]', 1), (2, '[{"id": "2"}]', 1), (3, '[{"id": "3"}]', 1)]
    assert df.rdd.getNumPartitions() == 2


def test_page_completeness_statuses(spark):
    pages = spark.createDataFrame(
        [(1, "a", 1, "[]"), (1, "a", 2, ""), (1, "a", 3, "[]"), (1, "b", 1, ""), (1, "c", 1, "[{}]")],
        "feed_id bigint, run_id string, page int, body string",
    )
    published = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c")], "feed_id bigint, run_id string")
    got = {r["run_id"]: (r["first_empty_page"], r["kept_pages"], r["status"])
           for r in ingest.completeness(pages, published).collect()}
    assert got == {"a": (2, 1, "truncated"), "b": (1, 0, "failed"), "c": (None, 1, "ok")}

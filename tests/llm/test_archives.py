"""Archived pages come back with the right records, in the order of their addresses."""

import hashlib
import random
from base64 import b32encode
from heapq import merge

from tidemark.llm import archives
from tidemark.llm.archives import capture_index, url_key, write_archives
from tidemark.llm.loser_tree import merge_runs
from tidemark.session import scratch_path


def test_runs_are_merged_in_order():
    draw = random.Random(2)
    for count in range(10):
        runs = [sorted((draw.randrange(9), run, n) for n in range(draw.randrange(6))) for run in range(count)]
        assert list(merge_runs(runs)) == list(merge(*runs))


def test_keys_sort_by_domain():
    assert url_key("https://www.Example.org:80/a?b=http://c") == "org,example)/a?b=http://c"
    assert url_key("") == ""


def test_captures_equal_their_pages(spark, monkeypatch):
    record = "WARC/1.1\r\nContent-Length: 3\r\n\r\n"
    bodies = [None, "", "a", "é\r\n\r\n", "a", record, "a\n", record, "x" * 300_000] + [f"<p>{n % 7}" for n in range(40)]
    pages = [(n, None if n == 3 else f"http://h{n % 5}.org/ a\n{n}", body, "x") for n, body in enumerate(bodies)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(3)
    path = scratch_path(spark, "warc")
    write_archives(spark, pages, path)
    rows = capture_index(spark, path).collect()
    last = {body or "": n for n, body in enumerate(bodies)}
    assert sorted(row.page_id for row in rows) == list(range(len(bodies)))
    for row in rows:
        body = bodies[row.page_id] or ""
        kept, data = last[body], body.encode()
        want = ("response", None) if kept == row.page_id else ("revisit", kept)
        assert (row.record_type, row.refers_to) == want
        assert (row.payload_bytes, row.payload_digest) == (len(data), b32encode(hashlib.sha1(data).digest()).decode())
    order = [(row.url_key, row.captured_at, row.page_id) for row in rows]
    assert order == sorted(order)
    monkeypatch.setattr(archives, "CAPTURES_PER_RANGE", 10)
    ranges = capture_index(spark, path)
    assert ranges.rdd.getNumPartitions() == 5 and [(row.url_key, row.captured_at, row.page_id) for row in ranges.collect()] == order
    path = scratch_path(spark, "warc")
    write_archives(spark, pages.limit(0), path)
    assert capture_index(spark, path).count() == 0


def test_a_page_written_twice_is_listed_twice(spark):
    pages = spark.createDataFrame([(1, "http://a.org", "x"), (1, "http://a.org", "x"), (2, "http://a.org", "x")], "page_id long, url string, html string")
    path = scratch_path(spark, "warc")
    write_archives(spark, pages, path)
    found = [(row.page_id, row.record_type, row.refers_to) for row in capture_index(spark, path).collect()]
    assert found == [(1, "revisit", 2), (1, "revisit", 2), (2, "response", None)]

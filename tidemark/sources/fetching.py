"""Fetching the pages of many collections on executors.

Requests are rows: feed_id, run_id, page, url, per_page and sort (page 0 is a run's metadata). The requests of one
feed are made by one task, in order and with a pause after each page, so a source is never asked twice at once;
different feeds are fetched in parallel. A run ends at its first request that fails or brings no text, which
doesn't concern other runs. Pages are landed after every hundred of a run, so a stopped fetch loses little.

How a request is answered is a function of the request row: :func:`over_http`, or one that replays recorded
responses (:func:`with_recorded` and :func:`as_recorded`).
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import stored
from tidemark.sources import store
from tidemark.sources.bronze import PAGE_KEYS, RUN_KEYS
from tidemark.sources.paged import FetchError, fetch_with_retry, http_get

RESPONSE_SCHEMA = (
    "feed_id long, run_id string, page int, requested_at timestamp_ntz, landed_at timestamp_ntz, "
    "body string, attempts int, error string, status int"
)
PAGES_A_ROUND = 100


@dataclass(frozen=True)
class Pace:
    """How often and how fast a source is asked; times in seconds."""

    attempts: int = 5
    retry_delay: float = 3
    page_delay: float = 1
    timeout: float = 30
    feeds_at_once: int = 16
    headers: dict = field(default_factory=lambda: {"Accept": "application/json"})


#: For recorded responses, which need no rest.
AT_ONCE = Pace(retry_delay=0, page_delay=0)


def over_http(request: dict, pace: Pace) -> tuple[int, str]:
    """Status and text of a page request, or of a metadata request, which has no parameters."""
    parameters = {name: request[name] for name in ("per_page", "sort", "page")} if request["page"] else {}
    return http_get(request["url"], parameters, pace.headers, pace.timeout)


def with_recorded(requests: DataFrame, recorded: DataFrame, from_run: str) -> DataFrame:
    """Adds the recorded text that answers each request (``answer``), NULL if there is none.

    ``recorded`` holds feed_id, run_id, page and body. ``from_run`` tells which runs may answer, as a condition on
    ``run_id`` (the request's) and ``recorded_run``; of these, the earliest with a text answers.
    """
    texts = recorded.where("body <> ''").select("feed_id", "page", F.col("run_id").alias("recorded_run"), "body")
    # Runs are chosen from narrow rows, so only the chosen texts are moved.
    chosen = requests.select(*PAGE_KEYS).join(texts.drop("body"), ["feed_id", "page"]).where(from_run)
    chosen = chosen.groupBy(*PAGE_KEYS).agg(F.min("recorded_run").alias("recorded_run"))
    answers = chosen.join(texts, ["feed_id", "page", "recorded_run"]).select(*PAGE_KEYS, F.col("body").alias("answer"))
    return requests.join(answers, PAGE_KEYS, "left")


def as_recorded(request: dict, pace: Pace) -> tuple[int, str]:
    return (404, "") if request["answer"] is None else (200, request["answer"])


Answer = Callable[[dict, Pace], tuple[int, str]]


def fetch(requests: DataFrame, answer: Answer = over_http, pace: Pace = Pace()) -> DataFrame:
    """The responses to ``requests``, with their status, the attempts each took and the last error of a failed one.

    Requests of a run that has ended are not made and give no row.
    """

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, ended = None, False
        for batch in batches:
            responses = []
            for request in batch.to_pylist():
                if run != (request["feed_id"], request["run_id"]):
                    run, ended = (request["feed_id"], request["run_id"]), False
                if ended:
                    continue
                asked, body, error, status = _now(), None, None, None
                try:
                    body, attempts, status = fetch_with_retry(partial(answer, request, pace), pace.attempts, pace.retry_delay)
                except FetchError as failure:
                    attempts, error = pace.attempts, str(failure)
                responses.append((*run, request["page"], asked, _now(), body, attempts, error, status))
                ended = not body
                if not ended:
                    time.sleep(pace.page_delay)
            yield _responses(responses)

    # A fixed number of tasks: left to itself, Spark would put these few small rows, and all waiting, into one.
    dealt = requests.repartition(pace.feeds_at_once, "feed_id").sortWithinPartitions(*PAGE_KEYS)
    return dealt.mapInArrow(fetched, RESPONSE_SCHEMA)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _responses(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.timestamp("us"), pa.timestamp("us"), pa.string(), pa.int32(), pa.string(), pa.int32()]
    names = [part.split()[0] for part in RESPONSE_SCHEMA.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)


def fetch_and_land(requests: DataFrame, pages_path: str, answer: Answer = over_http, pace: Pace = Pace()) -> DataFrame:
    """Fetch page requests in rounds, landing the pages of each round before the next one starts.

    Returns feed_id, run_id, page, attempts, error and ``is_text`` (whether a text came) of every request made.
    """
    spark = requests.sparkSession
    requests = stored(spark, requests.withColumn("round", F.floor(F.col("page") / PAGES_A_ROUND)), "requests")
    outcomes = spark.createDataFrame([], f"{RESPONSE_SCHEMA}, is_text boolean").drop("requested_at", "landed_at", "body", "status")
    # One row for each round of the longest run.
    for (number,) in sorted(requests.select("round").distinct().collect()):
        ended = outcomes.where("not is_text").select(*RUN_KEYS).distinct()
        due = requests.where(F.col("round") == number).drop("round").join(ended, RUN_KEYS, "left_anti")
        responses = stored(spark, fetch(due, answer, pace), "responses")
        store.land_pages(responses.where("body <> ''"), pages_path)
        is_text = F.coalesce(F.col("body") != "", F.lit(False)).alias("is_text")
        outcomes = outcomes.union(responses.select(*PAGE_KEYS, "attempts", "error", is_text))
    return outcomes

"""A paged JSON collection read as a partitioned Spark source.

The source splits pages ``1..pages`` into ranges, one input partition per
range, so executors fetch pages in parallel while the number of partitions
bounds the request rate. Each page is requested with the fixed headers, the
sort order and the page size, with up to ``attempts`` tries ``retry_delay``
seconds apart on any request error or HTTP 4xx/5xx; the last failure is
raised. Rows are ``(page, body, attempts, status)`` with the body unparsed.

Register it once with :func:`register` and read
with ``spark.read.format("paged_json").options(...).load()``. Options:
``url``, ``pages``, ``per_page`` (200), ``sort`` (``id:asc``), ``headers``
(a JSON object), ``partitions``, ``attempts`` (5), ``retry_delay`` (3),
``page_delay`` (a pause after each page, 1 over HTTP), ``timeout`` (30) and
``transport``: ``http`` (default) or ``files``, which serves recorded
responses from ``files_root/page=<n>/`` instead of the network.
"""

from __future__ import annotations

import http.client
import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from functools import partial

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "page int, body string, attempts int, status int"


@dataclass
class PageRange(InputPartition):
    first: int
    last: int


class FetchError(RuntimeError):
    """A page could not be fetched within the allowed attempts."""


def http_get(url: str, params: dict, headers: dict, timeout: float) -> tuple[int, str]:
    """One GET request; returns the status and the response text."""
    query = urllib.parse.urlencode(params)
    request = urllib.request.Request(f"{url}?{query}", headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", "replace")


def file_get(root: str, params: dict) -> tuple[int, str]:
    """A recorded response: the text file under ``root/page=<n>/``; 404 when absent."""
    folder = os.path.join(root, f"page={params['page']}")
    if not os.path.isdir(folder):
        return 404, ""
    names = sorted(n for n in os.listdir(folder) if not n.startswith((".", "_")))
    if not names:
        return 404, ""
    with open(os.path.join(folder, names[0]), encoding="utf-8") as f:
        text = f.read()
    return 200, text[:-1] if text.endswith("\n") else text


def fetch_with_retry(get, attempts: int, delay: float, sleep=time.sleep) -> tuple[str, int, int]:
    """Call ``get()`` until it returns a status below 400, at most ``attempts`` times.

    Returns ``(body, attempts_used, status)``; raises :class:`FetchError` with
    the last failure when every attempt fails.
    """
    last = None
    for attempt in range(1, attempts + 1):
        try:
            status, body = get()
            if status < 400:
                return body, attempt, status
            last = f"HTTP {status}"
        except (OSError, http.client.HTTPException) as e:
            last = repr(e)
        if attempt < attempts:
            sleep(delay)
    raise FetchError(f"failed after {attempts} attempts: {last}")


class PagedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options
        self.pages = int(options.get("pages", "0"))
        self.per_page = int(options.get("per_page", "200"))
        self.sort = options.get("sort", "id:asc")

    def partitions(self):
        if self.pages <= 0:
            return []
        n = max(1, min(int(self.options.get("partitions", "8")), self.pages))
        size = -(-self.pages // n)
        return [PageRange(s, min(s + size - 1, self.pages)) for s in range(1, self.pages + 1, size)]

    def read(self, partition: PageRange):
        o = self.options
        attempts = int(o.get("attempts", "5"))
        delay = float(o.get("retry_delay", "3"))
        timeout = float(o.get("timeout", "30"))
        pause = float(o.get("page_delay", "1" if o.get("transport", "http") == "http" else "0"))
        headers = json.loads(o.get("headers", "{}"))
        for page in range(partition.first, partition.last + 1):
            params = {"per_page": self.per_page, "sort": self.sort, "page": page}
            if o.get("transport", "http") == "files":
                get = partial(file_get, o["files_root"], params)
            else:
                get = partial(http_get, o["url"], params, headers, timeout)
            body, used, status = fetch_with_retry(get, attempts, delay)
            yield page, body, used, status
            time.sleep(pause)


def register(spark) -> None:
    """Register ``paged_json`` with the session.

    The module is shipped to the Python workers by value, so executors need
    no installed copy of this package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedSource)


class PagedSource(DataSource):
    """``paged_json``: one row per page of a paged JSON collection."""

    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> PagedReader:
        return PagedReader(dict(self.options))

"""Web archives: WARC files of captured pages, and an index of every page's capture history.

Pages are written as WARC 1.1 records by Spark's text writer, which commits or discards a task's files as
a whole. A page whose payload recurs later is a revisit record, which names the kept response instead of
repeating the payload. The index merges the captures of all files by URL key and time.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from io import BytesIO
from itertools import groupby, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.loser_tree import merge_runs
from tidemark.session import scratch_path, stored

RECORDS_PER_FILE = 10_000
#: About so many captures are merged by one task, which holds them as Arrow data.
CAPTURES_PER_RANGE = 200_000
#: Repeated payloads are looked up in memory up to this number, and by a shuffled join beyond it.
MOST_IN_MEMORY = 500_000
FIRST_CAPTURE = "2026-01-01 00:00:00"

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURES = "url_key string, captured_at string, page_id long, run string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of binary data in upper-case base32: four groups of 40 bits, eight characters each."""
    digits = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(spark: SparkSession, pages: DataFrame, path: str, first_capture: str = FIRST_CAPTURE) -> None:
    """Write ``pages`` (page_id, url, html) as compressed WARC files to the new folder ``path``.

    A null html has an empty payload. Of pages with equal payloads the one with the largest page_id is the
    response. Captures are dated ``first_capture`` plus page_id seconds. Other columns are ignored.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", sha1_base32(F.col("html").cast("binary")))
    repeated = pages.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    store = scratch_path(spark, "payloads")
    # As a struct, the key is shuffled on both sides if the join needs it, so a frequent payload can be split.
    repeated.select(F.struct("digest").alias("key"), "kept").write.parquet(store)
    repeated = spark.read.schema("key struct<digest:string>, kept long").parquet(store)
    if repeated.count() <= MOST_IN_MEMORY:
        repeated = F.broadcast(repeated)
    pages = pages.withColumn("key", F.struct("digest")).join(repeated, "key", "left")

    line = "\r\n"
    number = lambda column: F.format_string("<urn:uuid:00000000-0000-4000-8000-%012x>", column)
    revisit = F.col("kept") != F.col("page_id")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{line}Content-Type: text/html; charset=utf-8{line}Content-Length: "), F.octet_length("html"), F.lit(line * 2))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    date = F.date_format(F.lit(first_capture).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("page_id")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    header = F.concat_ws(
        line,
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), number("page_id")),
        F.concat(F.lit("WARC-Date: "), date),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\s\p{Cntrl}]", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), number("kept"))),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)),
    )
    # The writer's line feed ends the record.
    record = F.concat(header, F.lit(line * 2), block, F.lit("\r\n\r"))
    pages.select(record.alias("value")).write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def read_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers in lower case, block) of each record of an uncompressed WARC stream."""
    while first := file.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {first[:40]!r}")
        headers = {}
        while line := file.readline().rstrip(b"\r\n"):
            name, _, value = line.decode("utf-8", "replace").partition(": ")
            headers[name.lower()] = value
        block = file.read(int(headers["content-length"]))
        if file.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {headers.get('warc-record-id')} does not end where it should")
        yield headers, block


def url_key(url: str) -> str:
    """A key that sorts addresses by domain, then path: ``http://www.a.org/b?c`` gives ``org,a)/b?c``."""
    host, slash, path = re.sub(r"^[a-z][a-z0-9+.-]*://", "", url.lower()).partition("/")
    host = host.rpartition("@")[2].partition(":")[0].removeprefix("www.")
    return ",".join(reversed(host.split("."))) + ")/" + path if host else ""


def capture_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of the archives in folder ``path``, in order of URL key and time over all partitions.

    Returns page_id, payload_bytes, payload_digest (SHA-1 in base32; both of the full payload), record_type,
    refers_to (the page a revisit refers to), url_key and captured_at. Payloads are checked against their
    digests. A page without an address has an empty key. A page that was written twice is listed twice.

    The sorted captures of each file are a run. Spark splits all runs into ranges of bounded size and sorts each
    range by run, on disk if need be; a loser tree then merges the runs of a range.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The captures of each file, sorted."""
        for batch in batches:
            for name, content in zip(batch["path"].to_pylist(), batch["content"]):
                rows = []
                for headers, block in read_records(gzip.open(BytesIO(content.as_py()))):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size, digest = int(http.rpartition(b": ")[2]), headers["warc-payload-digest"].removeprefix("sha1:")
                    if headers["warc-type"] == "response":
                        if b32encode(hashlib.sha1(payload).digest()).decode() != digest or len(payload) != size:
                            raise ValueError(f"the payload of {headers['warc-record-id']} is damaged")
                    page, kept = (int(uuid[-13:-1], 16) if uuid else None for uuid in map(headers.get, ("warc-record-id", "warc-refers-to")))
                    key = url_key(headers.get("warc-target-uri", ""))
                    rows.append((key, headers["warc-date"], page, name, headers["warc-type"], kept, size, digest))
                rows.sort(key=lambda row: row[:3])
                yield _batch(rows)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One partition of the index from its part of every run; these come one after the other, each in order."""
        parts: dict[str, list[pa.RecordBatch]] = {}
        for batch in batches:
            at = 0
            for name, same in groupby(batch["run"].to_pylist()):
                size = sum(1 for _ in same)
                parts.setdefault(name, []).append(batch.slice(at, size))
                at += size
        merging = merge_runs(map(_rows, parts.values()))
        while rows := list(islice(merging, 10_000)):
            yield _batch(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    captures = stored(spark, files.mapInArrow(runs, _CAPTURES), "capture-runs")
    order = ["url_key", "captured_at", "page_id"]
    ranges = captures.repartitionByRange(1 + captures.count() // CAPTURES_PER_RANGE, *order)
    return ranges.sortWithinPartitions("run", *order).mapInArrow(merged, _CAPTURES).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at"
    )


def _rows(batches: list[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of a run, of which only a few at a time become Python values."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 256).columns))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in _CAPTURES.split(", ")]
    kinds = [pa.int64() if field.endswith("long") else pa.string() for field in _CAPTURES.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

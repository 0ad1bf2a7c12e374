"""Credentials in texts: clear ones by their form, weak ones by what stands near them.

Clear secrets are long values assigned to a telling name, access keys and long hexadecimal strings. A
credential is often given in several parts, though: an account or access key, a short or bare secret
and the endpoint it opens. Each such part is common in harmless text, so it counts only when
complementary parts occur within the same scope, a fixed number of characters around it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCOPE = 200
MASK = "[secret]"

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_ACCOUNT = re.compile(
    r"""(?:user(?:name)?|login|account|client_id|access_key_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.-]{3,}""",
    re.ASCII | re.IGNORECASE,
)
_ACCOUNT_NAMES = ("user", "login", "account", "client_id", "access_key_id")
_BARE = re.compile(r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_HOST = re.compile(r"[a-z0-9+.-]+")
_ADDRESS = re.compile(r"://[A-Za-z0-9_.-]+(?::[0-9]+)?")
_PORT = re.compile(r":[0-9]{2,5}\b")
_BREAK = re.compile(r"\+|\.\.|\.$")
_EDGE = re.compile(r"\b(?=[a-z0-9-])")

Span = tuple[str, int, int]
_KINDS = ("assign", "access", "hex", "account", "secret", "endpoint")
_SPANS = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))


class _Parts:
    """Spans in ascending order, to find those within reach of another span."""

    def __init__(self, spans: list[Span]):
        self.spans = sorted(spans, key=lambda span: span[1:])
        self.starts = [span[1] for span in self.spans]
        self.longest = max((end - start for _, start, end in spans), default=0)

    def near(self, span: Span, scope: int) -> bool:
        """Whether one of the parts lies within ``scope`` characters of ``span``, apart from itself."""
        _, start, end = span
        for at in range(bisect_left(self.starts, start - scope - self.longest), len(self.spans)):
            _, other_start, other_end = self.spans[at]
            if other_start > end + scope:
                return False
            if other_end >= start - scope and (other_start >= end or other_end <= start):
                return True
        return False


def find_endpoints(text: str) -> list[Span]:
    """URLs up to their port, and host names with a port. The time taken grows with the text, not with its square."""
    found, done = [], 0
    if "://" not in text and not _PORT.search(text):
        return found
    for run in _HOST.finditer(text):
        start, end = max(run.start(), done), run.end()
        if start >= end or text[end : end + 1] != ":":
            continue
        address, port = _ADDRESS.match(text, end), _PORT.match(text, end)
        if address:
            start = next((at for at in range(start, end) if text[at].isalpha()), end)
        elif port:
            start = _host_start(text, start, end)
        if (address or port) and start < end:
            done = (address or port).end()
            found.append(("endpoint", start, done))
    return found


def _host_start(text: str, start: int, end: int) -> int:
    """Where the longest host name begins that ends at ``end``: labels between single dots, from a word's edge on."""
    for gap in _BREAK.finditer(text, start, end):
        start = gap.end()
    last = text.rfind(".", start, end)
    edge = _EDGE.search(text, start, end)
    return edge.start() if edge and edge.start() < last else end


def find_secrets(text: str, scope: int = SCOPE) -> list[Span]:
    """All spans (kind, start, end) by start, then by kind; positions are code points, the end exclusive.

    Kinds ``assign``, ``access`` and ``hex`` stand alone. ``secret`` (a short assigned value or a bare
    40-character key) needs an account or access key in its scope, ``account`` a secret, and ``endpoint``
    both.
    """
    lowered = text.lower()
    assigned = list(_ASSIGN.finditer(text)) if any(name in lowered for name in _ASSIGN_NAMES) else []
    clear = [("assign", *match.span()) for match in assigned if len(match[2]) >= 12]
    access = [("access", *match.span()) for match in _ACCESS.finditer(text) if match.end() - match.start() >= 18]
    found = clear + access + [("hex", *match.span()) for match in _HEX.finditer(text)]

    accounts = []
    if any(name in lowered for name in _ACCOUNT_NAMES):
        accounts = [("account", *match.span()) for match in _ACCOUNT.finditer(text)]
    holders = _Parts(access + accounts)
    if holders.spans:
        taken = _Parts(found)
        weak = [("secret", *match.span()) for match in assigned if 4 <= len(match[2]) < 12]
        weak += [s for s in (("secret", *m.span()) for m in _BARE.finditer(text)) if not _overlaps(taken, s)]
        weak = [span for span in weak if holders.near(span, scope)]
        secrets = _Parts(clear + weak)
        endpoints = find_endpoints(text) if secrets.spans else []
        found += weak + [span for span in accounts if secrets.near(span, scope)]
        found += [span for span in endpoints if secrets.near(span, scope) and holders.near(span, scope)]
    return sorted(found, key=lambda span: (span[1], _KINDS.index(span[0]), span[2]))


def _overlaps(parts: _Parts, span: Span) -> bool:
    first = bisect_left(parts.starts, span[1] - parts.longest)
    return any(start < span[2] and end > span[1] for _, start, end in parts.spans[first : bisect_left(parts.starts, span[2])])


def mask(text: str, spans: list[Span]) -> str:
    """The text with every run of overlapping spans replaced by one mark; endpoints stay readable."""
    parts, at = [], 0
    for kind, start, end in spans:
        if kind != "endpoint" and end > at:
            if start >= at:
                parts += (text[at:start], MASK)
            at = end
    return "".join(parts) + text[at:]


def secret_spans(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The secrets of each row of ``documents`` (doc_id, text; other columns are ignored).

    Returns doc_id, spans (an array of kind, start and end; see :func:`find_secrets`) for every row, also
    for those without secrets. A null text is read as an empty one. An empty table gives an empty result.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [{"kind": kind, "start": start, "end": end} for kind, start, end in find_secrets(text.as_py() or "", scope)]
                for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, _SPANS)], ["doc_id", "spans"])

    narrow = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(scanned, "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def without_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """``documents`` with secrets masked in ``text``; rows, their order of columns and nulls stay as they are."""

    def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [text and mask(text, find_secrets(text, scope)) for text in batch["text"].to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(masked, documents.schema)

"""Reading page bodies strictly: which bodies are JSON arrays, and the records in them.

Only text that is valid JSON as a whole counts. Numbers keep the text they are written in (``5.10`` stays
``5.10``), and of a field name that a record repeats, the last value counts. Spark's own JSON functions either
refuse such records or rewrite their numbers, so bodies are read by Python's JSON scanner, a batch of pages at a
time, and everything after that is columns again.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.schema import RECORD_FIELDS

# Contract fields as text, the fields outside the contract as text, and the JSON type of each field.
RECORD_COLUMNS = (
    "position int, fields struct<" + ",".join(f"{name}:string" for name in RECORD_FIELDS) + ">, "
    "extra map<string,string>, shape string"
)
_KNOWN = frozenset(RECORD_FIELDS)
# So few that they are still in the processor's cache when their columns are built.
_RECORDS_AT_ONCE = 1_000


class Integer(str):
    """The text of a number without fraction or exponent."""


class Decimal(str):
    """The text of any other number."""


JSON_TYPES = {
    str: "string", Integer: "integer", Decimal: "decimal", bool: "boolean", type(None): "null", dict: "object", list: "array",
}
# Values of these types are texts already, or None.
_PLAIN = frozenset((str, Integer, Decimal, type(None)))


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


_decoder = json.JSONDecoder(parse_int=Integer, parse_float=Decimal, parse_constant=_refuse)


def read_body(body: str | None) -> list | None:
    """The elements of a body that is a JSON array, else None."""
    try:
        items = _decoder.decode(body or "")
    except (ValueError, RecursionError):
        return None
    return items if isinstance(items, list) else None


def text_of(value) -> str | None:
    """A value as text: strings as they are, null as None, everything else as its JSON text."""
    if value is None or type(value) in (str, Integer, Decimal):
        return value
    return _json_text(value)


def _json_text(value) -> str:
    if isinstance(value, dict):
        return "{" + ",".join(f"{_json_text(str(name))}:{_json_text(item)}" for name, item in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_json_text, value)) + "]"
    return value if isinstance(value, (Integer, Decimal)) else json.dumps(value, ensure_ascii=False)


def _texts(values: list) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:  # half of a surrogate pair, which no valid text holds
        return pa.array([value and value.encode("utf-8", "replace").decode() for value in values], pa.string())


def parse_pages(pages: DataFrame) -> DataFrame:
    """One row for each JSON object in a body that is an array, with the other columns of its page.

    Adds ``position`` (from 0, counting all elements), ``fields`` (the contract's fields as text), ``extra`` (other
    fields as text) and ``shape`` (a JSON object that names the type of every field). Other bodies and elements give
    no rows.
    """
    kept = [name for name in pages.columns if name != "body"]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for page, body in enumerate(batch["body"]):
                items = read_body(body.as_py()) or []
                found += [(page, position, item) for position, item in enumerate(items) if isinstance(item, dict)]
                if len(found) >= _RECORDS_AT_ONCE:
                    yield _record_batch(batch.select(kept), found)
                    found = []
            if found:
                yield _record_batch(batch.select(kept), found)

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pages.select(kept).dtypes)
    return pages.select(*kept, "body").mapInArrow(parsed, f"{schema}, {RECORD_COLUMNS}")


def _record_batch(pages: pa.RecordBatch, found: list[tuple[int, int, dict]]) -> pa.RecordBatch:
    places, positions, records = zip(*found)
    fields = []
    for name in RECORD_FIELDS:
        values = [record.get(name) for record in records]
        fields.append(_texts(values if _PLAIN.issuperset(map(type, values)) else list(map(text_of, values))))
    # Nearly all records of a run have one of a few shapes, so each shape is described once.
    numbers: dict[tuple, int] = {}
    shape = [numbers.setdefault((*record, *map(type, record.values())), len(numbers)) for record in records]
    names = [key[: len(key) // 2] for key in numbers]
    texts = [json.dumps({name: JSON_TYPES[kind] for name, kind in zip(key, key[len(key) // 2 :])}) for key in numbers]
    others = [[name for name in found_names if name not in _KNOWN] for found_names in names]
    extra = [[(name, text_of(record[name])) for name in others[number]] for record, number in zip(records, shape)]
    columns = [
        *pages.take(pa.array(places)).columns,
        pa.array(positions, pa.int32()),
        pa.StructArray.from_arrays(fields, RECORD_FIELDS),
        pa.array(extra, pa.map_(pa.string(), pa.string())),
        pa.array(texts, pa.string()).take(pa.array(shape, pa.int32())),
    ]
    return pa.RecordBatch.from_arrays(columns, [*pages.schema.names, "position", "fields", "extra", "shape"])


def count_objects(values: Iterable[pa.Scalar]) -> tuple[list, list]:
    """For each body whether it is empty text, and its number of objects, None if it is no JSON array.

    One body is taken at a time: a batch may hold thousands, which would all be in memory a second time.
    """
    empty, objects = [], []
    for value in values:
        body = value.as_py()
        items = read_body(body)
        empty.append(body == "")
        objects.append(None if items is None else sum(isinstance(item, dict) for item in items))
    return empty, objects


def page_contents(pages: DataFrame) -> DataFrame:
    """``pages`` without bodies, but whether each is empty text, whether it is a JSON array, and its number of objects."""
    kept = [name for name in pages.columns if name != "body"]

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            empty, objects = count_objects(batch["body"])
            columns = [
                *batch.select(kept).columns,
                pa.array(empty, pa.bool_()),
                pa.array([count is not None for count in objects], pa.bool_()),
                pa.array([count or 0 for count in objects], pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "is_empty", "is_array", "objects"])

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pages.select(kept).dtypes)
    return pages.select(*kept, "body").mapInArrow(described, f"{schema}, is_empty boolean, is_array boolean, objects int")

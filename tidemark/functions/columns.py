"""Scalar column expressions: run ids, keys, JSON fields and null-safe comparison."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schema import UUID_PATTERN

RUN_ID_PATTERN = r"^[0-9]{8}-[0-9]{6}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_run_id(run_id: Column | str) -> Column:
    """Read a ``yyyyMMdd-HHmmss`` run id as a zoneless timestamp; NULL if malformed.

    Built from its digits with ``try_make_timestamp_ntz`` so that no session
    time zone (and no daylight-saving gap) can shift the wall time.
    """
    r = _col(run_id)

    def part(start: int, length: int) -> Column:
        return F.substring(r, start, length).cast("int")

    return F.when(
        r.rlike(RUN_ID_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(5, 2), part(7, 2), part(10, 2), part(12, 2), part(14, 2)),
    )


def format_run_id(ts: Column | str) -> Column:
    """Format a timestamp as a sortable ``yyyyMMdd-HHmmss`` run id, zone-free."""
    t = _col(ts)
    return F.format_string(
        "%04d%02d%02d-%02d%02d%02d",
        F.year(t),
        F.month(t),
        F.dayofmonth(t),
        F.hour(t),
        F.minute(t),
        F.second(t),
    )


def normalize_key(raw_id: Column | str) -> Column:
    """The key of a record: its id trimmed and lower-cased."""
    return F.lower(F.trim(_col(raw_id)))


def is_uuid(key: Column | str) -> Column:
    return _col(key).rlike(UUID_PATTERN)


def json_total(body: Column | str) -> Column:
    """The ``total`` field of a metadata response, a JSON number or a string of digits.

    NULL when the body is NULL, not a JSON object, or has no usable total.
    """
    v = F.try_parse_json(_col(body))
    is_object = F.try_variant_get(v, "$", "struct<>").isNotNull()
    as_text = F.trim(F.try_variant_get(v, "$.total", "string"))
    return F.when(is_object & as_text.rlike(r"^-?[0-9]+$"), as_text.cast("bigint"))


def page_count(total: Column | str, per_page: Column | str) -> Column:
    """Pages needed for ``total`` records at ``per_page`` a page (ceiling division)."""
    t, p = _col(total), _col(per_page)
    return F.when(t.isNotNull() & (p > 0), F.ceil(t / p).cast("int"))


def values_differ(left: Column, right: Column) -> Column:
    """Null-safe inequality: NULL equals NULL, NaN equals NaN, text compared exactly."""
    return ~left.eqNullSafe(right)


def changed_columns(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """How many of the given (new, old) column pairs differ, null-safely."""
    total = F.lit(0)
    for new, old in pairs:
        total = total + values_differ(new, old).cast("int")
    return total

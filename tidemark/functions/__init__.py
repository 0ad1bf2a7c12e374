"""Column expressions shared by the operators; all built-in, JVM-side functions."""

from tidemark.functions.columns import (
    format_run_id,
    is_uuid,
    json_total,
    normalize_key,
    page_count,
    parse_run_id,
    values_differ,
    changed_columns,
)

__all__ = [
    "changed_columns",
    "format_run_id",
    "is_uuid",
    "json_total",
    "normalize_key",
    "page_count",
    "parse_run_id",
    "values_differ",
]

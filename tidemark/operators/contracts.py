"""Schema contracts: what fields and JSON types a run's records carry, and how they drift.

The records of a run are profiled from the raw JSON, not from a typed read,
because a typed read hides drift: extra fields vanish, missing ones turn NULL
and numbers turn into text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schema import KEY
from tidemark.sources.bronze import RUN_KEYS

# JSON types each contract type accepts; a JSON null fits every type.
ACCEPTED_JSON_TYPES = {
    "UUID": ["string"],
    "VARCHAR": ["string"],
    "DOUBLE": ["integer", "decimal"],
    "TIMESTAMP": ["string"],
}

# Spark column types each contract type accepts in a typed table.
ACCEPTED_SPARK_TYPES = {
    "UUID": ["string"],
    "VARCHAR": ["string"],
    "DOUBLE": ["double"],
    "TIMESTAMP": ["timestamp", "timestamp_ntz"],
}


def contract_columns(schema_contract: DataFrame, contract: str) -> DataFrame:
    """``(column_name, type_name)`` of one contract; repeated rows collapse."""
    return (
        schema_contract.where(F.col("contract") == contract)
        .select("column_name", "type_name")
        .distinct()
    )


def profile(records: DataFrame) -> DataFrame:
    """``(feed_id, run_id, field, json_type, records)``: records carrying each field with each type."""
    shapes = records.groupBy(*RUN_KEYS, "shape").agg(F.count(F.lit(1)).alias("records"))
    fields = shapes.select(*RUN_KEYS, "records", F.explode(F.from_json("shape", "map<string,string>")).alias("field", "json_type"))
    return fields.groupBy(*RUN_KEYS, "field", "json_type").agg(F.sum("records").alias("records"))


def expand_contract(runs: DataFrame, contract: DataFrame) -> DataFrame:
    """One row per run and contract column: ``column_name`` and ``expected`` type."""
    rows = sorted((r["column_name"], r["type_name"]) for r in contract.collect())
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(t).alias("expected")) for c, t in rows])
    return runs.select("*", F.explode(items).alias("_c")).select(*runs.columns, "_c.*")


def _accepts(type_name, observed, table):
    cond = F.lit(False)
    for contract_type, accepted in table.items():
        cond = cond | ((type_name == contract_type) & observed.isin(*accepted))
    return cond


def drift(observed: DataFrame, runs: DataFrame, contract: DataFrame, accepted_types: dict = ACCEPTED_JSON_TYPES) -> DataFrame:
    """Drift of each run from a contract: ``(feed_id, run_id, column_name, issue, expected, actual)``.

    ``observed`` is ``(feed_id, run_id, field, json_type)``, one row per field
    and type seen. A missing column is reported as 'missing' and as a
    'type_mismatch' with no actual type; an added one as 'added'; a present
    column as 'type_mismatch' when one of its non-null types is not accepted.
    ``actual`` lists the non-null types seen, sorted and joined with ','.

    The contract is a fixed handful of rows; it is read once on the driver
    and each run is expanded over it as a literal array.
    """
    seen = observed.groupBy(*RUN_KEYS, F.col("field").alias("column_name")).agg(
        F.array_join(
            F.array_sort(F.collect_set(F.when(F.col("json_type") != "null", F.col("json_type")))), ","
        ).alias("_actual"),
        F.max(F.col("json_type") != "null").alias("_non_null"),
        F.collect_set("json_type").alias("_types"),
    )
    actual = F.when(F.col("_non_null"), F.col("_actual"))
    per_run = expand_contract(runs.select(*RUN_KEYS).distinct(), contract)
    cols = per_run.join(seen, [*RUN_KEYS, "column_name"], "full_outer")
    bad_type = F.exists(
        F.col("_types"),
        lambda t: (t != "null") & ~_accepts(F.col("expected"), t, accepted_types),
    )
    missing = F.col("_types").isNull()
    issues = F.array(
        F.when(F.col("expected").isNull(), F.lit("added")),
        F.when(F.col("expected").isNotNull() & missing, F.lit("missing")),
        F.when(F.col("expected").isNotNull() & (missing | bad_type), F.lit("type_mismatch")),
    )
    return cols.select(
        *RUN_KEYS,
        "column_name",
        F.explode(F.array_compact(issues)).alias("issue"),
        "expected",
        F.when(~missing, actual).alias("actual"),
    )


def drift_summary(issues: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: counts of missing, added and mismatched columns, and whether it passes."""
    counts = issues.groupBy(*RUN_KEYS).agg(
        F.count(F.when(F.col("issue") == "missing", 1)).cast("int").alias("missing"),
        F.count(F.when(F.col("issue") == "added", 1)).cast("int").alias("added"),
        F.count(F.when(F.col("issue") == "type_mismatch", 1)).cast("int").alias("mismatched"),
    )
    # The row for the stored state has no feed, so keys are compared null-safely.
    wanted, counts = runs.select(*RUN_KEYS).distinct().alias("r"), counts.alias("c")
    same = F.expr(" and ".join(f"r.{key} <=> c.{key}" for key in RUN_KEYS))
    out = wanted.join(counts, same, "left").select("r.*", "missing", "added", "mismatched")
    out = out.fillna(0, ["missing", "added", "mismatched"])
    return out.withColumn("passed", (F.col("missing") + F.col("added") + F.col("mismatched")) == 0)


def harmful(issues: DataFrame, allowed: Sequence[str]) -> DataFrame:
    """The drift that can't be taken in: all but added fields in ``allowed`` and numbers in text columns.

    A number is as good as its text there, but never as a key.
    """
    added = (F.col("issue") == "added") & F.col("column_name").isin(*allowed)
    texts = F.array(*[F.lit(kind) for kind in ("string", "integer", "decimal")])
    numbers = (
        (F.col("issue") == "type_mismatch")
        & (F.col("expected") == "VARCHAR")
        & (F.col("column_name") != KEY)
        & (F.size(F.array_except(F.split("actual", ","), texts)) == 0)
    )
    return issues.where(~F.coalesce(added | numbers, F.lit(False)))


def table_drift(df: DataFrame, contract: DataFrame) -> DataFrame:
    """Drift of a typed table's columns from a contract, as ``(column_name, issue, expected, actual)``.

    The table's schema is driver-side metadata, so this is a small local frame.
    """
    spark = df.sparkSession
    seen = spark.createDataFrame(
        [(name, dtype) for name, dtype in df.dtypes], "column_name string, spark_type string"
    )
    cols = contract.select("column_name", F.col("type_name").alias("expected")).join(seen, "column_name", "full_outer")
    ok = _accepts(F.col("expected"), F.col("spark_type"), ACCEPTED_SPARK_TYPES)
    missing = F.col("spark_type").isNull()
    issues = F.array(
        F.when(F.col("expected").isNull(), F.lit("added")),
        F.when(F.col("expected").isNotNull() & missing, F.lit("missing")),
        F.when(F.col("expected").isNotNull() & (missing | ~ok), F.lit("type_mismatch")),
    )
    return cols.select(
        "column_name", F.explode(F.array_compact(issues)).alias("issue"), "expected", F.col("spark_type").alias("actual")
    )


class SchemaDriftError(ValueError):
    """A run or table drifted from its contract."""


def enforce(issues: DataFrame, label: str = "snapshot") -> None:
    """Raise :class:`SchemaDriftError` naming every drifted column of every run, if there is any.

    ``issues`` is the result of :func:`drift`; only its few rows per drifted run reach the driver.
    """
    found = issues.groupBy(*RUN_KEYS).agg(
        F.array_sort(F.collect_set(F.concat_ws(" ", "column_name", F.concat(F.lit("("), "issue", F.lit(")"))))).alias("columns")
    )
    lines = [f"{r['feed_id']}/{r['run_id']}: {', '.join(r['columns'])}" for r in found.orderBy(*RUN_KEYS).collect()]
    if lines:
        raise SchemaDriftError(f"{label} drifted from its contract: " + "; ".join(lines))


def enforce_table(df: DataFrame, contract: DataFrame, allowed: list[str]) -> None:
    """Raise :class:`SchemaDriftError` naming every column of ``df`` that differs from its contract.

    Columns in ``allowed`` may be there although the contract doesn't list them.
    """
    found = [r for r in table_drift(df, contract).collect() if r["issue"] != "added" or r["column_name"] not in allowed]
    if found:
        columns = sorted(f"{r['column_name']} ({r['issue']}, expected {r['expected']}, found {r['actual']})" for r in found)
        raise SchemaDriftError("the table drifted from its contract: " + "; ".join(columns))


def accepted_additions(evolution: DataFrame, allowed: list[str]) -> list[str]:
    """Allowed fields that some accepted run adds; a short list read on the driver."""
    rows = evolution.where("accepted").select(F.explode("added_columns").alias("c")).distinct().collect()
    return sorted(r["c"] for r in rows if r["c"] in allowed)


def carry_added_fields(state: DataFrame, records: DataFrame, names: list[str]) -> DataFrame:
    """The state with each added field as a new text column.

    A stored key present in ``records`` (parsed records of the accepted runs) takes the field's value from its record; every other row,
    older ones included, gets NULL. Copies of a key in several records
    contribute their greatest value.
    """
    if not names:
        return state
    values = (
        records.select(
            "feed_id",
            F.lower(F.trim(F.col("fields.id"))).alias("_key"),
            *[F.col("extra")[n].alias(n) for n in names],
        )
        .where(F.col("_key").isNotNull())
        .groupBy("feed_id", "_key")
        .agg(*[F.max(n).alias(n) for n in names])
    )
    keyed = state.withColumn("_key", F.lower("id"))
    return keyed.join(values, ["feed_id", "_key"], "left").select(*state.columns, *names)

"""Contract drift of runs built from small JSON bodies."""

import pytest

from tidemark.operators import contracts
from tidemark.schema import RECORD_FIELDS
from tidemark.sources.bronze import page_records

# A made-up record with every contract field; tests drop, add or retype fields of it.
BASE = {f: "x" for f in RECORD_FIELDS}
BASE.update(longitude=1.5, latitude=2)


def body(**changes):
    import json

    rec = {k: v for k, v in {**BASE, **changes}.items() if v is not Ellipsis}
    return json.dumps([rec])


@pytest.fixture()
def contract(spark):
    rows = [(f, "UUID" if f == "id" else "DOUBLE" if f in ("longitude", "latitude") else "VARCHAR") for f in RECORD_FIELDS]
    return spark.createDataFrame(rows, "column_name string, type_name string")


def drift_of(spark, contract, text):
    pages = spark.createDataFrame([(1, "r", 1, text)], "feed_id bigint, run_id string, page int, body string")
    runs = pages.select("feed_id", "run_id").distinct()
    issues = contracts.drift(contracts.profile(page_records(pages)), runs, contract)
    return sorted((r["column_name"], r["issue"], r["expected"], r["actual"]) for r in issues.collect())


def test_clean_run_has_no_drift(spark, contract):
    assert drift_of(spark, contract, body()) == []


def test_reordered_keys_and_whole_numbers_pass(spark, contract):
    import json

    reordered = json.dumps([dict(reversed(list({**BASE, "longitude": 3}.items())))])
    assert drift_of(spark, contract, reordered) == []


def test_all_null_column_passes(spark, contract):
    assert drift_of(spark, contract, body(address_3=None)) == []


def test_added_missing_and_retyped_columns(spark, contract):
    got = drift_of(spark, contract, body(rating_hint=4, address_3=..., phone=5551234))
    assert got == [
        ("address_3", "missing", "VARCHAR", None),
        ("address_3", "type_mismatch", "VARCHAR", None),
        ("phone", "type_mismatch", "VARCHAR", "integer"),
        ("rating_hint", "added", None, "integer"),
    ]


def test_enforce_names_every_kind(spark, contract):
    pages = spark.createDataFrame(
        [(1, "r", 1, body(rating_hint=4, address_3=..., phone=5551234))],
        "feed_id bigint, run_id string, page int, body string",
    )
    runs = pages.select("feed_id", "run_id").distinct()
    issues = contracts.drift(contracts.profile(page_records(pages)), runs, contract)
    named = r"1/r: address_3 \(missing\), address_3 \(type_mismatch\), phone \(type_mismatch\), rating_hint \(added\)"
    with pytest.raises(contracts.SchemaDriftError, match=named):
        contracts.enforce(issues)


def test_allowed_addition_is_carried_into_the_state(spark, contract):
    from tidemark.schema import STATE_SCHEMA

    text = body(rating_hint=4, id="00000000-0000-4000-8000-000000000001")
    pages = spark.createDataFrame([(1, "r", 1, text)], "feed_id bigint, run_id string, page int, body string")
    runs = pages.select("feed_id", "run_id").distinct()
    records = page_records(pages)
    issues = contracts.drift(contracts.profile(records), runs, contract)
    added = issues.where("issue = 'added'").groupBy("feed_id", "run_id").agg(
        contracts.F.sort_array(contracts.F.collect_list("column_name")).alias("added_columns")
    )
    evolution = added.withColumn("accepted", contracts.F.lit(True))
    names = contracts.accepted_additions(evolution, ["rating_hint"])
    assert names == ["rating_hint"]
    # Made-up stored rows: one key the run carries, one it does not.
    state = spark.createDataFrame(
        [("00000000-0000-4000-8000-000000000001", 1), ("00000000-0000-4000-8000-000000000002", 1)],
        "id string, feed_id bigint",
    )
    state = spark.createDataFrame([], STATE_SCHEMA).unionByName(state, allowMissingColumns=True)
    out = {r["id"][-1]: r["rating_hint"] for r in contracts.carry_added_fields(state, records, names).collect()}
    assert out == {"1": "4", "2": None}

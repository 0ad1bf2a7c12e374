"""States and counts carried from date to date, against those worked out from whole states."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tidemark.schema import STATE_COLUMNS, STATE_SCHEMA
from tidemark.session import scratch_path
from tidemark.sources import store


def test_versions_stored_as_changes_stay_readable(spark):
    def rows(values):
        made = spark.createDataFrame([(key, 1, name) for key, name in values], "id string, feed_id long, name string")
        return spark.createDataFrame([], STATE_SCHEMA).unionByName(made, allowMissingColumns=True).select(STATE_COLUMNS)

    versions = store.VersionedStore(spark, scratch_path(spark, "changes"))
    state = {"a": ["0"], "b": ["0", "0"], None: ["x"], **{f"k{n}": ["0"] for n in range(40)}}
    flat = lambda state: [(key, name) for key, names in state.items() for name in names]
    versions.write(rows(flat(state)), version=0)
    kept = {0: flat(state)}
    for version in range(1, 12):
        changed = {"a": [str(version)], **({"b": [str(version)] * 2} if version % 4 == 1 else {}), **({f"new{version}": ["n"]} if version % 3 == 0 else {})}
        state = {**state, **changed}
        assert versions.write_changes(rows(flat(changed))) == version
        kept[version] = flat(state)
    for version, want in kept.items():
        assert Counter((row.id, row.name) for row in versions.read(version).collect()) == Counter(want)
    whole = [row.version for row in versions.versions().where("not changes_only").collect()]
    assert sorted(whole) == [0, 7]
    assert {row.id for row in versions.changed_keys(7, 11).collect()} == {"a", "b", "new9"}

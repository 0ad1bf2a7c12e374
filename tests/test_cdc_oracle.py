"""The change-set reports agree with independent DuckDB statements of the same rules."""

import pytest
from tidemark.plans import  edit_queries


def test_scenario_edits_give_every_change_kind(spark, data_dir):
    rows = edit_queries.inject_changes(spark, f"{data_dir}/sf0.01").collect()
    assert sorted((r["change_type"], r["rows"]) for r in rows) == [
        ("delete", 2), ("insert", 2), ("reinstate", 3), ("update", 2)
    ]

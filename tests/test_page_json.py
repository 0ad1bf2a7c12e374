"""Page bodies read strictly, with the rows that each must give. All bodies are made up for the test."""

import weakref

from tidemark.operators import contracts, ingest
from tidemark.sources.bronze import page_records, typed_records
from tidemark.sources.page_json import count_objects, read_body

# Each body with the ids of its records.
BODIES = {
    '[{"id":"a"}]': ["a"],
    ' \n[ {"id" : "a"}, 3, "s", null, [1], {"id":"b"} ]\t': ["a", "b"],
    '[{"id":"a","id":"b","latitude":1.5}]': ["b"],
    '[{"id":5.10},{"id":1e3},{"id":-0},{"id":12345678901234567890123}]': ["5.10", "1e3", "-0", "12345678901234567890123"],
    '[{"id":null},{"name":"x"},{}]': [None, None, None],
    '[{"id":"\\u00e9\\"q"},{"id":true},{"id":{"b": 1.50}}]': ['é"q', "true", '{"b":1.50}'],
    "[]": [],
    "": [],
    '[{"id":"a"}] junk': [],
    "[{'id':'a'}]": [],
    '[{"id":"a"}][{"id":"b"}]': [],
    '[{"id":"a"},{"id"': [],
    '[{"id":"a"},]': [],
    '[{"id":NaN}]': [],
    '[{"id":01}]': [],
    '{"id":"a"}': [],
    "null": [],
    "[" * 100_000: [],
}


def pages(spark, bodies):
    rows = [(1, "20260601-000000", number, body) for number, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "feed_id long, run_id string, page int, body string")


def test_records_of_each_body(spark):
    found = {}
    for row in typed_records(page_records(pages(spark, BODIES))).orderBy("page", "position").collect():
        found.setdefault(row.page, []).append(row.id)
    assert found == {page: ids for page, ids in enumerate(BODIES.values()) if ids}
    health = {row.page: row for row in ingest.page_health(pages(spark, BODIES)).collect()}
    assert [health[page].objects for page in range(len(BODIES))] == [len(ids) for ids in BODIES.values()]
    assert [page for page, row in health.items() if row.is_array] == [page for page, body in enumerate(BODIES) if read_body(body) is not None]
    assert [page for page, row in health.items() if row.is_empty] == [list(BODIES).index("")]


def test_positions_numbers_and_half_characters(spark):
    bodies = ['[3,{"id":"a","latitude":7,"longitude":"x"}]', '[{"id":"\\ud800"}]', None]
    rows = typed_records(page_records(pages(spark, bodies))).orderBy("page").collect()
    assert [(row.position, row.id, row.latitude, row.longitude) for row in rows] == [(1, "a", 7.0, None), (0, "?", None, None)]


def test_profile_keeps_types_beside_a_repeated_name(spark):
    body = '[{"id":"a","id":"b","latitude":1.5,"phone":5,"Added":[]},{"id":"c","latitude":2,"phone":null,"open":true,"o":{}}]'
    rows = contracts.profile(page_records(pages(spark, [body, body]))).select("field", "json_type", "records").collect()
    assert sorted(map(tuple, rows)) == [
        ("Added", "array", 2), ("id", "string", 4), ("latitude", "decimal", 2), ("latitude", "integer", 2),
        ("o", "object", 2), ("open", "boolean", 2), ("phone", "integer", 2), ("phone", "null", 2),
    ]


def test_bodies_are_counted_one_at_a_time():
    class Body(str):
        """Text that can be watched."""

    class Value:
        def as_py(self):
            assert sum(seen() is not None for seen in made) <= 1
            body = Body('[{"id": "made up"}, 1]')
            made.append(weakref.ref(body))
            return body

    made = []
    assert count_objects([Value() for _ in range(5)]) == ([False] * 5, [1] * 5)

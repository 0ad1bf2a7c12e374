"""Connected components of links."""

from tidemark.operators.components import connected_components


def test_components_of_chains_and_repeated_links(spark):
    links = [(n, n + 1) for n in range(200) if n % 50 != 49] + [(7, 7), (3, 2), (None, 5)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {n: n // 50 * 50 for n in range(200)}
    assert len(found) == 200

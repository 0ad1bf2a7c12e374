"""Connected components of links between rows, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (columns ``a`` and ``b`` of one orderable type).

    Returns ``node`` and ``component``, the component's smallest node. Links to itself or to NULL
    are ignored. Each round hangs nodes under smaller ones, first on the larger side of every node,
    then on the smaller side; rounds go on until no link changes, which takes about the logarithm
    of the longest chain. Every round is written to the shared work folder.
    """
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"), "a", "b")
    links = links.where("a <> b").select("u", "v").distinct()
    before = None
    while True:
        path = scratch_path(spark, "components")
        links.write.parquet(path)
        links = spark.read.parquet(path)
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = _join(both.where("v > u"), lowest).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = _join(large, lowest).where("v <> m").select("v", "m")
        links = small.union(lowest).toDF("u", "v").distinct()
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)


def _join(links: DataFrame, lowest: DataFrame) -> DataFrame:
    # A node may hold a large share of all links. Comparing the key as a struct makes Spark shuffle
    # both sides for the join, which lets adaptive execution split such a node over many tasks.
    lowest = lowest.select(F.struct("u").alias("key"), "m")
    return links.withColumn("key", F.struct("u")).join(lowest, "key")

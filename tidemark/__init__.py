"""tidemark: change data capture from full snapshots of paged JSON feeds, on Spark.

A feed is a paged JSON collection fetched in full every day. tidemark lands each
page unparsed, publishes finished runs in a manifest, parses and validates the
latest published snapshot, diffs it against the stored state, applies inserts,
updates, soft deletes and reinstatements, stores the state as partitioned Parquet
and publishes counts of live rows. Every step is a DataFrame transformation, so
the work is partitioned and shuffled by Spark.
"""

__all__ = ["schema"]

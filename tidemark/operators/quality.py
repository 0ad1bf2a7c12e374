"""Data-quality checks on runs and on the stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.schema import RECORD_FIELDS, TEXT_VALUE_COLUMNS, VALUE_COLUMNS
from tidemark.sources.bronze import RUN_KEYS


def null_profile(records: DataFrame, runs: DataFrame, fields=RECORD_FIELDS) -> DataFrame:
    """Per run and contract field: records where it is missing or null, and the others.

    One aggregate per run counts all fields at once; only the small result is
    unpivoted. Runs without records report every field as all-null.
    """
    counts = records.groupBy(*RUN_KEYS).agg(
        F.count(F.lit(1)).alias("_records"),
        *[F.count(F.when(F.col(f"fields.{f}").isNull(), 1)).alias(f"n_{f}") for f in fields],
    )
    per_run = runs.select(*RUN_KEYS).distinct().join(counts, RUN_KEYS, "left").fillna(0)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f"n_{f}").alias("nulls")) for f in fields])
    )
    return per_run.select(*RUN_KEYS, "_records", stacked.alias("s")).select(
        *RUN_KEYS,
        "s.column_name",
        F.col("s.nulls").cast("bigint").alias("nulls"),
        (F.col("_records") - F.col("s.nulls")).cast("bigint").alias("non_nulls"),
        (F.col("_records") == F.col("s.nulls")).alias("all_null"),
    )


def run_checks(profile: DataFrame) -> DataFrame:
    """The proposed data tests per run: ``name`` never NULL, and no column entirely NULL."""
    per_run = profile.groupBy(*RUN_KEYS).agg(
        F.sum(F.when(F.col("column_name") == "name", F.col("nulls"))).alias("name_not_null"),
        F.count(F.when(F.col("all_null"), 1)).alias("no_all_null_column"),
    )
    checks = F.explode(
        F.array(
            F.struct(F.lit("name_not_null").alias("check_name"), F.col("name_not_null").alias("failures")),
            F.struct(F.lit("no_all_null_column").alias("check_name"), F.col("no_all_null_column").alias("failures")),
        )
    )
    return per_run.select(*RUN_KEYS, checks.alias("c")).select(
        *RUN_KEYS,
        "c.check_name",
        F.col("c.failures").cast("bigint").alias("failures"),
        (F.col("c.failures") == 0).alias("passed"),
    )


def coordinate_flags(state: DataFrame) -> DataFrame:
    """Stored rows with implausible coordinates and the flags that apply, in a fixed order."""
    lat, lon = F.col("latitude"), F.col("longitude")
    both = lat.isNotNull() & lon.isNotNull()
    flags = F.array_compact(
        F.array(
            F.when(lat.isNull() != lon.isNull(), F.lit("half_missing")),
            F.when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), F.lit("out_of_range")),
            F.when(both & (lat == 0) & (lon == 0), F.lit("zero_zero")),
            F.when(both & (lat == F.floor(lat)) & (lon == F.floor(lon)), F.lit("whole_numbers")),
        )
    )
    return state.select("id", "feed_id", flags.alias("flags")).where(F.size("flags") > 0)


def clean_text(c):
    """Trim white space at both ends and collapse inner runs to one space; NULL stays NULL."""
    # (?U) makes \s match Unicode white space; \p{Z} adds the separators.
    collapsed = F.regexp_replace(c, r"(?U)[\s\p{Z}]+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")


def text_cleanup(state: DataFrame) -> DataFrame:
    """Every text column except ``id`` trimmed and its inner white space collapsed."""
    cols = [clean_text(F.col(c)).alias(c) if c in TEXT_VALUE_COLUMNS else F.col(c) for c in state.columns]
    return state.select(*cols)


def duplicate_keys(records: DataFrame) -> DataFrame:
    """Keys occurring more than once within a run: copies, whether they agree, and their pages.

    Copies of a hot key collapse map-side; the page list holds distinct pages only.
    """
    vals = F.struct(*[F.col(c) for c in VALUE_COLUMNS])
    return (
        records.where(F.col("key").isNotNull())
        .groupBy(*RUN_KEYS, "key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(vals).alias("_lo"),
            F.max(vals).alias("_hi"),
            F.array_sort(F.collect_set("page")).alias("pages"),
        )
        .where(F.col("copies") > 1)
        .select(
            *RUN_KEYS,
            F.col("key").alias("id"),
            F.col("copies").cast("int").alias("copies"),
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
            "pages",
        )
    )


def page_shifts(records: DataFrame) -> DataFrame:
    """Keys whose copies lie on two or more pages of one run, as offset paging shifts produce."""
    return (
        records.where(F.col("key").isNotNull())
        .groupBy(*RUN_KEYS, "key")
        .agg(F.min("page").alias("first_page"), F.max("page").alias("last_page"))
        .where(F.col("first_page") != F.col("last_page"))
        .select(
            *RUN_KEYS,
            F.col("key").alias("id"),
            F.col("first_page").cast("int").alias("first_page"),
            F.col("last_page").cast("int").alias("last_page"),
            (F.col("last_page") == F.col("first_page") + 1).alias("adjacent"),
        )
    )


def reconcile(records: DataFrame, metadata: DataFrame, runs: DataFrame) -> DataFrame:
    """Metadata claims (total, counts by state and type) against the records actually landed.

    Claims and observations are stacked and grouped, so NULL values match
    without a null-safe join; a claimed key 'None' stands for NULL.
    """
    meta = metadata.join(runs.select(*RUN_KEYS), RUN_KEYS).withColumn("_v", F.try_parse_json("meta_body"))

    def claims(dimension: str, path: str) -> DataFrame:
        m = F.try_variant_get("_v", path, "map<string,bigint>")
        return meta.select(*RUN_KEYS, F.explode(m).alias("value", "claimed")).select(
            *RUN_KEYS,
            F.lit(dimension).alias("dimension"),
            F.when(F.col("value") != "None", F.col("value")).alias("value"),
            "claimed",
            F.lit(None).cast("bigint").alias("observed"),
        )

    total_claim = meta.select(
        *RUN_KEYS,
        F.lit("total").alias("dimension"),
        F.lit(None).cast("string").alias("value"),
        F.col("total").alias("claimed"),
        F.lit(None).cast("bigint").alias("observed"),
    )
    observed = records.select(
        *RUN_KEYS,
        F.explode(
            F.array(
                F.struct(F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("value")),
                F.struct(F.lit("state").alias("dimension"), F.col("state").alias("value")),
                F.struct(F.lit("brewery_type").alias("dimension"), F.col("brewery_type").alias("value")),
            )
        ).alias("o"),
    ).groupBy(*RUN_KEYS, F.col("o.dimension").alias("dimension"), F.col("o.value").alias("value")).agg(
        F.lit(None).cast("bigint").alias("claimed"), F.count(F.lit(1)).alias("observed")
    )
    totals_seen = runs.select(
        *RUN_KEYS,
        F.lit("total").alias("dimension"),
        F.lit(None).cast("string").alias("value"),
        F.lit(None).cast("bigint").alias("claimed"),
        F.lit(0).cast("bigint").alias("observed"),
    )
    stacked = (
        total_claim.unionByName(claims("state", "$.by_state"))
        .unionByName(claims("brewery_type", "$.by_type"))
        .unionByName(observed)
        .unionByName(totals_seen)
    )
    out = stacked.groupBy(*RUN_KEYS, "dimension", "value").agg(
        F.max("claimed").alias("claimed"), F.coalesce(F.max("observed"), F.lit(0)).cast("bigint").alias("observed")
    )
    return out.withColumn("difference", F.col("observed") - F.col("claimed"))

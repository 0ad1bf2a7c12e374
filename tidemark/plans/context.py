"""Frames shared by the jobs of one data folder, each built lazily and once."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.ingest import page_health
from tidemark.operators.snapshot import accept_keys
from tidemark.schema import STATE_SCHEMA
from tidemark.session import stored
from tidemark.sources import store
from tidemark.sources.bronze import (
    RUN_KEYS,
    counted_in_place,
    latest_runs,
    page_records,
    published_runs,
    typed_records,
)
from tidemark.sources.tables import Tables


class FeedData:
    """The input tables of one folder and the frames every stage derives from them.

    With a ``day``, only fetch runs started on that day are seen.
    """

    def __init__(self, spark: SparkSession, root: str, day: dt.date | None = None):
        self.spark = spark
        self.root = root
        self.day = day
        self.tables = Tables(spark, root)
        if day:
            for name in ("fetch_runs", "raw_pages"):
                self.tables.keep(name, self._of_day())

    @property
    def run_prefix(self) -> str:
        """What the ids of all runs seen begin with."""
        return f"{self.day:%Y%m%d}-" if self.day else ""

    def _of_day(self) -> Column:
        return F.col("run_id").startswith(self.run_prefix)

    @cached_property
    def state(self) -> DataFrame:
        """The state to start from; empty in a folder that has none yet."""
        if store.path_exists(self.spark, f"{self.root.rstrip('/')}/current_values.parquet"):
            return self.tables.current_values
        return self.spark.createDataFrame([], STATE_SCHEMA)

    @cached_property
    def published(self) -> DataFrame:
        """``(feed_id, run_id, run_ts, committed_at)`` of every published run."""
        return published_runs(self.tables.fetch_runs)

    @cached_property
    def latest(self) -> DataFrame:
        """The latest published run of each feed."""
        return latest_runs(self.published)

    @cached_property
    def counted(self) -> DataFrame:
        """The last-landed copy of every page."""
        return counted_in_place(self.tables.raw_pages)

    @cached_property
    def health(self) -> DataFrame:
        """What each counted page's body holds, without the body."""
        return page_health(self.counted)

    def pages_of(self, runs: DataFrame) -> DataFrame:
        """Counted pages of the given runs, with ``run_ts``.

        Raw pages are narrowed to the runs first. These are few and written before,
        so Spark broadcasts them and leaves the page bodies where they are.
        """
        keys = stored(self.spark, runs.select(*RUN_KEYS, "run_ts"), "runs")
        wanted = self.tables.raw_pages.join(keys.select(*RUN_KEYS), RUN_KEYS, "left_semi")
        return counted_in_place(wanted).join(keys, RUN_KEYS)

    @cached_property
    def published_pages(self) -> DataFrame:
        """Counted pages of published runs, with ``run_ts``."""
        return self.pages_of(self.published)

    @cached_property
    def latest_pages(self) -> DataFrame:
        """Counted pages of each feed's latest published run, with ``run_ts``."""
        return self.pages_of(self.latest)

    @cached_property
    def published_records(self) -> DataFrame:
        """Records of every published run, as parsed."""
        return page_records(self.published_pages)

    def keep_records(self) -> None:
        """Parse the pages of published runs once, for all steps that read their records."""
        self.published_records = stored(self.spark, page_records(self.published_pages), "records")

    @cached_property
    def latest_raw_records(self) -> DataFrame:
        """Records of each feed's latest published run, as parsed."""
        return page_records(self.latest_pages)

    @cached_property
    def latest_records(self) -> DataFrame:
        return typed_records(self.latest_raw_records)

    @cached_property
    def snapshot(self) -> DataFrame:
        """Accepted keys of each feed's latest published run, one row per key.

        Grouped by ``(feed_id, key)`` alone (the run is fixed per feed), so the
        result is already partitioned the way the diff joins it.
        """
        return accept_keys(self.latest_records, by=("feed_id",), carry=("run_id", "run_ts"))

    def runs_for(self, runs: DataFrame) -> DataFrame:
        return runs.select("feed_id", "run_id", "run_ts")


class LandedData(FeedData):
    """The same frames over what the bronze stage has landed and published."""

    def __init__(self, source: FeedData, pages_path: str, manifest_path: str):
        super().__init__(source.spark, source.root, source.day)
        self._pages_path = pages_path
        self._manifest_path = manifest_path

    @cached_property
    def published(self) -> DataFrame:
        return self.spark.read.parquet(self._manifest_path).where(self._of_day()).select(*RUN_KEYS, "run_ts", "committed_at")

    @cached_property
    def counted(self) -> DataFrame:
        return store.read_landed(self.spark, self._pages_path, self.run_prefix)

    def pages_of(self, runs: DataFrame) -> DataFrame:
        return self.counted.join(stored(self.spark, runs.select(*RUN_KEYS, "run_ts"), "runs"), RUN_KEYS)


def lower_id(df: DataFrame) -> DataFrame:
    return df.withColumn("id", F.lower("id"))

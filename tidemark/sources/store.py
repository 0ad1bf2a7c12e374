"""Stores on shared storage: the raw page store, append-only manifests, versioned state, aggregates.

Partitioned writes keep the real column values inside the files and
partition on an encoded copy (``p_<column>``): 'v' followed by the text, so
NULL and empty text land in different folders and every distinct value gets
its own folder. Reads always pass a schema and take the real columns, so a
value such as '007' or ' Ærvik' comes back exactly as written.

Publishing is append-only: a version or run becomes visible only when its
manifest row is appended after the data is fully written, so a failed or
stopped write leaves the previous version readable. Every attempt writes to a
folder of its own; nothing is ever deleted or overwritten, and an abandoned
attempt is simply never committed.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.schema import STATE_SCHEMA
from tidemark.session import stored

PAGE_KEYS = ["feed_id", "run_id", "page"]

RAW_SCHEMA = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("published_at", T.TimestampNTZType()),
        # Whether ``path`` holds only the rows of keys that changed since the version before.
        T.StructField("changes_only", T.BooleanType()),
        # The version's columns, as the JSON text of a Spark schema.
        T.StructField("columns", T.StringType()),
    ]
)

#: After so many versions stored as changes, or once these hold half as many rows as the last whole version, the next
#: version is stored whole, so that reading stays cheap.
MOST_CHANGE_SETS = 8


def partition_value(c: Column) -> Column:
    """Folder value of a partition: 'v' + text, NULL kept NULL, so '' and NULL stay apart."""
    return F.concat(F.lit("v"), c.cast("string"))


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    max_records_per_file: int = 1_000_000,
) -> None:
    """Write ``df`` as Parquet partitioned by encoded copies of ``partition_by``, replacing ``path``.

    The rows are rebalanced by the partition values: adaptive execution
    sizes the write tasks from the measured shuffle, splitting a value that
    holds a large share of the rows over several tasks and merging small
    ones, so file sizes follow the data instead of a fixed bucket count.
    ``path`` must be new: every attempt writes a folder of its own.
    """
    parts = [f"p_{c}" for c in partition_by]
    encoded = df.select("*", *[partition_value(F.col(c)).alias(f"p_{c}") for c in partition_by])
    (
        encoded.hint("rebalance", *parts)
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*parts)
        .parquet(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str]) -> DataFrame:
    """Read a store written by :func:`write_partitioned`, real columns only."""
    full = T.StructType(list(schema.fields) + [T.StructField(f"p_{c}", T.StringType()) for c in partition_by])
    return spark.read.schema(full).parquet(path).select(*schema.fieldNames())


# Raw page store -------------------------------------------------------------

#: How many pages of a run share a folder. With a folder for each page, a store would hold as many tiny files as pages,
#: and opening, committing and listing them would take far longer than the bodies do.
PAGES_A_FOLDER = 100


def _page_folders() -> list[Column]:
    """Folder values of a page: its feed, its run, and the first page of its hundred."""
    first = F.col("page") - F.pmod(F.col("page") - 1, F.lit(PAGES_A_FOLDER))
    return [partition_value(c).alias(f"p_{name}") for name, c in (("feed_id", F.col("feed_id")), ("run_id", F.col("run_id")), ("page", first))]


def _landed(spark: SparkSession, path: str, runs: str) -> DataFrame:
    """All landed copies of runs whose id begins with ``runs``; folders of other runs are not opened."""
    keys = [f"p_{key}" for key in ("feed_id", "run_id", "page")]
    schema = T.StructType([*RAW_SCHEMA.fields, *[T.StructField(key, T.StringType()) for key in keys]])
    rows = spark.read.schema(schema).parquet(path)
    return (rows.where(F.col("p_run_id").startswith(f"v{runs}")) if runs else rows).select(*RAW_SCHEMA.fieldNames())


def land_pages(pages: DataFrame, path: str, runs: str = "") -> None:
    """Land page bodies unparsed, partitioned by feed, run and hundreds of pages.

    Copies already in the store are skipped, so a restarted landing never
    stores a copy twice. A copy that landed later is added and counts from then on.
    If the ids of all runs in ``pages`` begin with ``runs``, only such runs are compared.
    """
    rows = pages.select(*RAW_SCHEMA.fieldNames())
    spark = pages.sparkSession
    if path_exists(spark, path):
        # Written first, so that Spark knows how small they are beside the bodies.
        landed = stored(spark, _landed(spark, path, runs).select(*PAGE_KEYS, "landed_at"), "landed-copies")
        rows = rows.alias("l").join(landed.alias("r"), _same_page() & _same_time(), "left_anti")
    (
        rows.select("*", *_page_folders())
        .repartition("p_feed_id", "p_run_id", "p_page")
        .write.mode("append")
        .partitionBy("p_feed_id", "p_run_id", "p_page")
        .parquet(path)
    )


def _same_page() -> Column:
    return F.expr(" and ".join(f"l.{key} <=> r.{key}" for key in PAGE_KEYS))


def _same_time() -> Column:
    return F.expr("l.landed_at <=> r.landed_at")


def read_landed(spark: SparkSession, path: str, runs: str = "") -> DataFrame:
    """The copy of each page that landed last, of runs whose id begins with ``runs``.

    Only the few pages with several copies are looked up, so bodies are read without a shuffle.
    """
    landed = _landed(spark, path, runs)
    newest = landed.groupBy(*PAGE_KEYS).agg(F.count(F.lit(1)).alias("copies"), F.max("landed_at").alias("landed_at"))
    repeated = stored(spark, newest.where("copies > 1").drop("copies"), "repeated-pages")
    return landed.alias("l").join(repeated.alias("r"), _same_page() & ~_same_time(), "left_anti")


# Append-only manifests ------------------------------------------------------


def append_manifest(rows: DataFrame, path: str, keys: list[str], check: bool = True) -> int | None:
    """Append rows whose ``keys`` are not yet in the manifest; earlier rows are never rewritten.

    Returns how many rows were appended. With ``check=False`` the caller
    guarantees the keys are new and the rows are appended as they are.
    """
    spark = rows.sparkSession
    if not check:
        rows.coalesce(1).write.mode("append").parquet(path)
        return None
    new = rows
    if path_exists(spark, path):
        have = spark.read.schema(rows.schema).parquet(path).select(*keys)
        new = rows.join(have, keys, "left_anti")
    new = new.cache()
    try:
        n = new.count()
        if n:
            new.coalesce(1).write.mode("append").parquet(path)
        return n
    finally:
        new.unpersist()


def read_manifest(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


# Versioned state ------------------------------------------------------------


class VersionedStore:
    """State stored in versions; a manifest names the folders of each.

    A new version is written to its own folder first and published by
    appending a manifest row afterwards. Readers resolve the latest published
    version, so they never see a half-written one, and emptied partitions of
    an older version cannot leak into a newer one.

    A version may be stored as the rows of those keys (feed_id, id) that changed
    since the version before. It is read as the last whole version before it,
    with each changed key's rows replaced by its latest ones.

    Every version is stored with its own schema. It is read with the columns of
    this store and those it was written with; columns that came later are NULL.
    """

    def __init__(self, spark: SparkSession, root: str, partition_by: list[str] | None = None,
                 schema: T.StructType = STATE_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by or ["state"]
        self.schema = schema

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_versions"

    def versions(self) -> DataFrame:
        return read_manifest(self.spark, self.manifest_path, VERSION_SCHEMA)

    def current_version(self) -> int | None:
        row = self.versions().agg(F.max("version").alias("v")).collect()[0]
        return row["v"]

    def _folders(self, after: int, until: int) -> tuple[dict, dict]:
        """Manifest rows of whole versions and of change sets in a range of versions, the latest commit of each."""
        whole, changes = {}, {}
        rows = self.versions().where((F.col("version") > after) & (F.col("version") <= until))
        for row in rows.orderBy("published_at").collect():
            (changes if row["changes_only"] else whole)[row["version"]] = row
        return whole, changes

    def _basis(self, version: int) -> tuple[dict, list]:
        """The last whole version up to ``version``, and the change sets after it in order."""
        # A whole version is never further back than this.
        whole, changes = self._folders(version - MOST_CHANGE_SETS - 1, version)
        if not whole:
            raise LookupError(f"no version {version} in {self.root}")
        return whole[max(whole)], [changes[v] for v in sorted(changes) if v > max(whole)]

    def _rows(self, path: str, schema: T.StructType | None = None) -> DataFrame:
        return read_partitioned(self.spark, path, schema or self.schema, self.partition_by)

    def _columns(self, folders: list) -> T.StructType:
        """The columns of this store, then those that only the given versions were written with."""
        fields = {field.name: field for field in self.schema}
        for row in folders:
            for field in T.StructType.fromJson(json.loads(row["columns"])) if row["columns"] else ():
                fields.setdefault(field.name, field)
        return T.StructType(list(fields.values()))

    def read(self, version: int | None = None) -> DataFrame | None:
        """The rows of a version (the current one by default); None when nothing is published."""
        v = self.current_version() if version is None else version
        if v is None:
            return None
        whole, changes = self._basis(v)
        schema = self._columns([whole, *changes])
        if not changes:
            return self._rows(whole["path"], schema)
        latest = self._latest(changes, schema)
        changed = latest.select("feed_id", "id").distinct()
        return self._rows(whole["path"], schema).join(changed, ["feed_id", "id"], "left_anti").select(latest.columns).unionByName(latest)

    def _latest(self, changes: list, schema: T.StructType) -> DataFrame:
        """The rows of each changed key as the last of the given change sets has them."""
        if len(changes) == 1:
            return self._rows(changes[0]["path"], schema)
        sets = [self._rows(row["path"], schema).withColumn("_set", F.lit(row["version"])) for row in changes]
        rows = sets[0]
        for more in sets[1:]:
            rows = rows.unionByName(more)
        last = rows.groupBy("feed_id", "id").agg(F.max("_set").alias("_set"))
        return rows.join(last, ["feed_id", "id", "_set"], "left_semi").select(*schema.fieldNames())

    def changed_keys(self, after: int, until: int) -> DataFrame | None:
        """(feed_id, id) of every key changed by a version in the range; None where a version was only stored whole."""
        _, changes = self._folders(after, until)
        if len(changes) < until - after:
            return None
        keys = self.spark.createDataFrame([], "feed_id long, id string")
        for row in changes.values():
            keys = keys.union(self._rows(row["path"]).select("feed_id", "id"))
        return keys.distinct()

    def _write(self, df: DataFrame, version: int, changes_only: bool) -> int:
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        write_partitioned(df.select(*self.schema.fieldNames()), path, self.partition_by)
        # Counted from the written files' footers; an empty table leaves no file.
        rows = self._rows(path).count()
        published = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = self.spark.createDataFrame([(version, path, rows, published, changes_only, self.schema.json())], VERSION_SCHEMA)
        append_manifest(entry, self.manifest_path, ["version"], check=False)
        return rows

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as the next version (or the given one), then publish it."""
        v = (self.current_version() or 0) + 1 if version is None else version
        self._write(df, v, changes_only=False)
        return v

    def write_changes(self, changed: DataFrame, version: int | None = None) -> int:
        """Publish the next version (or the given one) by all rows that its changed keys have now.

        Ids must be stored as they are compared, in lower case.
        """
        current = self.current_version() if version is None else version - 1
        whole, changes = self._basis(current)
        rows = sum(row["rows"] for row in changes)
        if len(changes) >= MOST_CHANGE_SETS - 1 or 2 * rows > whole["rows"]:
            # The current version is stored once more, whole, before the new one builds on it.
            self._write(self.read(current), current, changes_only=False)
        self._write(changed, current + 1, changes_only=True)
        return current + 1


class CommitLog:
    """An append-only log of completed writes: which folder holds each named piece.

    Writers put each attempt in a new folder and commit it afterwards;
    readers see only committed folders, the latest commit per name.
    """

    SCHEMA = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("path", T.StringType()),
            T.StructField("committed_at", T.TimestampNTZType()),
        ]
    )

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_path(self, name: str) -> str:
        return f"{self.root}/{name}-{uuid.uuid4().hex[:12]}"

    def commit(self, name: str, path: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        row = self.spark.createDataFrame([(name, path, now)], self.SCHEMA)
        append_manifest(row, f"{self.root}/_commits", ["name"], check=False)

    def latest(self) -> list[str]:
        """The committed folder of every name (a short list, one entry per name)."""
        log = read_manifest(self.spark, f"{self.root}/_commits", self.SCHEMA)
        latest = log.groupBy("name").agg(F.max_by("path", "committed_at").alias("path"))
        return [r["path"] for r in latest.collect()]

    def path_of(self, name: str) -> str:
        """The committed folder of one name."""
        log = read_manifest(self.spark, f"{self.root}/_commits", self.SCHEMA).where(F.col("name") == name)
        return log.agg(F.max_by("path", "committed_at")).collect()[0][0]

    def last_name(self) -> str | None:
        """The greatest name committed so far."""
        return read_manifest(self.spark, f"{self.root}/_commits", self.SCHEMA).agg(F.max("name")).collect()[0][0]


# Quarantine -----------------------------------------------------------------

REFUSED_SCHEMA = "feed_id long, run_id string, page int, position int, id string, reason string"


def quarantine(refused: DataFrame, runs: DataFrame, path: str) -> None:
    """Store the refused records of ``runs``, leaving out runs that the store covers already.

    One commit shows an attempt's records and the runs it covers together, so a
    stage that runs again, or stops half-way, never stores a record twice.
    """
    spark, log = refused.sparkSession, CommitLog(refused.sparkSession, path)
    covered = log.latest()
    runs = runs.select("feed_id", "run_id")
    if covered:
        stored = spark.read.parquet(*[f"{attempt}/runs" for attempt in covered])
        runs = runs.join(stored, ["feed_id", "run_id"], "left_anti")
    name = uuid.uuid4().hex
    target = log.new_path(name)
    runs.write.parquet(f"{target}/runs")
    new = refused.join(spark.read.parquet(f"{target}/runs"), ["feed_id", "run_id"], "left_semi")
    new.select("feed_id", "run_id", "page", F.col("position").cast("int"), "id", "reason").write.parquet(f"{target}/records")
    log.commit(name, target)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Every refused record with its feed, run, page, position, id as written and reason."""
    paths = [f"{attempt}/records" for attempt in CommitLog(spark, path).latest()]
    return spark.read.schema(REFUSED_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], REFUSED_SCHEMA)


def write_aggregate(df: DataFrame, path: str) -> None:
    """Store an aggregate as the one Parquet file in the folder ``path``, in place of the one before.

    The file is written aside first and then takes its place in one step, so any Parquet reader of the folder gets
    a whole aggregate. Aggregates hold one row per group, so a single file is small by construction.
    """
    spark = df.sparkSession
    aside = f"{path}/_new-{uuid.uuid4().hex[:12]}"  # readers pass over names that begin with an underscore
    df.coalesce(1).write.parquet(aside)
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    folder = hadoop.Path(aside)
    files = folder.getFileSystem(conf)
    written = files.globStatus(hadoop.Path(f"{aside}/part-*"))[0].getPath()
    how = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    how[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(written.toUri(), conf)
    context.rename(written, files.makeQualified(hadoop.Path(f"{path}/aggregate.parquet")), how)
    files.delete(folder, True)


def read_aggregate(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or an object store)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)

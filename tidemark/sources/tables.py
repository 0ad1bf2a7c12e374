"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the tables of one data folder, each read once."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def keep(self, name: str, condition: Column) -> None:
        """Narrow table ``name`` to the rows that meet the condition."""
        self._cache[name] = getattr(self, name).where(condition)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Use ``rows`` as table ``name``."""
        self._cache[name] = rows

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

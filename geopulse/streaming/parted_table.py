"""A table on files in which a batch rewrites only the parts that it touches.

A part is a group of rows with one number: an hour of events, or a share of the
keys.  A batch reads the parts that it changes, merges its rows into them and writes them as new
versions, named after the batch.  Other parts stay as they are.

A version is always made from those of earlier batches.  So a batch that is replayed writes
the same rows again, and an older batch never replaces what a newer one wrote.  Files of older
versions are left in place; ``current`` skips them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART, VERSION = "part", "version"


def share_of(key: str | Column, shares: int = 16) -> Column:
    """The part of a key in a table that is split by keys."""
    return F.pmod(F.xxhash64(key), F.lit(shares))


class PartedTable:
    """Rows with a ``part`` number under ``path``; one version of a part for each batch that changed it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _read(self, folders: str = "") -> DataFrame | None:
        try:
            return self.spark.read.option("basePath", self.path).parquet(self.path + folders)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def current(self, schema: str) -> DataFrame:
        """The newest version of every part; an empty table of ``schema`` before the first batch."""
        rows = self._read()
        if rows is None:
            return self.spark.createDataFrame([], schema)
        newest = rows.groupBy(PART).agg(F.max(VERSION).alias(VERSION))  # one row for each part
        return rows.join(F.broadcast(newest), [PART, VERSION]).drop(PART, VERSION)

    def merge(self, changed: DataFrame, batch_id: int, into: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
        """Merge the rows of a batch into their parts; returns those parts as written, None if there are no rows.

        ``into`` gets the old and new rows of the touched parts as one table and
        returns one row for each key.  Old rows come with their columns, so ``changed`` needs the same ones.
        """
        changed = changed.persist()
        try:
            # One number for each hour or share that the batch touches.
            parts = [r[PART] for r in changed.select(PART).distinct().collect()]
            if not parts:
                return None
            old = self._read(f"/{PART}={{{','.join(map(str, parts))}}}")
            both = changed.select(*[c for c in changed.columns if c != PART], PART)
            if old is not None:
                past = old.where(F.col(VERSION) < batch_id)
                newest = past.groupBy(PART).agg(F.max(VERSION).alias(VERSION))
                both = both.unionByName(past.join(F.broadcast(newest), [PART, VERSION]).select(*both.columns))
            merged = into(both).withColumn(VERSION, F.lit(batch_id))
            # Small parts share a task and a large one is split over several.
            (
                merged.hint("rebalance", PART).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy(PART, VERSION).parquet(self.path)
            )
        finally:
            changed.unpersist()
        return self._read(f"/{PART}={{{','.join(map(str, parts))}}}/{VERSION}={batch_id}").drop(PART, VERSION)

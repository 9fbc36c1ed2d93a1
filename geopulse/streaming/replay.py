"""Replay a stored table into a watched folder as arrival batches, and drain streams.

A streaming job reads a folder of files.  To run one over a stored table
with a known batching (one batch per UTC day of arrival, say), each batch is
written into the watched folder only when the previous one has been
processed.  The streaming query is run with ``availableNow`` after every
release, so each release becomes exactly one micro-batch, and every batch
after the first starts from the checkpoint left by the previous run, the
same path a restarted production job takes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

class ArrivalReplay:
    """A stored table released batch by batch into the folder ``root/watch``.

    ``batch_key`` names the batch of a row and ``at`` its arrival time.  ``root`` must be a new folder.
    """

    def __init__(self, spark: SparkSession, rows: DataFrame, batch_key: Column, root: str, at: str = "received_at"):
        self.spark = spark
        self.schema = rows.schema
        self.rows = rows
        self.batch_key = batch_key
        self.at = at
        self.watch = f"{root}/watch"
        # One row per batch: bounded by the number of batches, not by rows.
        spans = rows.groupBy(batch_key.alias("key")).agg(
            F.unix_micros(F.min(at)).alias("first"), F.unix_micros(F.max(at)).alias("last")
        )
        self.spans = {r["key"]: (r["first"], r["last"]) for r in spans.collect()}
        self.keys = sorted(self.spans, key=lambda k: (k is None, k))
        self.keys = self.keys or [None]  # an empty table is one batch without rows

    def release(self, key) -> None:
        """Append one batch's rows to the watched folder.

        The batch's span of arrival times lets the scan skip what other batches hold.
        """
        batch = self.rows.where(self.batch_key.eqNullSafe(F.lit(key)))
        first, last = self.spans.get(key, (None, None))
        if first is not None:
            batch = batch.where(F.col(self.at).between(*(F.timestamp_micros(F.lit(t)) for t in (first, last))))
        batch.write.mode("append").parquet(self.watch)

    def batches(self) -> Iterator:
        """Release batches in key order, yielding each key after its release."""
        for key in self.keys:
            self.release(key)
            yield key

    def stream(self, schema: T.StructType | None = None) -> DataFrame:
        """The watched folder as a streaming DataFrame with a declared schema."""
        return self.spark.readStream.schema(schema or self.schema).parquet(self.watch)


# Progress reports of the micro-batches run by ``drain`` in this process, newest last.
PROGRESS: list[dict] = []
PROGRESS_KEPT = 1000


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def state_partitions(spark: SparkSession) -> int:
    """Partitions for streaming state: one per core the application has."""
    return max(1, spark.sparkContext.defaultParallelism)


def drain(writer: DataStreamWriter, checkpoint: str, partitions: int | None = None) -> None:
    """Run a streaming query until everything available is processed, then stop.

    Raises the query's error, if any.  Run again on the same checkpoint to
    resume where it stopped.  ``partitions`` sets the shuffle (and state)
    partitions the query starts with; a query's first start records them in
    its checkpoint, and later starts reuse the recorded number.  Each
    micro-batch's progress report (rows, durations) is kept in ``PROGRESS``.
    """
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get(SHUFFLE_PARTITIONS) if partitions and spark else None
    if previous is not None:
        spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if previous is not None:
            spark.conf.set(SHUFFLE_PARTITIONS, previous)
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    PROGRESS.extend(p for p in query.recentProgress if p.get("numInputRows", 0) > 0)
    del PROGRESS[:-PROGRESS_KEPT]


def run_replayed(
    replay: ArrivalReplay,
    build: Callable[[DataFrame], DataStreamWriter],
    checkpoint: str,
    schema: T.StructType | None = None,
) -> int:
    """Release every batch and process it with the streaming job ``build``.

    The query drains each release as one micro-batch and stops; the next
    release restarts it from ``checkpoint``.  Returns the number of batches.
    """
    released = 0
    partitions = state_partitions(replay.spark)
    for _ in replay.batches():
        drain(build(replay.stream(schema)), checkpoint, partitions)
        released += 1
    return released


def has_checkpoint(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming checkpoint with committed offsets exists at ``checkpoint``."""
    try:
        return spark.read.text(f"{checkpoint}/offsets").limit(1).count() > 0
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return False
        raise

"""Batch sinks for ``foreachBatch``: per-batch tables, snapshot logs, document delivery.

Each micro-batch writes its own folder ``<path>/batch_id=N``.  A batch that
is replayed after a failure overwrites exactly that folder with the same
rows, so the output is the same however often a batch runs.  Rows are
written from the executors; nothing is gathered on the driver except in
``preview``.
"""

from __future__ import annotations

import http.client
import urllib.parse
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.streaming.replay import has_checkpoint

BATCH_ID = "batch_id"


def batch_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH_ID}={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, last_only: bool = False) -> DataFrame:
    """Rows written by ``write_batch`` with their ``batch_id``; optionally only the last batch."""
    rows = spark.read.parquet(path)
    if last_only:
        last = rows.agg(F.max(BATCH_ID)).first()[0]
        rows = rows.filter(F.col(BATCH_ID) == F.lit(last))
    return rows


def preview(df: DataFrame, n: int = 10) -> list:
    """The first ``n`` rows of a batch, for a console check."""
    rows = df.take(n)
    for row in rows:
        print(row)
    return rows


# -- snapshot log ---------------------------------------------------------------


class SnapshotLog:
    """Log of full count snapshots, one folder per micro-batch, in numbered generations.

    A job that starts without a checkpoint begins a new generation; a job
    resuming from its checkpoint continues the current one.  Starting fresh
    over an existing log fails unless ``overwrite`` is asked, in which case
    the new generation replaces the old one for readers (the old files are
    left in place).
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _generations(self) -> list[int]:
        try:
            gens = self.spark.read.parquet(self.path).select("generation").distinct().collect()
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return []
            raise
        return sorted(int(r[0]) for r in gens)

    def open(self, resuming: bool, overwrite: bool = False) -> int:
        """The generation to write into."""
        gens = self._generations()
        if resuming and gens:
            return gens[-1]
        if gens and not overwrite:
            raise FileExistsError(f"snapshot log {self.path} exists; pass overwrite=True to replace it")
        return (gens[-1] + 1) if gens else 0

    def open_for(self, checkpoint: str, overwrite: bool = False) -> int:
        """The generation of the job with this checkpoint.

        It is chosen at the job's first start and stored with the checkpoint, so a restart
        goes on with it even if the job was stopped before its first snapshot.
        """
        chosen = f"{checkpoint}/log_generation"
        try:
            row = self.spark.read.schema("generation int").parquet(chosen).first()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            row = None
        if row is not None:
            return row[0]
        generation = self.open(has_checkpoint(self.spark, checkpoint), overwrite)
        one = self.spark.range(1).select(F.lit(generation).cast("int").alias("generation"))
        one.write.mode("overwrite").parquet(chosen)
        return generation

    def writer(
        self, generation: int, publish: Callable[[DataFrame], DataFrame] | None = None
    ) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function writing ``(batch_id, batch_time, location, count)`` rows.

        ``publish`` may reshape each snapshot before it is logged (add seed
        counts, filter, drop blocked keys); the streaming state is untouched.
        """
        root = f"{self.path}/generation={generation}"

        def write(snapshot: DataFrame, batch_id: int) -> None:
            shown = publish(snapshot) if publish is not None else snapshot
            stamped = shown.select(F.current_timestamp().alias("batch_time"), "location", "count")
            write_batch(stamped, root, batch_id)

        return write

    def last_batch(self) -> DataFrame:
        """Rows of the newest generation's last batch."""
        gens = self._generations()
        if not gens:
            raise FileNotFoundError(f"no snapshot log at {self.path}")
        rows = read_batches(self.spark, f"{self.path}/generation={gens[-1]}", last_only=True)
        return rows


# -- document delivery ------------------------------------------------------------


class FileTransport:
    """Delivers documents by writing ``(doc_id, document)`` rows to ``<path>/batch_id=N``."""

    def __init__(self, path: str):
        self.path = path

    def send(self, docs: DataFrame, batch_id: int) -> None:
        write_batch(docs.select("doc_id", "document"), self.path, batch_id)


def _post_partition(url: str, method: str, timeout: float, rows: Iterable) -> None:
    parts = urllib.parse.urlsplit(url)
    conn_type = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
    conn = conn_type(parts.netloc, timeout=timeout)
    base = parts.path.rstrip("/")
    try:
        for row in rows:
            target = f"{base}/{urllib.parse.quote(row['doc_id'], safe='')}"
            body = row["document"].encode("utf-8")
            conn.request(method, target, body=body, headers={"Content-Type": "application/json"})
            resp = conn.getresponse()
            resp.read()
            if not 200 <= resp.status < 300:
                raise RuntimeError(f"{method} {target} returned {resp.status} {resp.reason}")
    finally:
        conn.close()


class HttpTransport:
    """Delivers each document in its own request to ``<url>/<doc_id>``.

    Requests go out from the executors, one kept-alive connection per
    partition.  ``PUT`` by id makes a replayed batch overwrite rather than
    duplicate; any non-2xx answer fails the task, so Spark retries it and a
    persistent failure stops the query.
    """

    def __init__(self, url: str, method: str = "PUT", timeout: float = 30.0):
        if not url:
            raise ValueError("an endpoint URL is required")
        self.url, self.method, self.timeout = url, method, timeout

    def send(self, docs: DataFrame, batch_id: int) -> None:
        url, method, timeout = self.url, self.method, self.timeout
        docs.select("doc_id", "document").foreachPartition(
            lambda rows: _post_partition(url, method, timeout, rows)
        )

"""Running location counts as streaming state, what each batch publishes, and record documents.

The state is Spark's own streaming aggregation: per location the number of
accepted lines so far and the latest UTC arrival day.  Complete mode hands
every batch the full snapshot; update mode hands only the locations that
changed.  Seeds, blocklists and filters are applied to what a batch
publishes, inside ``foreachBatch``, so changing them never alters the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.functions.cells import YEAR_10000, cell_events
from geopulse.functions.documents import demographic_document, document_id, location_document
from geopulse.functions.keys import location_lat, location_lon
from geopulse.functions.time import report_time, utc_day
from geopulse.operators import counts as C
from geopulse.operators.counts import add_seed, seed_counts
from geopulse.operators.parsing import located_lines
from geopulse.streaming.parted_table import PART, PartedTable, share_of
from geopulse.streaming.replay import drain, state_partitions
from geopulse.streaming.sinks import read_batches, write_batch

BatchFn = Callable[[DataFrame, int], None]


def running_counts(lines: DataFrame, track_day: bool = True) -> DataFrame:
    """Accepted lines per location, and (if ``track_day``) the last UTC arrival day seen.

    With ``track_day``, lines that are not accepted are kept in one extra
    group with a null location, so that the latest arrival day of a batch is
    known even when none of its lines counts; publishers drop that group.
    """
    if not track_day:
        return located_lines(lines).groupBy("location").agg(F.count(F.lit(1)).alias("count"))
    classified = lines.withColumn(
        "location", F.when(L.line_status("value", L.EVENT_MIN_FIELDS) == L.OK, L.location_text("value"))
    )
    return classified.groupBy("location").agg(
        F.count(F.lit(1)).alias("count"), F.max(utc_day("received_at")).alias("last_day")
    )


def counted(snapshot: DataFrame) -> DataFrame:
    """Only real locations of a snapshot (drops the group of lines that do not count)."""
    return snapshot.filter(F.col("location").isNotNull())


def full_snapshot_writer(path: str) -> BatchFn:
    """Complete mode: write every location with its running count and last arrival day.

    The batch's day is the latest ``last_day`` in its snapshot (the group of
    lines that do not count included); ``read_full_snapshots`` derives it
    when reading, so a batch costs a single write.
    """

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        write_batch(snapshot.select("location", "count", "last_day"), path, batch_id)

    return publish


def read_full_snapshots(spark: SparkSession, path: str) -> DataFrame:
    """Snapshots written by ``full_snapshot_writer`` as ``batch_day, location, count``."""
    rows = spark.read.parquet(path)
    # One row per batch: bounded by the number of batches.
    days = rows.groupBy("batch_id").agg(F.max("last_day").alias("batch_day"))
    return counted(rows).join(F.broadcast(days), "batch_id").select("batch_day", "location", "count")


def changed_writer(path: str, seed: DataFrame | None = None) -> BatchFn:
    """Update mode: write only changed locations, optionally with seed counts added."""

    def publish(changed: DataFrame, batch_id: int) -> None:
        rows = counted(changed)
        rows = rows if seed is None else add_seed(rows, seed)
        write_batch(rows.select(F.col("last_day").alias("batch_day"), "location", "count"), path, batch_id)

    return publish


def blocked_summary_writer(path: str, blocklist: DataFrame) -> BatchFn:
    """Complete mode: one summary row per batch with blocklisted locations totalled apart."""
    flags = blocklist.select("location").distinct().withColumn("_blocked", F.lit(True))

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        marked = snapshot.join(flags, "location", "left")
        blocked = F.col("_blocked").isNotNull()
        kept = ~blocked & F.col("location").isNotNull()
        summary = marked.agg(
            F.max("last_day").alias("batch_day"),
            F.count(F.when(kept, F.lit(1))).cast("bigint").alias("kept_locations"),
            F.coalesce(F.sum(F.when(kept, F.col("count"))), F.lit(0)).cast("bigint").alias("kept_total"),
            F.coalesce(F.sum(F.when(blocked, F.col("count"))), F.lit(0)).cast("bigint").alias("excluded"),
        )
        write_batch(summary, path, batch_id)

    return publish


def upsert_writer(spark: SparkSession, path: str) -> BatchFn:
    """Update mode: merge changed counts into a location table, of which only the touched shares are written anew."""
    table = PartedTable(spark, path)

    def newest(both: DataFrame) -> DataFrame:
        last = F.max_by(F.struct("count", "last_day", "changed_in"), "changed_in").alias("last")
        return both.groupBy(PART, "location").agg(last).select(PART, "location", "last.*")

    def merge(changed: DataFrame, batch_id: int) -> None:
        fresh = counted(changed).select("location", "count", "last_day")
        table.merge(fresh.withColumns({"changed_in": F.lit(batch_id), PART: share_of("location")}), batch_id, newest)

    return merge


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    """The location table as the newest batch of ``upsert_writer`` left it."""
    return PartedTable(spark, path).current("location string, count bigint, last_day date")


DASHBOARD = "location string, count bigint, sends bigint, last_day date, document string, changed_in int"


class Dashboard:
    """The document of every location as it was last sent, and how often it was.

    A location keeps one document id for good, so each send replaces the one before.  The seed is sent
    once, as version 0; batch n writes version n + 1.  A batch that is replayed sends its documents again under
    their ids and leaves the table as it is.
    """

    def __init__(self, spark: SparkSession, path: str, transport, seed: DataFrame, name: str = "changed_location_feed"):
        self.table, self.transport, self.seed, self.name = PartedTable(spark, path), transport, seed, name

    def start(self) -> None:
        """Send the seed locations, unless an earlier run has."""
        if self.table.current(DASHBOARD).isEmpty():
            sums = self.seed.groupBy("location").agg(F.sum("count").alias("count"))
            self._send(sums.withColumn("last_day", F.lit(None).cast("date")), 0)

    def publish(self, changed: DataFrame, batch_id: int) -> None:
        """Send the locations whose running count a batch has changed."""
        self._send(add_seed(counted(changed), self.seed), batch_id + 1)

    def _send(self, counts: DataFrame, version: int) -> None:
        fresh = counts.select(
            "location",
            "count",
            F.lit(1).cast("bigint").alias("sends"),
            "last_day",
            location_document("location", "count", report_time()).alias("document"),
            F.lit(version).alias("changed_in"),
            share_of("location").alias(PART),
        )

        def replace(both: DataFrame) -> DataFrame:
            last = F.max_by(F.struct("count", "last_day", "document", "changed_in"), "changed_in").alias("last")
            grouped = both.groupBy(PART, "location").agg(F.sum("sends").alias("sends"), last)
            return grouped.select(PART, "location", "sends", "last.*")

        written = self.table.merge(fresh, version, replace)
        if written is not None:
            sent = written.where(F.col("changed_in") == version)
            self.transport.send(sent.select(document_id(F.lit(self.name), "location").alias("doc_id"), "document"), version)

    def documents(self) -> DataFrame:
        """One row for each location on the dashboard."""
        return self.table.current(DASHBOARD).select(
            "location", location_lat("location").alias("lat"), location_lon("location").alias("lon"),
            "count", "sends", "last_day", "document",
        )


def live_feed_writer(
    path: str, transport, seed: DataFrame | None, name: str = "live_location_feed", changed_only: bool = False
) -> BatchFn:
    """Publish every location's running count plus seed as a JSON document.

    In complete mode these are all locations, those of the seed included.  With
    ``changed_only`` (update mode) they are the ones that the batch changed.

    Each document goes through ``transport`` with an id derived from the job
    name, batch id and location, so a replayed batch resends the same ids.
    The published rows are also written to ``path``; the batch is cached
    for its two outputs.
    """

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        counts = snapshot.select("location", "count")
        if seed is not None:
            counts = add_seed(counts, seed) if changed_only else seed_counts(counts, seed)
        rows = counts.select(
            "location",
            location_lat("location").alias("lat"),
            location_lon("location").alias("lon"),
            "count",
            location_document("location", "count", report_time()).alias("document"),
            document_id(F.lit(name), F.lit(batch_id), "location").alias("doc_id"),
        ).persist()
        try:
            transport.send(rows, batch_id)
            write_batch(rows.drop("doc_id"), path, batch_id)
        finally:
            rows.unpersist()

    return publish


def last_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the last batch written under ``path``."""
    return read_batches(spark, path, last_only=True)


def publish_snapshots(counts: DataFrame, sink: BatchFn, changed_only: bool = False):
    """A writer handing ``sink`` every location after each batch, or only the changed ones.

    ``counts`` is a streaming aggregation such as ``running_counts``.  With
    ``changed_only`` the sink sees the keys whose count changed in the batch
    (update mode); otherwise the full snapshot (complete mode), so unchanged
    keys are republished too.
    """
    return counts.writeStream.outputMode("update" if changed_only else "complete").foreachBatch(sink)


def resume_counts(lines: DataFrame, checkpoint: str, sink: BatchFn, changed_only: bool = False) -> None:
    """Run the running location count over ``lines`` until drained, resuming from ``checkpoint``.

    With no checkpoint there the count starts fresh; with one it continues
    where the last run stopped, so no line is lost or counted twice.
    """
    writer = publish_snapshots(running_counts(lines, track_day=False), sink, changed_only)
    drain(writer, checkpoint, state_partitions(lines.sparkSession))


WINDOW_RECORD = (
    "batch_start timestamp, record string, lat string, lon string, sex string, age string, count bigint, document string"
)


def publish_window_records(
    lines: DataFrame, out: str, transport, name: str = "demographic_feed", part_seconds: int = 3600
):
    """A writer that counts identical records per 5-second arrival window and publishes documents.

    The counts are kept in a table at ``out``, in parts of ``part_seconds`` of arrival time, and not as streaming
    state.  So a window leaves memory with its batch, and still no line is too late to count: it is added to
    its window in the table.  A window whose lines come in several batches is published again
    under the same document ids, each time with its full count.
    """
    table = PartedTable(lines.sparkSession, out)

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = C.batch_record_counts(batch).withColumns(
            {
                "document": F.lit(None).cast("string"),
                "changed_in": F.lit(batch_id),
                PART: F.floor(F.unix_seconds("batch_start") / part_seconds),
            }
        )

        def add(both: DataFrame) -> DataFrame:
            summed = both.groupBy(PART, "batch_start", "record").agg(
                F.sum("count").alias("count"), F.max("document").alias("document"), F.max("changed_in").alias("changed_in")
            )
            document = demographic_document("lat", "lon", "sex", "age", "count", report_time())
            again = F.when(F.col("changed_in") == batch_id, document).otherwise(F.col("document"))
            return C.with_demographics(summed).withColumn("document", again).drop(*C.DEMOGRAPHIC_KEYS)

        written = table.merge(counts, batch_id, add)
        if written is not None:
            sent = written.where(F.col("changed_in") == batch_id)
            transport.send(
                sent.select(document_id(F.lit(name), "batch_start", "record").alias("doc_id"), "document"), batch_id
            )

    return lines.writeStream.foreachBatch(publish)


def window_records(spark: SparkSession, path: str) -> DataFrame:
    """The full count of every record and window that ``publish_window_records`` wrote."""
    rows = PartedTable(spark, path).current(WINDOW_RECORD)
    return C.with_demographics(rows).select("batch_start", "record", *C.DEMOGRAPHIC_KEYS, "count", "document")


HOURLY = "hour_start timestamp, latitude decimal(9,6), longitude decimal(9,6), count bigint, late bigint, settled_at timestamp"


def hourly_history_writer(spark: SparkSession, path: str) -> BatchFn:
    """Add each batch's events to a table of hourly counts per cell by event time.

    Only the hours in which the batch has events are written anew, so the table can grow for years.
    """
    table = PartedTable(spark, path)
    hour, cell = "hour_start", ("latitude", "longitude")

    def add(both: DataFrame) -> DataFrame:
        return both.groupBy(PART, hour, *cell).agg(
            F.sum("count").alias("count"), F.sum("late").alias("late"), F.max("settled_at").alias("settled_at")
        )

    def merge(lines: DataFrame, batch_id: int) -> None:
        events = cell_events(lines, "received_at").where(F.col("at") < YEAR_10000)
        events = events.withColumn(PART, F.floor(F.col("at") / 3600)).withColumn(hour, F.timestamp_seconds(F.col(PART) * 3600))
        late = F.unix_micros("received_at") >= (F.col(PART) + 1) * 3_600_000_000
        counts = events.groupBy(PART, hour, *cell).agg(
            F.count(F.lit(1)).alias("count"), F.count_if(late).alias("late"), F.max("received_at").alias("settled_at")
        )
        table.merge(counts, batch_id, add)

    return merge


def hourly_history(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``hourly_history_writer`` keeps."""
    return PartedTable(spark, path).current(HOURLY).select(*[c.split()[0] for c in HOURLY.split(", ")])


def published_log_writer(path: str, seed: DataFrame, blocklist: DataFrame, min_count: int = 1) -> BatchFn:
    """Complete mode: log every batch's seeded counts, without small and blocked ones, and the total that is blocked."""

    def publish(snapshot: DataFrame, batch_id: int) -> None:
        snapshot = snapshot.persist()
        try:
            counts = C.seed_counts(counted(snapshot), seed)
            day = snapshot.agg(F.max("last_day")).first()[0]
            excluded = C.excluded_total(counts, blocklist).first()[0]
            shown = C.exclude_keys(C.filter_counts(counts, min_count=min_count), blocklist)
            stamped = shown.select(F.lit(day).cast("date").alias("batch_day"), "location", "count", F.lit(excluded).cast("bigint").alias("excluded"))
            write_batch(stamped, path, batch_id)
        finally:
            snapshot.unpersist()

    return publish


#: Lines with the same value that arrive this soon after each other are copies of the first.
RESENT_WITHIN = "10 seconds"


def first_sent_lines(lines: DataFrame, within: str = RESENT_WITHIN) -> DataFrame:
    """Accepted lines of a stream without resent copies: one row when no more copies of a line can come.

    A line and its copies are a session: each arrives at most ``within`` after the one before.  The state
    of a session ends once lines arrive that are later than that.  Lines that aren't accepted
    only move the clock; they share a group with a null ``value``, which the sink drops.
    """
    ok = L.line_status("value", L.EVENT_MIN_FIELDS) == L.OK
    kept = lines.withWatermark("received_at", "0 seconds").select("line_id", "received_at", F.when(ok, F.col("value")).alias("value"))
    session = F.session_window("received_at", f"{within} 1 microsecond")
    first = F.min(F.struct("received_at", "line_id")).alias("first")
    return (
        kept.groupBy(session, "value").agg(first, F.count(F.lit(1)).alias("lines"), F.max("received_at").alias("last_received_at"))
        .select("first.line_id", "first.received_at", "value", (F.col("lines") - 1).alias("copies"), "last_received_at")
    )


def shown_counts(seed: DataFrame | None = None, min_count: int | None = None, blocklist: DataFrame | None = None):
    """What a log shows of a snapshot: seed counts added, small counts and blocked keys left out."""

    def shown(snapshot: DataFrame) -> DataFrame:
        out = snapshot if seed is None else C.seed_counts(snapshot, seed)
        out = out if min_count is None else C.filter_counts(out, min_count=min_count)
        return out if blocklist is None else C.exclude_keys(out, blocklist)

    return shown

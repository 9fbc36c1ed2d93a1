"""Named streaming jobs over a data folder.

Each job replays its input table into a watched folder one arrival batch at
a time (one batch per UTC day unless stated), runs the streaming query on
every batch with a restart from its checkpoint in between, and returns what
its sink wrote.  Working folders are new
folders under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.functions.documents import document_id
from geopulse.functions.time import utc_day
from geopulse.operators import counts as C
from geopulse.operators import joins as J
from geopulse.operators.messages import flatten_messages
from geopulse.operators.parsing import split_for_ingest
from geopulse.schemas import LINE, MESSAGE
from geopulse.session import work_dir
from geopulse.sources.tables import read_table
from geopulse.streaming import running as R
from geopulse.streaming.delivery import DeliveryJournal, Endpoint, retried
from geopulse.streaming.file_replay import delivered_lines, stream_extract_file, write_extract_file
from geopulse.streaming.live import line_source
from geopulse.streaming.replay import ArrivalReplay, drain, run_replayed, state_partitions
from geopulse.streaming.sinks import FileTransport, HttpTransport, SnapshotLog, read_batches, write_batch


def _daily_replay(spark: SparkSession, data_dir: str, table: str, purpose: str, at: str = "received_at"):
    root = work_dir(spark, purpose)
    rows = read_table(spark, data_dir, table)
    return root, ArrivalReplay(spark, rows, utc_day(at), f"{root}/replay", at)


# -- running location counts ----------------------------------------------------


def count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full snapshot of running location counts after every daily arrival batch."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "count-snapshots")
    out = f"{root}/snapshots"
    run_replayed(
        replay,
        lambda s: R.running_counts(s).writeStream.outputMode("complete").foreachBatch(R.full_snapshot_writer(out)),
        f"{root}/checkpoint",
    )
    return R.read_full_snapshots(spark, out)


def changed_count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the locations whose running count changed, after every daily arrival batch."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "changed-counts")
    out = f"{root}/changed"
    run_replayed(
        replay,
        lambda s: R.running_counts(s).writeStream.outputMode("update").foreachBatch(R.changed_writer(out)),
        f"{root}/checkpoint",
    )
    return spark.read.parquet(out).select("batch_day", "location", "count")


def seeded_changed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changed-only running counts with the seed counts added, after every daily batch."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "seeded-changed")
    seed = read_table(spark, data_dir, "location_seed")
    out = f"{root}/changed"
    run_replayed(
        replay,
        lambda s: R.running_counts(s).writeStream.outputMode("update").foreachBatch(R.changed_writer(out, seed)),
        f"{root}/checkpoint",
    )
    return spark.read.parquet(out).select("batch_day", "location", "count")


def blocked_count_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily batch: unblocked locations and their total, and the blocked total apart."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "blocked-snapshots")
    blocklist = read_table(spark, data_dir, "location_blocklist")
    out = f"{root}/summary"
    run_replayed(
        replay,
        lambda s: R.running_counts(s)
        .writeStream.outputMode("complete")
        .foreachBatch(R.blocked_summary_writer(out, blocklist)),
        f"{root}/checkpoint",
    )
    return spark.read.parquet(out).select("batch_day", "kept_locations", "kept_total", "excluded")


def location_count_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A location count table merged with each daily batch's changed running counts."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "count-upsert")
    table = f"{root}/table"
    run_replayed(
        replay,
        lambda s: R.running_counts(s).writeStream.outputMode("update").foreachBatch(R.upsert_writer(spark, table)),
        f"{root}/checkpoint",
    )
    return R.latest_version(spark, table).select("location", "count", "last_day")


def resume_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running location counts stopped and resumed from the checkpoint after every batch."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "resume-counts")
    out = f"{root}/snapshots"
    run_replayed(
        replay,
        lambda s: R.running_counts(s, track_day=False)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)),
        f"{root}/checkpoint",
    )
    return R.last_snapshot(spark, out).select("location", "count")


def recoverable_location_log(
    spark: SparkSession,
    data_dir: str,
    overwrite: bool = False,
    seed: DataFrame | None = None,
    min_count: int | None = None,
    blocklist: DataFrame | None = None,
) -> DataFrame:
    """Restart-safe running counts whose every batch appends a full snapshot to a log.

    Optionally each logged snapshot gets ``seed`` counts added, keeps only
    counts of at least ``min_count`` and leaves out ``blocklist`` keys;
    these act on what is logged, never on the running state.
    """
    root, replay = _daily_replay(spark, data_dir, "event_feed", "location-log")
    checkpoint = f"{root}/checkpoint"
    log = SnapshotLog(spark, f"{root}/log")

    def build(stream: DataFrame):
        sink = log.writer(log.open_for(checkpoint, overwrite), R.shown_counts(seed, min_count, blocklist))
        counts = R.running_counts(stream, track_day=False)
        return counts.writeStream.outputMode("complete").foreachBatch(sink)

    run_replayed(replay, build, checkpoint, schema=LINE)
    return log.last_batch().select(F.col("batch_id").cast("bigint"), "location", "count")


def published_location_log(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """After every daily batch, the seeded running counts without blocked and small ones, and the blocked total."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "published-log")
    seed, blocklist = read_table(spark, data_dir, "location_seed"), read_table(spark, data_dir, "location_blocklist")
    writer = R.published_log_writer(f"{root}/log", seed, blocklist, min_count)
    run_replayed(replay, lambda s: R.running_counts(s).writeStream.outputMode("complete").foreachBatch(writer), f"{root}/checkpoint")
    return read_batches(spark, f"{root}/log").select("batch_day", "location", "count", "excluded")


def stream_batch_agreement(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """Whether location counts of the feed, streamed in ``batches`` arbitrary pieces, equal those of one read."""
    root, feed = work_dir(spark, "agreement"), read_table(spark, data_dir, "event_feed")
    for i in range(batches):
        piece = feed.where(F.pmod(F.xxhash64("line_id"), F.lit(batches)) == i)
        piece.write.mode("append").parquet(f"{root}/feed")
        R.resume_counts(line_source(spark, f"{root}/feed"), f"{root}/checkpoint", lambda df, n: write_batch(df, f"{root}/counts", n))
    streamed = R.last_snapshot(spark, f"{root}/counts").select("location", F.col("count").alias("stream_count"))
    counted = C.location_counts(feed).withColumnRenamed("count", "batch_count")
    either = [F.coalesce(c, F.lit(0)).alias(c) for c in ("batch_count", "stream_count")]
    both = counted.join(streamed, "location", "full_outer").select("location", *either)
    return both.withColumn("agrees", F.col("batch_count") == F.col("stream_count"))


def resent_line_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted event lines without the copies that were resent within ten seconds, and how many there were.

    After the last day, a blank line that arrives much later ends the sessions that are still open.
    """
    root, replay = _daily_replay(spark, data_dir, "event_feed", "resent-lines")
    out = f"{root}/lines"

    def keep(lines: DataFrame, batch_id: int) -> None:
        write_batch(lines.where("value IS NOT NULL"), out, batch_id)

    def build(stream: DataFrame):
        return R.first_sent_lines(stream).writeStream.outputMode("append").foreachBatch(keep)

    run_replayed(replay, build, f"{root}/checkpoint")
    last = replay.rows.agg(F.max("received_at").alias("last"))
    end = last.select(F.lit(-1).cast("bigint").alias("line_id"), (F.col("last") + F.expr("INTERVAL 1 DAY")).alias("received_at"), F.lit("").alias("value"))
    end.write.mode("append").parquet(replay.watch)
    drain(build(replay.stream()), f"{root}/checkpoint")
    return read_batches(spark, out).drop("batch_id")


# -- documents ---------------------------------------------------------------------


def live_location_feed(spark: SparkSession, data_dir: str, transport=None) -> DataFrame:
    """Running counts plus seed, republished as JSON documents after every batch; final snapshot.

    Documents go through ``transport`` (by default a file transport in the
    job's working folder).
    """
    root, replay = _daily_replay(spark, data_dir, "event_feed", "live-feed")
    seed = read_table(spark, data_dir, "location_seed")
    transport = transport or FileTransport(f"{root}/delivered")
    out = f"{root}/published"
    run_replayed(
        replay,
        lambda s: R.running_counts(s, track_day=False)
        .writeStream.outputMode("complete")
        .foreachBatch(R.live_feed_writer(out, transport, seed)),
        f"{root}/checkpoint",
        schema=LINE,
    )
    return R.last_snapshot(spark, out).select("location", "lat", "lon", "count", "document")


def changed_location_feed(spark: SparkSession, data_dir: str, transport=None) -> DataFrame:
    """A dashboard of location documents, kept current by sending only those that a daily batch has changed."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "changed-feed")
    transport = transport or FileTransport(f"{root}/delivered")
    board = R.Dashboard(spark, f"{root}/dashboard", transport, read_table(spark, data_dir, "location_seed"))
    board.start()
    run_replayed(
        replay, lambda s: R.running_counts(s).writeStream.outputMode("update").foreachBatch(board.publish), f"{root}/checkpoint"
    )
    return board.documents()


def hourly_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour of their event time and cell, corrected whenever late lines arrive."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "hourly-history")
    writer = R.hourly_history_writer(spark, f"{root}/history")
    run_replayed(replay, lambda s: s.writeStream.foreachBatch(writer), f"{root}/checkpoint")
    return R.hourly_history(spark, f"{root}/history")


def journaled_demographic_feed(spark: SparkSession, data_dir: str, endpoint: Endpoint, tries: int = 5) -> DataFrame:
    """Send demographic documents until ``endpoint`` has accepted each; returns how often it refused and accepted them.

    A batch with refused documents fails and is started again from its checkpoint, up to ``tries`` times in a row.
    """
    root, replay = _daily_replay(spark, data_dir, "enriched_feed", "delivery-journal")
    journal = DeliveryJournal(spark, f"{root}/journal", endpoint)
    name = "demographic_feed"
    for _ in replay.batches():
        retried(
            lambda: drain(
                R.publish_window_records(replay.stream(), f"{root}/published", journal, name), f"{root}/checkpoint"
            ),
            tries,
        )
    requests = journal.attempts().groupBy("doc_id").agg(
        F.count_if(~F.col("accepted")).alias("refused"), F.count_if("accepted").alias("accepted")
    )
    sent = R.window_records(spark, f"{root}/published")
    return sent.withColumn("doc_id", document_id(F.lit(name), "batch_start", "record")).join(requests, "doc_id").select(
        "batch_start", "record", "count", "refused", "accepted"
    )


def demographic_feed(spark: SparkSession, data_dir: str, transport=None) -> DataFrame:
    """Per 5-second arrival window, identical enriched records counted and sent as documents."""
    root, replay = _daily_replay(spark, data_dir, "enriched_feed", "demographic-feed")
    transport = transport or FileTransport(f"{root}/delivered")
    out = f"{root}/published"
    run_replayed(
        replay,
        lambda s: R.publish_window_records(s, out, transport),
        f"{root}/checkpoint",
    )
    return R.window_records(spark, out)


# -- scans, ingest and joins on streams --------------------------------------------


def line_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event line delivered exactly once through a restarted stream into a file sink."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "line-scan")
    out = f"{root}/lines"
    run_replayed(replay, lambda s: s.writeStream.format("parquet").option("path", out), f"{root}/checkpoint")
    return spark.read.parquet(out).select("line_id", "received_at", "value")


def flatten_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of one string or a collection of strings, streamed into one stream of strings."""
    root, replay = _daily_replay(spark, data_dir, "actor_messages", "messages", at="sent_at")
    out = f"{root}/strings"
    run_replayed(
        replay,
        lambda s: flatten_messages(s).writeStream.format("parquet").option("path", out),
        f"{root}/checkpoint",
        schema=MESSAGE,
    )
    return spark.read.parquet(out).select("msg_id", "idx", "value")


def enrich_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted event lines from a stream joined by subscriber to the static profile table."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "enrich")
    profiles = read_table(spark, data_dir, "crm_extract")
    out = f"{root}/enriched"

    def join_batch(lines: DataFrame, batch_id: int) -> None:
        write_batch(J.enrich_events(J.event_subscribers(lines), profiles), out, batch_id)

    run_replayed(replay, lambda s: s.writeStream.foreachBatch(join_batch), f"{root}/checkpoint")
    return spark.read.parquet(out).drop("batch_id")


def ingest_writer(ok_path: str, quarantine_path: str, names, min_fields: int):
    """``foreachBatch``: ok lines to the records table, the rest with status to quarantine."""

    def write(lines: DataFrame, batch_id: int) -> None:
        split = split_for_ingest(lines.select("line_id", "value"), names, min_fields).persist()
        try:
            ok = F.col("status") == L.OK
            write_batch(split.filter(ok).drop("raw"), ok_path, batch_id)
            rest = split.filter(~ok).select("line_id", "status", "raw")
            write_batch(rest, quarantine_path, batch_id)
        finally:
            split.unpersist()

    return write


def read_ingested(spark: SparkSession, ok_path: str, quarantine_path: str, names, keep_raw: bool = True) -> DataFrame:
    """Records and quarantined lines back as one table, keyed by ``line_id``."""
    ok = spark.read.parquet(ok_path).drop("batch_id")
    ok = ok.withColumn("raw", F.lit(None).cast("string")) if keep_raw else ok
    bad = spark.read.parquet(quarantine_path).drop("batch_id")
    bad = bad.select("line_id", "status", *[F.lit(None).cast("string").alias(n) for n in names], *(["raw"] if keep_raw else []))
    columns = ["line_id", "status", *names, *(["raw"] if keep_raw else [])]
    return ok.select(*columns).unionByName(bad.select(*columns))


def event_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event lines validated on a restarted stream: parsed events and a quarantine table."""
    root, replay = _daily_replay(spark, data_dir, "event_feed", "event-ingest")
    ok_path, bad_path = f"{root}/events", f"{root}/quarantine"
    writer = ingest_writer(ok_path, bad_path, L.EVENT_FIELDS, L.EVENT_MIN_FIELDS)
    run_replayed(replay, lambda s: s.writeStream.foreachBatch(writer), f"{root}/checkpoint")
    return read_ingested(spark, ok_path, bad_path, L.EVENT_FIELDS)


def enriched_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw enriched lines validated into 16-field records and a quarantine table (batch)."""
    root = work_dir(spark, "enriched-ingest")
    ok_path, bad_path = f"{root}/records", f"{root}/quarantine"
    lines = read_table(spark, data_dir, "enriched_feed")
    ingest_writer(ok_path, bad_path, L.ENRICHED_FIELDS, L.ENRICHED_MIN_FIELDS)(lines, 0)
    return read_ingested(spark, ok_path, bad_path, L.ENRICHED_FIELDS, keep_raw=False)


def delivered_documents(spark: SparkSession, path: str) -> DataFrame:
    """What a ``FileTransport`` received: ``batch_id, doc_id, document``."""
    return read_batches(spark, path).select("batch_id", "doc_id", "document")


def post_documents(spark: SparkSession, data_dir: str, url: str | None = None) -> DataFrame:
    """Deliver the location and demographic documents of every batch, one request per document.

    With ``url`` the documents are sent over HTTP (``PUT <url>/<doc_id>``,
    failing on any non-2xx answer); without it they are recorded by a file
    transport, whose delivery log is returned: ``feed, batch_id, doc_id,
    document``.  Ids hash the job, batch and grouping key, so a replayed
    batch resends the same ids.
    """
    root = work_dir(spark, "post-documents")
    feeds = {"location": f"{root}/location", "demographic": f"{root}/demographic"}
    if url:
        live_location_feed(spark, data_dir, HttpTransport(f"{url.rstrip('/')}/location"))
        demographic_feed(spark, data_dir, HttpTransport(f"{url.rstrip('/')}/demographic"))
        return spark.createDataFrame([], "feed string, batch_id int, doc_id string, document string")
    live_location_feed(spark, data_dir, FileTransport(feeds["location"]))
    demographic_feed(spark, data_dir, FileTransport(feeds["demographic"]))
    parts = [delivered_documents(spark, path).select(F.lit(feed).alias("feed"), "*") for feed, path in feeds.items()]
    return parts[0].unionByName(parts[1])


def extract_file_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event extract written once as its delimited file and streamed exactly once, in order.

    The stream is started a second time on the same checkpoint after it has
    drained; nothing is delivered twice.
    """
    root = work_dir(spark, "extract-replay")
    watched, out, checkpoint = f"{root}/watched", f"{root}/lines", f"{root}/checkpoint"
    write_extract_file(read_table(spark, data_dir, "msc_extract"), watched)
    stream_extract_file(spark, watched, out, checkpoint)
    stream_extract_file(spark, watched, out, checkpoint)
    return delivered_lines(spark, out)


def line_demographic_feed(
    spark: SparkSession, draws: DataFrame, root: str, line_micros: int = 500, files_per_batch: int | None = None
) -> DataFrame:
    """Send drawn lines (``draw_id, line``) at a steady rate and publish their demographic documents.

    Line n arrives ``n * line_micros`` microseconds after the Unix epoch, and identical records
    count per 5-second arrival window.  So the result depends neither on
    the files that hold the lines nor on how many of them a micro-batch takes.
    """
    arrival = F.timestamp_micros(F.col("draw_id") * line_micros)
    sent = draws.select(F.col("draw_id").alias("line_id"), arrival.alias("received_at"), F.col("line").alias("value"))
    sent.write.parquet(f"{root}/sent")
    stream = line_source(spark, f"{root}/sent", files_per_trigger=files_per_batch)
    out = f"{root}/published"
    drain(
        R.publish_window_records(stream, out, FileTransport(f"{root}/delivered"), "line_demographic_feed"),
        f"{root}/checkpoint",
        state_partitions(spark),
    )
    return R.window_records(spark, out)

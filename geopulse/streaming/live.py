"""Long-running streaming jobs on a live landing folder.

These start the dashboard, log and demographic jobs as continuous queries
on a folder that an upstream process keeps filling with line files (one
``value`` column, or Parquet with ``line_id, received_at, value``), with
the trigger intervals the dashboard expects: running counts every second,
record counts every five seconds.  Each returns the started
``StreamingQuery``; stopping and starting it again on the same checkpoint
resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from geopulse.schemas import LINE, LINE_FEED
from geopulse.streaming import running as R
from geopulse.streaming.replay import SHUFFLE_PARTITIONS, state_partitions
from geopulse.streaming.sinks import SnapshotLog

RUNNING_COUNT_TRIGGER = "1 second"
RECORD_COUNT_TRIGGER = "5 seconds"


def line_source(spark: SparkSession, path: str, fmt: str = "parquet", files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream: Parquet feed rows, or text lines split on newlines only."""
    reader = spark.readStream
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if fmt == "text":
        return reader.schema(LINE).text(path, lineSep="\n")
    return reader.schema(LINE_FEED).parquet(path)


def _start(writer, checkpoint: str, trigger: str) -> StreamingQuery:
    spark = SparkSession.getActiveSession()
    previous = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(state_partitions(spark)))
    try:
        return writer.option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, previous)


def start_live_location_feed(
    lines: DataFrame,
    checkpoint: str,
    published: str,
    transport,
    seed: DataFrame | None = None,
    trigger: str = RUNNING_COUNT_TRIGGER,
    changed_only: bool = False,
) -> StreamingQuery:
    """Running count per location plus seed, republished as documents after every trigger.

    ``changed_only`` leaves out locations without new lines, which suits feeds of very many cells.
    """
    counts = R.running_counts(lines, track_day=False)
    writer = R.publish_snapshots(
        counts, R.live_feed_writer(published, transport, seed, changed_only=changed_only), changed_only
    )
    return _start(writer, checkpoint, trigger)


def start_location_log(
    lines: DataFrame,
    checkpoint: str,
    log_path: str,
    overwrite: bool = False,
    trigger: str = RUNNING_COUNT_TRIGGER,
    seed: DataFrame | None = None,
    min_count: int | None = None,
    blocklist: DataFrame | None = None,
) -> StreamingQuery:
    """Running count per location whose every batch writes a full snapshot to a restart-safe log.

    ``seed``, ``min_count`` and ``blocklist`` act on what is logged, never on the running state.
    """
    log = SnapshotLog(lines.sparkSession, log_path)
    sink = log.writer(log.open_for(checkpoint, overwrite), R.shown_counts(seed, min_count, blocklist))
    writer = R.publish_snapshots(R.running_counts(lines, track_day=False), sink)
    return _start(writer, checkpoint, trigger)


def start_demographic_feed(
    lines: DataFrame, checkpoint: str, published: str, transport, trigger: str = RECORD_COUNT_TRIGGER
) -> StreamingQuery:
    """Identical enriched records counted per 5-second arrival window and sent as documents.

    Windows are kept in a table of five-minute parts, of which a trigger writes one or two anew.
    Text lines carry no arrival time; they count at the time of their trigger.
    """
    if "received_at" not in lines.columns:
        lines = lines.withColumn("received_at", F.current_timestamp())
    return _start(R.publish_window_records(lines, published, transport, part_seconds=300), checkpoint, trigger)

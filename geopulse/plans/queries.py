"""Named batch jobs over a data folder.

Each job is a function of ``(spark, data_dir)`` that reads the tables it
needs from ``data_dir`` and returns the result DataFrame, unevaluated.
Parameters that the jobs fix (report clock, seeds, sizes) are module
constants so that results are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.functions import lines as L
from geopulse.functions.documents import demographic_document, location_document
from geopulse.functions.encode import encode_line
from geopulse.functions.time import report_time, shift_hours, timestamp_literal, utc_text
from geopulse.operators import counts as C
from geopulse.operators import joins as J
from geopulse.operators import movement
from geopulse.operators.reconciliation import reconcile_feed
from geopulse.operators import parsing as P
from geopulse.operators.joins import event_subscribers
from geopulse.operators.positions import join_by_position, with_positions
from geopulse.operators.sampling import edge_rows, sample_positioned
from geopulse.operators.summary import profile_table
from geopulse.operators.forecast import hourly_load_forecast as forecast_load
from geopulse.operators.sketches import TOP_K, top_locations
from geopulse.operators.sketches import approx_subscribers_per_location as approx_subscribers
from geopulse.schemas import TYPED_EXTRACT
from geopulse.session import work_dir
from geopulse.sources.tables import read_table

# Fixed report clock for document jobs, so that reruns give identical text.
REPORT_AT = dt.datetime(2026, 9, 21, 0, 0, 0, tzinfo=dt.timezone.utc)
REPORT_OFFSET_HOURS = -1
MIN_COUNT = 1


def _feed(spark: SparkSession, data_dir: str, name: str = "event_feed") -> DataFrame:
    return read_table(spark, data_dir, name)


# -- counts -----------------------------------------------------------------


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per exact location text over the whole event feed."""
    return C.location_counts(_feed(spark, data_dir))


def typed_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per numeric (latitude, longitude); spellings of one cell merge."""
    return C.typed_location_counts(_feed(spark, data_dir))


def seeded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed counts plus initial seed counts per exact location text."""
    return C.seeded_location_counts(_feed(spark, data_dir), read_table(spark, data_dir, "location_seed"))


def filtered_counts(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Location counts filtered after counting by a minimum count."""
    return C.filter_counts(C.location_counts(_feed(spark, data_dir)), min_count=min_count)


def subscriber_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per ``dataset;subscriber`` key."""
    return C.subscriber_key_counts(_feed(spark, data_dir))


def daily_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per normalised day label and location."""
    return C.daily_location_counts(_feed(spark, data_dir))


def late_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day, accepted lines that arrived more than an hour after their event time."""
    return C.late_line_report(_feed(spark, data_dir))


def batch_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per location within each one-second arrival batch."""
    return C.batch_location_counts(_feed(spark, data_dir))


def batch_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical enriched records within each 5-second arrival batch."""
    return C.batch_record_counts(_feed(spark, data_dir, "enriched_feed"))


def batch_demographic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lines per location, sex and age within each 5-second arrival batch."""
    return C.batch_record_counts(_feed(spark, data_dir, "enriched_feed"), keys=C.DEMOGRAPHIC_KEYS)


def repeated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched records repeated within one 5-second arrival batch."""
    return C.repeated_records(_feed(spark, data_dir, "enriched_feed"))


def location_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched lines per location, sex and age over the whole enriched feed."""
    return C.location_demographics(_feed(spark, data_dir, "enriched_feed"))


def exclude_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location counts without blocklisted locations."""
    counts = C.location_counts(_feed(spark, data_dir))
    return C.exclude_keys(counts, read_table(spark, data_dir, "location_blocklist"))


def excluded_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total events of blocklisted locations."""
    counts = C.location_counts(_feed(spark, data_dir))
    return C.excluded_total(counts, read_table(spark, data_dir, "location_blocklist"))


# -- lines, fields and keys ---------------------------------------------------


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and field count of every raw event line."""
    return P.classify_lines(_feed(spark, data_dir)).select("line_id", "status", "n_fields")


def line_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of both raw feeds per validation status."""
    parts = [
        P.classify_lines(_feed(spark, data_dir, table), minimum).select(F.lit(feed).alias("feed"), "status")
        for feed, table, minimum in (
            ("event", "event_feed", L.EVENT_MIN_FIELDS),
            ("enriched", "enriched_feed", L.ENRICHED_MIN_FIELDS),
        )
    ]
    return parts[0].unionByName(parts[1]).groupBy("feed", "status").agg(F.count(F.lit(1)).alias("lines"))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted event lines split into the eight named fields."""
    return P.parse_events(_feed(spark, data_dir))


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed view of accepted event lines."""
    return P.typed_events(P.parse_events(_feed(spark, data_dir)))


def parse_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted enriched lines bound to the sixteen named fields."""
    return P.parse_enriched(_feed(spark, data_dir, "enriched_feed"))


def composite_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location key and subscriber key of every accepted event line."""
    return P.event_keys(_feed(spark, data_dir)).select("line_id", "location", "subscriber_key")


def encode_extract_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event extract row rendered as one ``;``-delimited line, null as ``nan``."""
    extract = read_table(spark, data_dir, "msc_extract")
    return extract.select("row_no", encode_line(L.EVENT_FIELDS).alias("line"))


def profiles_without_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer profiles without their dataset label."""
    return read_table(spark, data_dir, "crm_extract").drop("dataset")


def report_times(spark: SparkSession, data_dir: str, offset_hours: int = REPORT_OFFSET_HOURS) -> DataFrame:
    """Each line's arrival time shifted by the report offset, to the minute and microsecond."""
    feed = _feed(spark, data_dir)
    shifted = shift_hours("received_at", offset_hours)
    return feed.select(
        "line_id",
        utc_text(shifted, "minute").alias("report_minute"),
        utc_text(shifted, "micros").alias("report_micros"),
    )


# -- documents ----------------------------------------------------------------


def location_documents(spark: SparkSession, data_dir: str, at: dt.datetime = REPORT_AT) -> DataFrame:
    """Location counts rendered as dashboard JSON documents stamped ``at`` minus one hour."""
    counts = C.location_counts(_feed(spark, data_dir))
    stamp = report_time(timestamp_literal(at), REPORT_OFFSET_HOURS)
    return counts.select("location", location_document("location", "count", stamp).alias("document"))


def demographic_documents(spark: SparkSession, data_dir: str, at: dt.datetime = REPORT_AT) -> DataFrame:
    """Counts of identical enriched records rendered as demographic JSON documents."""
    counts = C.record_counts(_feed(spark, data_dir, "enriched_feed"))
    stamp = report_time(timestamp_literal(at), REPORT_OFFSET_HOURS)
    return counts.select(
        "record",
        "count",
        demographic_document("lat", "lon", "sex", "age", "count", stamp).alias("document"),
    )


# -- extracts: positions, samples, summaries, joins ---------------------------

SAMPLE_SEED = 42
EDGE_ROWS = 5


def positional_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n-th event extract row paired with the n-th profile row, whoever the subscribers are."""
    events = read_table(spark, data_dir, "msc_extract").select(
        F.col("row_no").alias("event_row_no"), "subscriber", "latitude", "longitude"
    )
    profiles = read_table(spark, data_dir, "crm_extract").drop("dataset")
    profiles = profiles.select(
        F.col("row_no").alias("profile_row_no"), F.col("subscriber").alias("profile_subscriber"), "sex", "age"
    )
    paired = join_by_position(events, profiles, "event_row_no", "profile_row_no")
    return paired.select(
        "pos", "event_row_no", "profile_row_no", "subscriber", "latitude", "longitude",
        "profile_subscriber", "sex", "age",
    )


def sample_profiles(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = SAMPLE_SEED) -> DataFrame:
    """A seeded sample of profile rows with replacement; ``n`` defaults to the table's row count."""
    profiles = read_table(spark, data_dir, "crm_extract").select("row_no", "subscriber", "sex", "age")
    positioned, rows = with_positions(profiles, "row_no")
    drawn = sample_positioned(positioned, rows, rows if n is None else n, seed)
    return drawn.select("draw_id", "row_no", "subscriber", "sex", "age")


def extract_edge_rows(spark: SparkSession, data_dir: str, n: int = EDGE_ROWS) -> DataFrame:
    """First and last rows of the event extract in file order."""
    extract = read_table(spark, data_dir, "msc_extract")
    return edge_rows(extract, "row_no", n).select("edge", "row_no", *L.EVENT_FIELDS)


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the profile extract and, per column, type and non-null values."""
    return profile_table(read_table(spark, data_dir, "crm_extract"))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accepted event lines find no, one or several profiles by subscriber."""
    events = event_subscribers(_feed(spark, data_dir))
    return J.enrichment_coverage(events, read_table(spark, data_dir, "crm_extract"))


# -- subscribers and cells ---------------------------------------------------------


def cell_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often subscribers move from one cell to another, by event time."""
    return movement.cell_moves(_feed(spark, data_dir))


def cell_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers seen at each cell by sex and age, matched by subscriber."""
    return movement.cell_audience(_feed(spark, data_dir), read_table(spark, data_dir, "crm_extract"))


def cell_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many subscribers live at each cell and how many only stay there, by where they are at night."""
    return movement.cell_residents(_feed(spark, data_dir))


def cell_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's revenue spread over the cells they use."""
    return movement.cell_revenue(_feed(spark, data_dir), read_table(spark, data_dir, "crm_extract"))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each event stands in the event extract and in the enriched feed.

    Rows and lines that name no event are set aside in a table in the job's working folder.
    """
    lines, extract = read_table(spark, data_dir, "enriched_feed"), read_table(spark, data_dir, "msc_extract")
    counts, nameless = reconcile_feed(lines, extract)
    nameless.write.parquet(f"{work_dir(spark, 'feed-reconciliation')}/nameless")
    return counts


# -- sketches, forecasts and hotspots -------------------------------------------


def approx_subscribers_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct subscribers and exact events per location, in bounded memory."""
    return approx_subscribers(_feed(spark, data_dir))


def top_locations_approx(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The busiest locations and their event counts, ranked."""
    return top_locations(_feed(spark, data_dir), k)


def hourly_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour event count forecast per location from the feed's hourly history."""
    return forecast_load(_feed(spark, data_dir))


# -- typed extract load ---------------------------------------------------------


def extract_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event extract loaded into a typed table; the profile extract kept as text.

    Both extracts are read with their declared schemas.  The typed events
    and the text profiles are written to the job's working folder, and the
    typed table is returned from what was written.
    """
    root = work_dir(spark, "extract-load")
    typed = P.typed_extract(read_table(spark, data_dir, "msc_extract"))
    typed.write.parquet(f"{root}/typed_events")
    read_table(spark, data_dir, "crm_extract").write.parquet(f"{root}/profiles")
    return spark.read.schema(TYPED_EXTRACT).parquet(f"{root}/typed_events")

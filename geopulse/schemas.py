"""Declared schemas of the tables and feeds.  Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

from geopulse.functions.lines import EVENT_FIELDS, PROFILE_FIELDS


def _strings(names) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


# Raw line feeds: one captured line each, with its capture number and arrival time.
LINE_FEED = T.StructType(
    [
        T.StructField("line_id", T.LongType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# A bare line stream, as a text source delivers it.
LINE = T.StructType([T.StructField("value", T.StringType(), True)])

# Weekly network event extract, every cell as text.
MSC_EXTRACT = T.StructType([T.StructField("row_no", T.LongType(), False), *_strings(EVENT_FIELDS)])

# Weekly customer profile extract, every cell as text.
CRM_EXTRACT = T.StructType(
    [
        T.StructField("row_no", T.LongType(), False),
        T.StructField("dataset", T.StringType(), True),
        T.StructField("subscriber", T.StringType(), True),
        *_strings(PROFILE_FIELDS),
    ]
)

# Typed view of the event extract.
TYPED_EVENT = T.StructType(
    [
        T.StructField("row_no", T.LongType(), False),
        T.StructField("dataset", T.StringType(), True),
        T.StructField("subscriber", T.StringType(), True),
        T.StructField("tac", T.StringType(), True),
        T.StructField("event_type", T.IntegerType(), True),
        T.StructField("local_time", T.TimestampNTZType(), True),
        T.StructField("unix_time", T.LongType(), True),
        T.StructField("latitude", T.DecimalType(9, 6), True),
        T.StructField("longitude", T.DecimalType(9, 6), True),
    ]
)

# Typed event extract with the number of cells that failed to convert.
TYPED_EXTRACT = T.StructType([*TYPED_EVENT.fields, T.StructField("bad_cells", T.IntegerType(), True)])

# Messages carrying either one string or a collection of strings.
MESSAGE = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), False),
        T.StructField("sent_at", T.TimestampType(), False),
        T.StructField("text", T.StringType(), True),
        T.StructField("items", T.ArrayType(T.StringType(), True), True),
    ]
)

# Starting counts per location key, and locations left out of published counts.
LOCATION_SEED = T.StructType(
    [T.StructField("location", T.StringType(), False), T.StructField("count", T.LongType(), False)]
)
LOCATION_BLOCKLIST = T.StructType(
    [T.StructField("location", T.StringType(), False), T.StructField("note", T.StringType(), True)]
)

TABLE_SCHEMAS = {
    "event_feed": LINE_FEED,
    "enriched_feed": LINE_FEED,
    "msc_extract": MSC_EXTRACT,
    "crm_extract": CRM_EXTRACT,
    "actor_messages": MESSAGE,
    "location_seed": LOCATION_SEED,
    "location_blocklist": LOCATION_BLOCKLIST,
}

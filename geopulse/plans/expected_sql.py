"""Expected results of the jobs, stated as SQL for DuckDB over the same tables.

Each constant states independently what one job returns, with the tables
registered as views under their own names.  The tests run these statements
and compare their rows with the Spark jobs.
"""

# Accepted event lines: not blank, at least 8 fields, not the header line.
_ACCEPTED_EVENTS = r"""
WITH s AS (SELECT *, string_split(value, ';') AS f FROM event_feed),
ok AS (
  SELECT * FROM s
  WHERE NOT (value IS NULL OR regexp_full_match(value, '\s*')) AND len(f) >= 8
    AND NOT (f[7] = 'latitude' AND f[8] = 'longitude')
)
"""

# Kept enriched lines: not blank and at least 16 fields.
_KEPT_ENRICHED = r"""
WITH s AS (SELECT *, string_split(value, ';') AS f FROM enriched_feed),
kept AS (
  SELECT *, array_to_string(f[1:16], ';') AS record,
         to_timestamp(floor(epoch_us(received_at) / 5000000) * 5) AS batch_start
  FROM s WHERE NOT (value IS NULL OR regexp_full_match(value, '\s*')) AND len(f) >= 16
)
"""

LOCATION_COUNTS_SQL = _ACCEPTED_EVENTS + """
SELECT f[7] || ';' || f[8] AS location, count(*) AS count FROM ok GROUP BY 1
"""

TYPED_LOCATION_COUNTS_SQL = _ACCEPTED_EVENTS + r"""
, t AS (
  SELECT try_cast(regexp_replace(f[7], '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS DECIMAL(9,6)) AS latitude,
         try_cast(regexp_replace(f[8], '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS DECIMAL(9,6)) AS longitude
  FROM ok
)
SELECT latitude, longitude, count(*) AS count FROM t
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2
"""

SEEDED_COUNTS_SQL = _ACCEPTED_EVENTS + """
SELECT location, CAST(sum(n) AS BIGINT) AS count FROM (
  SELECT f[7] || ';' || f[8] AS location, 1 AS n FROM ok
  UNION ALL SELECT location, count AS n FROM location_seed
) GROUP BY 1
"""

FILTERED_COUNTS_SQL = _ACCEPTED_EVENTS + """
SELECT f[7] || ';' || f[8] AS location, count(*) AS count FROM ok GROUP BY 1 HAVING count(*) >= 1
"""

SUBSCRIBER_KEY_COUNTS_SQL = _ACCEPTED_EVENTS + """
SELECT f[1] || ';' || f[2] AS subscriber_key, count(*) AS count FROM ok GROUP BY 1
"""

DAILY_LOCATION_COUNTS_SQL = _ACCEPTED_EVENTS + r"""
, d AS (
  SELECT try_cast(regexp_replace(f[1], '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS DECIMAL(10,2)) AS n,
         f[7] || ';' || f[8] AS location
  FROM ok
)
SELECT CASE WHEN n < 0 THEN '-' ELSE '' END ||
       CASE WHEN abs(n) < 10 THEN '0' ELSE '' END || CAST(CAST(floor(abs(n)) AS BIGINT) AS VARCHAR) || '.' ||
       lpad(CAST(CAST(round((abs(n) - floor(abs(n))) * 100) AS INTEGER) AS VARCHAR), 2, '0') AS day,
       location, count(*) AS count
FROM d WHERE n IS NOT NULL GROUP BY 1, 2
"""

BATCH_LOCATION_COUNTS_SQL = _ACCEPTED_EVENTS + """
SELECT to_timestamp(floor(epoch_us(received_at) / 1000000)) AS batch_start,
       f[7] || ';' || f[8] AS location, count(*) AS count
FROM ok GROUP BY 1, 2
"""

BATCH_RECORD_COUNTS_SQL = _KEPT_ENRICHED + """
SELECT batch_start, record, count(*) AS count FROM kept GROUP BY 1, 2
"""

BATCH_DEMOGRAPHIC_COUNTS_SQL = _KEPT_ENRICHED + """
SELECT batch_start, f[7] AS lat, f[8] AS lon, f[10] AS sex, f[11] AS age, count(*) AS count
FROM kept GROUP BY 1, 2, 3, 4, 5
"""

REPEATED_RECORDS_SQL = _KEPT_ENRICHED + """
SELECT batch_start, record, count(*) AS count, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM kept GROUP BY 1, 2 HAVING count(*) >= 2
"""

LOCATION_DEMOGRAPHICS_SQL = _KEPT_ENRICHED + """
SELECT f[7] AS lat, f[8] AS lon, f[10] AS sex, f[11] AS age, count(*) AS count FROM kept GROUP BY 1, 2, 3, 4
"""

EXCLUDE_KEYS_SQL = _ACCEPTED_EVENTS + """
, c AS (SELECT f[7] || ';' || f[8] AS location, count(*) AS count FROM ok GROUP BY 1)
SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM location_blocklist b WHERE b.location = c.location)
"""

EXCLUDED_TOTAL_SQL = _ACCEPTED_EVENTS + """
, c AS (SELECT f[7] || ';' || f[8] AS location, count(*) AS count FROM ok GROUP BY 1)
SELECT CAST(coalesce(sum(count), 0) AS BIGINT) AS excluded FROM c
WHERE EXISTS (SELECT 1 FROM location_blocklist b WHERE b.location = c.location)
"""

CLASSIFY_LINES_SQL = r"""
WITH s AS (SELECT *, string_split(value, ';') AS f FROM event_feed)
SELECT line_id,
  CASE WHEN (value IS NULL OR regexp_full_match(value, '\s*')) THEN 'blank'
       WHEN len(f) < 8 THEN 'short'
       WHEN f[7] = 'latitude' AND f[8] = 'longitude' THEN 'header'
       ELSE 'ok' END AS status,
  CAST(len(f) AS INTEGER) AS n_fields
FROM s
"""

LINE_STATUS_COUNTS_SQL = r"""
WITH s AS (
  SELECT 'event' AS feed, 8 AS m, value, string_split(value, ';') AS f FROM event_feed
  UNION ALL SELECT 'enriched', 16, value, string_split(value, ';') FROM enriched_feed
)
SELECT feed,
  CASE WHEN (value IS NULL OR regexp_full_match(value, '\s*')) THEN 'blank'
       WHEN len(f) < m THEN 'short'
       WHEN f[7] = 'latitude' AND f[8] = 'longitude' THEN 'header'
       ELSE 'ok' END AS status,
  count(*) AS lines
FROM s GROUP BY 1, 2
"""

PARSE_EVENTS_SQL = _ACCEPTED_EVENTS + """
SELECT line_id, f[1] AS dataset, f[2] AS subscriber, f[3] AS tac, f[4] AS event_type,
       f[5] AS local_time, f[6] AS unix_time, f[7] AS latitude, f[8] AS longitude
FROM ok
"""

PARSE_ENRICHED_SQL = _KEPT_ENRICHED + """
SELECT line_id, f[1] AS dataset, f[2] AS subscriber, f[3] AS tac, f[4] AS event_type,
       f[5] AS local_time, f[6] AS unix_time, f[7] AS latitude, f[8] AS longitude,
       f[9] AS zip, f[10] AS sex, f[11] AS age, f[12] AS is_private, f[13] AS is_business,
       f[14] AS has_bundle, f[15] AS arpu, f[16] AS sim_4g
FROM kept
"""

COMPOSITE_KEYS_SQL = _ACCEPTED_EVENTS + """
SELECT line_id, f[7] || ';' || f[8] AS location, f[1] || ';' || f[2] AS subscriber_key FROM ok
"""

LOCATION_STRUCT_SQL = _ACCEPTED_EVENTS + """
SELECT DISTINCT f[7] || ';' || f[8] AS location, {'lat': f[7], 'lon': f[8]} AS loc FROM ok
"""

ENCODE_LINES_SQL = """
SELECT row_no, concat_ws(';', coalesce(dataset, 'nan'), coalesce(subscriber, 'nan'), coalesce(tac, 'nan'),
  coalesce(event_type, 'nan'), coalesce(local_time, 'nan'), coalesce(unix_time, 'nan'),
  coalesce(latitude, 'nan'), coalesce(longitude, 'nan')) AS line
FROM msc_extract
"""

PROFILES_WITHOUT_DATASET_SQL = """
SELECT row_no, subscriber, zip, sex, age, is_private, is_business, has_bundle, arpu, sim_4g FROM crm_extract
"""

REPORT_TIME_SQL = """
SELECT line_id,
  strftime(received_at - INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M') AS report_minute,
  strftime(received_at - INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S.%f') AS report_micros
FROM event_feed
"""

# Documents stamped at 2026-09-21T00:00 UTC minus one hour.
LOCATION_DOCUMENTS_SQL = _ACCEPTED_EVENTS + """
, c AS (SELECT f[7] AS lat, f[8] AS lon, count(*) AS count FROM ok GROUP BY 1, 2)
SELECT lat || ';' || lon AS location,
  to_json({'location': {'lat': lat, 'lon': lon}, 'timestamp': '2026-09-20T23:00', 'count': count}) AS document
FROM c
"""

DEMOGRAPHIC_DOCUMENTS_SQL = _KEPT_ENRICHED + """
, c AS (SELECT record, any_value(f) AS f, count(*) AS count FROM kept GROUP BY 1)
SELECT record, count,
  to_json({'location': {'lat': f[7], 'lon': f[8]}, 'sex': f[10], 'age': f[11],
           'timestamp': '2026-09-20T23:00', 'count': count}) AS document
FROM c
"""

# Accepted event lines with their location and UTC arrival day.
_LOCATED_DAYS = _ACCEPTED_EVENTS + """
, loc AS (SELECT line_id, f[7] || ';' || f[8] AS location, CAST(received_at AS DATE) AS day FROM ok),
days AS (SELECT DISTINCT CAST(received_at AS DATE) AS batch_day FROM event_feed),
per_day AS (SELECT location, day, count(*) AS n FROM loc GROUP BY 1, 2)
"""

COUNT_SNAPSHOTS_SQL = _LOCATED_DAYS + """
SELECT d.batch_day, p.location, CAST(sum(p.n) AS BIGINT) AS count
FROM days d JOIN per_day p ON p.day <= d.batch_day GROUP BY 1, 2
"""

CHANGED_COUNT_SNAPSHOTS_SQL = _LOCATED_DAYS + """
SELECT day AS batch_day, location,
       CAST(sum(n) OVER (PARTITION BY location ORDER BY day) AS BIGINT) AS count
FROM per_day
"""

SEEDED_CHANGED_COUNTS_SQL = _LOCATED_DAYS + """
, seed AS (SELECT location, sum(count) AS s FROM location_seed GROUP BY 1)
SELECT day AS batch_day, p.location,
       CAST(sum(n) OVER (PARTITION BY p.location ORDER BY day) + coalesce(seed.s, 0) AS BIGINT) AS count
FROM per_day p LEFT JOIN seed ON seed.location = p.location
"""

BLOCKED_COUNT_SNAPSHOTS_SQL = _LOCATED_DAYS + """
, snap AS (
  SELECT d.batch_day, p.location, sum(p.n) AS count
  FROM days d JOIN per_day p ON p.day <= d.batch_day GROUP BY 1, 2
), marked AS (
  SELECT s.*, EXISTS (SELECT 1 FROM location_blocklist b WHERE b.location = s.location) AS blocked FROM snap s
)
SELECT d.batch_day,
  CAST(count(m.location) FILTER (WHERE NOT m.blocked) AS BIGINT) AS kept_locations,
  CAST(coalesce(sum(m.count) FILTER (WHERE NOT m.blocked), 0) AS BIGINT) AS kept_total,
  CAST(coalesce(sum(m.count) FILTER (WHERE m.blocked), 0) AS BIGINT) AS excluded
FROM days d LEFT JOIN marked m ON m.batch_day = d.batch_day GROUP BY 1
"""

LOCATION_COUNT_UPSERT_SQL = _LOCATED_DAYS + """
SELECT location, CAST(sum(n) AS BIGINT) AS count, max(day) AS last_day FROM per_day GROUP BY 1
"""

RESUME_COUNTS_SQL = LOCATION_COUNTS_SQL

LINE_STREAM_SCAN_SQL = """
SELECT line_id, received_at, value FROM event_feed
"""

FLATTEN_MESSAGES_SQL = """
SELECT msg_id, CAST(0 AS INTEGER) AS idx, text AS value FROM actor_messages WHERE text IS NOT NULL
UNION ALL
SELECT msg_id, CAST(i - 1 AS INTEGER) AS idx, items[i] AS value
FROM actor_messages, range(1, CAST(coalesce(len(items), 0) + 1 AS BIGINT)) t(i)
WHERE text IS NULL AND items IS NOT NULL
"""

ENRICH_EVENTS_SQL = _ACCEPTED_EVENTS + """
SELECT ok.line_id, c.row_no AS profile_row_no, f[2] AS subscriber, f[7] AS latitude, f[8] AS longitude,
       c.zip, c.sex, c.age, c.is_private, c.is_business, c.has_bundle, c.arpu, c.sim_4g
FROM ok JOIN crm_extract c ON c.subscriber = ok.f[2]
"""

EVENT_LINE_INGEST_SQL = r"""
WITH s AS (SELECT *, string_split(value, ';') AS f FROM event_feed),
c AS (
  SELECT *, CASE WHEN (value IS NULL OR regexp_full_match(value, '\s*')) THEN 'blank'
                 WHEN len(f) < 8 THEN 'short'
                 WHEN f[7] = 'latitude' AND f[8] = 'longitude' THEN 'header'
                 ELSE 'ok' END AS status
  FROM s
)
SELECT line_id, status,
  CASE WHEN status = 'ok' THEN f[1] END AS dataset, CASE WHEN status = 'ok' THEN f[2] END AS subscriber,
  CASE WHEN status = 'ok' THEN f[3] END AS tac, CASE WHEN status = 'ok' THEN f[4] END AS event_type,
  CASE WHEN status = 'ok' THEN f[5] END AS local_time, CASE WHEN status = 'ok' THEN f[6] END AS unix_time,
  CASE WHEN status = 'ok' THEN f[7] END AS latitude, CASE WHEN status = 'ok' THEN f[8] END AS longitude,
  CASE WHEN status <> 'ok' THEN value END AS raw
FROM c
"""

ENRICHED_LINE_INGEST_SQL = r"""
WITH s AS (SELECT *, string_split(value, ';') AS f FROM enriched_feed),
c AS (
  SELECT *, CASE WHEN (value IS NULL OR regexp_full_match(value, '\s*')) THEN 'blank'
                 WHEN len(f) < 16 THEN 'short'
                 WHEN f[7] = 'latitude' AND f[8] = 'longitude' THEN 'header'
                 ELSE 'ok' END AS status
  FROM s
)
SELECT line_id, status,
  CASE WHEN status = 'ok' THEN f[1] END AS dataset, CASE WHEN status = 'ok' THEN f[2] END AS subscriber,
  CASE WHEN status = 'ok' THEN f[3] END AS tac, CASE WHEN status = 'ok' THEN f[4] END AS event_type,
  CASE WHEN status = 'ok' THEN f[5] END AS local_time, CASE WHEN status = 'ok' THEN f[6] END AS unix_time,
  CASE WHEN status = 'ok' THEN f[7] END AS latitude, CASE WHEN status = 'ok' THEN f[8] END AS longitude,
  CASE WHEN status = 'ok' THEN f[9] END AS zip, CASE WHEN status = 'ok' THEN f[10] END AS sex,
  CASE WHEN status = 'ok' THEN f[11] END AS age, CASE WHEN status = 'ok' THEN f[12] END AS is_private,
  CASE WHEN status = 'ok' THEN f[13] END AS is_business, CASE WHEN status = 'ok' THEN f[14] END AS has_bundle,
  CASE WHEN status = 'ok' THEN f[15] END AS arpu, CASE WHEN status = 'ok' THEN f[16] END AS sim_4g
FROM c
"""

POSITIONAL_JOIN_SQL = """
WITH e AS (SELECT row_number() OVER (ORDER BY row_no) - 1 AS pos, * FROM msc_extract),
p AS (SELECT row_number() OVER (ORDER BY row_no) - 1 AS pos, * FROM crm_extract)
SELECT e.pos, e.row_no AS event_row_no, p.row_no AS profile_row_no, e.subscriber, e.latitude, e.longitude,
       p.subscriber AS profile_subscriber, p.sex, p.age
FROM e JOIN p ON e.pos = p.pos
"""

EDGE_ROWS_SQL = """
(SELECT 'head' AS edge, * FROM msc_extract ORDER BY row_no LIMIT 5)
UNION ALL
(SELECT 'tail' AS edge, * FROM msc_extract ORDER BY row_no DESC LIMIT 5)
"""

PROFILE_TABLE_SQL = """
SELECT column_name, data_type, (SELECT count(*) FROM crm_extract) AS row_count, non_null FROM (
  SELECT 'row_no' AS column_name, 'bigint' AS data_type, count(row_no) AS non_null, 0 AS k FROM crm_extract
  UNION ALL SELECT 'dataset', 'string', count(dataset), 1 FROM crm_extract
  UNION ALL SELECT 'subscriber', 'string', count(subscriber), 2 FROM crm_extract
  UNION ALL SELECT 'zip', 'string', count(zip), 3 FROM crm_extract
  UNION ALL SELECT 'sex', 'string', count(sex), 4 FROM crm_extract
  UNION ALL SELECT 'age', 'string', count(age), 5 FROM crm_extract
  UNION ALL SELECT 'is_private', 'string', count(is_private), 6 FROM crm_extract
  UNION ALL SELECT 'is_business', 'string', count(is_business), 7 FROM crm_extract
  UNION ALL SELECT 'has_bundle', 'string', count(has_bundle), 8 FROM crm_extract
  UNION ALL SELECT 'arpu', 'string', count(arpu), 9 FROM crm_extract
  UNION ALL SELECT 'sim_4g', 'string', count(sim_4g), 10 FROM crm_extract
)
"""

ENRICHMENT_COVERAGE_SQL = _ACCEPTED_EVENTS + """
, m AS (
  SELECT ok.line_id, (SELECT count(*) FROM crm_extract c WHERE c.subscriber = ok.f[2]) AS profiles FROM ok
)
SELECT CAST(count(*) AS BIGINT) AS accepted,
  CAST(count(*) FILTER (WHERE profiles = 0) AS BIGINT) AS unmatched,
  CAST(count(*) FILTER (WHERE profiles = 1) AS BIGINT) AS single,
  CAST(count(*) FILTER (WHERE profiles > 1) AS BIGINT) AS multiple,
  CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE profiles > 0) / count(*) END AS match_share
FROM m
"""

TYPED_EVENTS_SQL = _ACCEPTED_EVENTS + r"""
, t AS (
  SELECT line_id, f,
    list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g')) AS g
  FROM ok
)
SELECT line_id, f[1] AS dataset, f[2] AS subscriber, f[3] AS tac,
  CASE WHEN regexp_full_match(g[4], '[+-]?[0-9]+') THEN try_cast(g[4] AS INTEGER) END AS event_type,
  CASE WHEN regexp_full_match(g[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN try_cast(replace(g[5], 'T', ' ') AS TIMESTAMP) END AS local_time,
  CASE WHEN regexp_full_match(g[6], '[+-]?[0-9]+') THEN try_cast(g[6] AS BIGINT) END AS unix_time,
  try_cast(g[7] AS DECIMAL(9,6)) AS latitude,
  try_cast(g[8] AS DECIMAL(9,6)) AS longitude
FROM t
"""

EXTRACT_FILE_REPLAY_SQL = """
SELECT CAST(0 AS BIGINT) AS seq, 'dataset;subscriber;TAC;type;timestamp;unix;latitude;longitude' AS value
UNION ALL
SELECT row_number() OVER (ORDER BY row_no) AS seq,
  concat_ws(';', coalesce(dataset, ''), coalesce(subscriber, ''), coalesce(tac, ''), coalesce(event_type, ''),
            coalesce(local_time, ''), coalesce(unix_time, ''), coalesce(latitude, ''), coalesce(longitude, '')) AS value
FROM msc_extract
"""

EXTRACT_LOAD_SQL = r"""
WITH g AS (
  SELECT *,
    regexp_replace(event_type, '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS g_type,
    regexp_replace(local_time, '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS g_time,
    regexp_replace(unix_time, '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS g_unix,
    regexp_replace(latitude, '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS g_lat,
    regexp_replace(longitude, '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS g_lon
  FROM msc_extract
), t AS (
  SELECT row_no, dataset, subscriber, tac,
    CASE WHEN regexp_full_match(g_type, '[+-]?[0-9]+') THEN try_cast(g_type AS INTEGER) END AS t_type,
    CASE WHEN regexp_full_match(g_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_cast(replace(g_time, 'T', ' ') AS TIMESTAMP) END AS t_time,
    CASE WHEN regexp_full_match(g_unix, '[+-]?[0-9]+') THEN try_cast(g_unix AS BIGINT) END AS t_unix,
    try_cast(g_lat AS DECIMAL(9,6)) AS t_lat, try_cast(g_lon AS DECIMAL(9,6)) AS t_lon,
    event_type, local_time, unix_time, latitude, longitude
  FROM g
)
SELECT row_no, dataset, subscriber, tac, t_type AS event_type, t_time AS local_time, t_unix AS unix_time,
  t_lat AS latitude, t_lon AS longitude,
  CAST((event_type IS NOT NULL AND t_type IS NULL)::INT + (local_time IS NOT NULL AND t_time IS NULL)::INT
     + (unix_time IS NOT NULL AND t_unix IS NULL)::INT + (latitude IS NOT NULL AND t_lat IS NULL)::INT
     + (longitude IS NOT NULL AND t_lon IS NULL)::INT AS INTEGER) AS bad_cells
FROM t
"""

# Lines with a valid position: eight fields, and coordinates that are numbers in range.  Edges are trimmed
# of white space and control characters.
_CELL_EVENTS = r"""
WITH s AS (SELECT *, string_split(value, ';') AS f FROM event_feed),
n AS (
  SELECT *, try_cast(regexp_replace(f[7], '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS DECIMAL(38,28)) AS y,
         try_cast(regexp_replace(f[8], '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS DECIMAL(38,28)) AS x,
         regexp_replace(f[6], '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS seconds
  FROM s WHERE len(f) >= 8
),
e AS (
  SELECT line_id, received_at, f[2] AS subscriber, CAST(y AS DECIMAL(9,6)) AS latitude, CAST(x AS DECIMAL(9,6)) AS longitude,
         CASE WHEN regexp_full_match(seconds, '[0-9]+') THEN try_cast(seconds AS BIGINT) END AS event_second
  FROM n WHERE abs(y) <= 90 AND abs(x) <= 180
)
"""

CELL_MOVES_SQL = _CELL_EVENTS + """
, steps AS (
  SELECT *, lag(latitude) OVER w AS from_latitude, lag(longitude) OVER w AS from_longitude, event_second - lag(event_second) OVER w AS gap
  FROM e WHERE subscriber NOT IN ('', 'nan') AND event_second IS NOT NULL
  WINDOW w AS (PARTITION BY subscriber ORDER BY event_second, line_id)
)
SELECT from_latitude, from_longitude, latitude AS to_latitude, longitude AS to_longitude, count(*) AS moves,
       count(DISTINCT subscriber) AS subscribers, CAST(sum(gap) AS DOUBLE) / count(*) AS mean_seconds
FROM steps WHERE from_latitude IS NOT NULL AND (from_latitude <> latitude OR from_longitude <> longitude)
GROUP BY 1, 2, 3, 4
"""

CELL_AUDIENCE_SQL = _CELL_EVENTS + """
SELECT latitude, longitude, sex, age, count(DISTINCT e.subscriber) AS customers
FROM e JOIN crm_extract c ON c.subscriber = e.subscriber GROUP BY 1, 2, 3, 4
"""

HOURLY_EVENT_HISTORY_SQL = _CELL_EVENTS + """
SELECT to_timestamp(event_second // 3600 * 3600) AS hour_start, latitude, longitude, count(*) AS count,
       count(*) FILTER (epoch_us(received_at) >= (event_second // 3600 + 1) * 3600000000) AS late, max(received_at) AS settled_at
FROM e WHERE event_second < 253402300800 GROUP BY 1, 2, 3
"""

# Everything but the document, whose time stamp is that of the run.
CHANGED_LOCATION_FEED_SQL = _ACCEPTED_EVENTS + """
, sent AS (
  SELECT f[7] || ';' || f[8] AS location, count(*) AS n, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ok GROUP BY 1, 3
  UNION ALL SELECT location, sum(count), NULL FROM location_seed GROUP BY 1
)
SELECT location, split_part(location, ';', 1) AS lat, split_part(location, ';', 2) AS lon, CAST(sum(n) AS BIGINT) AS count,
       count(*) AS sends, max(day) AS last_day
FROM sent GROUP BY 1
"""

# For an endpoint that refuses the first request for every document that stands for several lines.
JOURNALED_DEMOGRAPHIC_FEED_SQL = _KEPT_ENRICHED + """
SELECT batch_start, record, count(*) AS count, CAST(count(*) > 1 AS BIGINT) AS refused, CAST(1 AS BIGINT) AS accepted
FROM kept GROUP BY 1, 2
"""

CELL_RESIDENTS_SQL = _CELL_EVENTS.replace("AS subscriber,", "AS subscriber, f[5] AS local_text,") + r"""
, t AS (
  SELECT *, regexp_replace(local_text, '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS text FROM e
  WHERE subscriber NOT IN ('', 'nan')
),
l AS (
  SELECT *, CASE WHEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_cast(text AS TIMESTAMP) END AS local_time FROM t
),
nights AS (
  SELECT subscriber, latitude, longitude, count(DISTINCT CAST(local_time - INTERVAL 6 HOUR AS DATE)) AS n
  FROM l WHERE hour(local_time) >= 22 OR hour(local_time) < 6 GROUP BY 1, 2, 3
),
homes AS (SELECT *, n = max(n) OVER (PARTITION BY subscriber) AS home FROM nights),
shares AS (SELECT *, CASE WHEN home THEN 1.0 / count(*) FILTER (home) OVER (PARTITION BY subscriber) END AS share FROM homes)
SELECT latitude, longitude, CAST(coalesce(sum(share), 0) AS DOUBLE) AS residents, count(*) FILTER (NOT home) AS visitors
FROM shares GROUP BY 1, 2
"""

CELL_REVENUE_SQL = _CELL_EVENTS + r"""
, own AS (
  SELECT subscriber, CAST(sum(DISTINCT n) AS DOUBLE) / count(DISTINCT n) AS revenue FROM (
    SELECT subscriber, try_cast(regexp_replace(arpu, '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS DECIMAL(38,10)) AS n
    FROM crm_extract
  ) WHERE n IS NOT NULL GROUP BY 1
),
used AS (SELECT subscriber, latitude, longitude, count(*) AS lines FROM e GROUP BY 1, 2, 3),
parts AS (SELECT *, lines / sum(lines) OVER (PARTITION BY subscriber) AS part FROM used)
SELECT latitude, longitude, sum(revenue * part) AS revenue, count(*) AS subscribers
FROM parts JOIN own USING (subscriber) GROUP BY 1, 2
"""

FEED_RECONCILIATION_SQL = r"""
WITH sides AS (
  SELECT subscriber AS s, unix_time AS t, 1 AS extract_row, 0 AS feed_line FROM msc_extract
  UNION ALL SELECT f[2], f[6], 0, 1 FROM (SELECT string_split(value, ';') AS f FROM enriched_feed) WHERE len(f) >= 16
),
named AS (
  SELECT translate(regexp_replace(s, '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS subscriber,
         regexp_replace(t, '^[\x00-\x20\x7f-\x9f]+|[\x00-\x20\x7f-\x9f]+$', '', 'g') AS digits, extract_row, feed_line
  FROM sides
)
SELECT subscriber, CAST(digits AS BIGINT) AS unix_time, CAST(sum(extract_row) AS BIGINT) AS extract_rows, CAST(sum(feed_line) AS BIGINT) AS feed_lines
FROM named WHERE subscriber NOT IN ('', 'NAN') AND regexp_full_match(digits, '[0-9]+') AND try_cast(digits AS BIGINT) IS NOT NULL GROUP BY 1, 2
"""

PUBLISHED_LOCATION_LOG_SQL = _LOCATED_DAYS + """
, changes AS (
  SELECT d.batch_day, p.location, p.n FROM days d JOIN per_day p ON p.day <= d.batch_day
  UNION ALL SELECT d.batch_day, s.location, s.count FROM days d, location_seed s
),
running AS (
  SELECT batch_day, location, CAST(sum(n) AS BIGINT) AS count, location IN (SELECT location FROM location_blocklist) AS blocked
  FROM changes GROUP BY 1, 2
),
logged AS (SELECT *, CAST(coalesce(sum(count) FILTER (blocked) OVER (PARTITION BY batch_day), 0) AS BIGINT) AS excluded FROM running)
SELECT batch_day, location, count, excluded FROM logged WHERE NOT blocked AND count >= 1
"""

STREAM_BATCH_AGREEMENT_SQL = _ACCEPTED_EVENTS + """
SELECT f[7] || ';' || f[8] AS location, count(*) AS batch_count, count(*) AS stream_count, true AS agrees FROM ok GROUP BY 1
"""

RESENT_LINE_FILTER_SQL = _ACCEPTED_EVENTS + """
, marked AS (
  SELECT *, coalesce(epoch_us(received_at) - epoch_us(lag(received_at) OVER w) <= 10000000, false) AS copy
  FROM ok WINDOW w AS (PARTITION BY value ORDER BY received_at, line_id)
),
runs AS (SELECT *, count(*) FILTER (NOT copy) OVER (PARTITION BY value ORDER BY received_at, line_id) AS run FROM marked)
SELECT min(line_id) FILTER (NOT copy) AS line_id, min(received_at) AS received_at, value, count(*) FILTER (copy) AS copies, max(received_at) AS last_received_at
FROM runs GROUP BY value, run
"""

"""DuckDB statements of what several jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names.  The tests run them in DuckDB and compare the results
with the Spark jobs row for row.  They restate the rules in a second engine;
they are not used by the jobs.
"""

from __future__ import annotations

# Shared steps: one row per message id, payload parsed, fields classified.
_DECODED_EVENTS = r"""
msg AS (
  SELECT seq, min(arrived_at) AS arrived_at, min(payload) AS payload
  FROM interaction_log GROUP BY seq
),
parsed AS (
  SELECT seq, arrived_at, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS j
  FROM msg
),
fields AS (
  SELECT seq, arrived_at, payload, j,
         json_type(j) AS jt,
         json_type(j, '$.user_id') AS ut,
         json_type(j, '$.timestamp') AS tt,
         json_type(j, '$.dwell_time_ms') AS dt,
         j ->> '$.user_id' AS user_id,
         j ->> '$.content_id' AS content_id,
         j ->> '$.event_type' AS event_type,
         j ->> '$.timestamp' AS ts_text,
         j ->> '$.dwell_time_ms' AS dwell_text
  FROM parsed
),
typed AS (
  SELECT *,
    CASE WHEN tt = 'VARCHAR'
          AND regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
         THEN date_trunc('millisecond', TRY_CAST(ts_text AS TIMESTAMPTZ)) END AS event_time,
    CASE WHEN dt IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(dwell_text AS INTEGER)
         WHEN dt = 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(dwell_text AS DOUBLE)) AS INTEGER)
         WHEN dt = 'VARCHAR' AND regexp_full_match(dwell_text, '[+-]?[0-9]+')
         THEN TRY_CAST(dwell_text AS INTEGER) END AS dwell_time_ms
  FROM fields
),
classified AS (
  SELECT *,
    CASE WHEN j IS NULL THEN 'malformed_json'
         WHEN jt <> 'OBJECT' THEN 'not_object'
         WHEN ut IS NULL OR ut = 'NULL' THEN 'missing_user_id'
         WHEN ut NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'bad_user_id'
         WHEN tt IS NULL OR tt = 'NULL' THEN 'missing_timestamp'
         WHEN event_time IS NULL THEN 'bad_timestamp'
         WHEN dt IS NOT NULL AND dt <> 'NULL' AND dwell_time_ms IS NULL THEN 'bad_dwell'
    END AS reason
  FROM typed
),
events AS (
  SELECT seq, arrived_at, user_id, content_id, event_type, dwell_time_ms, event_time
  FROM classified WHERE reason IS NULL
)
"""

_DECODED_METADATA = r"""
cmsg AS (
  SELECT seq, min(arrived_at) AS arrived_at, min(payload) AS payload
  FROM content_changelog GROUP BY seq
),
cparsed AS (
  SELECT seq, arrived_at, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS j
  FROM cmsg
),
metadata AS (
  SELECT seq, arrived_at,
         j ->> '$.content_id' AS content_id,
         j ->> '$.category' AS category,
         j ->> '$.creator_id' AS creator_id
  FROM cparsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT' AND json_type(j, '$.content_id') = 'VARCHAR'
),
history AS (
  SELECT seq, content_id, category, creator_id, arrived_at AS valid_from,
         lead(arrived_at) OVER (PARTITION BY content_id ORDER BY arrived_at, seq) AS valid_to
  FROM metadata
),
enriched AS (
  SELECT e.*, coalesce(h.category, 'Unknown') AS category
  FROM events e
  LEFT JOIN history h
    ON e.content_id = h.content_id AND h.valid_from <= e.arrived_at
   AND (h.valid_to IS NULL OR e.arrived_at < h.valid_to)
)
"""

_AUDIT = r"""
audit AS (
  SELECT *,
         max(event_time) OVER (ORDER BY arrived_at, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 30001 MILLISECOND AS watermark
  FROM events
),
flagged AS (
  SELECT *, coalesce(event_time < watermark, false) AS is_late,
         to_timestamp((floor(epoch_ms(event_time) / 3600000) + 1) * 3600) AS hour_end
  FROM audit
)
"""

VALID_EVENTS_SQL = f"WITH {_DECODED_EVENTS} SELECT * FROM events"

REJECTED_EVENTS_SQL = (
    f"WITH {_DECODED_EVENTS} "
    "SELECT seq, arrived_at, payload, reason FROM classified WHERE reason IS NOT NULL"
)

USER_HOURLY_FEATURES_SQL = f"""
WITH {_DECODED_EVENTS},
b AS (
  SELECT *, to_timestamp(floor(epoch_ms(event_time) / 3600000) * 3600) AS window_start FROM events
)
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS event_count,
       count(*) FILTER (WHERE lower(event_type) = 'click') AS click_count,
       (count(*) FILTER (WHERE lower(event_type) = 'click'))::DOUBLE / count(*) AS click_rate,
       coalesce(sum(dwell_time_ms), 0)::DOUBLE / count(*) AS avg_dwell_time
FROM b GROUP BY user_id, window_start
"""

CONTENT_ENGAGEMENT_SQL = f"""
WITH {_DECODED_EVENTS},
pairs AS (
  SELECT e.*, to_timestamp((floor(epoch_ms(event_time) / 300000) - k) * 300) AS window_start
  FROM events e, (VALUES (0), (1), (2)) AS offsets(k)
  WHERE content_id IS NOT NULL
)
SELECT content_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS event_count,
       count(*) FILTER (WHERE lower(event_type) = 'view') AS view_count,
       count(*) FILTER (WHERE lower(event_type) IN ('like', 'share')) AS like_share_count,
       CASE WHEN count(*) FILTER (WHERE lower(event_type) = 'view') = 0 THEN 0.0
            ELSE (count(*) FILTER (WHERE lower(event_type) IN ('like', 'share')))::DOUBLE
                 / count(*) FILTER (WHERE lower(event_type) = 'view') END AS engagement_rate
FROM pairs GROUP BY content_id, window_start
"""

ENRICHED_EVENTS_SQL = f"""
WITH {_DECODED_EVENTS}, {_DECODED_METADATA}
SELECT seq, arrived_at, event_time, user_id, content_id, event_type, dwell_time_ms, category
FROM enriched
"""

CATEGORY_AFFINITY_SQL = f"""
WITH {_DECODED_EVENTS}, {_DECODED_METADATA},
b AS (
  SELECT *, to_timestamp(floor(epoch_ms(event_time) / 3600000) * 3600) AS window_start FROM enriched
)
SELECT user_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, category,
       count(*) AS event_count
FROM b GROUP BY user_id, window_start, category
"""

LATE_EVENT_AUDIT_SQL = f"""
WITH {_DECODED_EVENTS}, {_AUDIT}
SELECT seq, arrived_at, event_time, watermark, is_late,
       sum(is_late::BIGINT) OVER (ORDER BY arrived_at, seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS late_count
FROM flagged
"""

DROPPED_HOURLY_EVENTS_SQL = f"""
WITH {_DECODED_EVENTS}, {_AUDIT}
SELECT seq, user_id, content_id, event_time, hour_end AS window_end, watermark
FROM flagged
WHERE watermark IS NOT NULL AND hour_end - INTERVAL 1 MILLISECOND <= watermark
"""

USER_FEATURES_AFTER_DROPS_SQL = f"""
WITH {_DECODED_EVENTS}, {_AUDIT},
kept AS (
  SELECT * FROM flagged
  WHERE NOT (watermark IS NOT NULL AND hour_end - INTERVAL 1 MILLISECOND <= watermark)
)
SELECT user_id, hour_end - INTERVAL 1 HOUR AS window_start, hour_end AS window_end,
       count(*) AS event_count,
       count(*) FILTER (WHERE lower(event_type) = 'click') AS click_count,
       (count(*) FILTER (WHERE lower(event_type) = 'click'))::DOUBLE / count(*) AS click_rate,
       coalesce(sum(dwell_time_ms), 0)::DOUBLE / count(*) AS avg_dwell_time
FROM kept GROUP BY user_id, hour_end
"""

_DECODED_FEATURE_RECORDS = r"""
fmsg AS (
  SELECT seq, min(arrived_at) AS arrived_at, min(payload) AS payload
  FROM feature_records GROUP BY seq
),
fparsed AS (
  SELECT seq, arrived_at,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN payload::JSON END AS j
  FROM fmsg
),
records AS (
  SELECT seq, arrived_at,
         j ->> '$.entity_id' AS entity_id,
         j ->> '$.feature_name' AS feature_name,
         CASE WHEN json_type(j, '$.feature_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN (j ->> '$.feature_value')::DOUBLE END AS value_double,
         CASE WHEN json_type(j, '$.computed_at') = 'VARCHAR'
               AND regexp_full_match(j ->> '$.computed_at',
                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
              THEN date_trunc('millisecond', TRY_CAST(j ->> '$.computed_at' AS TIMESTAMPTZ))
         END AS computed_at
  FROM fparsed
  WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
    AND json_type(j, '$.entity_id') = 'VARCHAR' AND length(j ->> '$.entity_id') >= 1
    AND json_type(j, '$.feature_name') = 'VARCHAR' AND length(j ->> '$.feature_name') >= 1
)
"""

FEATURE_STORE_KEYS_SQL = f"""
WITH {_DECODED_FEATURE_RECORDS}
SELECT entity_id, feature_name, value_double, computed_at
FROM records
QUALIFY row_number() OVER (PARTITION BY entity_id, feature_name
                           ORDER BY computed_at DESC NULLS LAST, arrived_at DESC, seq DESC) = 1
"""

FEATURE_UPDATE_COUNT_SQL = f"WITH {_DECODED_FEATURE_RECORDS} SELECT count(*) AS updates FROM records"

ACTIVE_ENTITIES_SQL = (
    f"WITH {_DECODED_FEATURE_RECORDS} SELECT count(DISTINCT entity_id) AS entities FROM records"
)

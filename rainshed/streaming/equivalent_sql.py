"""DuckDB SQL equivalents of this package's queries, used to compute expected results in tests."""

from rainshed.audits.equivalent_sql import NOTIFIED_OBJECTS, OBJECT_VERDICTS
from rainshed.operators.equivalent_sql import (
    TEMPERATURE_BAND,
    DISTINCT_FACT,
    IS_VALID,
    MEASURES,
    OBJECTS,
    OBSERVATION,
    READINGS,
    VALID_DOCUMENT_ROWS,
    VALID_READINGS,
    order_by_desc,
    latest,
)

STREAM_VALIDATE_OBJECTS = OBJECT_VERDICTS

STREAM_CURATE_UPSERT = f"""
SELECT bucket_name, {OBSERVATION}, {TEMPERATURE_BAND} FROM {latest(VALID_DOCUMENT_ROWS, "bucket_name, location_id, observed_at")}"""

STREAM_MATCH_NOTIFICATIONS = f"""
SELECT o.bucket_name, o.object_key, count(DISTINCT event_id) AS event_count, min(sent_at) AS first_sent_at
FROM {OBJECTS} AS o LEFT JOIN {NOTIFIED_OBJECTS} AS a ON a.bucket_name = o.bucket_name AND a.object_key = o.object_key
    AND sent_at BETWEEN last_modified AND last_modified + INTERVAL 300 SECOND
GROUP BY ALL"""

STREAM_QUALITY_HISTORY = f"""
SELECT ingested_at::DATE AS ingested_date, count(*) AS row_count, count(*) FILTER (NOT {IS_VALID}) AS invalid_count,
       min(observed_at) AS oldest_observed_at, invalid_count / row_count AS invalid_share
FROM {READINGS} GROUP BY ingested_date"""

STREAM_CURRENT_CONDITIONS = f"""
SELECT {OBSERVATION}, {TEMPERATURE_BAND}, count(*) OVER (PARTITION BY location_id) AS readings_seen
FROM {VALID_READINGS}
QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY {order_by_desc(f"observed_at, ingested_at, {MEASURES}")}) = 1"""

STREAM_SLIDING_WINDOWS = f"""
SELECT state, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS row_count,
       avg(temperature_c) AS avg_temperature_c, max(precipitation_mm) AS max_precipitation_mm
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, observed_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM {DISTINCT_FACT} JOIN locations USING (location_id))
GROUP BY ALL"""

STREAM_RAIN_SPELLS = f"""
WITH flagged AS (
    SELECT *,
        observed_at > lag(observed_at) OVER (PARTITION BY location_id ORDER BY observed_at) + INTERVAL 2 HOUR AS opens
    FROM {DISTINCT_FACT} WHERE precipitation_mm > 0)
SELECT location_id, min(observed_at) AS first_at, max(observed_at) AS last_at, count(*) AS rainy_hours,
       sum(precipitation_mm) AS precipitation_mm
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location_id ORDER BY observed_at) AS spell FROM flagged)
GROUP BY location_id, spell"""

"""DuckDB reference queries that the tests use to verify the results of this package."""

from rainshed.operators.equivalent_sql import (
    ARRAY_NAMES,
    DISTINCT_FACT,
    DOCUMENTS,
    FACT,
    IS_JSON,
    IS_VALID,
    MEASURES,
    READINGS,
    RESPONSES,
    VALID_DOCUMENT_ROWS,
    VALID_READINGS,
    utc_subquery,
    latest,
)

# DuckDB's url_decode rejects invalid UTF-8. This only handles the escapes %F5-%FF, bytes that never occur in UTF-8.
NOTIFIED_OBJECTS = rf"""(
    SELECT event_id, sent_at, position, record.s3.bucket.name AS bucket_name,
           url_decode(regexp_replace(replace(record.s3.object.key, '+', ' '), '(?i)%F[5-9A-F]', '%EF%BF%BD', 'g'))
               AS object_key
    FROM (SELECT event_id, sent_at, unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INT AS position
          FROM (SELECT DISTINCT * FROM {utc_subquery("storage_events", "sent_at")})))"""

OBJECT_VERDICTS = f"""
SELECT bucket_name, object_key,
       CASE WHEN object_key NOT LIKE 'raw/%.json' THEN 'bad_key' WHEN {IS_JSON} THEN 'ok' ELSE 'bad_json' END AS verdict
FROM raw_objects"""

VALIDATE_RAW_EVENTS = f"""
WITH judged AS (
    SELECT event_id, position, 's3://' || bucket_name || '/' || object_key AS address,
           CASE WHEN bucket_name IS NULL OR object_key IS NULL THEN 'bad_record'
                WHEN object_key NOT LIKE 'raw/%.json' THEN 'bad_key'
                ELSE coalesce(verdict, 'missing_object') END AS outcome
    FROM {NOTIFIED_OBJECTS} LEFT JOIN ({OBJECT_VERDICTS}) USING (bucket_name, object_key)),
failures AS (
    SELECT event_id, min(position) AS failed_position, arg_min(outcome, position) AS reason
    FROM judged WHERE outcome <> 'ok' GROUP BY ALL)
SELECT event_id, coalesce(reason, 'ok') AS status, failed_position,
       coalesce(list(address ORDER BY position) FILTER (position < coalesce(failed_position, position + 1)), [])
           AS checked
FROM (SELECT DISTINCT event_id FROM storage_events)
LEFT JOIN failures USING (event_id) LEFT JOIN judged USING (event_id)
GROUP BY event_id, reason, failed_position"""

_CALLS = f"""(
    SELECT *, CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_error'
                   WHEN doc IS NULL THEN 'bad_json' WHEN json_exists(doc, '$.hourly') THEN 'ok'
                   ELSE 'no_hourly' END AS outcome
    FROM {RESPONSES})"""
_OUTCOME_COUNTS = ", ".join(
    f"count(*) FILTER (outcome = '{outcome}') AS {outcome}_count"
    for outcome in ("ok", "timeout", "http_error", "bad_json", "no_hourly")
)

FETCH_OUTCOMES = f"""
SELECT start_date, end_date, {_OUTCOME_COUNTS}, count(DISTINCT location_id) AS location_count,
       count(DISTINCT location_id) - count(DISTINCT location_id) FILTER (outcome = 'ok') AS failed_locations
FROM {_CALLS} GROUP BY ALL"""

RETRY_OUTCOMES = f"""
SELECT attempt, count(*) AS call_count, {_OUTCOME_COUNTS}, avg((outcome = 'ok')::INT) AS ok_share
FROM {_CALLS} GROUP BY ALL"""

_MISSING_ARRAYS = ", ".join(
    f"CASE WHEN json_type(doc, '$.hourly') = 'OBJECT' AND json_type(doc, '$.hourly.{name}') IS DISTINCT FROM 'ARRAY' "
    f"THEN 'hourly.{name}' END"
    for name in ARRAY_NAMES
)

RAW_SCHEMA_VIOLATIONS = f"""
SELECT bucket_name, object_key, list_sort(list_distinct([
    CASE WHEN json_type(doc, '$._ingestion') IS DISTINCT FROM 'OBJECT' THEN '_ingestion' END,
    CASE WHEN json_type(doc, '$.hourly') IS DISTINCT FROM 'OBJECT' THEN 'hourly' END,
    {_MISSING_ARRAYS}])) AS missing_fields
FROM {DOCUMENTS} WHERE len(missing_fields) > 0"""

RAW_SCHEMA_DRIFT = f"""
WITH fields AS (
    SELECT *, unnest(json_keys(doc)) AS field_path FROM {DOCUMENTS}
    UNION ALL SELECT *, '_ingestion.' || unnest(json_keys(doc, '$._ingestion')) FROM {DOCUMENTS}
    UNION ALL SELECT *, 'hourly.' || unnest(json_keys(doc, '$.hourly')) FROM {DOCUMENTS}),
typed AS (SELECT *, json_type(doc, '$.' || field_path) AS found FROM fields)
SELECT bucket_name, field_path,
       CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN 'number'
            ELSE lower(found) END AS json_type,
       count(*) AS document_count, min(last_modified) AS first_seen, max(last_modified) AS last_seen
FROM typed GROUP BY ALL"""

_ARRAY_LENGTHS = ", ".join(
    f"coalesce(json_array_length(doc, '$.hourly.{name}'), 0)::INT"
    for name in ARRAY_NAMES
)

RAW_EXTRACT_AUDIT = f"""
WITH periods AS (
    SELECT *, doc->>'$._ingestion.start_date' AS start_text, doc->>'$._ingestion.end_date' AS end_text,
           try_cast(end_text AS DATE) - try_cast(start_text AS DATE) + 1 AS day_count
    FROM {DOCUMENTS})
SELECT bucket_name, object_key,
       object_key IS NOT DISTINCT FROM
           ('raw/weather/period=' || start_text || '_' || end_text || '/location_id=' || location_id || '/weather.json')
           AS key_matches,
       CASE WHEN day_count > 0 THEN (24 * day_count)::INT END AS expected_hours,
       least({_ARRAY_LENGTHS}) AS shortest_array, greatest({_ARRAY_LENGTHS}) AS longest_array,
       coalesce(shortest_array = expected_hours AND longest_array = expected_hours, false) AS is_complete
FROM periods"""

QUALITY_METRICS = f"""
SELECT count(*) AS row_count, count(*) FILTER (NOT {IS_VALID}) AS invalid_count,
       count(*) - count(DISTINCT (location_id, observed_at)) AS duplicate_count,
       row_count > 0 AND invalid_count = 0 AS passed
FROM hourly_readings"""

_CELLS = " UNION ALL ".join(
    f"SELECT location_id, '{column}' AS column_name, {column}::DOUBLE AS cell FROM hourly_readings"
    for column in f"latitude, longitude, {MEASURES}".split(", ")
)

QUALITY_RULES_REPORT = f"""
WITH violations AS (
    SELECT rule_name, count(*) - count(cell) AS nulls, count(cell) AS others, count(DISTINCT location_id) AS places
    FROM quality_rules JOIN ({_CELLS}) USING (column_name)
    WHERE (is_required AND cell IS NULL) OR cell < min_value OR cell > max_value GROUP BY ALL)
SELECT rule_name, column_name,
       list_contains(string_split('latitude, longitude, {MEASURES}', ', '), column_name) AS is_known,
       CASE WHEN is_known THEN coalesce(nulls, 0) END AS null_violations,
       CASE WHEN is_known THEN coalesce(others, 0) END AS range_violations,
       CASE WHEN is_known THEN coalesce(places, 0) END AS locations_affected
FROM quality_rules LEFT JOIN violations USING (rule_name)"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) - count(cell) AS null_count, count(cell) AS value_count,
               count(DISTINCT cell) AS distinct_count, min(cell) AS min_value, max(cell) AS max_value,
               avg(cell) AS mean_value, stddev_samp(cell) AS stddev_value, median(cell) AS median_value
        FROM (SELECT {column}::DOUBLE AS cell FROM hourly_readings)"""
    for column in MEASURES.split(", ")
)

READINGS_WITH_LOCATION = f"""
SELECT location_id, observed_at, temperature_c, ingested_at, l.city, l.state, l.latitude, l.longitude,
       (l.city, l.state, l.latitude, l.longitude) IS DISTINCT FROM (r.city, r.state, r.latitude, r.longitude)
           AS attributes_differ
FROM {READINGS} AS r JOIN locations AS l USING (location_id)"""

LOCATION_FRESHNESS = f"""
SELECT location_id, max(ingested_at) AS last_ingested_at, max(observed_at) AS last_observed_at,
       (epoch_us(TIMESTAMP '2025-02-06') - epoch_us(last_ingested_at)) // 1000000 AS age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'never' WHEN age_seconds > 86400 THEN 'stale' ELSE 'fresh' END AS status
FROM locations LEFT JOIN (FROM {READINGS} WHERE ingested_at <= TIMESTAMP '2025-02-06') USING (location_id)
GROUP BY location_id"""

ARRIVAL_DELAY_PROFILE = f"""
SELECT delay_days, count(*) AS key_count,
       sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS cumulative_share
FROM (SELECT (min(ingested_at)::DATE - observed_at::DATE)::INT AS delay_days FROM {READINGS}
      WHERE location_id IS NOT NULL AND observed_at IS NOT NULL AND ingested_at IS NOT NULL
      GROUP BY location_id, observed_at)
GROUP BY delay_days"""

SKEW_TOP_KEYS = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, location_id NULLS LAST))::INT AS rank_no, location_id,
       count(*) AS row_count, count(*) / sum(count(*)) OVER () AS share, share * count(*) OVER () AS times_mean
FROM hourly_readings GROUP BY location_id QUALIFY rank_no <= 5"""

HOT_KEY_TOTALS = """
SELECT location_id, count(*) AS row_count, count(DISTINCT observed_at) AS hour_count,
       count(DISTINCT ingested_at) AS fetch_count, min(temperature_c) AS min_temperature_c,
       max(temperature_c) AS max_temperature_c, avg(temperature_c) AS avg_temperature_c
FROM hourly_readings GROUP BY ALL"""

APPROX_HOT_KEYS = """
SELECT column_name, key_value, count(*) AS approx_rows
FROM (UNPIVOT (SELECT location_id, city, state FROM hourly_readings)
      ON COLUMNS(*) INTO NAME column_name VALUE key_value)
GROUP BY ALL HAVING count(*) >= (SELECT count(*) * 0.015::DOUBLE FROM hourly_readings)"""

DIMENSION_INTEGRITY = """
WITH counts AS (
    SELECT location_id, coalesce(d.n, 0) AS dimension_rows, coalesce(f.n, 0) AS fact_rows
    FROM (SELECT location_id, count(*) AS n FROM dim_location GROUP BY ALL) AS d
    FULL JOIN (SELECT location_id, count(*) AS n FROM fact_weather_hourly GROUP BY ALL) AS f USING (location_id))
SELECT 'duplicate_key' AS problem, * FROM counts WHERE dimension_rows > 1
UNION ALL SELECT 'orphan_fact', * FROM counts WHERE dimension_rows = 0
UNION ALL SELECT 'unused_dimension', * FROM counts WHERE fact_rows = 0"""

RECONCILE_LOAD = f"""
SELECT observed_at::DATE AS observed_date, count(*) FILTER (staged IS NULL) AS only_published,
       count(*) FILTER (published IS NULL) AS only_staged, count(*) FILTER (staged = published) AS equal_count,
       count(*) FILTER (staged <> published) AS different_count
FROM (SELECT location_id, observed_at, [{MEASURES}] AS published FROM {DISTINCT_FACT})
FULL JOIN (SELECT location_id, observed_at, [{MEASURES}] AS staged FROM {latest(VALID_READINGS)})
USING (location_id, observed_at)
GROUP BY ALL"""

RAW_FACT_COVERAGE = f"""
WITH raw AS (
    SELECT DISTINCT unnest([bucket_name, NULL]) AS bucket_name, location_id, observed_at FROM {VALID_DOCUMENT_ROWS}),
published AS (SELECT location_id, observed_at, 1 AS in_fact FROM {DISTINCT_FACT}),
fact_days AS (SELECT observed_at::DATE AS observed_date, count(*) AS hours FROM published GROUP BY ALL),
raw_days AS (
    SELECT bucket_name, observed_at::DATE AS observed_date, count(raw.location_id) AS raw_hours,
           count(raw.location_id) FILTER (in_fact = 1) AS shared
    FROM raw FULL JOIN published USING (location_id, observed_at) GROUP BY ALL)
SELECT bucket_name, observed_date, raw_hours, raw_hours - shared AS unpublished_hours,
       coalesce(hours, 0) - shared AS hours_without_raw
FROM raw_days LEFT JOIN fact_days USING (observed_date)"""

_HAS_ROWS = " AND ".join(
    f"json_type(doc, '$.hourly.{name}') = 'ARRAY'" for name in ARRAY_NAMES
)

UNSERVED_LOCATIONS = f"""
WITH calls AS (
    SELECT *, http_status = 200 AND json_exists(doc, '$.hourly') AND NOT json_exists(doc, '$._ingestion') AS usable,
           coalesce({_HAS_ROWS} AND greatest({_ARRAY_LENGTHS}) > 0, false) AS has_rows
    FROM {RESPONSES})
SELECT start_date, end_date, location_id,
       CASE WHEN count(response_id) = 0 THEN 'not_called' WHEN bool_or(usable) IS NOT TRUE THEN 'failed'
            ELSE 'no_rows' END AS reason,
       count(response_id) AS call_count, max(fetched_at) AS last_fetched_at,
       last(http_status ORDER BY fetched_at, response_id) AS last_http_status
FROM (SELECT * FROM (SELECT DISTINCT start_date, end_date FROM api_responses), (SELECT location_id FROM locations))
LEFT JOIN calls USING (start_date, end_date, location_id)
GROUP BY start_date, end_date, location_id
HAVING last(has_rows ORDER BY fetched_at, response_id) FILTER (usable) IS NOT TRUE"""

MISSING_HOUR_GAPS = f"""
SELECT location_id, earlier + INTERVAL 1 HOUR AS gap_start, present - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', earlier, present) - 1 AS missing_hours
FROM (SELECT *, lag(present) OVER (PARTITION BY location_id ORDER BY present) AS earlier
      FROM (SELECT DISTINCT location_id, date_trunc('hour', observed_at) AS present FROM {FACT}))
WHERE missing_hours > 0"""

REFETCH_PLAN = f"""
WITH incomplete AS (
    SELECT location_id, run_date, 24 - count(DISTINCT hour(observed_at)) AS absent
    FROM (SELECT location_id, DATE '2025-01-01' + unnest(range(31))::INT AS run_date FROM locations)
    LEFT JOIN (SELECT *, observed_at::DATE AS run_date FROM {FACT}) USING (location_id, run_date)
    GROUP BY ALL HAVING absent > 0)
SELECT location_id, min(run_date) AS start_date, max(run_date) AS end_date, sum(absent)::BIGINT AS missing_hours
FROM (SELECT *, day(run_date) - row_number() OVER (PARTITION BY location_id ORDER BY run_date) AS run FROM incomplete)
GROUP BY location_id, run"""

DAY_PRESENCE_CHECK = """
WITH counts AS (
    SELECT run_date,
           (SELECT count(*) FROM raw_objects WHERE bucket_name = 'lake_main'
            AND object_key GLOB strftime(run_date, 'raw/weather/period=%Y-%m-%d_%Y-%m-%d/*/weather.json')) AS raw_count,
           (SELECT count(*) FROM lake_files WHERE object_key
            GLOB strftime(run_date, 'curated/fact_weather_hourly/year=%Y/month=%-m/day=%-d/*.parquet')) AS curated_count
    FROM (SELECT DATE '2025-01-01' + n::INT AS run_date FROM range(35) AS days(n)))
SELECT *, CASE WHEN raw_count = 0 AND curated_count = 0 THEN 'missing_both' WHEN raw_count = 0 THEN 'missing_raw'
               WHEN curated_count = 0 THEN 'missing_curated' ELSE 'ok' END AS status
FROM counts"""

_DATED_FILES = rf"""(
    SELECT *, try_cast(parts.y || '-' || parts.m || '-' || parts.d AS DATE) AS partition_date
    FROM (SELECT *, regexp_extract(
              object_key,
              '^curated/fact_weather_hourly/year=([1-9]\d\d\d)/month=([1-9]\d?)/day=([1-9]\d?)/[^/._][^/]*\.parquet$',
              ['y', 'm', 'd']) AS parts
          FROM {utc_subquery("lake_files", "last_modified")}))"""

SMALL_FILES_REPORT = f"""
SELECT partition_date, count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes < 1048576) AS small_file_count, max(last_modified) AS last_modified,
       greatest(ceil(total_bytes / 134217728), 1)::BIGINT AS target_files, file_count > target_files AS needs_compaction
FROM {_DATED_FILES} WHERE partition_date IS NOT NULL GROUP BY partition_date"""

SCAN_BUDGET_CHECK = f"""
WITH files AS (
    SELECT size_bytes, strftime(partition_date, '%Y-%m') AS of_month, partition_date::TEXT AS of_day
    FROM {_DATED_FILES} WHERE partition_date IS NOT NULL),
scopes AS (
    SELECT coalesce(of_day, of_month, 'all') AS scope, count(*) AS file_count,
           coalesce(sum(size_bytes), 0)::BIGINT AS scan_bytes
    FROM files GROUP BY ROLLUP (of_month, of_day))
SELECT *, 100 * (max(scan_bytes) OVER () - scan_bytes) / nullif(max(scan_bytes) OVER (), 0) AS reduction_pct,
       scan_bytes <= 104857600 AS allowed
FROM scopes"""

EXPIRED_LAKE_FILES = """
SELECT object_key,
       CASE WHEN starts_with(object_key, 'query-results/') THEN 'query_result'
            WHEN contains(object_key, '/_temporary/') THEN 'abandoned_write' END AS kind,
       size_bytes, ((epoch_us(TIMESTAMP '2025-02-06') - epoch_us(last_modified)) // 86400000000)::INT AS age_days
FROM lake_files WHERE kind IS NOT NULL AND age_days >= 7"""

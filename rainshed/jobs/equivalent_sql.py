"""Equivalent DuckDB SQL for the queries in this package, used to compute expected results in tests."""

from rainshed.audits.equivalent_sql import OBJECT_VERDICTS
from rainshed.operators.equivalent_sql import (
    ATTRIBUTES,
    TEMPERATURE_BAND,
    DAY_PARTS,
    DISTINCT_FACT,
    DOCUMENT_ROWS,
    DOCUMENTS,
    FACT,
    IS_VALID,
    MEASURES,
    OBSERVATION,
    READINGS,
    RESPONSES,
    VALID_DOCUMENT_ROWS,
    VALID_READINGS,
    order_by_desc,
    hourly_rows_sql,
    latest,
)

_LANDED = f"""(
    SELECT format('raw/weather/period={{}}_{{}}/location_id={{}}/weather.json', start_date, end_date, location_id)
               AS object_key,
           location_id, {ATTRIBUTES}, start_date, end_date, fetched_at AS ingested_at, doc
    FROM {RESPONSES} JOIN locations USING (location_id)
    WHERE http_status = 200 AND json_exists(doc, '$.hourly') AND NOT json_exists(doc, '$._ingestion')
    QUALIFY row_number() OVER (
        PARTITION BY location_id, start_date, end_date ORDER BY fetched_at DESC, response_id DESC) = 1)"""

_VALIDATED_LATEST_ROWS = latest(
    f"(SELECT * FROM {DOCUMENT_ROWS} QUALIFY bool_and({IS_VALID}) OVER (PARTITION BY bucket_name))",
    "bucket_name, location_id, observed_at",
    ATTRIBUTES,
)

LAND_RAW_EXTRACTS = f"""
SELECT object_key, location_id, {ATTRIBUTES}, 'weather_archive' AS source, start_date, end_date,
       ingested_at AS fetched_at,
       CASE WHEN json_type(doc, '$.hourly.time') = 'ARRAY' THEN json_array_length(doc, '$.hourly.time')::INT END
           AS hour_count
FROM {_LANDED}"""

NORMALIZE_HOURLY = f"""
SELECT bucket_name, object_key, hour_index, location_id, {ATTRIBUTES}, observed_at, {MEASURES}, ingested_at, {TEMPERATURE_BAND}
FROM {DOCUMENT_ROWS}"""

DEDUP_LATEST = f"""
SELECT location_id, {ATTRIBUTES}, observed_at, {MEASURES}, ingested_at FROM {latest(READINGS, then=ATTRIBUTES)}"""

CURATE_FACT = f"SELECT bucket_name, {OBSERVATION}, {TEMPERATURE_BAND}, {DAY_PARTS} FROM {_VALIDATED_LATEST_ROWS}"

CURATE_DIMENSION = f"SELECT DISTINCT bucket_name, location_id, {ATTRIBUTES} FROM {_VALIDATED_LATEST_ROWS}"

CURATE_QUALITY_REPORT = f"""
WITH of_documents AS (SELECT bucket_name, count(*) AS documents FROM {DOCUMENTS} GROUP BY ALL),
of_rows AS (
    SELECT bucket_name, count(DISTINCT object_key) AS fruitful, count(*) AS n,
           count(*) FILTER (NOT {IS_VALID}) AS invalid, count(DISTINCT (location_id, observed_at)) AS keys
    FROM {DOCUMENT_ROWS} GROUP BY ALL)
SELECT bucket_name, CASE WHEN n IS NULL THEN 'empty' WHEN invalid > 0 THEN 'rejected' ELSE 'published' END AS status,
       documents AS document_count, documents - coalesce(fruitful, 0) AS documents_without_rows,
       coalesce(n, 0) AS row_count, coalesce(invalid, 0) AS invalid_count, coalesce(n - keys, 0) AS duplicate_count,
       CASE WHEN invalid = 0 THEN keys END AS output_row_count
FROM of_documents LEFT JOIN of_rows USING (bucket_name)"""

CURATE_WITH_QUARANTINE = f"""
WITH seen AS (
    SELECT bucket_name, object_key, count(*) AS n, count(*) FILTER (NOT {IS_VALID}) AS invalid
    FROM {DOCUMENT_ROWS} GROUP BY ALL),
won AS (
    SELECT bucket_name, object_key, count(*) AS winners
    FROM {latest(VALID_DOCUMENT_ROWS, "bucket_name, location_id, observed_at", "object_key")} GROUP BY ALL)
SELECT bucket_name, object_key, coalesce(n, 0) AS row_count, coalesce(invalid, 0) AS quarantined_count,
       coalesce(n - invalid, 0) - coalesce(winners, 0) AS superseded_count, coalesce(winners, 0) AS published_count
FROM {DOCUMENTS} LEFT JOIN seen USING (bucket_name, object_key) LEFT JOIN won USING (bucket_name, object_key)"""

_NULL_RULES = ", ".join(
    f"CASE WHEN {column} IS NULL THEN 'null_{column}' END"
    for column in f"location_id, observed_at, {MEASURES}".split(", ")
)

QUARANTINE_SPLIT = f"""
SELECT location_id, {ATTRIBUTES}, observed_at, {MEASURES}, ingested_at, list_sort(list_distinct([
    {_NULL_RULES},
    CASE WHEN humidity_pct NOT BETWEEN 0 AND 100 THEN 'humidity_range' END,
    CASE WHEN weather_code NOT BETWEEN 0 AND 99 THEN 'code_range' END,
    CASE WHEN precipitation_mm < 0 THEN 'negative_precipitation' END,
    CASE WHEN wind_speed_kmh < 0 THEN 'negative_wind' END])) AS failed_rules
FROM {READINGS} WHERE NOT {IS_VALID}"""

REGISTER_CATALOG_TABLES = f"""
SELECT 'fact_weather_hourly' AS table_name, strftime(observed_at, 'year=%Y/month=%-m/day=%-d') AS partition_spec,
       count(*) AS row_count, count(DISTINCT location_id) AS location_count
FROM {FACT} GROUP BY ALL
UNION ALL
SELECT 'dim_location', '', count(*), count(DISTINCT location_id) FROM dim_location"""

DAILY_RUN = f"""
WITH landed AS (
    SELECT object_key, location_id, ingested_at, doc FROM {_LANDED}
    WHERE start_date = DATE '2025-01-15' AND end_date = start_date),
raw_area AS (
    FROM landed UNION ALL
    SELECT object_key, location_id, ingested_at, doc FROM {DOCUMENTS} ANTI JOIN landed USING (object_key)
    WHERE bucket_name = 'lake_main'),
parsed AS {hourly_rows_sql("raw_area")}
SELECT observed_at::DATE AS observed_date, count(DISTINCT (location_id, observed_at)) AS row_count,
       count(DISTINCT location_id) AS location_count, max(ingested_at) AS last_ingested_at
FROM parsed
WHERE (SELECT bool_and({IS_VALID}) AND bool_or(observed_at::DATE = DATE '2025-01-15') FROM parsed)
  AND EXISTS (FROM raw_area WHERE object_key GLOB 'raw/weather/period=2025-01-15_2025-01-15/*/weather.json')
GROUP BY ALL"""

PERIOD_LOAD_TO_REPORT = f"""
WITH landed AS (FROM {_LANDED} WHERE start_date = DATE '2025-01-01' AND end_date = DATE '2025-01-31'),
parsed AS {hourly_rows_sql("landed")},
sums AS (
    SELECT city, count(*) AS n, sum(temperature_c::DECIMAL(18, 6)) AS degrees,
           sum(precipitation_mm::DECIMAL(18, 6)) AS rain
    FROM {latest("parsed")}
    WHERE date_trunc('month', observed_at) = DATE '2025-01-01' AND (SELECT bool_and({IS_VALID}) FROM parsed)
    GROUP BY ALL)
SELECT city, round((degrees / n)::DECIMAL(24, 11), 1)::DOUBLE AS avg_temperature_c,
       round(rain, 1)::DOUBLE AS precipitation_mm
FROM sums"""

DAILY_BACKFILL = f"""
WITH landed AS (SELECT *, start_date AS run_date FROM {_LANDED} WHERE start_date = end_date),
of_documents AS (SELECT run_date, count(*) AS documents FROM landed GROUP BY ALL),
of_rows AS (
    SELECT run_date, count(*) AS n, count(*) FILTER (NOT {IS_VALID}) AS invalid,
           count(DISTINCT (location_id, observed_at)) FILTER (observed_at::DATE = run_date) AS keys
    FROM {hourly_rows_sql("landed")} GROUP BY ALL)
SELECT run_date,
       CASE WHEN documents IS NULL THEN 'no_raw' WHEN n IS NULL THEN 'empty'
            WHEN invalid > 0 THEN 'rejected' ELSE 'published' END AS status,
       coalesce(documents, 0) AS document_count, coalesce(n, 0) AS row_count, coalesce(invalid, 0) AS invalid_count,
       CASE WHEN invalid = 0 THEN keys ELSE 0 END AS output_row_count
FROM (SELECT DATE '2025-01-01' + n::INT AS run_date FROM range(31) AS days(n))
LEFT JOIN of_documents USING (run_date) LEFT JOIN of_rows USING (run_date)"""

OVERWRITE_TOUCHED_DAYS = f"""
WITH batch AS (SELECT {OBSERVATION} FROM {latest(VALID_READINGS)})
SELECT *, {TEMPERATURE_BAND}, {DAY_PARTS} FROM (
    FROM batch UNION ALL
    SELECT {OBSERVATION} FROM {FACT} WHERE observed_at::DATE NOT IN (SELECT observed_at::DATE FROM batch))"""

MERGE_LATEST = f"""
WITH stored AS (SELECT {OBSERVATION} FROM {DISTINCT_FACT}),
newer AS (
    SELECT batch.*, CASE WHEN stored.location_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM (SELECT {OBSERVATION} FROM {latest(VALID_READINGS)}) AS batch
    LEFT JOIN stored ON stored.location_id = batch.location_id AND stored.observed_at = batch.observed_at
    WHERE stored.location_id IS NULL OR batch.ingested_at > coalesce(stored.ingested_at, '-infinity'))
FROM newer UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN newer USING (location_id, observed_at)"""

UPSERT_DIMENSION = f"""
WITH winners AS (
    SELECT location_id, {ATTRIBUTES} FROM (
        SELECT location_id, {ATTRIBUTES}, ingested_at, true AS is_read FROM {READINGS} WHERE location_id IS NOT NULL
        UNION ALL SELECT location_id, {ATTRIBUTES}, NULL, false FROM dim_location)
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY {order_by_desc(f"is_read, ingested_at, {ATTRIBUTES}")}) = 1)
SELECT *, 'unchanged' AS action FROM (FROM winners INTERSECT FROM dim_location)
UNION ALL
SELECT *, CASE WHEN location_id IN (SELECT location_id FROM dim_location) THEN 'updated' ELSE 'inserted' END
FROM (FROM winners EXCEPT FROM dim_location)"""

INCREMENTAL_RAW_LOAD = f"""
WITH loaded AS (
    SELECT *, CASE WHEN last_modified < '2025-01-16' THEN 1
                   WHEN last_modified < '2025-01-25' THEN 2 ELSE 3 END AS run_no
    FROM {DOCUMENTS}),
parsed AS (SELECT *, {IS_VALID} AS is_valid FROM {hourly_rows_sql("loaded")}),
of_rows AS (
    SELECT bucket_name, run_no, count(*) FILTER (NOT is_valid) AS invalid,
           count(DISTINCT (location_id, observed_at)) FILTER (is_valid) AS touched,
           count(DISTINCT (location_id, observed_at)) FILTER (is_valid AND run_no = first_run) AS brought
    FROM (SELECT *, min(run_no) OVER (PARTITION BY bucket_name, location_id, observed_at, is_valid) AS first_run
          FROM parsed)
    GROUP BY ALL)
SELECT bucket_name, run_no, document_count, coalesce(invalid, 0) AS invalid_count,
       coalesce(touched, 0) AS touched_keys, coalesce(brought, 0) AS new_keys,
       (sum(coalesce(brought, 0)) OVER (PARTITION BY bucket_name ORDER BY run_no))::BIGINT AS fact_rows
FROM (SELECT bucket_name, run_no, count(*) AS document_count FROM loaded GROUP BY ALL)
LEFT JOIN of_rows USING (bucket_name, run_no)"""

VALIDATE_LANDED_FILES = f"""
SELECT 1 AS pass_no, bucket_name, object_key, verdict FROM ({OBJECT_VERDICTS})
UNION ALL SELECT 2, 'lake_main', object_key, 'ok' FROM {_LANDED}"""

_LOADS = latest(
    f"(SELECT *, if(ingested_at < TIMESTAMP '2025-02-01', 2, 3) AS load_no FROM {VALID_READINGS})",
    "load_no, location_id, observed_at",
)

ROLL_BACK_LOAD = f"""
WITH loads AS (SELECT 1 AS load_no, {OBSERVATION} FROM {FACT} UNION ALL SELECT load_no, {OBSERVATION} FROM {_LOADS}),
versions AS (
    SELECT *, observed_at::DATE AS observed_date
    FROM loads JOIN (VALUES (1, 1), (2, 2), (3, 3), (4, 2)) AS v(version_no, last_load) ON load_no <= last_load
    QUALIFY load_no = max(load_no) OVER (PARTITION BY version_no, observed_date))
SELECT version_no, observed_date, count(*) AS row_count, count(DISTINCT location_id) AS location_count,
       avg(temperature_c) AS avg_temperature_c, max(ingested_at) AS last_ingested_at
FROM versions GROUP BY ALL"""

BACKFILL_NEW_MEASURE = f"""
WITH offers AS (
    SELECT location_id, ingested_at AS fetched_at,
           try_cast(unnest(doc->>'$.hourly.time[*]') AS TIMESTAMP) AS observed_at,
           try_cast(trunc(try_cast(unnest(doc->>'$.hourly.cloud_cover[*]') AS DOUBLE)) AS INT) AS cloud_cover
    FROM {DOCUMENTS}),
winners AS (
    SELECT * FROM offers WHERE cloud_cover IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, observed_at ORDER BY {order_by_desc("fetched_at, cloud_cover")}) = 1)
SELECT {OBSERVATION}, cloud_cover FROM {FACT} LEFT JOIN winners USING (location_id, observed_at)"""

EXPORT_FLAT_CSV = f"""
SELECT location_id, {ATTRIBUTES}, observed_at, {MEASURES}, ingested_at
FROM {DISTINCT_FACT} LEFT JOIN locations USING (location_id)"""

"""DuckDB SQL equivalents of this package's queries, used to compute expected results in tests."""

from rainshed.operators.equivalent_sql import (
    ATTRIBUTES,
    DISTINCT_FACT,
    FACT,
    MEASURES,
    OBSERVATION,
    READINGS,
    VALID_READINGS,
    order_by_desc,
    latest,
)

_MEAN_TEMPERATURE = "(sum(temperature_c::DECIMAL(18, 6)) / count(*))::DECIMAL(24, 11)"
_TOTAL_RAIN = "round(sum(precipitation_mm::DECIMAL(18, 6)), 1)::DOUBLE"
_TIMESTAMPED_READINGS = f"(FROM {VALID_READINGS} WHERE ingested_at IS NOT NULL)"

TEMPERATURE_ALL_PERIODS = f"""
SELECT count(*) AS rows_all_periods, round({_MEAN_TEMPERATURE}, 2)::DOUBLE AS avg_temperature_c FROM {FACT}"""

TEMPERATURE_ONE_DAY = f"""
SELECT count(*) AS rows_one_day, round({_MEAN_TEMPERATURE}, 2)::DOUBLE AS avg_temperature_c
FROM {FACT} WHERE observed_at::DATE = DATE '2025-01-15'"""

CITY_MONTH_SUMMARY = f"""
SELECT city, round({_MEAN_TEMPERATURE}, 1)::DOUBLE AS avg_temperature_c, {_TOTAL_RAIN} AS precipitation_mm
FROM {FACT} JOIN dim_location USING (location_id)
WHERE date_trunc('month', observed_at) = DATE '2025-01-01' GROUP BY city"""

DUPLICATE_KEY_CHECK = f"""
SELECT location_id, observed_at, count(*) AS occurrences FROM {FACT} GROUP BY ALL HAVING occurrences > 1"""

DAILY_LOCATION_SUMMARY = f"""
SELECT location_id, observed_at::DATE AS observed_date, count(*) AS hour_count,
       min(temperature_c) AS min_temperature_c, max(temperature_c) AS max_temperature_c,
       avg(temperature_c) AS avg_temperature_c, avg(humidity_pct) AS avg_humidity_pct,
       sum(precipitation_mm) AS precipitation_mm, max(wind_speed_kmh) AS max_wind_speed_kmh,
       first(observed_at ORDER BY temperature_c DESC, observed_at) AS warmest_at,
       first(weather_code ORDER BY frequency DESC, weather_code DESC) AS prevailing_code
FROM (SELECT *, count(*) OVER (PARTITION BY location_id, observed_at::DATE, weather_code) AS frequency
      FROM {DISTINCT_FACT})
GROUP BY ALL"""

STATE_CITY_ROLLUP = f"""
SELECT strftime(observed_at, '%Y-%m') AS observed_month,
       CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level, state, city,
       count(DISTINCT location_id) AS location_count, count(*) AS hour_count,
       avg(temperature_c) AS avg_temperature_c, sum(precipitation_mm) AS precipitation_mm
FROM {DISTINCT_FACT} LEFT JOIN locations USING (location_id) GROUP BY observed_month, ROLLUP (state, city)"""

BAND_HOURS_BY_MONTH = f"""
SELECT location_id, year(observed_at)::INT AS "year", month(observed_at)::INT AS "month",
       count(*) FILTER (temperature_c < 15) AS cold_hours,
       count(*) FILTER (temperature_c >= 15 AND temperature_c < 25) AS mild_hours,
       count(*) FILTER (temperature_c >= 25) AS hot_hours
FROM {DISTINCT_FACT} GROUP BY ALL"""

WETTEST_LOCATIONS_PER_DAY = f"""
SELECT observed_date, (row_number() OVER (PARTITION BY observed_date ORDER BY rain DESC, location_id))::INT AS rank_no,
       location_id, city, rain AS precipitation_mm
FROM (SELECT location_id, observed_at::DATE AS observed_date, {_TOTAL_RAIN} AS rain FROM {DISTINCT_FACT} GROUP BY ALL)
LEFT JOIN locations USING (location_id) WHERE rain > 0 QUALIFY rank_no <= 5"""

ROLLING_DAY_WEATHER = f"""
SELECT own.location_id, own.observed_at, count(*) AS hours_in_span, avg(past.temperature_c) AS avg_temperature_c,
       sum(past.precipitation_mm) AS precipitation_mm, own.temperature_c - day_ago.temperature_c AS change_24h_c
FROM {DISTINCT_FACT} AS own
JOIN {DISTINCT_FACT} AS past ON past.location_id = own.location_id
    AND past.observed_at > own.observed_at - INTERVAL 24 HOUR AND past.observed_at <= own.observed_at
LEFT JOIN {DISTINCT_FACT} AS day_ago ON day_ago.location_id = own.location_id
    AND day_ago.observed_at = own.observed_at - INTERVAL 24 HOUR
GROUP BY ALL"""

HOT_SPELLS = f"""
WITH hot_days AS (
    SELECT location_id, observed_at::DATE AS hot_day, count(*) FILTER (temperature_c >= 25) AS n,
           max(temperature_c) AS peak
    FROM {DISTINCT_FACT} GROUP BY ALL HAVING n >= 6)
SELECT location_id, min(hot_day) AS start_date, max(hot_day) AS end_date, count(*)::INT AS day_count,
       sum(n)::BIGINT AS hot_hours, max(peak) AS max_temperature_c
FROM (SELECT *, hot_day - (row_number() OVER (PARTITION BY location_id ORDER BY hot_day))::INT AS run FROM hot_days)
GROUP BY location_id, run HAVING count(*) >= 3"""

FILL_MISSING_HOURS = f"""
WITH observed AS (
    SELECT location_id, observed_at, temperature_c, wind_speed_kmh, weather_code, precipitation_mm
    FROM {DISTINCT_FACT}),
between_rows AS (
    SELECT *, date_trunc('hour', observed_at) + to_hours(unnest(range(1, 7))) AS filled_at
    FROM (SELECT *, lead(observed) OVER (PARTITION BY location_id ORDER BY observed_at) AS later FROM observed)
    WHERE later.observed_at <= observed_at + INTERVAL 6 HOUR)
SELECT *, false AS is_filled FROM observed
UNION ALL
SELECT location_id, filled_at, temperature_c + (later.temperature_c - temperature_c) * progress,
       wind_speed_kmh + (later.wind_speed_kmh - wind_speed_kmh) * progress, weather_code, NULL, true
FROM (SELECT *, epoch(filled_at - observed_at) / epoch(later.observed_at - observed_at) AS progress FROM between_rows)
WHERE filled_at < later.observed_at"""

DIMENSION_HISTORY = f"""
WITH fetches AS (
    SELECT location_id, ingested_at, {ATTRIBUTES} FROM {READINGS}
    WHERE location_id IS NOT NULL AND ingested_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, ingested_at ORDER BY {order_by_desc(ATTRIBUTES)}) = 1),
flagged AS (
    SELECT *, ({ATTRIBUTES}) IS DISTINCT FROM
              lag(({ATTRIBUTES})) OVER (PARTITION BY location_id ORDER BY ingested_at) AS opens
    FROM fetches),
numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY location_id ORDER BY ingested_at))::INT AS version_no FROM flagged)
SELECT location_id, version_no, {ATTRIBUTES}, min(ingested_at) AS valid_from,
       lead(min(ingested_at)) OVER (PARTITION BY location_id ORDER BY version_no) AS valid_to, count(*) AS fetch_count
FROM numbered GROUP BY location_id, version_no, {ATTRIBUTES}"""

FACT_AS_OF = f"""
SELECT {OBSERVATION}, [{MEASURES}] <> known_now AS revised_since
FROM {latest(f"(FROM {_TIMESTAMPED_READINGS} WHERE ingested_at <= TIMESTAMP '2025-02-01')")}
JOIN (SELECT location_id, observed_at, [{MEASURES}] AS known_now FROM {latest(_TIMESTAMPED_READINGS)})
USING (location_id, observed_at)"""

_CHANGED_MEASURES = ", ".join(
    f"CASE WHEN {name} <> lag({name}) OVER fetches THEN '{name}' END"
    for name in MEASURES.split(", ")
)

READING_REVISIONS = f"""
FROM (
    SELECT location_id, observed_at, ingested_at, lag(ingested_at) OVER fetches AS previous_ingested_at,
           temperature_c, lag(temperature_c) OVER fetches AS previous_temperature_c,
           list_filter([{_CHANGED_MEASURES}], lambda name: name IS NOT NULL) AS changed_columns
    FROM {latest(_TIMESTAMPED_READINGS, "location_id, observed_at, ingested_at")}
    WINDOW fetches AS (PARTITION BY location_id, observed_at ORDER BY ingested_at))
WHERE len(changed_columns) > 0"""

TEMPERATURE_OUTLIERS = f"""
WITH centred AS (
    SELECT *, count(*) OVER own AS n, quantile_disc(temperature_c::DECIMAL(18, 6), 0.5) OVER own AS centre
    FROM {DISTINCT_FACT} WINDOW own AS (PARTITION BY location_id)),
spread AS (
    SELECT *, abs(temperature_c::DECIMAL(18, 6) - centre) AS distance,
           quantile_disc(distance, 0.5) OVER (PARTITION BY location_id) AS usual
    FROM centred)
SELECT location_id, observed_at, temperature_c, centre::DOUBLE AS median_c, usual::DOUBLE AS mad_c
FROM spread WHERE n >= 24 AND usual > 0 AND distance > 5 * usual"""

HOUR_OF_DAY_PROFILE = f"""
SELECT state, hour(observed_at)::INT AS hour_of_day, count(*) AS row_count, quantile_cont(temperature_c, 0.1) AS p10_c,
       quantile_cont(temperature_c, 0.5) AS p50_c, quantile_cont(temperature_c, 0.9) AS p90_c,
       avg((precipitation_mm > 0)::INT) AS rain_share
FROM {DISTINCT_FACT} JOIN locations USING (location_id) GROUP BY ALL"""

_VALID_LOCATIONS = "(FROM locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"
_DISTANCES = f"""(
    SELECT a.location_id, b.location_id AS neighbour_id,
           round(2 * 6371000 * asin(least(1, sqrt(
               pow(sin(radians(b.latitude - a.latitude) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::INT AS distance_m
    FROM {_VALID_LOCATIONS} AS a JOIN {_VALID_LOCATIONS} AS b ON b.latitude BETWEEN a.latitude - 0.25 AND a.latitude + 0.25
    WHERE a.location_id <> b.location_id)"""

NEAREST_LOCATIONS = f"""
SELECT location_id, (row_number() OVER (PARTITION BY location_id ORDER BY distance_m, neighbour_id))::INT AS rank_no,
       neighbour_id, distance_m
FROM {_DISTANCES} WHERE distance_m <= 25000 QUALIFY rank_no <= 3"""

LOCATION_GROUPS = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {_DISTANCES} WHERE distance_m <= 10000),
reached(origin, location_id) AS (
    SELECT location_id, location_id FROM {_VALID_LOCATIONS}
    UNION SELECT origin, neighbour_id FROM reached JOIN links USING (location_id))
SELECT location_id, min(origin) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""

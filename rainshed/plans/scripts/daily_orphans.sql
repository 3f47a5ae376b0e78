-- Per day: the fact's rows, those without a dimension row, and the mean temperature. It names no database.
-- The fact is reduced to one row per location and day before it meets the dimension.
WITH per_location AS (
  SELECT make_date(year, month, day) AS observed_date, location_id,
         count(*) AS hours, count(temperature_c) AS temperatures, sum(temperature_c) AS degrees
  FROM fact_weather_hourly
  GROUP BY year, month, day, location_id
)
SELECT observed_date, sum(hours) AS row_count, sum(if(is_known, 0, hours)) AS orphan_rows,
       try_divide(sum(degrees), sum(temperatures)) AS avg_temperature_c
FROM per_location LEFT JOIN (SELECT DISTINCT location_id, true AS is_known FROM dim_location) USING (location_id)
GROUP BY observed_date

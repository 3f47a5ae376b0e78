-- The standard questions to the registered star schema.

-- Size and mean temperature of the whole fact: one column of every partition.
SELECT count(*) AS rows_all_periods, round(avg(temperature_c), 2) AS avg_temperature_c
FROM ${DATABASE}.fact_weather_hourly;

-- The same for the report day: one column of one partition.
SELECT count(*) AS rows_one_day, round(avg(temperature_c), 2) AS avg_temperature_c
FROM ${DATABASE}.fact_weather_hourly
WHERE year = ${YEAR} AND month = ${MONTH} AND day = ${DAY};

-- Temperature and rain per city in the report month, warmest first.
-- The fact is reduced to one row per location before it meets the dimension.
WITH per_location AS (
  SELECT location_id, count(*) AS hours, sum(temperature_c) AS degrees, sum(precipitation_mm) AS rain
  FROM ${DATABASE}.fact_weather_hourly
  WHERE year = ${YEAR} AND month = ${MONTH}
  GROUP BY location_id
)
SELECT city, round(sum(degrees) / sum(hours), 1) AS avg_temperature_c, round(sum(rain), 1) AS precipitation_mm
FROM per_location JOIN ${DATABASE}.dim_location USING (location_id)
GROUP BY city
ORDER BY avg_temperature_c DESC, city;

-- Location hours that break the fact's grain. A sound fact has none.
-- Nearly every key is unique, so a location's day is one group with a counter for each of its hours.
-- An instant is told exactly by its UTC hour and by day_origin, which is what remains of it without those hours.
WITH hours AS (
  SELECT location_id, observed_at, coalesce(pmod(unix_seconds(observed_at) DIV 3600, 24), 0) AS hour
  FROM ${DATABASE}.fact_weather_hourly
), days AS (
  SELECT location_id, unix_micros(observed_at) - hour * 3600000000 AS day_origin,
         array(
           sum(int(hour = 0)), sum(int(hour = 1)), sum(int(hour = 2)), sum(int(hour = 3)),
           sum(int(hour = 4)), sum(int(hour = 5)), sum(int(hour = 6)), sum(int(hour = 7)),
           sum(int(hour = 8)), sum(int(hour = 9)), sum(int(hour = 10)), sum(int(hour = 11)),
           sum(int(hour = 12)), sum(int(hour = 13)), sum(int(hour = 14)), sum(int(hour = 15)),
           sum(int(hour = 16)), sum(int(hour = 17)), sum(int(hour = 18)), sum(int(hour = 19)),
           sum(int(hour = 20)), sum(int(hour = 21)), sum(int(hour = 22)), sum(int(hour = 23))
         ) AS counters
  FROM hours
  GROUP BY ALL
)
SELECT location_id, timestamp_micros(day_origin + hour * 3600000000) AS observed_at, occurrences
FROM days LATERAL VIEW posexplode(counters) AS hour, occurrences
WHERE array_max(counters) > 1 AND occurrences > 1;

-- Declares the curated folders below ${ROOT} as external tables of ${DATABASE}.
-- Dropping the tables leaves their files alone, and running the script again only adds new partitions.

CREATE TABLE IF NOT EXISTS ${DATABASE}.fact_weather_hourly (${FACT_COLUMNS})
USING PARQUET
PARTITIONED BY (year, month, day)
LOCATION '${ROOT}/curated/fact_weather_hourly';

CREATE TABLE IF NOT EXISTS ${DATABASE}.dim_location (${DIMENSION_COLUMNS})
USING PARQUET
LOCATION '${ROOT}/curated/dim_location';

ALTER TABLE ${DATABASE}.fact_weather_hourly RECOVER PARTITIONS;

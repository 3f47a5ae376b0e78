"""Data model for the lake: column groups, column types and curated table schemas."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = ("location_id", "observed_at")
ATTRIBUTES = ("city", "state", "latitude", "longitude")
MEASURES = (
    "temperature_c",
    "humidity_pct",
    "precipitation_mm",
    "weather_code",
    "wind_speed_kmh",
)
DAY_PARTS = ("year", "month", "day")
PERIOD = ("start_date", "end_date")
OBJECT_ID = ("bucket_name", "object_key")

# Deduplication keeps the most recently ingested reading per key. The measures break ties so that the
# result does not depend on input row order.
PRECEDENCE = ("ingested_at", *MEASURES)

# Maps source array names in a document's `hourly` object to target column names.
HOURLY_ARRAYS = {
    "time": "observed_at",
    "temperature_2m": "temperature_c",
    "relative_humidity_2m": "humidity_pct",
    "precipitation": "precipitation_mm",
    "weather_code": "weather_code",
    "wind_speed_10m": "wind_speed_kmh",
}

LOCATION_COLUMNS = ("location_id", *ATTRIBUTES)
READING_COLUMNS = (*LOCATION_COLUMNS, "observed_at", *MEASURES, "ingested_at")
OBSERVATION_COLUMNS = (*KEY, *MEASURES, "ingested_at")
FACT_COLUMNS = (*OBSERVATION_COLUMNS, "temperature_band", *DAY_PARTS)

FACT_TABLE = "fact_weather_hourly"
DIMENSION_TABLE = "dim_location"

_COLUMN_TYPES = {
    "bucket_name": StringType(),
    "object_key": StringType(),
    "last_modified": TimestampType(),
    "body": StringType(),
    "location_id": StringType(),
    "city": StringType(),
    "state": StringType(),
    "latitude": DoubleType(),
    "longitude": DoubleType(),
    "observed_at": TimestampType(),
    "temperature_c": DoubleType(),
    "humidity_pct": IntegerType(),
    "precipitation_mm": DoubleType(),
    "weather_code": IntegerType(),
    "wind_speed_kmh": DoubleType(),
    "ingested_at": TimestampType(),
    "temperature_band": StringType(),
    "year": IntegerType(),
    "month": IntegerType(),
    "day": IntegerType(),
    "hour_index": IntegerType(),
    "failed_rules": ArrayType(StringType()),
}


def build_schema(*names: str, **extra_columns: DataType) -> StructType:
    """Build a schema from the named model columns, followed by extra columns with the given types."""
    column_types = {name: _COLUMN_TYPES[name] for name in names} | extra_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )

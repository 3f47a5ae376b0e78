"""Columns derived from the weather measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from rainshed.functions.utc import day_partition_columns

# Inclusive lower bounds of the mild and hot bands, in degrees Celsius.
MILD_THRESHOLD_C = 15
HOT_THRESHOLD_C = 25
BANDS = ("cold", "mild", "hot")


def temperature_band() -> Column:
    """Classify ``temperature_c`` as cold, mild or hot. Null temperatures fall through to hot."""
    cold, mild, hot = BANDS
    celsius = col("temperature_c")
    return (
        when(celsius < MILD_THRESHOLD_C, cold)
        .when(celsius < HOT_THRESHOLD_C, mild)
        .otherwise(hot)
    )


def with_fact_columns(observations: DataFrame) -> DataFrame:
    """Add the fact table's derived columns: the temperature band and the day partition columns."""
    return observations.withColumns(
        {"temperature_band": temperature_band(), **day_partition_columns("observed_at")}
    )

"""UTC date filters for fact tables that use partition pruning or predicate pushdown."""

from calendar import monthrange
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_date

from rainshed.model import DAY_PARTS


def filter_date_range(
    fact_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the rows observed from ``start_date`` to ``end_date``, inclusive.

    A partitioned table is filtered on its partition columns, so files for other days are never opened.
    Otherwise, a range predicate on ``observed_at`` is pushed down to the Parquet row groups.
    """
    if not set(DAY_PARTS) <= set(fact_df.columns):
        start_ts, end_ts = (
            datetime.combine(day, time(), UTC)
            for day in (start_date, end_date + timedelta(1))
        )
        return fact_df.filter(
            (col("observed_at") >= start_ts) & (col("observed_at") < end_ts)
        )
    # A metastore evaluates only simple comparisons, so add equality filters for the leading parts both dates share.
    for partition_col in DAY_PARTS:
        if getattr(start_date, partition_col) != getattr(end_date, partition_col):
            return fact_df.filter(make_date(*DAY_PARTS).between(start_date, end_date))
        fact_df = fact_df.filter(
            col(partition_col) == getattr(start_date, partition_col)
        )
    return fact_df


def filter_day(fact_df: DataFrame, day: date) -> DataFrame:
    """Return the rows observed on ``day``."""
    return filter_date_range(fact_df, day, day)


def filter_month(fact_df: DataFrame, day: date) -> DataFrame:
    """Return the rows observed in the month containing ``day``."""
    return filter_date_range(
        fact_df, day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
    )

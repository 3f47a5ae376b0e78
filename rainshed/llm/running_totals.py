"""Compute running totals over a whole table without moving it to a single partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    struct,
)

from rainshed.llm.staging import Workspace


def with_exclusive_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_cols: Mapping[str, Column],
    workspace: Workspace,
) -> DataFrame:
    """Add a column for each entry in ``sum_cols`` with its sum over all preceding rows, ordered by ``order_by``.

    Rows are range-partitioned and staged. Each partition computes its own prefix sums, and only one total per
    partition goes through the global window.
    """
    partitioned = (
        df.withColumns(sum_cols)
        .repartitionByRange(*order_by)
        .withColumn("_range", spark_partition_id())
    )
    partitioned = workspace.stage(partitioned)

    def sum_preceding(window: Window, name: str) -> Column:
        return coalesce(
            F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
        )

    totals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    global_window = Window.partitionBy(lit(0)).orderBy("_range")
    offsets = totals.select(
        "_range",
        struct(
            *(sum_preceding(global_window, name).alias(name) for name in sum_cols)
        ).alias("_offset"),
    )
    partition_window = Window.partitionBy("_range").orderBy(*order_by)
    prefix_sums = {
        name: col("_offset")[name] + sum_preceding(partition_window, name)
        for name in sum_cols
    }
    return (
        partitioned.join(broadcast(offsets), "_range")
        .withColumns(prefix_sums)
        .drop("_range", "_offset")
    )

"""Sigma clipping: the mean and standard deviation of each group after iterative outlier removal.

Each pass removes values more than ``num_stddevs`` (at least one) population standard deviations from the
mean of the remaining values, until a pass removes nothing. Both implementations return, per key,
``kept_count``, ``removed_count``, the number of ``passes`` that removed values, ``mean`` and ``stddev``.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, greatest, least, sqrt, when
from pyspark.sql.types import StructType

from rainshed.operators.joins import join_lookup
from rainshed.sources.scratch import materialize

# The threshold is inclusive; this tolerance stops rounding errors from removing values exactly on it.
_MARGIN = 1 + 1e-10
_RESULT_SCHEMA = (
    "kept_count bigint, removed_count bigint, passes bigint, mean double, stddev double"
)


def _clip_lists(lists: pa.ListArray, num_stddevs: float) -> list[np.ndarray]:
    """Sigma-clip a batch of non-empty lists and return the result columns."""
    group_ids = pc.list_parent_indices(lists).to_numpy()
    values = lists.flatten().to_numpy()
    initial_counts = np.bincount(group_ids)
    passes = np.zeros_like(initial_counts)
    while True:
        counts = np.bincount(group_ids)
        # Shift by a value from the group so that constant groups get an exact mean and zero variance.
        origin = values[np.cumsum(counts) - 1]
        mean = origin + np.bincount(group_ids, values - origin[group_ids]) / counts
        abs_deviation = np.abs(values - mean[group_ids])
        stddev = np.sqrt(np.bincount(group_ids, abs_deviation**2) / counts)
        is_outlier = abs_deviation > stddev[group_ids] * (num_stddevs * _MARGIN)
        if not is_outlier.any():
            return [counts, initial_counts - counts, passes, mean, stddev]
        passes[np.unique(group_ids[is_outlier])] += 1
        group_ids = group_ids[~is_outlier]
        values = values[~is_outlier]


def clip_in_memory(df: DataFrame, key: str, num_stddevs: float) -> DataFrame:
    """Sigma-clip each group's ``value`` column in memory. Use only for groups known to be small."""

    def clip_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch[key], *_clip_lists(batch["values"], num_stddevs)],
                names=schema.names,
            )

    schema = StructType([df.schema[key], *StructType.fromDDL(_RESULT_SCHEMA)])
    return (
        df.groupBy(key)
        .agg(collect_list("value").alias("values"))
        .mapInArrow(clip_batches, schema)
    )


def clip_distributed(
    histogram_df: DataFrame, key: str, num_stddevs: float
) -> DataFrame:
    """Sigma-clip groups of any size, given a materialized histogram of each distinct ``value`` and its ``weight``.

    Each pass is a single aggregation, and a group carries only its range of retained values to the next.
    """
    value, weight = col("value"), col("weight")
    totals_df = histogram_df.groupBy(key).agg(
        F.sum(weight).alias("total"), F.sum(weight * value).alias("sum")
    )
    active_df = totals_df.selectExpr(
        key,
        "total",
        "-1L AS kept_before",
        "sum / total AS origin",
        "double('-inf') AS low",
        "double('inf') AS high",
    )

    offset = value - col("origin")
    mean_offset, mean_squared_offset = (
        F.sum(weight * term) / F.sum(weight) for term in (offset, offset * offset)
    )
    is_constant = F.min(value) == F.max(value)
    moments = (
        F.sum(weight).alias("kept_count"),
        when(is_constant, F.min(value))
        .otherwise(col("origin") + mean_offset)
        .alias("mean"),
        when(is_constant, 0.0)
        .otherwise(sqrt(F.abs(mean_squared_offset - mean_offset * mean_offset)))
        .alias("stddev"),
    )
    has_converged = col("kept_count") == col("kept_before")
    max_deviation = col("stddev") * (num_stddevs * _MARGIN)
    state_updates = {
        "kept_before": col("kept_count"),
        "origin": col("mean"),
        "low": greatest("low", col("mean") - max_deviation),
        "high": least("high", col("mean") + max_deviation),
    }

    converged_dfs = []
    # Start at -1 because neither the initial aggregation nor the final convergence check removes values.
    for passes in count(-1):
        inliers_df = join_lookup(histogram_df, active_df, [key]).filter(
            "value BETWEEN low AND high"
        )
        stats_df = materialize(inliers_df.groupBy(*active_df.columns).agg(*moments))
        converged_dfs.append(
            stats_df.filter(has_converged).selectExpr(
                key,
                "kept_count",
                "total - kept_count AS removed_count",
                f"{passes}L AS passes",
                "mean",
                "stddev",
            )
        )
        active_df = (
            stats_df.filter(~has_converged)
            .withColumns(state_updates)
            .select(*active_df.columns)
        )
        if active_df.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs)

"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. This module uses iterative
histogram refinement instead: if the bin containing the target rank has a single distinct value, that value
is the result. Otherwise the bin is subdivided and its values are recounted. Sensor readings, which have only
one or two decimal places, converge in the first pass.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    lit,
    log1p,
    sequence,
    signum,
    struct,
    when,
)

from rainshed.operators.joins import join_lookup
from rainshed.sources.scratch import iterate_until_done

_BINS = 4_096
# Columns that identify the search for one rank in one group; their values are constant across passes.
_SEARCH_KEY = ("group", "value_count", "fraction", "wanted_rank")


def _count_in_bins(
    df: DataFrame, group_columns: Sequence[str], bin_index: Column
) -> DataFrame:
    """Return each bin's ``low``, ``high``, ``weight``, preceding weight (``below``) and group total (``all_bins``)."""
    bins = df.groupBy(*group_columns, bin_index.alias("bin")).agg(
        F.sum("weight").alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    running_window = Window.partitionBy(*group_columns).orderBy("bin")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum("weight")
    return bins.withColumns(
        {
            "below": weight_sum.over(running_window) - col("weight"),
            "all_bins": weight_sum.over(group_window),
        }
    )


def _select_rank_bins(bins: DataFrame) -> DataFrame:
    """Select the bin containing each search's ``rank``, and make the rank relative to the start of that bin."""
    offset = col("rank") - col("below")
    target_bins = bins.filter((offset >= 0) & (offset < col("weight")))
    return target_bins.select(*_SEARCH_KEY, offset.alias("rank"), "low", "high")


def _position() -> Column:
    return (col("value_count") - 1) * col("fraction")


def _first_pass(
    df: DataFrame, key_columns: Sequence[str], fractions: list[float], interpolate: bool
) -> DataFrame:
    # A logarithmic scale covers every double with a bounded number of bins, without knowing the range.
    value = col("value")
    bins = _count_in_bins(
        df, key_columns, floor(signum(value) * log1p(F.abs(value)) * _BINS)
    )
    target_ranks = sequence(
        floor(_position()), ceil(_position()) if interpolate else floor(_position())
    )
    searches = (
        bins.withColumns(
            {"group": struct(*key_columns), "value_count": col("all_bins")}
        )
        .withColumn("fraction", explode(lit(fractions)))
        .withColumn("wanted_rank", explode(target_ranks))
    )
    return _select_rank_bins(searches.withColumn("rank", col("wanted_rank")))


def _next_pass(
    df: DataFrame, key_columns: Sequence[str], pending_bins: DataFrame
) -> DataFrame:
    # Wrap the key columns in a struct to make the join null-safe.
    keyed = df.select(struct(*key_columns).alias("group"), "value", "weight")
    bin_values = join_lookup(keyed, pending_bins, ["group"]).filter(
        "value BETWEEN low AND high"
    )
    scaled_value = (col("value") - col("low")) / (col("high") - col("low"))
    return _select_rank_bins(
        _count_in_bins(bin_values, (*_SEARCH_KEY, "rank"), floor(scaled_value * _BINS))
    )


def exact_quantiles(
    df: DataFrame,
    key_columns: Sequence[str],
    fractions: Mapping[str, float],
    *,
    interpolate: bool = True,
) -> DataFrame:
    """Return one row per key, with its ``value_count`` and a quantile column for each named fraction.

    ``df`` must contain the key columns, a finite double ``value`` and its frequency as ``weight``. It is read
    once per pass, so it should be materialized. For n sorted values, quantile p is at position ``p * (n - 1)``.
    Fractional positions are interpolated linearly, or take the lower value if ``interpolate`` is false.
    """
    is_converged = col("low") == col("high")
    converged_bins = iterate_until_done(
        _first_pass(
            df, key_columns, sorted(map(float, set(fractions.values()))), interpolate
        ),
        step=lambda bins: bins.filter(is_converged).unionByName(
            _next_pass(df, key_columns, bins.filter(~is_converged))
        ),
        is_done=lambda bins: bins.filter(~is_converged).isEmpty(),
    )

    def build_quantile_column(name: str) -> Column:
        matches_fraction = col("fraction") == fractions[name]
        lower, upper = (
            agg_func(when(matches_fraction, col("low"))) for agg_func in (F.min, F.max)
        )
        return (
            lower + (upper - lower) * F.max(when(matches_fraction, _position() % 1))
        ).alias(name)

    return (
        converged_bins.select("group.*", "*")
        .groupBy(*key_columns, "value_count")
        .agg(*map(build_quantile_column, fractions))
    )

"""Benchmarks for tuning lake jobs: query plans and timings, partition layouts and file layouts."""

import logging
import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    getbit,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from rainshed.functions.hours import day_origin, hour_mask
from rainshed.functions.utc import utc_hour
from rainshed.operators.joins import join_lookup
from rainshed.operators.quality import total
from rainshed.parallel import divided_scans
from rainshed.plans.physical import get_executed_join, formatted_plan
from rainshed.plans.timing import force_evaluation, stopwatch
from rainshed.sources import storage
from rainshed.sources.literals import create_local_df

log = logging.getLogger(__name__)

GROUP_COUNT = 100
FILE_LAYOUTS = {"many": 24, "compact": 2}

# Input splits vary in size, so each output file needs several to keep file sizes balanced.
_SPLITS_PER_FILE = 4
# The counters for one day take about three times the space of those for a single key.
_MIN_HOURS_PER_DAY = 4
_PROBED_ROWS = 10_000
_OPERATOR = re.compile(r"^\(\d+\) (\w+)", re.MULTILINE)
_PUSHED_FILTERS = re.compile(r"^PushedFilters: \[(.*)\]$", re.MULTILINE)


def _group_id() -> Column:
    return (col("event_id") % GROUP_COUNT).alias("group_id")


def even_ids_with_group(events_df: DataFrame) -> DataFrame:
    """Select even event IDs and their group IDs. The filter and projection read one column and need no shuffle."""
    return events_df.filter(col("event_id") % 2 == 0).select("event_id", _group_id())


def count_by_named_group(events_df: DataFrame) -> DataFrame:
    """Count events per group and add group names from a local lookup table of :data:`GROUP_COUNT` rows.

    Aggregation runs first, so the join processes one row per group instead of one per event.
    """
    lookup_rows = ((group_id, f"group-{group_id}") for group_id in range(GROUP_COUNT))
    lookup_df = create_local_df(
        events_df.sparkSession, lookup_rows, "group_id bigint, group_name string"
    )
    counts_df = events_df.groupBy(_group_id()).agg(count("*").alias("row_count"))
    return counts_df.join(broadcast(lookup_df), "group_id").select(
        "group_id", "group_name", "row_count"
    )


def build_benchmark_queries(
    readings_df: DataFrame, locations_df: DataFrame
) -> dict[str, DataFrame]:
    """Build queries on the staged readings for the four query patterns that lake jobs use."""
    observations_df = readings_df.select(
        "location_id", "observed_at", "temperature_c", "precipitation_mm"
    )
    lookup_df = locations_df.select("location_id", "city", "state")
    return {
        "filter": observations_df.filter("precipitation_mm > 0").drop("temperature_c"),
        "aggregation": observations_df.groupBy("location_id").agg(
            count("*"), avg("temperature_c")
        ),
        "optimizer_join": observations_df.join(lookup_df, "location_id"),
        "size_checked_join": join_lookup(observations_df, lookup_df, ["location_id"]),
    }


def explain_and_time(queries: Mapping[str, DataFrame]) -> DataFrame:
    """Run each named query and report its initial physical plan and its execution time in seconds."""
    report_rows = []
    for step_no, (name, query) in enumerate(queries.items(), start=1):
        plan = formatted_plan(query)
        operators = _OPERATOR.findall(plan)
        strategy = next(
            (operator for operator in operators if operator.endswith("Join")), None
        )
        exchange_counts = operators.count("Exchange"), operators.count(
            "BroadcastExchange"
        )
        with stopwatch() as elapsed:
            row_count = force_evaluation(query)
        pushed_filters = ", ".join(_PUSHED_FILTERS.findall(plan))
        report_rows.append(
            (
                step_no,
                name,
                strategy,
                *exchange_counts,
                pushed_filters,
                row_count,
                elapsed.seconds,
                plan,
            )
        )
    return create_local_df(
        next(iter(queries.values())).sparkSession,
        report_rows,
        "step_no int, step string, join_strategy string, shuffle_count int, broadcast_count int, "
        "pushed_filters string, result_rows bigint, seconds double, plan string",
    )


def _day_key(join_keys: Sequence[str]) -> list[Column]:
    return [day_origin() if name == "observed_at" else col(name) for name in join_keys]


def _has_days_together(df: DataFrame, join_keys: Sequence[str]) -> bool:
    """Estimate from the first rows whether hourly records are clustered by day. Affects performance, not counts."""
    sample = df.select(xxhash64(*join_keys), xxhash64(*_day_key(join_keys))).take(
        _PROBED_ROWS
    )
    return len({key for key, _ in sample}) >= _MIN_HOURS_PER_DAY * len(
        {day for _, day in sample}
    )


def _count_join_sides(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Count the ``left``, ``right`` and ``unmatched`` left rows for each group of join keys.

    A key that includes ``observed_at`` is nearly unique, so grouping by it would shuffle both sides in full.
    If both sides are clustered by day, they are grouped by day instead, with one counter per hour.
    """
    union_df = left.select(*join_keys, lit(True).alias("is_left")).union(
        right.select(*join_keys, lit(False))
    )
    is_right = ~col("is_left")
    left_count = count_if("is_left")
    right_count = count_if(is_right)
    if (
        "observed_at" in join_keys
        and _has_days_together(left, join_keys)
        and _has_days_together(right, join_keys)
    ):
        grouped = union_df.withColumn("hour", utc_hour("observed_at")).groupBy(
            *_day_key(join_keys)
        )
        right_hour_mask = hour_mask(is_right)
        missing_hour_row_count = sum(
            when(
                getbit(right_hour_mask, lit(hour)) == 0, count_if(col("hour") == hour)
            ).otherwise(0)
            for hour in range(24)
        )
    else:
        grouped = union_df.groupBy(*join_keys)
        missing_hour_row_count = lit(0)
    unmatched_count = when(right_count == 0, left_count).otherwise(
        missing_hour_row_count
    )
    return grouped.agg(
        left_count.alias("left"),
        right_count.alias("right"),
        unmatched_count.alias("unmatched"),
    )


def report_join_choices(
    joins: Mapping[str, tuple[DataFrame, DataFrame, Sequence[str]]],
) -> DataFrame:
    """Run each named inner join without hints and report the join strategy that Spark selected.

    Input and unmatched rows are counted in a separate query so that the join's plan and timing are unaffected.
    """
    report_rows = []
    for name, (left, right, join_keys) in joins.items():
        join_count_df = left.join(right, list(join_keys)).groupBy().count()
        with stopwatch() as elapsed:
            [(joined_count,)] = join_count_df.collect()
        counts_df = _count_join_sides(left, right, join_keys)
        [(left_count, right_count, unmatched_count)] = counts_df.agg(
            *map(total, ("left", "right", "unmatched"))
        ).collect()
        strategy = (
            get_executed_join(join_count_df)
            or "None, as the result was known to be empty"
        )
        report_rows.append(
            (
                name,
                left_count,
                right_count,
                joined_count,
                unmatched_count,
                strategy,
                elapsed.seconds,
            )
        )
    return create_local_df(
        left.sparkSession,
        report_rows,
        "join_name string, left_rows bigint, right_rows bigint, joined_rows bigint, unmatched_left_rows bigint, "
        "strategy string, seconds double",
    )


def compare_partition_layouts(
    df: DataFrame, initial: int = 4, widened: int = 8, narrowed: int = 2
) -> DataFrame:
    """Compare the partition row counts of an initial layout with those after ``repartition`` and ``coalesce``.

    Counting needs no data columns, so none are shuffled. Sentinel rows are distributed along with the data,
    at least one per partition, so that empty partitions are counted too.
    """
    sentinels_df = df.sparkSession.range(initial * widened, numPartitions=1).select(
        lit(False).alias("is_data")
    )
    base_df = (
        df.select(lit(True).alias("is_data")).union(sentinels_df).repartition(initial)
    )
    layouts = {
        "initial": base_df,
        "widened": base_df.repartition(widened),
        "narrowed": base_df.coalesce(narrowed),
    }

    def summarize_layout(name: str) -> DataFrame:
        sizes_df = (
            layouts[name]
            .groupBy(spark_partition_id())
            .agg(count_if("is_data").alias("row_count"))
        )
        return sizes_df.agg(
            lit(name).alias("layout"),
            count("*").cast("int").alias("partition_count"),
            total("row_count"),
            coalesce(F.max("row_count"), lit(0)).alias("largest_partition_rows"),
        )

    return reduce(DataFrame.unionByName, map(summarize_layout, layouts))


def _coalesce_or_repartition(df: DataFrame, num_partitions: int) -> DataFrame:
    """Coalesce to ``num_partitions``, or repartition if any partition would get under half the average row count.

    Shuffle data is about ten times the size of the Parquet input, and a few writer tasks would have to fetch it all.
    """
    coalesced_df = df.coalesce(num_partitions)
    sizes = [
        size for _, size in coalesced_df.groupBy(spark_partition_id()).count().collect()
    ]
    is_balanced = len(sizes) == num_partitions and 2 * num_partitions * min(
        sizes
    ) >= sum(sizes)
    return coalesced_df if is_balanced else df.repartition(num_partitions)


def compare_file_layouts(
    fact_df: DataFrame, output_path: str, layouts: Mapping[str, int] = FILE_LAYOUTS
) -> DataFrame:
    """Write the fact table under ``output_path`` with each layout's file count, read it back, and time both steps."""
    spark = fact_df.sparkSession
    report_rows = []
    for name, file_count in layouts.items():
        layout_path = storage.join(output_path, name)
        with divided_scans(spark, _SPLITS_PER_FILE * file_count):
            partitioned_df = _coalesce_or_repartition(fact_df, file_count)
            with stopwatch() as write_time:
                partitioned_df.write.mode("overwrite").parquet(layout_path)
        with stopwatch() as read_time:
            stored_df = spark.read.schema(fact_df.schema).parquet(layout_path)
            file_stats_df = stored_df.groupBy(
                "_metadata.file_name", "_metadata.file_size"
            ).agg(count("*").alias("rows"), F.sum("temperature_c").alias("degrees"))
            avg_temperature = F.sum("degrees") / F.sum("rows")
            [stats] = file_stats_df.agg(
                count("*"), total("rows"), avg_temperature, total("file_size")
            ).collect()
        log.info(
            "Layout %s: written in %.2f s, read in %.2f s",
            name,
            write_time.seconds,
            read_time.seconds,
        )
        report_rows.append((name, *stats, write_time.seconds, read_time.seconds))
    return create_local_df(
        spark,
        report_rows,
        "layout string, file_count int, row_count bigint, avg_temperature_c double, total_bytes bigint, "
        "write_seconds double, read_seconds double",
    )

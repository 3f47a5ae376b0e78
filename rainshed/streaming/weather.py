"""Streaming jobs over published hourly observations, where duplicates may arrive arbitrarily late."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lag,
    struct,
    unix_micros,
)

from rainshed.functions.utc import HOUR_MICROS, utc_date
from rainshed.jobs.upsert import append_new_keys, get_matching_rows
from rainshed.model import KEY
from rainshed.operators.latest import latest_by_key
from rainshed.sources import storage
from rainshed.sources.lake import Lake
from rainshed.streaming.runner import StreamJob, foreach_batch_writer, upsert_writer


def _select_with_date(fact: DataFrame, *columns: str) -> DataFrame:
    return fact.select(*KEY, *columns, utc_date("observed_at").alias("date"))


def sliding_weather(
    fact: DataFrame,
    locations: DataFrame,
    lake: Lake,
    duration: str = "24 hours",
    slide: str = "6 hours",
) -> StreamJob:
    """Maintain a table of sliding-window weather aggregates by state. ``locations`` is a static DataFrame.

    The first query deduplicates by location and hour into a staging table. The second streams that table into
    a windowed aggregation, whose state store holds one row per geographic state and window.
    """
    observations = _select_with_date(fact, "temperature_c", "precipitation_mm")
    staging = lake.table("staged/window_hours", observations.schema, ("date",))
    deduped = lake.spark.readStream.schema(observations.drop("date").schema).parquet(
        storage.join(staging.path, "date=*")
    )

    enriched = deduped.join(locations.select("location_id", "state"), "location_id")
    windows = enriched.groupBy("state", F.window("observed_at", duration, slide)).agg(
        count("*").alias("row_count"),
        avg("temperature_c").alias("avg_temperature_c"),
        F.max("precipitation_mm").alias("max_precipitation_mm"),
    )
    bounds = col("window.start").alias("window_start"), col("window.end").alias(
        "window_end"
    )
    weather = windows.select(
        "state", *bounds, *windows.columns[2:], utc_date("window.start").alias("date")
    )
    table = lake.table("curated/state_windows", weather.schema, ("date",))

    queries = {
        "window_hours": foreach_batch_writer(
            observations, lambda batch_df, _: append_new_keys(staging, batch_df, KEY)
        ),
        "state_windows": upsert_writer(
            weather, table, ["state", "window_start"], "row_count"
        ),
    }
    return StreamJob(lake, queries, lambda: table.read().drop("date"))


def _merge_spells(intervals: DataFrame, max_gap_hours: int, *keys: str) -> DataFrame:
    """Merge rain intervals that are at most ``max_gap_hours`` apart (gaps and islands)."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    gap_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    flagged = intervals.withColumn("opens", gap_micros > max_gap_hours * HOUR_MICROS)
    sessionized = flagged.withColumn("spell", count_if("opens").over(window))
    merged = sessionized.groupBy(*keys, "spell").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("rainy_hours").alias("rainy_hours"),
        F.sum("precipitation_mm").alias("precipitation_mm"),
    )
    return merged.drop("spell")


def rain_spells(fact: DataFrame, lake: Lake, max_gap_hours: int = 2) -> StreamJob:
    """Sessionize each location's rainy hours into spells, which late data can extend or merge.

    Spells are stored as intervals split at midnight, and each batch appends a new version of only the
    location-days it affects. Reads select the version with the most hours and merge the intervals across days.
    A location has at most 12 intervals per day.
    """
    day_keys = ("location_id", "date")

    def aggregate_daily_spells(rainy_df: DataFrame) -> DataFrame:
        intervals = rainy_df.selectExpr(
            "*",
            "observed_at AS first_at",
            "observed_at AS last_at",
            "1L AS rainy_hours",
        )
        interval_struct = struct(
            "first_at", "last_at", "rainy_hours", "precipitation_mm"
        )
        per_day = _merge_spells(intervals, max_gap_hours, *day_keys).groupBy(*day_keys)
        return per_day.agg(
            F.sum("rainy_hours").alias("hours"),
            collect_list(interval_struct).alias("pieces"),
        )

    observations = _select_with_date(
        fact.filter("precipitation_mm > 0"), "precipitation_mm"
    )
    staging = lake.table("staged/rainy_hours", observations.schema, ("date",))
    table = lake.table(
        "curated/rain_spell_days",
        aggregate_daily_spells(observations).schema,
        ("date",),
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        append_new_keys(staging, batch_df, KEY)
        table.append(
            aggregate_daily_spells(get_matching_rows(staging, batch_df, day_keys))
        )

    def read_spells() -> DataFrame:
        intervals = latest_by_key(table.read(), day_keys, ("hours", "pieces")).select(
            "location_id", inline("pieces")
        )
        return _merge_spells(intervals, max_gap_hours, "location_id")

    return StreamJob(
        lake,
        {"rain_spells": foreach_batch_writer(observations, process_batch)},
        read_spells,
    )

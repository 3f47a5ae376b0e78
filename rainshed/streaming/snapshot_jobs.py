"""Factories for streaming jobs that consume new files from the snapshot tables in ``data_dir``."""

from collections.abc import Callable
from dataclasses import replace

from rainshed.model import FACT_TABLE
from rainshed.sources.lake import BUCKET_SCOPE, Lake
from rainshed.sources.snapshot import read_table, stream_table
from rainshed.streaming import objects, readings, weather
from rainshed.streaming.runner import StreamJob


def _make_job_factory(
    build_job: Callable[..., StreamJob], *table_names: str
) -> Callable[[Lake, str], StreamJob]:
    return lambda lake, data_dir: build_job(
        *(stream_table(lake.spark, data_dir, name) for name in table_names), lake
    )


def _curate_buckets(lake: Lake, data_dir: str) -> StreamJob:
    return objects.curate_documents(
        stream_table(lake.spark, data_dir, "raw_objects"),
        replace(lake, scope=BUCKET_SCOPE),
    )


def _sliding_windows(lake: Lake, data_dir: str) -> StreamJob:
    fact = stream_table(lake.spark, data_dir, FACT_TABLE)
    locations = read_table(lake.spark, data_dir, "locations")
    return weather.sliding_weather(fact, locations, lake)


STREAMS: dict[str, Callable[[Lake, str], StreamJob]] = {
    "validate_objects": _make_job_factory(objects.validate_objects, "raw_objects"),
    "curate_upsert": _curate_buckets,
    "match_notifications": _make_job_factory(
        objects.match_notifications, "raw_objects", "storage_events"
    ),
    "dedup_keys": _make_job_factory(readings.first_readings, "hourly_readings"),
    "quality_history": _make_job_factory(readings.quality_history, "hourly_readings"),
    "current_conditions": _make_job_factory(
        readings.current_conditions, "hourly_readings"
    ),
    "sliding_windows": _sliding_windows,
    "rain_spells": _make_job_factory(weather.rain_spells, FACT_TABLE),
}

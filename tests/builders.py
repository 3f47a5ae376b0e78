"""Test data builders. All locations, readings and documents are synthetic and valid unless overridden."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainshed.sources.snapshot import SCHEMAS

DAY = date(2025, 1, 15)
FACT = "fact_weather_hourly"
READINGS = "hourly_readings"


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp offset from midnight UTC on ``DAY``."""
    return datetime(DAY.year, DAY.month, DAY.day, tzinfo=UTC) + timedelta(
        hours=hours, **timedelta_kwargs
    )


def day(offset: int) -> date:
    return DAY + timedelta(offset)


def location(location_id: str | None = "alder", **overrides) -> dict:
    return {
        "location_id": location_id,
        "city": "Alder",
        "state": "AA",
        "latitude": -10.0,
        "longitude": 20.0,
    } | overrides


def make_reading(
    hour: float = 0, location_id: str | None = "alder", **overrides
) -> dict:
    """Build a staged reading, which can also be used as a fact table row."""
    measures = {
        "temperature_c": 20.0,
        "humidity_pct": 60,
        "precipitation_mm": 0.0,
        "weather_code": 2,
    }
    timestamps = {"observed_at": at(hour), "ingested_at": at(days=10)}
    return (
        location(location_id)
        | measures
        | {"wind_speed_kmh": 5.0}
        | timestamps
        | overrides
    )


def hourly(hours: Iterable[int] = (0,), **overrides) -> dict:
    """Build the six parallel arrays of an ``hourly`` payload for the given hours."""
    timestamps = [f"{at(hour):%Y-%m-%dT%H:%M}" for hour in hours]
    defaults = {
        "temperature_2m": 20.0,
        "relative_humidity_2m": 60,
        "precipitation": 0.0,
        "weather_code": 2,
    }
    arrays = {
        name: [value] * len(timestamps)
        for name, value in (defaults | {"wind_speed_10m": 5.0}).items()
    }
    return {"time": timestamps} | arrays | overrides


def document(
    arrays: object = None,
    location_id: str = "alder",
    fetched: int = 1,
    **ingestion_overrides,
) -> str:
    """Build the JSON body of a raw document with a fetch time ``fetched`` days after ``DAY``."""
    ingestion = (
        location(location_id)
        | {"fetched_at": at(days=fetched).isoformat()}
        | ingestion_overrides
    )
    return json.dumps(
        {"_ingestion": ingestion, "hourly": hourly() if arrays is None else arrays}
    )


def make_raw_object(name: str, body: str | None, **overrides) -> dict:
    """Build an object row with a key under the raw prefix."""
    key = f"raw/weather/{name}.json"
    return {
        "bucket_name": "main",
        "object_key": key,
        "last_modified": at(),
        "body": body,
    } | overrides


def response(
    response_id: int, arrays: object = None, offset: int = 0, **overrides
) -> dict:
    """Build an API response for a single day, ``offset`` days after ``DAY``."""
    body = json.dumps({"hourly": hourly([24 * offset]) if arrays is None else arrays})
    request = {
        "response_id": response_id,
        "location_id": "alder",
        "start_date": day(offset),
        "end_date": day(offset),
    }
    return (
        request
        | {
            "attempt": 1,
            "fetched_at": at(days=offset + 1),
            "http_status": 200,
            "body": body,
        }
        | overrides
    )


def make_notification(event_id: int, *keys: str | None, **overrides) -> dict:
    records = [
        {"s3": {"bucket": {"name": "main"}, "object": {"key": key}}} for key in keys
    ]
    return {"event_id": event_id, "sent_at": at(), "records": records} | overrides


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = (
        StructType.fromDDL(SCHEMAS[table_name])
        if isinstance(SCHEMAS[table_name], str)
        else SCHEMAS[table_name]
    )
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def add_file(snapshot_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to a snapshot table."""
    table_dir = snapshot_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid4().hex}.parquet")


def write_file(path: Path, text: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")

"""Building blocks of the DuckDB statements against which the tests compare the queries.

The statements say what a query returns in the plainest way, without regard to scale. Timestamps are
naive and in UTC, so that no result depends on the connection's time zone.
"""

MEASURES = "temperature_c, humidity_pct, precipitation_mm, weather_code, wind_speed_kmh"
ATTRIBUTES = "city, state, latitude, longitude"
OBSERVATION = f"location_id, observed_at, {MEASURES}, ingested_at"
TEMPERATURE_BAND = "CASE WHEN temperature_c < 15 THEN 'cold' WHEN temperature_c < 25 THEN 'mild' ELSE 'hot' END AS temperature_band"
DAY_PARTS = 'year(observed_at)::INT AS "year", month(observed_at)::INT AS "month", day(observed_at)::INT AS "day"'

IS_VALID = """coalesce(
    location_id IS NOT NULL AND observed_at IS NOT NULL AND temperature_c IS NOT NULL
    AND humidity_pct BETWEEN 0 AND 100 AND weather_code BETWEEN 0 AND 99
    AND precipitation_mm >= 0 AND wind_speed_kmh >= 0, false)"""

# DuckDB's own test lets trailing commas pass.
IS_JSON = r"""coalesce(
    json_valid(body) AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]'), false)"""

ARRAY_NAMES = (
    "time",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "weather_code",
    "wind_speed_10m",
)


def order_by_desc(columns: str) -> str:
    """An ORDER BY list that puts the greatest of the comma-separated columns first and nulls last."""
    return ", ".join(f"{column} DESC NULLS LAST" for column in columns.split(", "))


def utc_subquery(table: str, *instants: str) -> str:
    """A table as a subquery in which the given columns are naive UTC timestamps."""
    return f"(SELECT * REPLACE ({', '.join(f'make_timestamp(epoch_us({c})) AS {c}' for c in instants)}) FROM {table})"


def latest(rows: str, key: str = "location_id, observed_at", then: str = "") -> str:
    """Per key, the row with the latest fetch, then the greatest measures, then the greatest of ``then``."""
    order = order_by_desc(", ".join(filter(None, ("ingested_at", MEASURES, then))))
    return f"(SELECT * FROM {rows} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1)"


def hourly_rows_sql(documents: str) -> str:
    """The typed rows of a relation that has a JSON ``doc``, with all its other columns."""
    lists = ", ".join(
        f"doc->>'$.hourly.{name}[*]' AS a{index}"
        for index, name in enumerate(ARRAY_NAMES)
    )
    all_arrays = " AND ".join(
        f"json_type(doc, '$.hourly.{name}') = 'ARRAY'" for name in ARRAY_NAMES
    )
    return f"""(
        SELECT * EXCLUDE (hour_values, place), (place - 1)::INT AS hour_index,
               try_cast(hour_values[1] AS TIMESTAMP) AS observed_at,
               try_cast(hour_values[2] AS DOUBLE) AS temperature_c,
               try_cast(trunc(try_cast(hour_values[3] AS DOUBLE)) AS INT) AS humidity_pct,
               try_cast(hour_values[4] AS DOUBLE) AS precipitation_mm,
               try_cast(trunc(try_cast(hour_values[5] AS DOUBLE)) AS INT) AS weather_code,
               try_cast(hour_values[6] AS DOUBLE) AS wind_speed_kmh
        FROM (
            SELECT * EXCLUDE (zipped), unnest(zipped) AS hour_values, generate_subscripts(zipped, 1) AS place
            FROM (
                SELECT * EXCLUDE (a0, a1, a2, a3, a4, a5), list_zip(a0, a1, a2, a3, a4, a5) AS zipped
                FROM (SELECT * EXCLUDE (doc), {lists} FROM {documents} WHERE {all_arrays}))))"""


READINGS = utc_subquery("hourly_readings", "observed_at", "ingested_at")
VALID_READINGS = f"(SELECT * FROM {READINGS} WHERE {IS_VALID})"
FACT = utc_subquery("fact_weather_hourly", "observed_at", "ingested_at")
DISTINCT_FACT = f"(SELECT DISTINCT * FROM {FACT})"
OBJECTS = utc_subquery("raw_objects", "last_modified")
RESPONSES = f"""(
    SELECT DISTINCT *, CASE WHEN {IS_JSON} THEN body END AS doc FROM {utc_subquery("api_responses", "fetched_at")})"""

DOCUMENTS = f"""(
    SELECT *, doc->>'$._ingestion.location_id' AS location_id,
           doc->>'$._ingestion.city' AS city, doc->>'$._ingestion.state' AS state,
           try_cast(doc->>'$._ingestion.latitude' AS DOUBLE) AS latitude,
           try_cast(doc->>'$._ingestion.longitude' AS DOUBLE) AS longitude,
           make_timestamp(epoch_us(try_cast(doc->>'$._ingestion.fetched_at' AS TIMESTAMPTZ))) AS ingested_at
    FROM (SELECT bucket_name, object_key, last_modified, CASE WHEN {IS_JSON} THEN body END AS doc
          FROM {OBJECTS} WHERE starts_with(object_key, 'raw/weather/')))"""
DOCUMENT_ROWS = hourly_rows_sql(DOCUMENTS)
VALID_DOCUMENT_ROWS = f"(SELECT * FROM {DOCUMENT_ROWS} WHERE {IS_VALID})"

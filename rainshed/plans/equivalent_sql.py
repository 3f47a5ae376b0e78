"""DuckDB reference SQL that the tests use to verify the results of this package's queries."""

from rainshed.operators.equivalent_sql import FACT, READINGS

EVEN_ID_GROUPS = (
    "SELECT event_id, event_id % 100 AS group_id FROM events WHERE event_id % 2 = 0"
)

GROUP_LOOKUP_COUNTS = """
SELECT event_id % 100 AS group_id, 'group-' || (event_id % 100) AS group_name, count(*) AS row_count
FROM events WHERE event_id % 100 >= 0 GROUP BY ALL"""

ADHOC_SQL_IN_DATABASE = " UNION ALL ".join(
    f"""
SELECT '{environment}' AS environment, observed_at::DATE AS observed_date, count(*) AS row_count,
       count(*) FILTER (location_id IS NULL OR location_id NOT IN (SELECT location_id FROM {dimension})) AS orphan_rows,
       avg(temperature_c) AS avg_temperature_c
FROM {fact} WHERE observed_at IS NOT NULL GROUP BY observed_date"""
    for environment, fact, dimension in (
        ("published", FACT, "dim_location"),
        ("staged", READINGS, "locations"),
    )
)

"""Declarative data quality rules, and the quality gate that hourly rows must pass before publishing."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from rainshed.functions.hours import day_origin, hour_count
from rainshed.model import KEY, MEASURES


@dataclass(frozen=True)
class QualityRule:
    """A constraint on one column: a not-null check, an inclusive range check, or both."""

    name: str
    column: str
    required: bool = False
    minimum: float | None = None
    maximum: float | None = None

    @property
    def breach(self) -> str:
        """SQL predicate that is true when a row violates the rule; never null. Null values pass range checks."""
        quoted_column = f"`{self.column}`"
        conditions = [f"{quoted_column} IS NULL"] if self.required else []
        for operator, bound in (("<", self.minimum), (">", self.maximum)):
            if bound is not None:
                conditions.append(
                    f"{quoted_column} IS NOT NULL AND {quoted_column} {operator} double('{float(bound)}')"
                )
        return " OR ".join(conditions) or "false"


# Row-level quality gate rules. Temperature ranges, fetch times and location attributes are not validated.
GATE_RULES = (
    *(
        QualityRule(f"null_{column}", column, required=True)
        for column in (*KEY, *MEASURES)
    ),
    QualityRule("humidity_range", "humidity_pct", minimum=0, maximum=100),
    QualityRule("code_range", "weather_code", minimum=0, maximum=99),
    QualityRule("negative_precipitation", "precipitation_mm", minimum=0),
    QualityRule("negative_wind", "wind_speed_kmh", minimum=0),
)


def is_invalid(rules: Sequence[QualityRule] = GATE_RULES) -> Column:
    """Return a non-null boolean column that is true when a row violates any rule."""
    return expr(" OR ".join(rule.breach for rule in rules) or "false")


def filter_valid_rows(
    df: DataFrame, rules: Sequence[QualityRule] = GATE_RULES
) -> DataFrame:
    """Return the rows that pass every rule."""
    return df.filter(~is_invalid(rules))


def filter_invalid_rows(
    df: DataFrame, rules: Sequence[QualityRule] = GATE_RULES
) -> DataFrame:
    """Return the invalid rows, with the sorted names of all violated rules in ``failed_rules``."""
    failed_rule_names = (
        when(expr(rule.breach), rule.name)
        for rule in sorted(rules, key=lambda rule: rule.name)
    )
    return df.filter(is_invalid(rules)).withColumn(
        "failed_rules", array_compact(array(*failed_rule_names))
    )


def gate_status() -> Column:
    """Derive a run's strict quality gate status from its ``row_count`` and ``invalid_count``.

    Duplicates never cause a rejection. An empty run is not published, as it would empty the dimension table.
    """
    return (
        when(col("row_count") == 0, "empty")
        .when(col("invalid_count") > 0, "rejected")
        .otherwise("published")
    )


def total(column: str) -> Column:
    """Sum a counter column, keeping its name and defaulting to 0 for empty input."""
    return coalesce(F.sum(column), lit(0)).alias(column)


def measure_quality(
    df: DataFrame, rules: Sequence[QualityRule] = GATE_RULES
) -> DataFrame:
    """Count rows, invalid rows and duplicate keys in one pass, and report whether the quality gate passes.

    Distinct keys are counted exactly using hour bitmasks, so only one row per location and day is shuffled.
    """
    # All rows of a location with a null timestamp count as one key.
    distinct_key_count = coalesce(hour_count(), lit(1))
    daily_counts = df.groupBy("location_id", day_origin()).agg(
        count("*").alias("row_count"),
        count_if(is_invalid(rules)).alias("invalid_count"),
        (count("*") - distinct_key_count).alias("duplicate_count"),
    )
    totals = daily_counts.agg(
        total("row_count"), total("invalid_count"), total("duplicate_count")
    )
    return totals.withColumn("passed", gate_status() == "published")

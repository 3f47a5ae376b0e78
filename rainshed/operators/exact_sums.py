"""Exact sums and means of doubles, using their decimal representation, at any magnitude and in any row order.

A double is formatted as a mantissa and, if very large or very small, a base-10 exponent. Mantissas are summed as
decimals, grouped by exponent, so a sum is a short list of **terms**. Typical readings need only one term.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    format_string,
    get,
    isnotnull,
    lit,
    split,
    struct,
    when,
)

from rainshed.functions.numbers import to_hundredths

# Maximum number of decimal places in a double formatted without an exponent.
_DECIMAL_SCALE = 19
# Reserve one digit of precision; otherwise Spark would reduce the scale when adding two such decimals.
_MANTISSA_TYPE = f"decimal(37,{_DECIMAL_SCALE})"


def _mantissa_and_exponent(value: Column) -> Column:
    """Split a double into mantissa and optional exponent. Before Java 19, some large doubles print extra digits."""
    text = value.cast("string")
    scientific = format_string("%.14E", value)
    return split(
        when(
            text.contains("E") & (scientific.cast("double") == value), scientific
        ).otherwise(text),
        "E",
    )


def compute_partial_sums(
    df: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Compute partial sums of ``value_cols`` and a ``rows`` count, usually producing one row per group of ``keys``.

    The result can be joined in place of the input rows and then passed to :func:`merge_partial_sums`.
    """
    exponents, sums = [], []
    for name in value_cols:
        hundredths, is_exact = to_hundredths(col(name))
        decimal_parts = _mantissa_and_exponent(col(name))
        exponents.append(
            coalesce(when(~is_exact, get(decimal_parts, 1).cast("int")), lit(0)).alias(
                f"{name}_power"
            )
        )
        fixed_point_sum = (
            F.sum(when(is_exact, hundredths.cast("bigint")).when(~is_exact, 0)).cast(
                "decimal(19,0)"
            )
            / 100
        )
        mantissa_sum = coalesce(
            F.sum(when(~is_exact, decimal_parts[0].cast(_MANTISSA_TYPE))), lit(0)
        )
        sums.append(
            (
                fixed_point_sum.cast(_MANTISSA_TYPE) + mantissa_sum.cast(_MANTISSA_TYPE)
            ).alias(name)
        )
    return df.groupBy(*keys, *exponents).agg(count("*").alias("rows"), *sums)


def merge_partial_sums(
    partial_sums_df: DataFrame, keys: Sequence[str], *value_cols: str
) -> DataFrame:
    """Merge partial sums by ``keys`` into a ``rows`` count and a list of terms per column for :func:`round_exact_sum`."""
    by_exponent = partial_sums_df.groupBy(
        *keys, *(f"{name}_power" for name in value_cols)
    )
    merged_df = by_exponent.agg(
        *(F.sum(name).alias(name) for name in ("rows", *value_cols))
    )

    def collect_terms(name: str) -> Column:
        term = struct(col(f"{name}_power").alias("power"), col(name).alias("mantissa"))
        return collect_list(when(isnotnull(name), term)).alias(name)

    return merged_df.groupBy(*keys).agg(
        coalesce(F.sum("rows"), lit(0)).alias("rows"), *map(collect_terms, value_cols)
    )


def _long_division_sql(terms_col: str, scale: int, divisor: str) -> str:
    """Build SQL that sums and divides the terms digit by digit, since their exponents can differ by hundreds.

    The sum is evaluated with signs 1 and -1, each time adding half a unit in the last place for rounding. A nonzero
    final carry means that the result was negative, in which case it contributes 0.
    """
    max_position = f"greatest(array_max({terms_col}.power), 0) + 24"
    positions = f"sequence(least(array_min({terms_col}.power), 0) - {_DECIMAL_SCALE}, {max_position})"
    initial_state = "struct(0L AS carried, cast(array() AS array<bigint>) AS digits)"

    reversed_digits = f"reverse(translate(to_char(abs(term.mantissa), '{'0' * 19}.{'0' * _DECIMAL_SCALE}'), '.', ''))"
    digit = f"coalesce(bigint(get(split({reversed_digits}, ''), place - term.power + {_DECIMAL_SCALE})), 0)"
    digit_sum = f"aggregate({terms_col}, 0L, (so_far, term) -> so_far + {digit} * bigint(signum(term.mantissa)))"
    signed_sum = f"""aggregate({positions}, {initial_state}, (below, place) -> transform(
        array(below.carried + sign * {digit_sum} + if(place = {-scale - 1}, 5 * {divisor}, 0)),
        it -> struct(floor(it / 10) AS carried, array_prepend(below.digits, pmod(it, 10)) AS digits))[0])"""
    quotient = f"""aggregate(slice(sum.digits, 1, {max_position} + {scale + 1}), {initial_state}, (above, digit) -> struct(
        (10 * above.carried + digit) % {divisor} AS carried,
        array_append(above.digits, (10 * above.carried + digit) DIV {divisor}) AS digits)).digits"""
    magnitude = f"if(sum.carried = 0, double(array_join(cast({quotient} AS array<string>), '') || 'E-{scale}'), 0)"
    return f"""aggregate(
        array(1, -1), 0D, (result, sign) -> result + sign * transform(array({signed_sum}), sum -> {magnitude})[0])"""


def round_exact_sum(terms_col: str, scale: int, divided_by: str = "1") -> Column:
    """Sum a column of terms, optionally divide by a count column, and round to ``scale`` decimal places.

    Ties round away from zero. Returns null if there are no terms.
    """
    first_term = f"get({terms_col}, 0)"
    # Truncating to half-units of the last decimal place does not change the rounded result.
    half_units = f"abs({first_term}.mantissa) DIV 0.{'0' * scale}5 DIV {divided_by}"
    return expr(f"""CASE
        WHEN size({terms_col}) = 1 AND {first_term}.power = 0 AND abs({first_term}.mantissa) < {10 ** (15 - scale)}
            THEN (({half_units} + 1) DIV 2) * int(signum({first_term}.mantissa)) / {10**scale}
        WHEN size({terms_col}) > 0 THEN {_long_division_sql(terms_col, scale, divided_by)}
        END""")

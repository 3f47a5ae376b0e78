"""Column expressions, checked against Python's standard library. Inputs are synthetic, some deliberately malformed."""

import json
import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import permutations
from urllib.parse import unquote_plus

import pytest
from pyspark.sql.functions import col

from rainshed.functions.json_text import is_json
from rainshed.functions.numbers import exact_distance, parse_number
from rainshed.functions.object_keys import (
    day_folder_date,
    decode_key,
    fact_file_date,
    one_day_document_date,
)
from rainshed.functions.utc import parse_instant
from rainshed.functions.weather import with_fact_columns
from rainshed.operators.exact_sums import (
    round_exact_sum,
    compute_partial_sums,
    merge_partial_sums,
)
from rainshed.sources.literals import create_local_df
from tests.builders import READINGS, at, make_reading
from tests.comparing import collect_rows


@pytest.fixture
def applied(spark):
    """Return a helper that applies a column function to strings and maps each input to its result."""

    def apply(column_fn, texts):
        df = create_local_df(spark, zip(set(texts)), "text string")
        return dict(
            collect_rows(df.select("text", column_fn(col("text")).alias("result")))
        )

    return apply


def python_accepts(text: str | None) -> bool:
    try:
        json.loads(text)
    except (TypeError, ValueError):
        return False
    return True


def test_is_json_requires_exactly_one_value(applied):
    valid = [
        "17",
        "null",
        '"a"',
        " \n[1, {}]\t",
        '{"a": NaN}',
        "-Infinity",
        '{"a":1,"a":2}',
        '"INF"',
        '{"_seal": "x"}',
    ]
    trailing = [
        "{}x",
        "{} {}",
        "1 2",
        "1,2",
        "{},{}",
        '{}],"x":[{}',
        '1,"a":2',
        "[1]]",
        "{}}",
    ]
    malformed = [
        None,
        "",
        " ",
        "{'a': 1}",
        "[1,]",
        '{"a":1,}',
        "01",
        "+1",
        "1.",
        "+INF",
        '"\t"',
        "\ufeff{}",
        "{a:1}",
    ]
    assert applied(is_json, valid + trailing + malformed) == {
        text: text in valid for text in valid + trailing + malformed
    }


def test_is_json_rejects_injection_into_wrapper_document(applied):
    field_names = ["_enclosed", r"\u005fenclosed", "_seal", "_rejected"]
    texts = [
        f'{{}}],"{name}":[{prefix}{{}}'
        for name in field_names
        for prefix in ("", "{},", '{"_seal":0},')
    ]
    assert not any(applied(is_json, texts).values())


def test_is_json_accepts_field_names_of_any_length(applied):
    name = '\\"é' + "n" * 50_001
    valid = [
        f'{{"{name}" :1}}',
        f'[{{"a":"{name}","{name}":{{"{name}":[]}},"b":"\\""}}]',
    ]
    invalid = [
        f'["{name}":1]',
        f'{{"{name}\t":1}}',
        f'{{"{name}":1,}}',
        f'{{"a":"{name}":1}}',
        f'{{"{name}"}}',
    ]
    assert applied(is_json, valid + invalid) == {
        text: python_accepts(text) for text in valid + invalid
    }
    assert all(map(python_accepts, valid))


def test_is_json_matches_python_on_fuzzed_documents(applied):
    rng = random.Random(1)
    valid_json = '{"hourly": {"time": ["a\\n", "\\u00e9"], "n": [-1.5e3, 0, true, null]}, "x": {}}'

    def mutate_json() -> str:
        start = rng.randrange(len(valid_json) + 1)
        return (
            valid_json[:start]
            + rng.choice(["", *'{}[]",:\\ 0e.-x'])
            + valid_json[start + rng.randrange(3) :]
        )

    texts = [mutate_json() for _ in range(2_000)]
    assert applied(is_json, texts) == {text: python_accepts(text) for text in texts}


def test_decode_key_matches_unquote_plus(applied):
    rng = random.Random(2)
    tokens = [
        "a",
        "é",
        "+",
        "%",
        "%2",
        "%zz",
        "%25",
        "%2B",
        "%20",
        "%C3",
        "%A3",
        "%E2",
        "%82",
        "%ED",
        "%F0",
        "%ff",
    ]
    keys = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(2_000)]
    assert applied(decode_key, keys) == {key: unquote_plus(key) for key in keys}


def test_parse_number_accepts_only_plain_numeric_strings(applied):
    expected = {
        "72": 72.0,
        " -1.5 ": -1.5,
        "1e2": 100.0,
        ".5": 0.5,
        "21,5": None,
        "1f": None,
        "NaN": None,
        "": None,
    }
    assert applied(parse_number, expected) == expected


def test_parse_instant_defaults_to_utc_without_offset(applied):
    expected = {
        "2025-01-15T03:00": at(3),
        "2025-01-15 03:00:07.25": at(3, seconds=7.25),
        "2025-01-15T03:00Z": at(3),
        "2025-01-15T00:00-03:00": at(3),
        "2025-01-15T04+01": at(3),
        " 2025-01-15T08:45:00.000001 +0545 ": at(3, microseconds=1),
        "2025-01-15": at(),
        "2025-01-15T03:00+01:00Z": None,
    }
    unparseable = dict.fromkeys(
        [
            None,
            "",
            "now",
            "2025",
            "03:00",
            "2025-02-30T00:00",
            "2025-01-15T25:00",
            "1736899200",
        ]
    )
    assert applied(parse_instant, expected | unparseable) == expected | unparseable


def test_partition_dates_require_exact_key_format(applied):
    prefix = "curated/fact_weather_hourly/year=2025"
    partition_date = date(2025, 1, 5)
    scanned = [f"{prefix}/month=1/day=5/a.parquet"]
    hidden = [
        f"{prefix}/month=1/day=5/{name}.parquet" for name in ("", "_a", ".a", "x/a")
    ]
    malformed = [
        f"{prefix}/month=01/day=5/a.parquet",
        f"{prefix}/month=2/day=30/a.parquet",
        f"{scanned[0]}\n",
    ]
    keys = scanned + hidden + malformed
    assert applied(fact_file_date, keys) == {
        key: partition_date if key in scanned else None for key in keys
    }
    assert applied(day_folder_date, keys) == {
        key: None if key in malformed else partition_date for key in keys
    }


def test_only_one_day_periods_have_a_document_date(applied):
    expected = {
        "raw/weather/period=2025-01-05_2025-01-05/a/b/weather.json": date(2025, 1, 5),
        "raw/weather/period=2025-01-05_2025-01-06/a/weather.json": None,
        "raw/weather/period=2025-01-05_2025-01-05/weather.json": None,
    }
    assert applied(one_day_document_date, expected) == expected


def test_fact_columns_use_inclusive_lower_band_bounds_and_utc_dates(table):
    temperatures = [None, 14.999, 15.0, 24.99, 25.0]
    fact_df = with_fact_columns(
        table(
            READINGS, [make_reading(23, temperature_c=value) for value in temperatures]
        )
    )
    bands = ["hot", "cold", "mild", "mild", "hot"]
    assert collect_rows(fact_df, "temperature_c", "temperature_band") == list(
        zip(temperatures, bands, strict=True)
    )
    assert set(collect_rows(fact_df, "year", "month", "day")) == {(2025, 1, 15)}


def test_rounded_means_match_decimal_arithmetic_at_any_magnitude(spark):
    rng = random.Random(3)
    groups = [
        [0.285],
        [-0.285],
        [1.005, 1.005],
        [0.1, 0.2, 0.015],
        [1e15, 3e15],
        [1000000000000.07, -1e12],
    ]
    groups += [
        *permutations([1e22, 3000000000003.0, -1e22]),
        [0.01, -1e-300],
        [-0.01, -5e-324],
        [2e23, -1e23, -1e23],
    ]
    groups += [
        [1.7e308] * 3,
        [1e300, 0.015, -1e300],
        [0.0149999999999999] * 3,
        [-0.001],
    ]
    groups += [
        [round(rng.uniform(-2_000, 2_000), rng.randrange(4)) for _ in range(4)]
        for _ in range(300)
    ]
    groups += [
        [float(f"{rng.randint(-999, 999)}e{rng.randint(-6, 14)}") for _ in range(3)]
        for _ in range(60)
    ]
    df = create_local_df(
        spark,
        [(n, value) for n, group in enumerate(groups) for value in group],
        "n int, value double",
    )
    sums_df = merge_partial_sums(
        compute_partial_sums(df, ["n"], "value"), ["n"], "value"
    )

    def compute_decimal_mean(group: list[float]) -> float:
        with localcontext(prec=700):
            exact_mean = sum(Decimal(repr(value)) for value in group) / len(group)
            return float(exact_mean.quantize(Decimal("0.01"), ROUND_HALF_UP))

    means_df = sums_df.select(
        "n", round_exact_sum("value", 2, divided_by="rows").alias("mean")
    )
    assert collect_rows(means_df) == list(enumerate(map(compute_decimal_mean, groups)))


def test_exact_distance_matches_decimal_arithmetic(spark):
    pairs_df = create_local_df(
        spark, [(0.3, 0.1), (0.1003, 0.3001), (1e30, -1e30)], "a double, b double"
    )
    assert collect_rows(
        pairs_df.select(exact_distance(col("a"), col("b")).alias("d"))
    ) == [(0.1998,), (0.2,), (2e30,)]

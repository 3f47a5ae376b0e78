"""Test per-task load and shuffle volume as tables grow. All readings are synthetic."""

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    lit,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.types import IntegerType

from rainshed.analytics.statistics import (
    compute_clipped_baseline,
    find_temperature_outliers,
)
from rainshed.functions.weather import with_fact_columns
from rainshed.jobs.catalog import default_database_name, register_tables
from rainshed.jobs.curate import curate
from rainshed.jobs.equivalent_sql import MERGE_LATEST
from rainshed.jobs.publish import merge_newer
from rainshed.jobs.quarantine import curate_partially
from rainshed.jobs.queries import register_catalog_tables
from rainshed.model import ATTRIBUTES, KEY, PRECEDENCE
from rainshed.operators.latest import latest_by_key_bounded
from rainshed.operators.sizes import apply_by_group_size
from rainshed.parallel import divided_scans
from rainshed.plans.queries import small_files_comparison
from rainshed.plans.statements import (
    read_bundled_script,
    lake_parameters,
    split_statements,
)
from rainshed.sources.lake import Lake
from tests.builders import (
    DAY,
    FACT,
    READINGS,
    add_file,
    make_arrow_table,
    at,
    document,
    hourly,
    location,
    make_reading,
    make_raw_object,
)
from tests.comparing import assert_matches_sql, read_data_files, collect_rows
from tests.odd_rows import make_edge_case_fact, make_edge_case_readings

LOCATION_IDS = [f"place-{number}" for number in range(192)]
HOURS = range(48)
ROW_COUNT = len(LOCATION_IDS) * len(HOURS)
TASK_ROWS = 800


def make_readings(location_ids: list[str], **overrides) -> list[dict]:
    """Build two days of readings per location, cycling through 19, 20 and 21 degrees with an outlier of 68 at hour 1."""
    temperatures = [68.0 if hour == 1 else 19.0 + hour % 3 for hour in HOURS]
    return [
        make_reading(hour, location_id, temperature_c=temperatures[hour]) | overrides
        for location_id in location_ids
        for hour in HOURS
    ]


def make_refetched_documents() -> list[dict]:
    """Build one document per location, 40 refetches that change the first location's city, and one truncated document."""
    initial = [
        make_raw_object(location_id, document(hourly(HOURS), location_id))
        for location_id in LOCATION_IDS
    ]
    refetched = [
        make_raw_object(
            f"later-{day}", document(hourly(HOURS), LOCATION_IDS[0], day, city="Birch")
        )
        for day in range(2, 42)
    ]
    return [*initial, *refetched, make_raw_object("cut", document()[:-1])]


def disable_broadcasts(monkeypatch) -> None:
    for module in ("publish", "upsert"):
        monkeypatch.setattr(f"rainshed.jobs.{module}.fits_broadcast", lambda _: False)


def rows_fetched(metrics) -> int:
    return metrics.shuffleReadMetrics().recordsRead()


def memory_held(metrics) -> int:
    return metrics.peakExecutionMemory()


@pytest.fixture
def busy_place(spark, table, tmp_path) -> Callable[[int, int], DataFrame]:
    """Return a factory that writes one location's readings to a single split and reads them back.

    Each fetch has one reading per second, alternating between 19 and 21 degrees.
    """

    def write_readings(num_seconds: int, num_fetches: int) -> DataFrame:
        row_id = col("id")
        path = str(tmp_path / f"busy-{num_seconds}-{num_fetches}")
        generated_columns = {
            "observed_at": timestamp_seconds(row_id % num_seconds),
            "ingested_at": timestamp_seconds(floor(row_id / num_seconds)),
            "temperature_c": 19.0 + row_id % 2 * 2,
        }
        base_df = spark.range(num_seconds * num_fetches, numPartitions=1).crossJoin(
            broadcast(table(READINGS, [make_reading()]))
        )
        base_df.withColumns(generated_columns).drop("id").write.parquet(path)
        return spark.read.parquet(path)

    return write_readings


@pytest.fixture
def largest_task(spark, monkeypatch) -> Callable[..., int]:
    """Lower the target rows per task and return a function that reports a task metric's maximum.

    Only tasks run after fixture setup count. The metric defaults to shuffle records read.
    """
    monkeypatch.setattr("rainshed.parallel.TASK_ROWS", TASK_ROWS)
    jvm_context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)

    def list_stages():
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().stageList(
            None, False, False, no_quantiles, spark._jvm.java.util.ArrayList()
        )

    spark.range(1).collect()
    baseline_stage_id = list_stages().head().stageId()

    def get_max_task_metric(metric_fn=rows_fetched) -> int:
        stages, max_value = list_stages().iterator(), 0
        while (
            stages.hasNext() and (stage := stages.next()).stageId() > baseline_stage_id
        ):
            tasks = (
                jvm_context.statusStore()
                .taskList(stage.stageId(), stage.attemptId(), stage.numTasks() or 1)
                .iterator()
            )
            while tasks.hasNext():
                max_value = max(max_value, metric_fn(tasks.next().taskMetrics().get()))
        return max_value

    return get_max_task_metric


@pytest.mark.parametrize(("files", "shuffles"), [(48, 0), (1, 2)])
def test_small_files_comparison_shuffles_only_with_too_few_splits(
    spark, tmp_path, shuffled_rows, files, shuffles
):
    for file_index in range(files):
        add_file(tmp_path, FACT, make_readings(LOCATION_IDS[file_index::files]))
    shuffled_before = shuffled_rows()
    layouts_df = small_files_comparison(spark, str(tmp_path))
    assert (shuffled_rows() - shuffled_before) // ROW_COUNT == shuffles
    assert collect_rows(layouts_df.drop("total_bytes")) == [
        ("compact", 2, ROW_COUNT, 21),
        ("many", 24, ROW_COUNT, 21),
    ]


def test_divided_scans_restores_session_config(spark):
    config_key = "spark.sql.files.minPartitionNum"
    with divided_scans(spark, 50):
        with pytest.raises(KeyError), divided_scans(spark, 70):
            raise KeyError
        assert spark.conf.get(config_key) == "50"
    assert spark.conf.get(config_key, None) is None


def test_sql_script_finds_duplicate_keys_without_shuffling_every_key(
    spark, table, lake, shuffled_rows
):
    duplicates = [make_reading(hour) for hour in (*HOURS, 0, 0.25, -500_000.5)] + [
        make_reading(3, None),
        make_reading(observed_at=None),
    ]
    fact_df = table(
        FACT, [*make_readings(LOCATION_IDS), *duplicates * 2, make_reading(0.5)]
    )
    lake.curated.fact.append(with_fact_columns(fact_df))
    register_tables(lake, default_database_name(lake))
    *_, statement = split_statements(
        read_bundled_script("queries"),
        lake_parameters(lake, default_database_name(lake), DAY),
    )

    shuffled_before = shuffled_rows()
    actual = collect_rows(spark.sql(statement))
    assert shuffled_rows() - shuffled_before < ROW_COUNT / 20
    assert (
        actual == collect_rows(fact_df.groupBy(*KEY).count().filter("count > 1"))
        and len(actual) == 52
    )


def test_outlier_detection_has_bounded_task_size(table, largest_task):
    outliers_df = find_temperature_outliers(table(FACT, make_readings(LOCATION_IDS)))
    assert collect_rows(outliers_df.drop("observed_at")) == [
        (location_id, 68, 20, 1) for location_id in sorted(LOCATION_IDS)
    ]
    assert 0 < largest_task() < 2 * TASK_ROWS


def test_large_merge_shuffles_each_row_twice(
    table, lake, monkeypatch, shuffled_rows, largest_task
):
    disable_broadcasts(monkeypatch)
    fact_table = lake.curated.fact
    fact_table.append(
        with_fact_columns(table(FACT, make_readings(LOCATION_IDS))), keep_layout=True
    )
    shuffled_before = shuffled_rows()
    merged_df = merge_newer(
        fact_table,
        table(READINGS, make_readings(LOCATION_IDS, ingested_at=at(days=11))),
    )
    assert [row[-2:] for row in collect_rows(merged_df)] == [
        (at(days=11), "updated")
    ] * ROW_COUNT
    assert shuffled_rows() - shuffled_before < 2.1 * (ROW_COUNT + ROW_COUNT)
    assert 0 < largest_task() < 2 * TASK_ROWS


def test_large_and_small_merges_write_same_rows(spark, table, tmp_path, monkeypatch):
    def merge_and_collect(lake_name: str) -> list[tuple]:
        curated = Lake(spark, str(tmp_path / lake_name)).curated
        curated.add_measure("cloud_cover", IntegerType())
        curated.fact.append(
            with_fact_columns(table(FACT, make_edge_case_fact())).withColumn(
                "cloud_cover", col("humidity_pct")
            )
        )
        assert_matches_sql(
            merge_newer(curated.fact, table(READINGS, make_edge_case_readings())),
            MERGE_LATEST,
            tables,
        )
        return collect_rows(curated.fact.read())

    tables = {
        FACT: make_arrow_table(FACT, make_edge_case_fact()),
        READINGS: make_arrow_table(READINGS, make_edge_case_readings()),
    }
    expected = merge_and_collect("small")
    disable_broadcasts(monkeypatch)
    monkeypatch.setattr("rainshed.jobs.publish.GROUP_ROWS", 100)
    monkeypatch.setattr("rainshed.jobs.upsert.GROUP_ROWS", 100)
    assert merge_and_collect("large") == expected


@pytest.mark.parametrize("large_in", ["bytes", "rows"])
def test_large_merge_scans_batch_once_to_plan_and_once_to_merge(
    spark, table, lake, monkeypatch, large_in
):
    if large_in == "bytes":
        disable_broadcasts(monkeypatch)
    else:
        monkeypatch.setattr("rainshed.jobs.publish._MOST_BROADCAST_KEYS", ROW_COUNT - 1)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fact_table = lake.curated.fact
    readings_df = table(READINGS, make_readings(LOCATION_IDS, ingested_at=at(days=11)))
    fact_table.append(with_fact_columns(table(FACT, make_readings(LOCATION_IDS[::2]))))
    merged_df = merge_newer(
        fact_table, readings_df.mapInArrow(count_rows, readings_df.schema)
    )
    assert collect_rows(merged_df.groupBy("action").count()) == [
        ("inserted", ROW_COUNT / 2),
        ("updated", ROW_COUNT / 2),
    ]
    assert rows_read.value == 2 * ROW_COUNT


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize(
    "readings",
    [
        [],
        [
            make_reading(0, None),
            make_reading(observed_at=None),
            make_reading(humidity_pct=None),
        ],
    ],
)
def test_merge_without_valid_readings_leaves_files_unchanged(
    table, lake, monkeypatch, readings, is_large
):
    if is_large:
        disable_broadcasts(monkeypatch)
    fact_table = lake.curated.fact
    fact_table.append(with_fact_columns(table(FACT, [make_reading(0)] * 2)))
    files_before = read_data_files(fact_table.path)
    assert collect_rows(
        merge_newer(fact_table, table(READINGS, readings)), *KEY, "action"
    ) == [("alder", at(0), "kept")]
    assert read_data_files(fact_table.path) == files_before


@pytest.mark.parametrize("nulls", [1, 3])
def test_apply_by_group_size_treats_null_keys_as_regular_group(table, nulls):
    def make_aggregator(is_oversized: bool):
        return lambda df: df.groupBy("location_id").agg(
            count("*"), lit(is_oversized).alias("is_oversized")
        )

    readings_df = table(
        READINGS,
        [
            make_reading(0, location_id)
            for location_id in [None] * nulls + ["alder"] * 3 + ["birch"]
        ],
    )
    result_df = apply_by_group_size(
        readings_df,
        "location_id",
        make_aggregator(False),
        make_aggregator(True),
        limit=2,
    )
    assert collect_rows(result_df) == [
        (None, nulls, nulls > 2),
        ("alder", 3, True),
        ("birch", 1, False),
    ]


def test_partial_curation_has_bounded_task_size(table, lake, monkeypatch, largest_task):
    monkeypatch.setattr("rainshed.operators.latest.GROUP_ROWS", TASK_ROWS // 2)
    counts_df = curate_partially(table("raw_objects", make_refetched_documents()), lake)
    assert 0 < largest_task() < 2 * TASK_ROWS
    assert collect_rows(counts_df.groupBy().sum()) == [
        (ROW_COUNT + 40 * len(HOURS), 0, 40 * len(HOURS), ROW_COUNT)
    ]
    assert lake.curated.fact.read().count() == ROW_COUNT


def test_dimension_curation_has_bounded_task_size(
    table, lake, monkeypatch, largest_task
):
    monkeypatch.setattr("rainshed.operators.latest.GROUP_ROWS", TASK_ROWS // 2)
    curate(table("raw_objects", make_refetched_documents()), lake.curated)
    assert 0 < largest_task() < 2 * TASK_ROWS
    expected = [
        (location_id, "Birch" if location_id == LOCATION_IDS[0] else "Alder")
        for location_id in sorted(LOCATION_IDS)
    ]
    assert (
        collect_rows(lake.curated.dimension.read(), "location_id", "city") == expected
    )


def test_rejected_run_report_has_bounded_task_size(
    table, lake, monkeypatch, largest_task
):
    monkeypatch.setattr("rainshed.operators.latest.GROUP_ROWS", TASK_ROWS // 2)
    null_location_objects = [
        make_raw_object(f"unplaced-{i}", document(hourly(HOURS), None))
        for i in range(50)
    ]
    [report] = curate(
        table("raw_objects", make_refetched_documents() + null_location_objects),
        lake.curated,
    ).collect()
    assert 0 < largest_task() < 2 * TASK_ROWS
    assert report.asDict() == {
        "status": "rejected",
        "document_count": len(LOCATION_IDS) + 91,
        "documents_without_rows": 1,
        "documents_lacking_fields": 1,
        "row_count": ROW_COUNT + 90 * len(HOURS),
        "invalid_count": 50 * len(HOURS),
        "duplicate_count": 89 * len(HOURS),
        "output_row_count": None,
    }


def test_clipped_baseline_has_bounded_task_size(table, largest_task):
    baseline_df = compute_clipped_baseline(table(FACT, make_readings(LOCATION_IDS)))
    assert collect_rows(baseline_df.drop("stddev_c")) == [
        (location_id, 47, 1, 1, 20) for location_id in sorted(LOCATION_IDS)
    ]
    assert 0 < largest_task() < 2 * TASK_ROWS


def test_fact_write_and_registration_have_bounded_task_size(
    spark, tmp_path, largest_task
):
    add_file(tmp_path, FACT, make_readings(LOCATION_IDS))
    add_file(tmp_path, "dim_location", map(location, LOCATION_IDS))
    assert collect_rows(register_catalog_tables(spark, str(tmp_path))) == [
        ("dim_location", "", len(LOCATION_IDS), len(LOCATION_IDS)),
        (FACT, "year=2025/month=1/day=15", ROW_COUNT // 2, len(LOCATION_IDS)),
        (FACT, "year=2025/month=1/day=16", ROW_COUNT // 2, len(LOCATION_IDS)),
    ]
    assert TASK_ROWS / 2 < largest_task() < 2 * TASK_ROWS


@pytest.mark.parametrize("is_counted", [True, False])
def test_deduplication_task_memory_stays_bounded_as_fetches_grow(
    busy_place, monkeypatch, largest_task, is_counted
):
    monkeypatch.setattr("rainshed.parallel.TASK_ROWS", 50_000)
    count_exprs = [count("*").alias("row_count")] if is_counted else []

    def measure_peak_memory(num_fetches: int) -> int:
        latest_df = latest_by_key_bounded(
            busy_place(100, num_fetches), KEY, (*PRECEDENCE, *ATTRIBUTES), *count_exprs
        )
        latest_rows = latest_df.withColumns(
            {name: unix_seconds(name) for name in ("observed_at", "ingested_at")}
        ).collect()
        assert sorted((row.observed_at, row.ingested_at) for row in latest_rows) == [
            (n, num_fetches - 1) for n in range(100)
        ]
        assert not is_counted or {row.row_count for row in latest_rows} == {num_fetches}
        return largest_task(memory_held)

    small_input_peak = measure_peak_memory(2_000)
    large_input_peak = measure_peak_memory(8_000)
    assert 0 < large_input_peak < 1.2 * small_input_peak


def test_clipped_baseline_task_memory_stays_bounded_as_hot_key_grows(
    busy_place, monkeypatch, largest_task
):
    monkeypatch.setattr("rainshed.parallel.TASK_ROWS", 100_000)

    def measure_peak_memory(num_seconds: int) -> int:
        baseline_df = compute_clipped_baseline(
            busy_place(num_seconds, 1), group_rows=100_000
        )
        assert collect_rows(baseline_df) == [("alder", num_seconds, 0, 0, 20, 1)]
        return largest_task(memory_held)

    small_input_peak = measure_peak_memory(400_000)
    large_input_peak = measure_peak_memory(2_400_000)
    assert 0 < large_input_peak < 1.2 * small_input_peak


def test_clipped_baseline_deduplicates_oversized_group_with_bounded_task_size(
    table, largest_task
):
    unique_readings = [
        make_reading(hour, temperature_c=19.0 + hour % 2 * 2)
        for hour in range(4 * TASK_ROWS)
    ]
    duplicates = [make_reading(-1, temperature_c=68.0)] * (4 * TASK_ROWS)
    baseline_df = compute_clipped_baseline(
        table(FACT, unique_readings + duplicates + unique_readings[:-1]),
        group_rows=TASK_ROWS // 2,
    )
    assert collect_rows(baseline_df) == [("alder", len(unique_readings), 1, 1, 20, 1)]
    assert 0 < largest_task() < 2 * TASK_ROWS


def test_writing_duplicates_from_single_file_has_bounded_task_size(
    spark, tmp_path, largest_task
):
    add_file(
        tmp_path,
        FACT,
        make_readings(LOCATION_IDS) + [make_reading(0, LOCATION_IDS[0])] * ROW_COUNT,
    )
    add_file(tmp_path, "dim_location", map(location, LOCATION_IDS))
    assert collect_rows(register_catalog_tables(spark, str(tmp_path))) == [
        ("dim_location", "", len(LOCATION_IDS), len(LOCATION_IDS)),
        (
            FACT,
            "year=2025/month=1/day=15",
            ROW_COUNT // 2 + ROW_COUNT,
            len(LOCATION_IDS),
        ),
        (FACT, "year=2025/month=1/day=16", ROW_COUNT // 2, len(LOCATION_IDS)),
    ]
    assert TASK_ROWS / 2 < largest_task() < 2 * TASK_ROWS

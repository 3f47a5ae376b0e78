import os
from collections.abc import Callable, Iterable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from rainshed.session import build_session
from rainshed.sources.lake import Lake
from tests.builders import make_arrow_table

# The tests run thousands of tiny jobs, so runtime is dominated by compilation, class loading and file creation.
SPARK_TEST_CONFIG = {
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    config = {
        # Results must not depend on the session time zone, so use one with a large, fractional-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Use four cores and allow one retry per task.
    return build_session("rainshed tests", "local[4,2]", config | SPARK_TEST_CONFIG)


@pytest.fixture
def setting(spark, request) -> Callable[[str, str], None]:
    """Return a function that overrides a Spark SQL config value for the duration of one test."""

    def override_conf(name: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, name, spark.conf.get(name)))
        spark.conf.set(name, value)

    return override_conf


def _snapshot_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the snapshots sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_snapshot() -> str:
    return _snapshot_path("sf0.001")


@pytest.fixture(scope="session")
def medium_snapshot() -> str:
    return _snapshot_path("sf0.01")


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def table(spark) -> Callable[[str, Iterable[dict]], DataFrame]:
    """Return a factory that creates a DataFrame with the schema of the named input table."""
    return lambda name, rows: spark.createDataFrame(make_arrow_table(name, rows))


@pytest.fixture
def shuffled_rows(spark) -> Callable[[], int]:
    """Return a function that counts shuffle write records. Only differences between calls are meaningful."""
    jvm_context = spark.sparkContext._jsc.sc()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    records_by_stage = {}

    def count_shuffle_records() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        stages = jvm_context.statusStore().stageList(
            None, False, False, no_quantiles, spark._jvm.java.util.ArrayList()
        )
        latest_first = (stages if records_by_stage else stages.take(1)).iterator()
        while (
            latest_first.hasNext()
            and (stage := latest_first.next()).stageId() not in records_by_stage
        ):
            records_by_stage[stage.stageId()] = stage.shuffleWriteRecords()
        return sum(records_by_stage.values())

    return count_shuffle_records

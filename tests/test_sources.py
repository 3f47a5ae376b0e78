from pathlib import Path
from threading import Barrier

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from rainshed.parallel import run_concurrently
from rainshed.sources import storage
from rainshed.sources.key_paths import key_to_path, path_to_key
from rainshed.sources.literals import create_local_df
from rainshed.sources.objects import (
    for_each_file,
    list_objects,
    read_buckets,
    read_objects,
    write_buckets,
    write_objects,
)
from rainshed.sources.scratch import staged
from rainshed.sources.stored_table import StoredTable
from tests.builders import make_raw_object, write_file
from tests.comparing import read_data_files, collect_rows, collect_values

EDGE_CASE_KEY_PARTS = [
    "a",
    "/",
    ".",
    "..",
    "%",
    "%-",
    "%2E",
    "%+",
    "%escaped~",
    ".json",
    "\0",
    "\n",
    "é" * 130,
    "." * 61,
]
KEYS = st.lists(st.sampled_from(EDGE_CASE_KEY_PARTS), max_size=8).map("".join)


@given(KEYS)
@example("x" * 297 + ".json")
@settings(deadline=None, derandomize=True, max_examples=500)
def test_any_key_round_trips_through_safe_path(key):
    segments = key_to_path(key).split("/")
    assert all(
        0 < len(part.encode()) <= 255 and not part.startswith(".") and "\0" not in part
        for part in segments
    )
    assert (
        path_to_key("/".join(segments))
        == path_to_key(key_to_path(key, is_taken=lambda *_: True))
        == key
    )


def test_regular_key_is_not_escaped():
    key = "raw/weather/period=2025-01-15_2025-01-15/location_id=são paulo/weather.json"
    assert key_to_path(key) == key


def test_objects_round_trip_through_files(table, tmp_path):
    keys = ["a.json", "a.json/b.json", "../up", "", "100% é+.txt", "x" * 400]
    objects = [
        make_raw_object("", f"{{\n{len(key)}\n}}", object_key=f"raw/weather/{key}")
        for key in keys
    ]
    objects.append(make_raw_object("a", "ünï", bucket_name=".öther/bucket.json"))
    outside_prefix = make_raw_object("", "{}", object_key="curated/a.json")

    buckets = write_buckets(
        table("raw_objects", [*objects, outside_prefix]), str(tmp_path)
    )
    actual = collect_rows(
        read_buckets(buckets, str(tmp_path), "raw/weather/"),
        "bucket_name",
        "object_key",
        "body",
    )
    assert actual == sorted(
        (row["bucket_name"], row["object_key"], row["body"]) for row in objects
    )


@pytest.mark.parametrize(
    "keys", [["a", "a/b", "a/b/c"], ["a/b/c", "a/b", "a"], ["", "/", "//"]]
)
def test_key_can_be_directory_prefix_of_another_in_any_write_order(
    table, spark, tmp_path, keys
):
    for body in ("first", "second"):
        write_objects(
            table(
                "raw_objects",
                [make_raw_object("", body, object_key=key) for key in keys],
            ).coalesce(1),
            str(tmp_path),
        )
    actual = collect_rows(read_objects(spark, str(tmp_path)), "object_key", "body")
    assert actual == [(key, "second") for key in sorted(keys)]


def test_single_period_listing_is_distributed_across_all_tasks(spark, tmp_path):
    for i in range(2_000):
        write_file(tmp_path / f"period=one/location_id={i}/weather.json", "{}")
    partition_sizes = collect_values(
        list_objects(spark, str(tmp_path)).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert (
        sum(partition_sizes) == 2_000
        and len(partition_sizes) == spark.sparkContext.defaultParallelism
        and max(partition_sizes) < 600
    )


def test_write_text_overwrites_unless_replace_is_false(spark, tmp_path):
    path = str(tmp_path / "new" / "note")
    for text in ("first", "ünï"):
        storage.write_text(spark, path, text)
    with pytest.raises(FileExistsError):
        storage.write_text(spark, path, "third", replace=False)
    assert (
        storage.read_text(spark, path) == "ünï"
        and len(list(tmp_path.glob("new/*"))) == 1
    )


def test_task_retry_does_not_duplicate_or_lose_objects(spark, tmp_path, setting):
    def fail_on_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 3 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made to fail for this test")
            yield batch

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    objects_df = spark.range(10, numPartitions=1).selectExpr(
        "id || '.json' AS object_key", "repeat(id, 100000) AS body"
    )
    written_df = write_objects(
        objects_df.mapInArrow(fail_on_first_attempt, objects_df.schema), str(tmp_path)
    )
    assert written_df.count() == 10
    assert read_data_files(tmp_path) == {
        f"{i}.json": b"%d" % i * 100_000 for i in range(10)
    }


def test_remote_filesystem_requests_run_concurrently_and_preserve_order(tmp_path):
    barrier = Barrier(3, timeout=30)

    def request(name: str) -> str:
        barrier.wait()
        return name.upper()

    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    assert for_each_file(filesystem, request, "abc") == ["A", "B", "C"]


def test_read_objects_includes_empty_and_binary_files_but_skips_hidden_files(
    spark, tmp_path
):
    write_file(tmp_path / "a/b/c/empty.json", "")
    write_file(tmp_path / "a/.unfinished", "{")
    (tmp_path / "binary").write_bytes(b"\xff\xfe")
    actual = collect_rows(read_objects(spark, str(tmp_path)), "object_key", "body")
    assert actual == [("a/b/c/empty.json", ""), ("binary", None)]


def test_staged_data_is_written_to_checkpoint_dir_and_removed_on_exit(spark):
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not staging_dir.exists()


def test_actions_run_concurrently_and_propagate_exceptions(spark):
    barrier = Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


@pytest.mark.parametrize("partition_by", [("part",), ()])
def test_writes_one_file_per_partition_unless_advisory_size_is_exceeded(
    spark, lake, setting, partition_by
):
    numbers_table = lake.table("numbers", "value int, part int", partition_by)
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "hash(id) AS value", "int(id DIV 40000) AS part"
    )
    numbers_table.overwrite(df)
    assert len(read_data_files(numbers_table.path)) == 1

    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    numbers_table.overwrite(df)
    assert len(read_data_files(numbers_table.path)) == 4


@pytest.fixture
def numbers(spark, lake) -> StoredTable:
    numbers_table = lake.table("numbers", "value int, part int", ("part",))
    numbers_table.append(create_local_df(spark, [(1, 1), (2, 2)], numbers_table.schema))
    return numbers_table


def test_rewrite_leaves_table_unchanged_when_verification_fails(numbers):
    def fail_verification(_):
        raise ValueError("refused")

    files_before = read_data_files(numbers.path)
    with pytest.raises(ValueError, match="refused"):
        numbers.rewrite(
            numbers.read().selectExpr("0 AS value", "part"), verify=fail_verification
        )
    numbers.recover()
    assert read_data_files(numbers.path) == files_before


def test_interrupted_rewrite_is_readable_and_completed_by_next_write(
    spark, numbers, monkeypatch
):
    def corrupt_partition_then_interrupt(*_):
        for file in Path(numbers.path, "part=1").glob("*.parquet"):
            file.write_bytes(b"")
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(StoredTable, "_write", corrupt_partition_then_interrupt)
        numbers.rewrite(
            numbers.read_partitions(["1"]).selectExpr("value + 10 AS value", "part")
        )
    assert collect_rows(numbers.read()) == [(2, 2), (11, 1)]

    numbers.append(create_local_df(spark, [(3, 1)], numbers.schema))
    numbers.recover()
    assert collect_rows(numbers.read()) == [(2, 2), (3, 1), (11, 1)]

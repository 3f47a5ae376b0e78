import pytest
from pyspark.sql.functions import count, lit, spark_partition_id

from rainshed.operators.joins import fits_broadcast, join_lookup
from rainshed.operators.sizes import apply_by_group_size
from rainshed.plans.physical import formatted_plan
from rainshed.sources.literals import create_local_df
from tests.comparing import collect_rows, collect_values


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which 90% of the rows are exact duplicates with the same hot key."""
    key_expr = "CASE WHEN id % 10 > 0 THEN 'hot' WHEN id % 50 > 0 THEN concat('cold ', id % 70) END AS key"
    return spark.range(2_000, numPartitions=16).selectExpr(key_expr)


@pytest.fixture
def lookup(spark):
    return create_local_df(
        spark,
        [("hot", 1), ("hot", 2), ("cold 10", 3), (None, 4)],
        "key string, label int",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_above_broadcast_limit_matches_plain_join(skewed, lookup, how):
    joined_df = join_lookup(skewed, lookup, ["key"], how, limit=0)
    assert "SortMergeJoin" in formatted_plan(joined_df)
    assert collect_rows(joined_df) == collect_rows(skewed.join(lookup, "key", how))


def test_salting_distributes_exact_duplicates_across_partitions(
    skewed, lookup, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined_df = join_lookup(skewed, lookup, ["key"], "left_semi", limit=0)
    assert (
        max(collect_values(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 1_200
    )


def test_small_lookup_is_broadcast_without_shuffle(skewed, lookup):
    plan = formatted_plan(join_lookup(skewed, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_fits_broadcast_uses_uncompressed_size(spark, tmp_path):
    spark.range(1_000, numPartitions=1).selectExpr(
        "repeat('x', 1000) AS text"
    ).write.parquet(str(tmp_path / "wide"))
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert not fits_broadcast(wide_df, limit=100_000)
    assert fits_broadcast(wide_df, limit=2_000_000)


@pytest.mark.parametrize("large_groups", [3, 300])
def test_apply_by_group_size_routes_whole_groups_to_matching_transform(
    spark, large_groups
):
    df = spark.range(large_groups).union(spark.range(400))

    def make_transform(label: str):
        return lambda subset_df: subset_df.groupBy("id").agg(
            count("*").alias("rows"), lit(label).alias("method")
        )

    actual = collect_rows(
        apply_by_group_size(
            df, "id", make_transform("ordinary"), make_transform("oversized"), limit=1
        )
    )
    assert actual == [
        (n, 2, "oversized") if n < large_groups else (n, 1, "ordinary")
        for n in range(400)
    ]

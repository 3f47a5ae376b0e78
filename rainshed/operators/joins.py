"""Join a large, skewed table to a lookup table whose size is not known in advance."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from rainshed.plans.physical import estimated_bytes
from rainshed.sources.literals import create_local_df

BROADCAST_BYTES = 64 << 20
# Salted keys are hash-partitioned and can collide, so many small buckets are needed to balance the load.
_SALTS_PER_SHARE = 8
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def fits_broadcast(lookup_df: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Return whether the rows of ``lookup_df`` fit within ``limit`` bytes.

    The optimizer's estimate rules out large tables without a scan. It is based on compressed file sizes
    and can be too low, so tables that appear small are measured.
    """
    if estimated_bytes(lookup_df) > limit:
        return False
    variable_width_cols = [
        field.name
        for field in lookup_df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    row_bytes = octet_length(struct(*variable_width_cols).cast("string")) + 8 * (
        len(lookup_df.columns) + 1
    )
    [(total_bytes,)] = lookup_df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= limit


def salt_column(columns: Sequence[str], num_salts: Column) -> Column:
    """Compute an evenly distributed salt in ``[0, num_salts)`` from the column values and the partition ID.

    The partition ID spreads out duplicate rows. Unlike a random salt, this one is stable across task retries.
    """
    return pmod(F.hash(*columns).cast("bigint") + spark_partition_id(), num_salts).cast(
        "int"
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Shuffle join that salts hot keys to spread them across tasks. ``how`` must be an inner or left-sided join.

    A key is hot if it has more rows than the average shuffle partition of ``df``, so there are
    fewer hot keys than partitions. Only the lookup rows for hot keys are replicated.
    """
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lookup_df = lookup_df.withColumns(
        {name: col(name).cast(df.schema[name].dataType) for name in join_keys}
    )
    key_hash = xxhash64(*join_keys).alias("_key")

    key_counts_df = df.groupBy(key_hash).count()
    key_skew_df = key_counts_df.withColumn(
        "shares",
        col("count") * num_partitions / key_counts_df.agg(F.sum("count")).scalar(),
    )
    hot_key_salts = [
        (row["_key"], _SALTS_PER_SHARE * ceil(row["shares"]))
        for row in key_skew_df.filter("shares > 1").collect()
    ]
    if not hot_key_salts:
        return df.join(lookup_df.hint("merge"), list(join_keys), how)
    hot_keys_df = broadcast(
        create_local_df(spark, hot_key_salts, "_key bigint, _salts int")
    )

    def with_salt_counts(input_df: DataFrame) -> DataFrame:
        return (
            input_df.select("*", key_hash)
            .join(hot_keys_df, "_key", "left")
            .fillna({"_salts": 1})
        )

    salted_df = with_salt_counts(df).select(
        *df.columns, salt_column(df.columns, col("_salts")).alias("_salt")
    )
    exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
    replicated_lookup_df = with_salt_counts(lookup_df).select(
        *lookup_df.columns, exploded_salts.alias("_salt")
    )
    return salted_df.join(
        replicated_lookup_df.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    limit: int = BROADCAST_BYTES,
) -> DataFrame:
    """Broadcast the lookup if it fits in ``limit`` bytes to avoid shuffling ``df``; otherwise use a salted join."""
    if fits_broadcast(lookup_df, limit):
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)

"""Create small DataFrames from Python values, such as the rows of a run report."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a local relation from ``rows``. The optimizer knows its size, and scanning it needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_locally(df: DataFrame) -> DataFrame:
    """Collect a small DataFrame, such as a report with one row per run, into a local relation."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)

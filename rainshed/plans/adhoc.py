"""Run ad hoc queries against a lake's registered tables and save the full results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rainshed.errors import StatementFailed
from rainshed.jobs.catalog import inside_database
from rainshed.plans.statements import quote_identifier
from rainshed.sources.lake import Lake
from rainshed.sources.storage import TemporaryFolder


def _make_parquet_compatible(df: DataFrame) -> DataFrame:
    """Rename duplicate columns and cast void columns to string, since Parquet supports neither."""
    unique_names = []
    for name in df.columns:
        while name.lower() in map(str.lower, unique_names):
            name += "_"
        unique_names.append(name)
    renamed = df.toDF(*unique_names)
    void_columns = [name for name, dtype in renamed.dtypes if dtype == "void"]
    return renamed.withColumns(
        {name: col(quote_identifier(name)).cast("string") for name in void_columns}
    )


def run_query(lake: Lake, database: str, sql_text: str) -> str:
    """Run a query, resolving unqualified table names in ``database``, and return the path of its new result folder.

    If the query fails, remove the folder and raise :class:`StatementFailed`.
    """
    folder = TemporaryFolder(lake.spark, lake.path("query-results"), "result")
    try:
        with inside_database(lake.spark, database):
            result = lake.spark.sql(sql_text)
        _make_parquet_compatible(result).write.mode("append").parquet(folder.path)
    except Exception as error:
        folder.remove()
        raise StatementFailed(f"The query failed:\n{sql_text}\n{error}") from error
    return folder.path

"""Estimate the bytes a query will scan before it runs, and reject queries that exceed a scan budget.

The physical plan gives the partitions and columns left after pruning, and the Parquet footers give the sizes of
those column chunks. File listing and footer reads run on the executors. The estimate is an upper bound: row groups
that predicate pushdown would skip are still counted, and non-Parquet files are counted at their full size.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, try_divide

from rainshed.errors import ScanBudgetExceededError
from rainshed.parallel import run_concurrently, spread
from rainshed.plans.physical import FileScan, find_file_scans
from rainshed.plans.timing import force_evaluation
from rainshed.sources.literals import create_local_df
from rainshed.sources.objects import for_each_file, list_folder, resolve_filesystem

SCAN_BUDGET_BYTES = 100 << 20


@dataclass(frozen=True)
class ScanCost:
    """The number and total size of the files a query opens, and the size of the column chunks it reads."""

    file_count: int = 0
    file_bytes: int = 0
    scanned_bytes: int = 0


def _list_data_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for scan in batch.to_pylist():
            filesystem, folder = resolve_filesystem(scan["folder"])
            path_info = filesystem.get_file_info(folder)
            entries = (
                [path_info]
                if path_info.is_file
                else list_folder(filesystem, folder, recursive=False)
            )
            data_files = (
                info
                for info in entries
                if info.is_file and info.size and not info.base_name.startswith("_")
            )
            records = [
                scan | {"name": entry.path.removeprefix(folder)} for entry in data_files
            ]
            yield pa.RecordBatch.from_pylist(
                records, batch.schema.append(pa.field("name", pa.string()))
            )


def _read_footer_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = {}

    def read_sizes(file: dict) -> dict:
        filesystem, folder = fs_cache[file["folder"]]
        with filesystem.open_input_file(folder + file["name"]) as source:
            file_bytes = source.size()
            if file["columns"] is None:
                return {
                    "label": file["label"],
                    "file_bytes": file_bytes,
                    "scanned_bytes": file_bytes,
                }
            footer = pq.read_metadata(source)
        column_indices = [
            index
            for index in range(footer.num_columns)
            if footer.schema.column(index).path.partition(".")[0] in file["columns"]
        ]
        row_groups = map(footer.row_group, range(footer.num_row_groups))
        scanned_bytes = sum(
            group.column(i).total_compressed_size
            for group in row_groups
            for i in column_indices
        )
        return {
            "label": file["label"],
            "file_bytes": file_bytes,
            "scanned_bytes": scanned_bytes,
        }

    for batch in batches:
        fs_cache |= {
            folder: resolve_filesystem(folder)
            for folder in set(batch["folder"].to_pylist()) - set(fs_cache)
        }
        filesystem, _ = fs_cache[batch["folder"][0].as_py()]
        yield pa.RecordBatch.from_pylist(
            for_each_file(filesystem, read_sizes, batch.to_pylist())
        )


def compute_scan_costs(
    spark: SparkSession, scans: Mapping[str, Sequence[FileScan]]
) -> dict[str, ScanCost]:
    """Compute the total scan cost for each label in a single Spark job."""
    folders = [
        (label, folder, scan.columns)
        for label in scans
        for scan in scans[label]
        for folder in scan.folders
    ]
    costs = dict.fromkeys(scans, ScanCost())
    if folders:
        schema = "label string, folder string, columns array<string>"
        files_df = create_local_df(spark, folders, schema).mapInArrow(
            _list_data_files, f"{schema}, name string"
        )
        sizes_df = spread(files_df, "folder", "name").mapInArrow(
            _read_footer_sizes, "label string, file_bytes bigint, scanned_bytes bigint"
        )
        totals_df = sizes_df.groupBy("label").agg(
            count("*"), F.sum("file_bytes"), F.sum("scanned_bytes")
        )
        costs |= {label: ScanCost(*metrics) for label, *metrics in totals_df.collect()}
    return costs


def enforce_scan_budget(
    query: DataFrame, budget_bytes: int | None = SCAN_BUDGET_BYTES
) -> ScanCost:
    """Return a query's scan cost, or raise :class:`ScanBudgetExceededError` if it exceeds ``budget_bytes``."""
    cost = compute_scan_costs(query.sparkSession, {"query": find_file_scans(query)})[
        "query"
    ]
    if budget_bytes is not None and cost.scanned_bytes > budget_bytes:
        raise ScanBudgetExceededError(
            f"The query would read {cost.scanned_bytes} bytes, but may read {budget_bytes}."
        )
    return cost


def _scanned_folders(scans: Sequence[FileScan]) -> set[str]:
    return {folder for scan in scans for folder in scan.folders}


def _saving_pct(before_col: str, after_col: str) -> Column:
    return 100 * (1 - try_divide(after_col, before_col))


def build_scan_report(
    queries: Mapping[str, DataFrame],
    tables: Sequence[DataFrame],
    budget_bytes: int = SCAN_BUDGET_BYTES,
) -> DataFrame:
    """Report each query's savings from partition and column pruning, and run the queries within the budget.

    ``table_bytes`` is the total size of the ``tables`` that the query reads from, ``file_bytes`` the size
    after partition pruning, and ``scanned_bytes`` the size after both partition and column pruning.
    ``result_rows`` is null for a query that exceeds the budget.
    """
    spark = tables[0].sparkSession
    table_scans = {
        f"table {index}": find_file_scans(table) for index, table in enumerate(tables)
    }
    query_scans = {
        f"query {name}": find_file_scans(query) for name, query in queries.items()
    }
    costs = compute_scan_costs(spark, table_scans | query_scans)

    def measure_and_run(name: str) -> tuple:
        cost = costs[f"query {name}"]
        folders = _scanned_folders(query_scans[f"query {name}"])
        table_bytes = sum(
            costs[label].file_bytes
            for label, scans in table_scans.items()
            if _scanned_folders(scans) & folders
        )
        allowed = cost.scanned_bytes <= budget_bytes
        return (
            name,
            table_bytes,
            *astuple(cost),
            allowed,
            force_evaluation(queries[name]) if allowed else None,
        )

    report_df = create_local_df(
        spark,
        run_concurrently(spark, *(partial(measure_and_run, name) for name in queries)),
        "query_name string, table_bytes bigint, file_count bigint, file_bytes bigint, scanned_bytes bigint, "
        "allowed boolean, result_rows bigint",
    )
    return report_df.withColumns(
        {
            "partition_saving_pct": _saving_pct("table_bytes", "file_bytes"),
            "column_saving_pct": _saving_pct("file_bytes", "scanned_bytes"),
            "total_saving_pct": _saving_pct("table_bytes", "scanned_bytes"),
        }
    )

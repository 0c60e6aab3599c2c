"""Helpers for inspecting the scans and shuffles of a query or job."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def get_executed_operators(df: DataFrame) -> list:
    """Run the query and return the operators in its final adaptive query execution (AQE) plan."""
    df.collect()
    return list(_walk_plan(df._jdf.queryExecution().executedPlan()))


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for i in range(node.children().size()):
        yield from _walk_plan(node.children().apply(i))


def filter_operators(operators: list, name: str, column: str) -> list:
    """Return the operators whose name contains ``name`` and whose output schema includes ``column``."""
    return [
        node
        for node in operators
        if name in node.nodeName() and column in list(node.schema().fieldNames())
    ]


def get_scan_metrics(df: DataFrame, column: str) -> Counter:
    """Run the query and return the total ``files`` and ``rows`` reported by Parquet scans that read ``column``."""
    totals = Counter()
    for scan in filter_operators(get_executed_operators(df), "Scan parquet", column):
        # The file count metric is recorded before bucket pruning, so count the files assigned to tasks instead.
        file_count = sum(
            len(partition.files()) for partition in scan.inputRDD().partitions()
        )
        totals.update(files=file_count, rows=scan.longMetric("numOutputRows").value())
    return totals


def corrupt_row_groups(
    directory: Path, *columns: str, unless: Callable[[pa.Table], bool] = lambda _: False
) -> int:
    """Corrupt Parquet column chunks under ``directory`` so reads fail, and return the affected row group count."""
    corrupted_count = 0
    for file in [path for path in directory.rglob("*.parquet") if path.is_file()]:
        content, parquet = bytearray(file.read_bytes()), pq.ParquetFile(file)
        row_groups = [
            index
            for index in range(parquet.num_row_groups)
            if not unless(parquet.read_row_group(index))
        ]
        for index, column in product(row_groups, columns):
            chunk = parquet.metadata.row_group(index).column(
                parquet.schema.names.index(column)
            )
            start = chunk.dictionary_page_offset or chunk.data_page_offset
            content[start : start + chunk.total_compressed_size] = (
                b"\xff" * chunk.total_compressed_size
            )
        file.write_bytes(content)
        # Remove the checksums: they span column boundaries and would also fail reads of intact columns.
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
        corrupted_count += len(row_groups)
    return corrupted_count

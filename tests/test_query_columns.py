"""Every query has the columns and types that its users rely on, and runs on empty tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq

from lotledger import queries
from tests.helpers import schema_string
from tests.query_columns import QUERY_COLUMNS


def iter_queries():
    for module in pkgutil.iter_modules(queries.__path__, "lotledger.queries."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if name[0] != "_" and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                yield function


def test_columns_and_types_on_empty_tables(spark, test_data, tmp_path, interpreted):
    for path in (test_data / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), tmp_path / path.name)

    def run(query):
        result = query(spark, str(tmp_path))
        result.collect()
        return query.__name__, schema_string(result)

    with ThreadPoolExecutor(4) as pool:
        assert dict(pool.map(run, iter_queries())) == QUERY_COLUMNS

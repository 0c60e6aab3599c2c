"""Batch and streaming readers for a directory of Parquet tables with declared schemas."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lotledger.schemas import Table
from lotledger.session import prepare_session
from lotledger.sources.files import Location


class TableFolder:
    """A read-only directory in which each table is a file or subdirectory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare_session(spark)
        self.root = str(root).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def extent(self, table: Table) -> tuple[list[str], int]:
        """Return a table's file paths and total size, used to detect newly landed data."""
        return (
            sorted(self.read(table).inputFiles()),
            Location(self.spark, self.path(table)).size(),
        )

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def stream(self, table: Table, **options: object) -> DataFrame:
        """Read a table as a file stream; ``options`` such as maxBytesPerTrigger control the micro-batch size."""
        # A glob also supports single-file tables; a plain path would have to be a directory.
        pattern = f"{self.root}/{{{table.name}}}.parquet"
        return (
            self.spark.readStream.schema(table.ddl).options(**options).parquet(pattern)
        )


def create_local_dataframe(spark: SparkSession, ddl: str, **columns: list) -> DataFrame:
    """Create a small DataFrame of job arguments. Arrow yields a local relation that needs no Python worker."""
    return spark.createDataFrame(pa.table(columns), ddl)

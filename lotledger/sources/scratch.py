"""Staging of intermediate results on shared storage, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lotledger.sources.files import ManagedFolder

_active_scratch_space: ContextVar[tuple[SparkSession, str] | None] = ContextVar(
    "scratch_space", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotledger-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{shared_folder(spark)}/lotledger/{prefix}-{uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` as Parquet in the shared folder and read it back.

    Multiple outputs can then share one pass over an expensive input, each reading only the columns it needs,
    and the planner has an accurate size for broadcast decisions. Outside a :func:`scratch_space`
    the files are not cleaned up, because a lazily evaluated result may still read them.
    """
    spark, scratch_dir = _active_scratch_space.get() or (df.sparkSession, None)
    path = (
        f"{scratch_dir}/{uuid4().hex}" if scratch_dir else new_folder(spark, "staged")
    )
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Open a scope in which staged data is read through ``spark``, and delete that data on exit."""
    folder = ManagedFolder(spark, f"{shared_folder(spark)}/lotledger")
    token = _active_scratch_space.set((spark, str(folder)))
    try:
        yield
    finally:
        _active_scratch_space.reset(token)
        folder.remove()


def run_concurrently[In, Out](
    spark: SparkSession, func: Callable[[In], Out], items: Iterable[In]
) -> list[Out]:
    """Apply ``func`` to each item concurrently, inheriting the caller's Spark job group and scratch space."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]

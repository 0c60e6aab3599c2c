"""Required and recommended Spark session configuration."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs need to run at scale. Applied to every session unless already set.
RUNTIME_DEFAULTS = {
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Some streams hold state for every fetch or listing, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Let a batch too large to broadcast still prune a large scan, using a Bloom filter of at most 8 MB.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "512m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": "67108864",
    # Cap Arrow batches: documents are large, and a Python worker uses several times the batch size in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}
# Additional defaults for sessions that open a store.
STORE_DEFAULTS = {
    # Use a shuffled hash join when a bucket's changed keys fit this size at runtime, to avoid sorting its documents.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}
# These must be set at session startup.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    # One job generates more classes than the default cache holds, which would force recompilation for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_session_config_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` override them."""
    builder = SparkSession.builder.appName("lotledger").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return prepare_session(builder.getOrCreate())


def prepare_session(
    spark: SparkSession, extra_defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply RUNTIME_DEFAULTS and ``extra_defaults`` where unset, and allow duplicate JSON keys.

    Only the duplicate key setting affects results: a repeated key keeps its last value.
    Opening a table folder or a store calls this automatically, so it only needs to be called
    when passing your own DataFrames to the plans.
    """
    for name, value in {**RUNTIME_DEFAULTS, **(extra_defaults or {})}.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting. A lock is held throughout, so keep the block short."""
    with _session_config_lock:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)

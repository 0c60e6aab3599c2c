"""Track the latest version of each key in a stream, at a cost that depends only on the batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lotledger.operators.keyed import aggregate


def latest_version_updates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Emit each key's latest row by ``order_by`` whenever a micro-batch changes it. Requires update output mode.

    ``replaces`` indicates whether an earlier batch emitted a row for that key.

    This is a streaming aggregation: each task shuffles one row per hot key, and the state store is queried only for
    the batch's keys. Update mode emits every such key, changed or not, so rows are tagged with their batch
    timestamp, which is stable across replays. Ties go to the earliest batch, so duplicates are not re-emitted.
    """
    value_cols = ", ".join(column for column in df.columns if column not in keys)
    latest = aggregate(
        df.selectExpr("*", "unix_micros(current_timestamp()) AS _batch"),
        keys,
        f"max_by(struct({value_cols}, _batch), struct({', '.join(order_by)}, -_batch)) AS leader",
        "min(_batch) < max(_batch) AS replaces",
    )
    updates = latest.filter("leader._batch = unix_micros(current_timestamp())")
    return updates.select(*keys, "leader.*", "replaces").drop("_batch")

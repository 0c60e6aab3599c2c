"""Exactly-once streaming sink for the store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotledger.jobs.run import Run
from lotledger.sources.store import Store, Write


@dataclass(frozen=True)
class Sink:
    """Target store and trigger settings for a streaming query.

    With an ``interval`` such as '1 minute' the query keeps running; without one, it stops after
    processing all available data. Each micro-batch is a run stamped with ``as_of``, or else the current time.
    """

    store: Store
    interval: str | None = None
    as_of: datetime | None = None

    def start(
        self,
        name: str,
        df: DataFrame,
        plan_writes: Callable[[DataFrame, Run], Sequence[Write]],
    ) -> StreamingQuery:
        """Start a query that commits the output of ``plan_writes`` once per micro-batch, even if it is replayed."""

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            run = Run(self.as_of or datetime.now(UTC), f"{name}-{batch_id}")
            if not self.store.commit_once(
                f"stream/{name}", lambda: plan_writes(batch, run), batch_id
            ):
                # Upstream stateful operators commit their state only if the batch is fully consumed.
                batch.write.format("noop").mode("append").save()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.option(
            "checkpointLocation", f"{self.store.root}/_streams/{name}"
        )
        return (
            writer.outputMode("update")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
            .start()
        )

"""The ingest and transform work queues, defined as filters on row state rather than separate tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotledger.operators.ordered import take_first
from lotledger.sites import Site


@dataclass(frozen=True)
class Queue:
    """A FIFO queue of rows matching the SQL predicate ``waiting``, ordered by the ``since`` column, then by id."""

    name: str
    waiting: str
    since: str

    def batch(
        self, site: Site, df: DataFrame, batch_size: int | None = None
    ) -> DataFrame:
        """Return a site's next batch: all pending rows if ``batch_size`` is None, no rows if zero or less."""
        if batch_size is None:
            return site.own(df).filter(self.waiting)
        return self.numbered_batch(site, df, batch_size).drop("queue_pos")

    def numbered_batch(
        self, site: Site, df: DataFrame, batch_size: int | None = None
    ) -> DataFrame:
        """Like :meth:`batch`, with a 1-based ``queue_pos``. Only the keys are sorted, never the documents."""
        pending_df = self.batch(site, df)
        batch_keys = take_first(
            pending_df.select(self.since, "id"),
            [self.since, "id"],
            batch_size,
            "queue_pos",
        )
        return pending_df.join(batch_keys.drop(self.since), "id")


INGEST_QUEUE = Queue("ingest", waiting="eligible IS NULL", since="discovered_at")
TRANSFORM_QUEUE = Queue("transform", waiting="processed = false", since="created_at")

"""Run context: the run id and timestamp, idempotent commits, and run logging."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.layout import union_all
from lotledger.schemas import BY_RUN_DAY, RUN_DAYS, RUN_SUMMARIES, Table
from lotledger.sites import Site
from lotledger.sources.files import ManagedFolder
from lotledger.sources.folder import create_local_dataframe
from lotledger.sources.progress import get_or_create_folder
from lotledger.sources.pruning import in_predicate
from lotledger.sources.scratch import scratch_space
from lotledger.sources.store import Store, Write

# Store subfolder for checkpoints: job output that is complete but not yet committed.
PROGRESS = "_progress"


@dataclass(frozen=True)
class Run:
    """A single run of one or more jobs. Every timestamp it writes is ``as_of``.

    Restarting a job with the same ``id`` and options resumes the run and skips completed steps.
    Different options make it a new request, which is executed and logged separately.
    """

    as_of: datetime = field(default_factory=lambda: datetime.now(UTC))
    id: str = field(default_factory=lambda: uuid4().hex)
    options_digest: str = ""

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")

    @property
    def time(self) -> Column:
        return F.lit(self.as_of)

    @property
    def day(self) -> str:
        return self.as_of.astimezone(UTC).date().isoformat()

    def with_options(self, *options: object) -> Run:
        """Return a copy of this run scoped to ``options``. DataFrames are hashed by content, other values by repr."""
        option_values = [
            _compute_checksum(option) if isinstance(option, DataFrame) else option
            for option in options
        ]
        normalized = [
            sorted(map(repr, option)) if isinstance(option, list | tuple) else option
            for option in option_values
        ]
        return replace(self, options_digest=_hash_values(normalized))

    def commit_once(
        self, store: Store, job: str, build_writes: Callable[[], Sequence[Write]]
    ) -> None:
        """Commit the result of ``build_writes``, unless this run already completed the job with these options."""
        store.commit_once(self._step(job), lambda: self.dated(build_writes()))

    def commit_resumably(
        self,
        store: Store,
        job: str,
        compute_rows: Callable[[], DataFrame],
        build_writes: Callable[[DataFrame], Sequence[Write]],
        describe_inputs: Callable[[], object] = tuple,
    ) -> None:
        """Like :meth:`commit_once`, but checkpoint the expensive ``compute_rows`` result for ``build_writes``.

        The checkpoint stays in the store until the commit succeeds. A restart reuses it and any tables written from it,
        unless the store version or the result of ``describe_inputs`` (what else ``compute_rows`` reads) has changed.
        """
        spark = store.spark
        progress_folder = ManagedFolder(store.spark, f"{store.root}/{PROGRESS}")

        def write_checkpoint() -> str:
            folder = f"{PROGRESS}/{progress_folder.name}/{uuid4().hex}"
            with scratch_space(spark):
                compute_rows().write.parquet(f"{store.root}/{folder}")
            return folder

        def resume() -> list[Write]:
            checkpoint_key = _hash_values(
                [self._step(job), store.version, describe_inputs()]
            )
            checkpoint_path = get_or_create_folder(
                spark, store.root, f"{PROGRESS}/{checkpoint_key}", write_checkpoint
            )
            # Tables contain the run timestamp, so a restart with a different as_of rewrites them from the checkpoint.
            return [
                replace(
                    write,
                    notes=f"{checkpoint_path}-written/{_hash_values([self.as_of.isoformat(), index, write.table.name])}",
                )
                for index, write in enumerate(
                    build_writes(spark.read.parquet(f"{store.root}/{checkpoint_path}"))
                )
            ]

        try:
            self.commit_once(store, job, resume)
        except (Py4JJavaError, PySparkException):
            # An earlier attempt presumed dead may commit first and delete the checkpoint this attempt is reading.
            store.refresh()
            if not store.is_done(self._step(job)):
                raise
        progress_folder.remove()

    def _step(self, job: str) -> str:
        return f"{self.id}/{job}/{self.options_digest}"

    def dated(self, writes: Sequence[Write]) -> list[Write]:
        """Return ``writes``, plus a RUN_DAYS index entry if any target table is partitioned by run day."""
        if not any(BY_RUN_DAY in write.table.partitions for write in writes):
            return list(writes)
        entry = create_local_dataframe(
            writes[0].rows.sparkSession,
            RUN_DAYS.ddl,
            run_id=[self.id],
            run_day=[self.day],
        )
        return [*writes, Write(RUN_DAYS, entry)]

    def record(self, table: Table, job: str, df: DataFrame) -> Write:
        """Build the write that appends ``df`` to a log table with this run's metadata. Missing columns are null."""
        null_columns = {
            column: F.lit(None) for column in table.columns if column not in df.columns
        }
        run_metadata = {
            "run_id": self.id,
            "job": job,
            "options_digest": self.options_digest,
            "recorded_at": self.as_of,
        }
        return Write(
            table,
            df.withColumns(
                null_columns
                | {name: F.lit(value) for name, value in run_metadata.items()}
            ),
        )

    def recorded(
        self, store: Store, *jobs: str, table: Table = RUN_SUMMARIES
    ) -> DataFrame:
        """Read this run's rows from a log table, filtered by its options digest and by ``jobs`` when set.

        The scan is pruned to the days on which the run was active, which are looked up by run id.
        """
        is_this_run = F.col("run_id") == self.id
        days = [
            self.day,
            *[
                row.run_day
                for row in store.read(RUN_DAYS).filter(is_this_run).collect()
            ],
        ]
        log_rows = store.read(table, where=in_predicate(BY_RUN_DAY.name, days)).filter(
            is_this_run
        )
        if self.options_digest:
            log_rows = log_rows.filter(F.col("options_digest") == self.options_digest)
        return log_rows.filter(F.col("job").isin(*jobs)) if jobs else log_rows


def _hash_values(values: list) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:16]


def _compute_checksum(df: DataFrame) -> str:
    return str(df.selectExpr("sum(CAST(xxhash64(*) AS decimal(28)))").first()[0])


def get_job_name(job: str, dry_run: bool) -> str:
    """Return the job name, with a suffix for dry runs so they are never mistaken for real runs."""
    return f"{job} (dry run)" if dry_run else job


def count_per_site(
    df: DataFrame, sites: Iterable[Site], conditions: Mapping[str, str]
) -> DataFrame:
    """Count the rows matching each named SQL condition per site, with zeros for sites that have no rows."""
    all_sites = create_local_dataframe(
        df.sparkSession, "source_site string", source_site=[site.name for site in sites]
    )
    count_exprs = [
        F.expr(f"count_if(_counts AND {condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    return (
        union_all([df.withColumn("_counts", F.lit(True)), all_sites])
        .groupBy("source_site")
        .agg(*count_exprs)
    )


def with_summary(
    df: DataFrame,
    title: str,
    counters: Iterable[str],
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a ``counters`` map of the given columns and a ``summary_line``, using ``labels`` as its display names."""
    counters, labels = list(counters), {
        "source_listing_id": "listing_id",
        **(labels or {}),
    }
    summary_columns = [
        column for column in ["source_listing_id", *counters] if column in df.columns
    ]
    summary_parts = [
        f"' {labels.get(column, column)}=', {column}" for column in summary_columns
    ]
    map_entries = [f"'{column}', bigint({column})" for column in counters]
    return df.selectExpr(
        "*",
        f"map({', '.join(map_entries)}) AS counters",
        f"concat('{title} summary:', {', '.join(summary_parts)}) AS summary_line",
    )


def build_counter_exprs(names: Iterable[str], data_type: str = "bigint") -> list[str]:
    """Build SQL expressions that extract a recorded summary's counters into columns."""
    return [f"{data_type}(counters['{name}']) AS {name}" for name in names]

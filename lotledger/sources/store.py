"""A Parquet table store with atomic multi-table commits.

A job writes only its changed rows, to a new folder per table, and then publishes a small manifest
that lists the folders of all tables. Readers use the latest manifest, so they see all of a job's
writes or none, and an interrupted job needs no rollback. Nothing is overwritten or deleted;
unreferenced folders are left to the storage retention policy.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.operators.layout import union_all
from lotledger.schemas import Table
from lotledger.session import STORE_DEFAULTS, prepare_session
from lotledger.sources import table_files
from lotledger.sources.files import Location
from lotledger.sources.progress import get_or_create_folder
from lotledger.sources.pruning import FILE_COLUMN
from lotledger.sources.scratch import scratch_space, run_concurrently
from lotledger.sources.table_files import (
    group_compatible_folders,
    bucket_count,
    align_to_buckets,
    is_external,
    key_join_condition,
    folder_version,
)

# Minimum number of recent, similarly sized folders that are merged into one to keep a table's reads cheap.
MERGE_FOLDERS = 12
# Maximum attempts to plan and commit a step when it conflicts with concurrent commits.
MAX_ATTEMPTS = 10
# Maximum steps per manifest. Older steps are found through a link to an earlier manifest.
MANIFEST_STEPS = 1000


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. Nothing was published; refresh the store and retry the job."""


@dataclass(frozen=True)
class Write:
    """The changes to one table within a commit.

    ``rows`` are upserted by key and must be unique per key; if the table has no key, they are appended.
    ``deleted`` lists other keys to delete. With ``replace``, ``rows`` overwrite the whole table.
    ``notes`` is a completion marker path, relative to the store root, that uniquely identifies these
    rows. If set, output finished by an earlier attempt at the same commit is reused.
    """

    table: Table
    rows: DataFrame
    deleted: DataFrame | None = None
    replace: bool = False
    notes: str | None = None


class Store:
    """A snapshot of the tables under ``root``, as of the last commit this instance made or loaded.

    Bucketed tables are written with ``buckets`` buckets. By default an existing table keeps its bucket count and a
    new one uses the session's shuffle partition count. Compaction rewrites a whole table with the current count.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = prepare_session(spark, STORE_DEFAULTS)
        self.buckets = buckets
        self.root = str(Location(spark, root))
        self.version = 0
        self._folders: dict[str, list[str]] = {}
        self._steps: dict[str, int] = {}
        self._earlier_steps = 0
        self._folder_bytes: dict[str, int] = {}
        # Per table, the id high-water mark and the version up to which its folders have been scanned.
        self._highest_ids: dict[str, tuple[int, int]] = {}
        self._one_step_at_a_time = threading.Lock()
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit. Versions are contiguous, so an exponential search finds it without a file listing."""
        latest_version, stride = self.version, 1
        while stride:
            if self._manifest(latest_version + stride).exists():
                latest_version = latest_version + stride
                stride = stride * 2
            else:
                stride //= 2
        if latest_version > self.version:
            manifest = self._read_manifest(latest_version)
            self.version, self._folders = latest_version, manifest["folders"]
            self._steps, self._earlier_steps = _manifest_steps(manifest)
            self._folder_bytes, self._highest_ids = manifest.get(
                "bytes", {}
            ), manifest.get("highest_ids", {})

    def has(self, table: Table) -> bool:
        return table.name in self._folders

    def is_done(self, step: str, batch_id: int = 0) -> bool:
        """Return whether this step has been committed; for a stream, at ``batch_id`` or later."""
        steps = self._steps
        earlier_version = self._earlier_steps
        while earlier_version and step not in steps:
            steps, earlier_version = _manifest_steps(
                self._read_manifest(earlier_version)
            )
        return steps.get(step, -1) >= batch_id

    def read(
        self, table: Table, matching: DataFrame | None = None, where: str = "true"
    ) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it was never written.

        If given, ``matching`` filters the rows by key and should not contain duplicate keys. A small
        batch is broadcast, and a large one is shuffled to match the table's buckets. The SQL
        predicate ``where`` may reference partition columns as well as data columns.
        """
        return _drop_tombstones(table, self._current(table, matching).filter(where))

    def locate(self, table: Table, batch_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, or those matching a staged ``batch_df``, with file path and partition columns.

        The batch is used to prune the scan; a batch of previously located rows prunes it to exactly their files.
        """
        predicate = (
            "true"
            if batch_df is None
            else table_files.pruning_predicate(table, batch_df)
        )
        return _drop_tombstones(
            table,
            self._current(table, batch_df).filter(predicate),
            FILE_COLUMN,
            *table.partition_names,
        )

    def changed_since(self, table: Table, version: int) -> DataFrame:
        """Return the current rows that were written or marked after the given store version."""
        return _drop_tombstones(
            table, self._current(table).filter(f"_version > {version}")
        )

    def highest_id(self, table: Table) -> int:
        """Return the highest id the table is known to have used, or 0. Only folders not yet scanned are read."""
        highest, scanned_version = self._highest_ids.get(table.name, (0, -1))
        if unscanned := [
            folder
            for folder in self._folders.get(table.name, [])
            if folder_version(folder) > scanned_version
        ]:
            highest = max(
                highest, self._scan(table, unscanned).agg(F.max("id")).first()[0] or 0
            )
        self._highest_ids[table.name] = (highest, self.version)
        return highest

    def reserve_ids(self, table: Table, highest: int = 0) -> None:
        """Prevent reuse of the table's existing ids and any id up to ``highest``. Persisted by the next commit."""
        self._highest_ids[table.name] = (
            max(self.highest_id(table), highest),
            self.version,
        )

    def create(self, tables: Iterable[Table]) -> None:
        """Create an empty table for each of ``tables`` that does not exist yet."""
        missing = {table.name: [] for table in tables if not self.has(table)}
        if missing:
            self._publish({**self._folders, **missing}, {})

    def attach(self, paths: Mapping[Table, str]) -> None:
        """Register external Parquet data as the contents of tables, without copying or ever modifying it."""
        attached = {
            table.name: [str(Location(self.spark, path))]
            for table, path in paths.items()
        }
        for table in paths:
            self._highest_ids.pop(table.name, None)
        self._publish({**self._folders, **attached, **_empty_mark_tables(paths)}, {})

    def commit(
        self, writes: Sequence[Write], step: str | None = None, batch_id: int = 0
    ) -> None:
        """Run all writes concurrently, then atomically publish them and record ``step`` as done.

        Any row that violates a table constraint fails the whole commit.
        """
        new_folders = run_concurrently(self.spark, self._write_once, writes)
        folders = self._folders | _empty_mark_tables(
            write.table for write in writes if write.replace
        )
        for write, folder in zip(writes, new_folders):
            retained_folders = (
                [] if write.replace else folders.get(write.table.name, [])
            )
            folders[write.table.name] = self._merge_alike(
                write.table, [*retained_folders, folder]
            )
        self._publish(folders, {step: batch_id} if step else {})

    def commit_once(
        self, step: str, plan_writes: Callable[[], Sequence[Write]], batch_id: int = 0
    ) -> bool:
        """Run ``plan_writes`` against the latest snapshot and commit the result. Return False if already committed.

        This makes the step idempotent across restarts. After a commit conflict, the writes are replanned and retried.
        """
        with self._one_step_at_a_time:
            for _ in range(MAX_ATTEMPTS):
                self.refresh()
                if self.is_done(step, batch_id):
                    return False
                with scratch_space(self.spark), suppress(ConcurrentWriteError):
                    self.commit(plan_writes(), step, batch_id)
                    return True
        raise ConcurrentWriteError(
            f"other jobs kept committing to {self.root} before {step} could"
        )

    def compact(self, tables: Iterable[Table]) -> None:
        """Rewrite each table as a single folder in its current layout, so that reads need no join."""
        if uncompacted := [table for table in tables if not self._is_compact(table)]:
            self.commit(
                [
                    Write(table, self.locate(table), replace=True)
                    for table in uncompacted
                ]
            )

    def _is_compact(self, table: Table) -> bool:
        bucket_counts = [
            bucket_count(folder) for folder in self._folders.get(table.name, [])
        ]
        return bucket_counts in (
            [],
            [self._bucket_count(table)],
        ) and not self._mark_folders(table)

    def _bucket_count(self, table: Table) -> int:
        if not table.bucket_by:
            return 0
        current_buckets = (
            bucket_count(self._folders[table.name][-1])
            if self._folders.get(table.name)
            else 0
        )
        return (
            self.buckets
            or current_buckets
            or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        return union_all(
            table_files.scan(self.spark, table, self.root, group)
            for group in group_compatible_folders(folders) or [[]]
        )

    def _mark_folders(self, table: Table) -> list[str]:
        return self._folders.get(table.marks.name, []) if table.mark else []

    def _current(self, table: Table, matching: DataFrame | None = None) -> DataFrame:
        return self._newest(
            table,
            self._folders.get(table.name, []),
            matching,
            self._mark_folders(table),
        )

    def _newest(
        self,
        table: Table,
        folders: list[str],
        matching: DataFrame | None = None,
        mark_folders: list[str] | None = None,
    ) -> DataFrame:
        """Return the latest version of each key in ``folders``, including tombstones, with that version's marks applied.

        Each group of folders with the same layout is joined separately, so only keys are shuffled, not the stored rows.
        """
        if not folders or not table.key:
            return self._scan(table, folders)

        def read_aligned_keys(
            group: list[str], source_table: Table, source_folders: list[str]
        ) -> DataFrame:
            later_df = _as_later_versions(
                table,
                _filter_by_keys(
                    table, self._scan(source_table, source_folders), matching
                ),
            )
            return align_to_buckets(table, group[0], later_df, "later_")

        def read_group(group: list[str], drop_superseded: bool = True) -> DataFrame:
            rows = _filter_by_keys(table, self._scan(table, group), matching)
            if drop_superseded:
                rows = rows.join(
                    read_aligned_keys(group, table, folders[1:]),
                    _superseded_condition(table),
                    "left_anti",
                )
            return (
                _apply_marks(
                    table, rows, read_aligned_keys(group, table.marks, mark_folders)
                )
                if mark_folders
                else rows
            )

        # Nothing supersedes the last folder, so newly ingested documents skip the anti join.
        return union_all(
            [
                *map(read_group, group_compatible_folders(folders[:-1])),
                read_group(folders[-1:], drop_superseded=False),
            ]
        )

    def _write_once(self, write: Write) -> str:
        if write.notes is None:
            return self._write(write)
        return get_or_create_folder(
            self.spark, self.root, write.notes, lambda: self._write(write)
        )

    def _write(self, write: Write) -> str:
        table = write.table
        version_expr = f"{self.version + 1}L AS _version"
        partition_columns = [
            name for name in table.partition_names if name in write.rows.columns
        ]
        rows = write.rows.selectExpr(
            *_validated_column_exprs(table), version_expr, *partition_columns
        )
        if write.deleted is not None:
            tombstones_df = write.deleted.selectExpr(
                *table.key, version_expr, "true AS _deleted"
            )
            rows = rows.unionByName(tombstones_df, allowMissingColumns=True)
        return self._save(table, rows)

    def _merge_alike(self, table: Table, folders: list[str]) -> list[str]:
        """Merge the latest folders once there are at least ``MERGE_FOLDERS`` and none exceeds a third of their size.

        This is size-tiered compaction: each merge moves a row to a folder about three times as large, so a row is
        rewritten only a few times, and small commits never trigger a rewrite of a large folder.
        """
        managed_folders = [folder for folder in folders if not is_external(folder)]
        for start in range(len(managed_folders) - MERGE_FOLDERS + 1):
            sizes = [self._bytes(folder) for folder in managed_folders[start:]]
            if 3 * max(sizes) <= sum(sizes):
                merged_df = self._newest(table, managed_folders[start:]).hint(
                    "rebalance", *table.partition_names
                )
                return [*folders[: -len(sizes)], self._save(table, merged_df)]
        return folders

    def _bytes(self, folder: str) -> int:
        if folder not in self._folder_bytes:
            self._folder_bytes[folder] = Location(
                self.spark, f"{self.root}/{folder}"
            ).size()
        return self._folder_bytes[folder]

    def _save(self, table: Table, rows: DataFrame) -> str:
        folder = table_files.new_folder(
            table, self.version + 1, self._bucket_count(table)
        )
        table_files.write(rows, table, self.root, folder)
        return folder

    def _publish(
        self, folders: dict[str, list[str]], new_steps: dict[str, int]
    ) -> None:
        steps = self._steps | new_steps
        earlier_version = self._earlier_steps
        if len(steps) > MANIFEST_STEPS:
            steps, earlier_version = new_steps, self.version
        referenced = {
            folder for table_folders in folders.values() for folder in table_folders
        }
        self._folder_bytes = {
            folder: size
            for folder, size in self._folder_bytes.items()
            if folder in referenced
        }
        manifest = {
            "folders": folders,
            "bytes": self._folder_bytes,
            "highest_ids": self._highest_ids,
        }
        manifest |= {"steps": steps, "earlier_steps": earlier_version}
        try:
            self._manifest(self.version + 1).claim(json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.root} has moved past version {self.version}"
            ) from error
        self.version += 1
        self._folders, self._steps, self._earlier_steps = (
            folders,
            steps,
            earlier_version,
        )

    def _manifest(self, version: int) -> Location:
        return Location(
            self.spark, f"{self.root}/_manifests/{version:08d}/manifest.json"
        )

    def _read_manifest(self, version: int) -> dict:
        return json.loads(self._manifest(version).read_text())


def _manifest_steps(manifest: dict) -> tuple[dict[str, int], int]:
    """Return a manifest's steps and the version of the manifest that holds earlier steps (0 if none)."""
    return manifest["steps"], manifest.get("earlier_steps", 0)


def _empty_mark_tables(tables: Iterable[Table]) -> dict[str, list[str]]:
    return {table.marks.name: [] for table in tables if table.mark}


def _filter_by_keys(
    table: Table, rows: DataFrame, keys_df: DataFrame | None
) -> DataFrame:
    if keys_df is None:
        return rows
    join_keys = [column for column in table.key if column in keys_df.columns]
    prefixed_keys_df = keys_df.selectExpr(
        *[f"{column} AS wanted_{column}" for column in join_keys]
    )
    return rows.join(
        prefixed_keys_df, key_join_condition(table, "wanted_", join_keys), "left_semi"
    )


def _as_later_versions(table: Table, rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        *[f"{column} AS later_{column}" for column in table.key],
        "_version AS later_version",
    )


def _superseded_condition(table: Table) -> Column:
    return key_join_condition(table, "later_", table.key) & F.expr(
        "coalesce(_version, 0) < later_version"
    )


def _apply_marks(table: Table, rows: DataFrame, marks_df: DataFrame) -> DataFrame:
    update_exprs = {
        table.mark: f"{table.mark} OR later_version IS NOT NULL",
        "_version": "nvl(later_version, _version)",
    }
    return rows.join(marks_df, _superseded_condition(table), "left").withColumns(
        {name: F.expr(sql) for name, sql in update_exprs.items()}
    )


def _drop_tombstones(
    table: Table, versions_df: DataFrame, *extra_columns: str
) -> DataFrame:
    return versions_df.filter("_deleted IS NULL").selectExpr(
        *table.columns, *extra_columns
    )


def _validated_column_exprs(table: Table) -> list[str]:
    """Build SQL expressions that cast each column to its declared type and raise on a constraint violation."""
    violations = table.violations
    exprs = []
    for column in table.columns:
        value_expr = table.typed(column)
        if column in violations:
            error_expr = f"raise_error('{table.name}.{column} breaks its constraint')"
            value_expr = f"IF({violations[column]}, {error_expr}, {value_expr})"
        exprs.append(f"{value_expr} AS {column}")
    return exprs

"""Query workspace that combines a directory of tables with scratch stores and a run context."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import cached_property
from importlib import resources

from pyspark.sql import DataFrame

from lotledger.jobs.run import Run
from lotledger.operators.layout import union_all
from lotledger.plans.models import load_rules
from lotledger.schemas import LISTING_KEY, STORED_TABLES
from lotledger.sites import SITES, Site
from lotledger.sources.folder import TableFolder
from lotledger.sources.scratch import new_folder
from lotledger.sources.store import Store

# Workspace runs use a fixed as-of timestamp so that results are reproducible.
AS_OF = datetime(2026, 7, 1, tzinfo=UTC)


class Workspace(TableFolder):
    """A directory containing landed input, lookup tables and a copy of the four stored tables."""

    @cached_property
    def run(self) -> Run:
        return Run(as_of=AS_OF)

    @cached_property
    def empty_store(self) -> Store:
        return Store(self.spark, new_folder(self.spark, "store"))

    @cached_property
    def store(self) -> Store:
        """A scratch store backed by the workspace's stored tables. It persists only the changes made by jobs."""
        store = Store(self.spark, new_folder(self.spark, "store"))
        store.attach({table: self.path(table) for table in STORED_TABLES})
        return store

    @property
    def rules(self) -> DataFrame:
        return load_rules(self)

    def documents(self, sites: Sequence[Site] = SITES) -> dict[Site, DataFrame]:
        return {site: site.kept_documents(self.read(site.raw_table)) for site in sites}

    def raw_states(self) -> DataFrame:
        """Return raw document metadata for all sites from the scratch store, excluding document bodies."""
        select_exprs = [
            *LISTING_KEY,
            "url AS raw_url",
            "created_at AS raw_created_at",
            "processed",
        ]
        return union_all(
            site.own(self.store.read(site.raw_table)).selectExpr(*select_exprs)
            for site in SITES
        )

    def logs(self) -> dict[Site, DataFrame]:
        return {site: self.read(site.log_table) for site in SITES}


def reference_sql(name: str) -> str:
    """Load the reference DuckDB SQL that tests compare a report against. It is not designed to scale."""
    sql_dir = resources.files(__package__) / "sql"
    return (sql_dir / "shared_definitions.sql").read_text() + (
        sql_dir / f"{name}.sql"
    ).read_text()

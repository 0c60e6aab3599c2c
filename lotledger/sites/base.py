"""The interface between the jobs and a source site. Subclass ``Site`` to add a source."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.schemas import Table


@dataclass(frozen=True)
class IndexFormat:
    """JSON keys for an index page's item list and for each item's listing reference and end time."""

    list_key: str
    ref_key: str
    end_key: str
    list_is_optional: bool


@dataclass(frozen=True)
class Site(ABC):
    """Base class for auction sources. ``name`` is the ``source_site`` value used in every table."""

    name: str
    host: str
    min_year: int = 1946

    index_format: ClassVar[IndexFormat]
    ok_statuses: ClassVar[tuple[int, int]]
    log_table: ClassVar[Table]
    attempt_column: ClassVar[str]
    raw_table: ClassVar[Table]
    document_format: ClassVar[str]

    @property
    def raw_column(self) -> str:
        """The column of ``raw_table`` that holds the document."""
        return f"raw_{self.document_format.lower()}"

    @property
    def status_is_good(self) -> str:
        """SQL predicate for responses whose HTTP status is in the site's accepted range."""
        min_status, max_status = self.ok_statuses
        return f"status BETWEEN {min_status} AND {max_status}"

    @property
    def answered(self) -> str:
        """SQL predicate for responses with an accepted status and a non-null body."""
        return f"({self.status_is_good} AND body IS NOT NULL)"

    @property
    def missing_document(self) -> str:
        """SQL expression for the error message used when a listing has no stored raw document."""
        return f"'Raw {self.document_format} record not found for listing ID: ' || source_listing_id"

    def own(self, df: DataFrame) -> DataFrame:
        """Filter a multi-site DataFrame to this site's rows."""
        return df.filter(df["source_site"] == self.name)

    def kept_documents(self, raw_df: DataFrame) -> DataFrame:
        """Return this site's rows from its raw table, with the body column renamed to ``document``."""
        return self.own(raw_df).withColumnRenamed(self.raw_column, "document")

    def usable_responses(self, log_df: DataFrame) -> DataFrame:
        """Filter the site's log to responses that may contain a listing document."""
        return log_df.filter(self.answered)

    def too_old(self, year: Column) -> Column:
        """Return a rejection reason if the model year is before ``min_year``, otherwise null."""
        return F.when(year < self.min_year, f"year before {self.min_year}")

    @abstractmethod
    def listing_url(self, listing_id: Column | str = "source_listing_id") -> Column:
        """Build the canonical URL of a listing."""

    @abstractmethod
    def index_listing_id(self, ref: Column | str) -> Column:
        """Parse the listing ID from an index item's JSON reference, or return null."""

    @abstractmethod
    def index_end_date(self, end_time: Column | str) -> Column:
        """Parse the date from an index item's JSON end time, or return null."""

    @abstractmethod
    def attempts(self, log_df: DataFrame) -> DataFrame:
        """Return fetch attempts with the listing key, attempt_id, attempted_at, document and document_bytes.

        The last two are null for failed attempts. Attempts logged twice may appear as duplicates.
        """

    @abstractmethod
    def answers(self, log_df: DataFrame, column: str) -> DataFrame:
        """Return the metadata of :meth:`attempts` that is available without inspecting response bodies.

        Includes the listing key, attempt_id, attempted_at, the ``seq`` of the response that determines
        the outcome (if any), and that response's ``column`` if its status is accepted.
        """

    @abstractmethod
    def judge(self, documents: DataFrame) -> DataFrame:
        """Add ``reason``: the first eligibility rule that ``document`` fails, or null.

        Sets ``document`` to null if the body is not a recognizable document for this site.
        """

    @abstractmethod
    def extract(self, documents: DataFrame) -> DataFrame:
        """Add all listing fields except url and model_normalized, leaving numeric fields as bigint.

        Also adds ``transform_error``, the first parsing error, and
        ``mileage_unreadable``, which flags a mileage that is present but not numeric.
        """

    @abstractmethod
    def screened_values(self, documents: DataFrame) -> DataFrame:
        """Add ``screened``: the ordered (applies_to, value) pairs to match against the exclusion list."""

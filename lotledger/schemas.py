"""Schemas, keys and constraints for every table the jobs read or write."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql.types import StructType, TimestampType

LISTING_KEY = ["source_site", "source_listing_id"]


@dataclass(frozen=True)
class Partition:
    """One level of directory partitioning.

    Unless a row supplies its own partition value, the SQL expression ``value`` derives it from ``column``.
    """

    name: str
    column: str
    value: str

    @classmethod
    def by_day(cls, name: str, column: str) -> Partition:
        """Partition by the UTC date of a timestamp column, formatted as yyyy-MM-dd."""
        return cls(
            name,
            column,
            f"string(date_from_unix_date(int(floor(unix_seconds({column}) / 86400))))",
        )


# source_site is also stored as a data column, because converting it to a directory name is lossy.
BY_SITE = Partition(
    "site",
    "source_site",
    "nvl(nullif(lower(left(url_encode(source_site), 64)), ''), '-')",
)
# The ingest job sets this partition explicitly, because a re-ingested document keeps its original created_at.
BY_INGEST_DAY = Partition.by_day("ingest_day", "created_at")
BY_RUN_DAY = Partition.by_day("run_day", "recorded_at")


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition.

    ``key`` is the primary key; a table without one is an append-only log. ``checks`` maps a column
    to a SQL condition that its non-null values must satisfy. ``mark`` names a boolean column that is
    set by appending the row's key to the narrow ``marks`` log, which avoids rewriting a large row.
    ``partitions`` and the key column ``bucket_by`` define the file layout described in
    :mod:`lotledger.sources.table_files`. Files are sorted by ``sort_by`` and then ``bucket_by``,
    so work queue scans can skip row groups with no pending rows.
    """

    name: str
    ddl: str
    key: list[str] = field(default_factory=list)
    checks: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    mark: str | None = None
    partitions: tuple[Partition, ...] = ()
    bucket_by: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @cached_property
    def marks(self) -> Table:
        key_schema = StructType([self.schema[column] for column in self.key])
        return Table(f"{self.name}_marks", key_schema.toDDL(), bucket_by=self.bucket_by)

    @property
    def defaults(self) -> dict[str, str]:
        """Default SQL expressions for the required columns that may be omitted on insert."""
        timestamp_columns = [
            column.name
            for column in self.schema
            if column.dataType == TimestampType() and not column.nullable
        ]
        flag_columns = [
            column for column in self.columns if column in ("tmu", "processed")
        ]
        return dict.fromkeys(timestamp_columns, "CURRENT_TIMESTAMP") | dict.fromkeys(
            flag_columns, "FALSE"
        )

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def partition_names(self) -> list[str]:
        return [partition.name for partition in self.partitions]

    @property
    def violations(self) -> dict[str, str]:
        """SQL predicates that detect constraint violations, keyed by column in schema order."""
        conditions = {}
        for column in self.schema:
            predicates = [] if column.nullable else [f"{column.name} IS NULL"]
            if column.name in self.checks:
                predicates.append(f"NOT ({self.checks[column.name]})")
            if predicates:
                conditions[column.name] = " OR ".join(predicates)
        return conditions

    def typed(self, column: str) -> str:
        """Return a SQL expression that casts ``column`` to its declared type."""
        return f"CAST({column} AS {self.schema[column].dataType.simpleString()})"


# Landing tables. Logs may contain late-arriving rows and exact duplicates.

RUN_REQUESTS = Table(
    "run_requests",
    """run_id bigint NOT NULL, source_site string, command string, source_listing_id string,
       scrape_date date, max_candidates int, batch_size int, requested_at timestamp NOT NULL""",
)
INDEX_PAGES = Table(
    "index_pages",
    """run_id bigint NOT NULL, page int NOT NULL, source_site string NOT NULL, status int,
       body string, fetched_at timestamp NOT NULL""",
)
FETCH_LOG = Table(
    "fetch_log",
    """fetch_id bigint NOT NULL, source_site string NOT NULL, source_listing_id string NOT NULL,
       url string NOT NULL, status int, body string, error string, fetched_at timestamp NOT NULL""",
)
RESPONSE_LOG = Table(
    "response_log",
    """visit_id bigint NOT NULL, seq bigint NOT NULL, source_listing_id string, url string NOT NULL,
       status int, body string, captured_at timestamp NOT NULL""",
)
ELIGIBILITY_DECISIONS = Table(
    "eligibility_decisions",
    """decision_id bigint NOT NULL, source_site string NOT NULL, source_listing_id string NOT NULL,
       eligible boolean NOT NULL, reason string, decided_at timestamp NOT NULL""",
)
LISTING_CHANGES = Table(
    "listing_changes",
    """change_id bigint NOT NULL, source_site string, listing_id string, url string, make string,
       model_raw string, year bigint, mileage bigint, tmu boolean, vin string, sale_price bigint,
       sold boolean, auction_end_date string, transmission string, listing_details_raw string,
       transformed_at timestamp NOT NULL""",
)

# User-supplied lookup tables.

MODEL_MAPPINGS = Table(
    "model_mappings",
    "rule_id bigint NOT NULL, make string NOT NULL, token string NOT NULL, model_normalized string NOT NULL",
)
EXCLUSION_TERMS = Table(
    "exclusion_terms",
    "term_id bigint NOT NULL, applies_to string NOT NULL, term string NOT NULL",
)

# State tables. A row is pending ingest if ``eligible`` is null, and pending transform if ``processed`` is false.

_IDENTITY = "id bigint NOT NULL, source_site string NOT NULL, source_listing_id string NOT NULL, url string NOT NULL"

DISCOVERED_LISTINGS = Table(
    "discovered_listings",
    f"""{_IDENTITY}, title string, auction_end_date date, eligible boolean, eligibility_reason string,
        discovered_at timestamp NOT NULL, last_seen_at timestamp NOT NULL, ingested_at timestamp""",
    key=LISTING_KEY,
    sort_by=("source_site", "eligible"),
    bucket_by="source_listing_id",
)
RAW_LISTING_HTML = Table(
    "raw_listing_html",
    f"{_IDENTITY}, raw_html string NOT NULL, created_at timestamp NOT NULL, processed boolean NOT NULL",
    key=LISTING_KEY,
    mark="processed",
    partitions=(BY_SITE, BY_INGEST_DAY),
    bucket_by="source_listing_id",
)
RAW_LISTING_JSON = Table(
    "raw_listing_json",
    f"{_IDENTITY}, raw_json string NOT NULL, created_at timestamp NOT NULL, processed boolean NOT NULL",
    key=LISTING_KEY,
    mark="processed",
    partitions=(BY_SITE, BY_INGEST_DAY),
    bucket_by="source_listing_id",
)
LISTINGS = Table(
    "listings",
    f"""{_IDENTITY}, make string NOT NULL, model_raw string, model_normalized string, year int NOT NULL,
        mileage int, tmu boolean NOT NULL, vin string, sale_price int NOT NULL, sold boolean NOT NULL,
        auction_end_date date NOT NULL, transmission string, listing_details_raw string,
        created_at timestamp NOT NULL, updated_at timestamp NOT NULL""",
    key=LISTING_KEY,
    checks={
        "year": "year BETWEEN 1886 AND 2100",
        "mileage": "mileage BETWEEN 0 AND 2147483647",
        "sale_price": "sale_price BETWEEN 0 AND 2147483647",
        "transmission": "transmission IN ('manual', 'automatic')",
    },
    sort_by=("source_site", "auction_end_date"),
    bucket_by="source_listing_id",
)
RAW_TABLES = (RAW_LISTING_HTML, RAW_LISTING_JSON)
STORED_TABLES = (DISCOVERED_LISTINGS, *RAW_TABLES, LISTINGS)

# Listing columns that are derived from the raw document and overwritten on load.
LISTING_FIELDS = [
    "url",
    "make",
    "model_raw",
    "model_normalized",
    "year",
    "mileage",
    "tmu",
    "vin",
    "sale_price",
    "sold",
    "auction_end_date",
    "transmission",
    "listing_details_raw",
]

# Audit tables for job runs. None of these stores fetched documents.


def _run_log(name: str, ddl: str) -> Table:
    run_ddl = "run_id string NOT NULL, job string NOT NULL, options_digest string, recorded_at timestamp NOT NULL"
    return Table(name, f"{run_ddl}, {ddl}", partitions=(BY_RUN_DAY,))


RUN_SUMMARIES = _run_log(
    "run_summaries",
    """source_site string NOT NULL, request_id bigint, source_listing_id string,
       counters map<string, bigint> NOT NULL, outcome string, reason string, summary_line string NOT NULL""",
)
REJECTS = _run_log(
    "rejects",
    "source_site string NOT NULL, source_listing_id string, stage string NOT NULL, reason string NOT NULL",
)
INGEST_LOG = _run_log(
    "ingest_log",
    """source_site string NOT NULL, source_listing_id string NOT NULL, outcome string NOT NULL,
       reason string, attempt_id bigint, decided_on date, failed_days bigint""",
)
REPAIR_LOG = _run_log(
    "repair_log",
    "table_name string NOT NULL, id bigint NOT NULL, source_site string, source_listing_id string",
)
RESTORE_LOG = _run_log(
    "restore_log",
    "source_site string NOT NULL, source_listing_id string NOT NULL, found_in string NOT NULL, error string",
)
CRAWL_REVIEWS = _run_log(
    "crawl_reviews",
    """request_id bigint NOT NULL, source_site string NOT NULL, cutoff date NOT NULL, stop_reason string NOT NULL,
       failed boolean NOT NULL, bad_page int, made_up_by bigint, retry_cutoff date""",
)
# Discover requests for the crawler to run. ``last_failure`` is the latest failed request that a retry covers.
RETRY_REQUESTS = Table(
    "retry_requests",
    f"{RUN_REQUESTS.ddl}, last_failure bigint NOT NULL",
    key=["source_site", "scrape_date", "last_failure"],
)
# The run_day partitions each run has written to. A run that is interrupted and resumed later can have several.
RUN_DAYS = Table("run_days", "run_id string NOT NULL, run_day string NOT NULL")
QUARANTINED_CHANGES = Table(
    "quarantined_changes",
    f"{LISTING_CHANGES.ddl}, violation string NOT NULL",
    key=["change_id"],
)
QUARANTINED_DECISIONS = Table(
    "quarantined_decisions", ELIGIBILITY_DECISIONS.ddl, key=["decision_id"]
)
APPLIED_DECISIONS = Table(
    "applied_decisions", ELIGIBILITY_DECISIONS.ddl, key=LISTING_KEY
)
CHECKED_CHANGES = Table(
    "checked_changes",
    """change_id bigint NOT NULL, source_site string, source_listing_id string, url string, make string,
       model_raw string, year int, mileage int, tmu boolean, vin string, sale_price int, sold boolean,
       auction_end_date date, transmission string, listing_details_raw string, transformed_at timestamp""",
    key=["change_id"],
)

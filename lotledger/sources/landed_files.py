"""Ingest index responses landed by a crawler, one file per response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions import variant
from lotledger.functions.text import extract_first_match
from lotledger.functions.urls import percent_decode
from lotledger.schemas import Table
from lotledger.session import prepare_session
from lotledger.sources.scratch import scratch_space, stage
from lotledger.sources.store import Store, Write

LANDED_PAGES = Table(
    "landed_pages",
    """run_id bigint, page int, source_site string, body string NOT NULL, body_bytes bigint NOT NULL,
       is_json_object boolean NOT NULL, path string NOT NULL""",
)
BROKEN_FILES = Table("broken_files", "path string NOT NULL, body_bytes bigint NOT NULL")


def read_page_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read ``site=<site>/.../run-<run_id>-page-<page>.json`` files, one row each, even if malformed.

    The site is percent-encoded in its directory name. Fields that cannot be parsed from the path are
    null. Spark skips empty files and files whose names start with a dot or an underscore.
    """
    reader = (
        prepare_session(spark)
        .read.schema("body string")
        .options(wholetext=True, recursiveFileLookup=True)
    )
    files = (
        reader.format("text")
        .load(landing_dir)
        .selectExpr("body", "_metadata.file_path AS path")
    )
    # Decode twice: Spark reports the path as a URI, which percent-encodes the directory name again.
    site = percent_decode(
        percent_decode(extract_first_match("path", "^.*/site=([^/]*)/"))
    )
    return files.select(
        extract_first_match("path", r"/run-(-?\d+)-page-[^/]*\z")
        .try_cast("bigint")
        .alias("run_id"),
        extract_first_match("path", r"-page-(-?\d+)\.json\z")
        .try_cast("int")
        .alias("page"),
        site.alias("source_site"),
        "body",
        F.octet_length("body").cast("bigint").alias("body_bytes"),
        variant.parse_json("body", "struct<>").isNotNull().alias("is_json_object"),
        "path",
    )


def import_page_files(store: Store, landing_dir: str) -> None:
    """Overwrite landed_pages with the landed files, and broken_files with those that are not JSON objects."""
    with scratch_space(store.spark):
        pages = stage(read_page_files(store.spark, landing_dir))
        invalid_pages = pages.filter("NOT is_json_object")
        store.commit(
            [
                Write(LANDED_PAGES, pages, replace=True),
                Write(BROKEN_FILES, invalid_pages, replace=True),
            ]
        )

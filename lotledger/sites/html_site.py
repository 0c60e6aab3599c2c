"""Site adapter for HTML listing pages, fetched with one request per listing."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import variant
from lotledger.functions.dates import epoch_to_date
from lotledger.functions.rules import first_failure_message, offending_value_rule
from lotledger.functions.text import extract_first_match, find_first, fold
from lotledger.functions.urls import resolve_link_path
from lotledger.functions.vehicles import slug_year
from lotledger.schemas import FETCH_LOG, LISTING_KEY, RAW_LISTING_HTML
from lotledger.sites import html_fields
from lotledger.sites.base import IndexFormat, Site

# Categories for non-car lots and cars that are not in factory configuration.
EXCLUDED_CATEGORIES = (
    "aircraft",
    "all-terrain vehicles",
    "boats",
    "charity & non-profit",
    "go-karts",
    "hot rods",
    "military vehicles",
    "minibikes & scooters",
    "motorcycles",
    "parts",
    "projects",
    "race cars",
    "rvs & campers",
    "service vehicles",
    "side-by-sides",
    "tractors",
    "trains",
    "wheels",
)


@dataclass(frozen=True)
class HtmlSite(Site):
    """An HTML listing source. Page end times are converted to dates in ``time_zone``; the index always uses UTC."""

    country: str = "USA"
    excluded_categories: tuple[str, ...] = EXCLUDED_CATEGORIES
    time_zone: str = "UTC"

    index_format = IndexFormat("items", "url", "timestamp_end", list_is_optional=True)
    ok_statuses = (200, 399)
    log_table = FETCH_LOG
    attempt_column = "fetch_id"
    raw_table = RAW_LISTING_HTML
    document_format = "HTML"

    def listing_url(self, listing_id: Column | str = "source_listing_id") -> Column:
        return F.concat(F.lit(f"https://{self.host}/listing/"), listing_id, F.lit("/"))

    def index_listing_id(self, ref: Column | str) -> Column:
        link = variant.as_string(ref)
        # Fast path: nearly all links are canonical and need no URL resolution.
        canonical_id = extract_first_match(
            link, rf"^https://{re.escape(self.host)}/listing/([\w-]+)/\z"
        )
        return F.coalesce(
            canonical_id,
            extract_first_match(
                resolve_link_path(link, self.host), r"^listing/([^/]+)/?\z"
            ),
        )

    def index_end_date(self, end: Column | str) -> Column:
        return epoch_to_date(variant.as_whole(end, truncate=True))

    def attempts(self, log: DataFrame) -> DataFrame:
        return self.own(log).selectExpr(
            *LISTING_KEY,
            "fetch_id AS attempt_id",
            "fetched_at AS attempted_at",
            f"IF({self.answered}, body, NULL) AS document",
            f"IF({self.answered}, bigint(octet_length(body)), NULL) AS document_bytes",
        )

    def answers(self, log: DataFrame, column: str) -> DataFrame:
        return self.own(log).selectExpr(
            *LISTING_KEY,
            "fetch_id AS attempt_id",
            "fetched_at AS attempted_at",
            "0L AS seq",
            f"IF({self.status_is_good}, {column}, NULL) AS {column}",
        )

    def judge(self, documents: DataFrame) -> DataFrame:
        year = slug_year("source_listing_id")
        country_label = "US" if self.country == "USA" else self.country
        excluded_category = find_first(
            html_fields.group_values("Category"),
            lambda value: fold(value).isin(*self.excluded_categories),
        )
        rejection_reason = first_failure_message(
            (year.isNull(), "listing ID year missing"),
            self.too_old(year),
            (
                ~F.col("page.country").eqNullSafe(self.country),
                f"listing outside {country_label}",
            ),
            ("contains(lower(page.availability), 'withdrawn')", "listing withdrawn"),
            offending_value_rule("excluded category: ", excluded_category),
        )
        pages = html_fields.with_groups(html_fields.with_page(documents))
        return pages.withColumn("reason", rejection_reason).drop("page", "groups")

    def extract(self, documents: DataFrame) -> DataFrame:
        fields = {
            "make": F.get(html_fields.group_values("Make"), 0),
            "model_raw": F.get(html_fields.group_values("Model"), 0),
            "year": slug_year("source_listing_id"),
            "listing_details_raw": F.to_json("page.details"),
            "mileage_unreadable": F.lit(False),
        }
        error = first_failure_message(
            ("product IS NULL", "No valid Product JSON-LD found in listing HTML"),
            ("array_size(page.details) = 0", "Could not parse listing details"),
            ("year IS NULL", "Could not parse year from listing ID"),
            ("make IS NULL", "Could not find 'Make' group"),
            F.col("mileage_error"),
            ("vin IS NULL", "Could not parse VIN"),
            F.col("sale_error"),
            ("transmission IS NULL", "Could not parse Transmission"),
        )
        return (
            html_fields.with_page(documents)
            .transform(html_fields.with_groups)
            .transform(html_fields.with_product)
            .transform(html_fields.with_mileage)
            .transform(html_fields.with_vin_and_transmission)
            .transform(html_fields.with_sale, self.time_zone)
            .withColumns(fields)
            .withColumn("transform_error", error)
        )

    def screened_values(self, documents: DataFrame) -> DataFrame:
        categories = F.transform(
            html_fields.group_values("Category"),
            lambda value: F.struct(
                F.lit("category").alias("applies_to"), value.alias("value")
            ),
        )
        return html_fields.with_groups(html_fields.with_page(documents)).withColumn(
            "screened", categories
        )

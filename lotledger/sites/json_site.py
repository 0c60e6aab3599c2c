"""Site adapter for JSON listing payloads captured from browser network traffic."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions import variant
from lotledger.functions.dates import written_date
from lotledger.functions.numbers import extract_integer_text
from lotledger.functions.rules import first_failure_message, offending_value_rule
from lotledger.functions.text import fold, empty_to_null, strip
from lotledger.schemas import LISTING_KEY, RAW_LISTING_JSON, RESPONSE_LOG
from lotledger.sites import captures, json_fields
from lotledger.sites.base import IndexFormat, Site

# Model and make values that the source uses for lots other than production cars.
EXCLUDED_MODELS = ("kart", "replica", "golf cart", "custom")
EXCLUDED_MAKES = ("military vehicle", "other")


@dataclass(frozen=True)
class JsonSite(Site):
    """A JSON listing source. Dates are used as they appear in the payload, so no time zone is needed."""

    excluded_models: tuple[str, ...] = EXCLUDED_MODELS
    excluded_makes: tuple[str, ...] = EXCLUDED_MAKES

    index_format = IndexFormat("auctions", "id", "auction_end", list_is_optional=False)
    ok_statuses = (200, 299)
    log_table = RESPONSE_LOG
    attempt_column = "visit_id"
    raw_table = RAW_LISTING_JSON
    document_format = "JSON"

    @property
    def api_url(self) -> str:
        return f"https://{self.host}/v2/autos/auctions"

    def listing_url(self, listing_id: Column | str = "source_listing_id") -> Column:
        return F.concat(F.lit(f"https://{self.host}/auctions/"), listing_id)

    def index_listing_id(self, ref: Column | str) -> Column:
        return empty_to_null(strip(variant.as_label(ref)))

    def index_end_date(self, end: Column | str) -> Column:
        return written_date(strip(variant.as_string(end)))

    def attempts(self, log: DataFrame) -> DataFrame:
        visits = captures.listing_visits(log, self.api_url)
        return visits.withColumn("source_site", F.lit(self.name)).selectExpr(
            *LISTING_KEY,
            "visit_id AS attempt_id",
            "visited_at AS attempted_at",
            "payload AS document",
            "payload_bytes AS document_bytes",
        )

    def answers(self, log: DataFrame, column: str) -> DataFrame:
        visits = captures.listing_responses(
            log, self.api_url, f"IF({self.status_is_good}, {column}, NULL)"
        )
        return visits.withColumn("source_site", F.lit(self.name)).selectExpr(
            *LISTING_KEY,
            "visit_id AS attempt_id",
            "visited_at AS attempted_at",
            "seq",
            f"answer AS {column}",
        )

    def usable_responses(self, log: DataFrame) -> DataFrame:
        return (
            super()
            .usable_responses(log)
            .filter(captures.is_listing_response(self.api_url))
        )

    def judge(self, documents: DataFrame) -> DataFrame:
        model = variant.as_string("listing.model")
        make = variant.as_string("listing.make")
        year = F.coalesce(
            variant.as_number("listing.year"),
            extract_integer_text(variant.as_string("listing.year")).cast("double"),
        )
        rejection_reason = first_failure_message(
            ("to_json(listing.is_not_car) = 'true'", "listing marked not car"),
            (
                fold(model).isin(*self.excluded_models),
                offending_value_rule("excluded model: ", model),
            ),
            (
                fold(make).isin(*self.excluded_makes),
                offending_value_rule("excluded make: ", make),
            ),
            (fold(variant.as_string("status")) == "canceled", "listing canceled"),
            (year.isNull(), "listing year missing"),
            self.too_old(year),
        )
        payloads = json_fields.with_payload(
            documents, ["is_not_car", "model", "make", "year"]
        )
        validated_df = payloads.withColumn(
            "document", F.expr("IF(is_json, document, NULL)")
        )
        return validated_df.select(*documents.columns, rejection_reason.alias("reason"))

    def extract(self, documents: DataFrame) -> DataFrame:
        error = first_failure_message(
            ("listing IS NULL", "Missing key: listing"),
            offending_value_rule(
                "Missing key: ",
                json_fields.first_missing_key(["model", "mileage", "mileage_text"]),
            ),
            F.col("mileage_error"),
            offending_value_rule(
                "Missing key: ", json_fields.first_missing_key(["make", "year", "vin"])
            ),
            F.col("sale_error"),
            ("transmission IS NULL", "Could not normalize transmission"),
            offending_value_rule("Missing key: ", "missing_key"),
        )
        return (
            json_fields.with_payload(documents)
            .transform(json_fields.with_vehicle)
            .transform(json_fields.with_sale)
            .transform(json_fields.with_details)
            .withColumn("transform_error", error)
        )

    def screened_values(self, documents: DataFrame) -> DataFrame:
        keys = ["model", "make"]
        values = [
            F.struct(
                F.lit(key).alias("applies_to"),
                variant.as_string(f"listing.{key}").alias("value"),
            )
            for key in keys
        ]
        return json_fields.with_payload(documents, keys).withColumn(
            "screened", F.array(*values)
        )

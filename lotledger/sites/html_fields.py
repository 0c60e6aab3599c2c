"""Extract fields from HTML listing pages.

:func:`with_page` parses each page once into a ``page`` struct of text fragments. The other
transforms are Spark expressions over that struct; each adds the columns listed in its docstring.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from lotledger.functions import variant
from lotledger.functions.dates import epoch_to_date
from lotledger.functions.numbers import parse_decimal, parse_digits, parse_integer
from lotledger.functions.rules import first_failure_message
from lotledger.functions.text import (
    extract_first_match,
    find_first,
    empty_to_null,
    strip,
)
from lotledger.functions.vehicles import mileage_pattern, extract_mileage
from lotledger.operators.layout import evaluate_once
from lotledger.sites import html_scan

# Pickle the parser by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(html_scan)

# Patterns for selecting detail lines and extracting the chassis number.
_MILEAGE_LINE = r"\b(?:miles?|tmu|unknown)\b"
_CHASSIS_LINE = r"^Chassis:"
_CHASSIS_NUMBER = r"(?iU)Chassis:\s*([A-HJ-NPR-Z0-9]+)"
_TRANSMISSION_LINE = (
    r"\b(?:transmission|transaxle|gearbox)\b"
    r"|\b(?:column|floor|console|dash)-?shift(?:ed)?\b.*\b(?:\w+-)?speed\b.*\b(?:manual|automatic)\b"
)
# JSON-encoded offer prices that are treated as missing.
_EMPTY_PRICE_VALUES = ("null", "false", '""', "[]", "{}", "0", "0.0", "-0.0")


def with_page(documents: DataFrame) -> DataFrame:
    """Add ``page``, a struct of text fragments parsed from ``document``."""
    fragments_type = DataType.fromDDL(html_scan.FRAGMENTS_TYPE)
    arrow_type = to_arrow_type(fragments_type)
    scan_pages = html_scan.scan_pages

    @F.arrow_udf(fragments_type)
    def page_fragments(pages: pa.Array) -> pa.Array:
        return pa.array(scan_pages(pages.to_pylist()), arrow_type)

    return evaluate_once(
        documents.withColumn("page", page_fragments("document")), "page"
    )


def detail_line(pattern: str) -> Column:
    """Return the first detail line matching ``pattern``, ignoring case."""
    return find_first("page.details", lambda line: line.rlike(f"(?idU){pattern}"))


def with_groups(pages: DataFrame) -> DataFrame:
    """Add ``groups``: the non-empty (label, value) pairs, such as Make and Category, in page order."""
    pairs = F.transform("page.labels", _labelled_value)
    return pages.withColumn("groups", F.filter(pairs, lambda pair: pair["value"] != ""))


def _labelled_value(group: Column) -> Column:
    label, text = group["label"], group["text"]
    value = F.when(
        text.startswith(label), F.substr(text, F.length(label) + 1)
    ).otherwise(text)
    return F.struct(label.alias("label"), strip(value).alias("value"))


def group_values(label: str) -> Column:
    """Return the values in ``groups`` with the given label."""
    return F.filter("groups", lambda pair: pair["label"] == label)["value"]


def with_product(pages: DataFrame) -> DataFrame:
    """Add ``product``: the first JSON-LD Product found at a script's root or in its top-level array."""
    scripts = F.transform("page.scripts", lambda script: variant.parse_json(script))
    records = F.transform(
        scripts,
        lambda root: F.coalesce(
            variant.get(root, shape="array<variant>"), F.array(root)
        ),
    )
    product = find_first(
        F.flatten(records),
        lambda record: variant.get(record, "$['@type']", "string") == "Product",
    )
    return pages.withColumn("product", product)


def with_title(pages: DataFrame) -> DataFrame:
    """Add ``product_name`` and ``title``, which omits any text before the model year. Requires ``product``."""
    named_df = pages.withColumn(
        "product_name",
        empty_to_null(variant.as_string(variant.get("product", "$.name"))),
    )
    headline = F.coalesce("product_name", "page.meta_title")
    return named_df.withColumn(
        "title", strip(extract_first_match(headline, r"(?dU)(\d{4}\s+.+)"))
    )


def with_mileage(pages: DataFrame) -> DataFrame:
    """Add ``mileage_line``, ``mileage``, ``tmu`` (true mileage unknown) and ``mileage_error``."""
    line_lower = F.lower("mileage_line")
    is_tmu = F.coalesce(line_lower.rlike("tmu|unknown|miles shown"), F.lit(True))
    expects_mileage = ~F.col("tmu") | line_lower.rlike(mileage_pattern("miles"))
    return (
        pages.withColumn("mileage_line", detail_line(_MILEAGE_LINE))
        .withColumns({"mileage": extract_mileage(line_lower, "miles"), "tmu": is_tmu})
        .withColumn(
            "mileage_error",
            F.when(F.isnull("mileage") & expects_mileage, "Could not parse mileage"),
        )
    )


def with_vin_and_transmission(pages: DataFrame) -> DataFrame:
    """Add ``vin``, ``transmission_line`` and ``transmission``."""
    fields = {
        "vin": F.upper(
            extract_first_match(detail_line(_CHASSIS_LINE), _CHASSIS_NUMBER)
        ),
        "transmission_line": detail_line(_TRANSMISSION_LINE),
    }
    transmission_type = F.expr(
        "CASE contains(lower(transmission_line), 'manual') WHEN true THEN 'manual' WHEN false THEN 'automatic' END"
    )
    return pages.withColumns(fields).withColumn("transmission", transmission_type)


def with_sale(pages: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``sale_price``, ``sold``, ``auction_end_date`` and ``sale_error``. Requires ``product``.

    The offer price takes precedence when present, even if unparseable. Otherwise the winning bid is used.
    """
    raw_price = variant.get("product", "$.offers.price")
    offer_price = parse_decimal(variant.as_text(raw_price)).try_cast("bigint")
    winning_bid = parse_digits(extract_first_match("page.bid_row", r"(?U)\$([\d,]+)"))
    fields = {
        "sale_price": F.when(
            ~F.to_json(raw_price).isin(*_EMPTY_PRICE_VALUES), offer_price
        ).otherwise(winning_bid),
        "sold": F.expr("""CASE WHEN contains(page.availability, 'Bid to') THEN false
                    WHEN contains(page.availability, 'Sold for') THEN true END"""),
    }
    error = first_failure_message(
        ("sale_price IS NULL", "Could not parse sale price"),
        ("sold IS NULL", "Could not parse sold status"),
        F.col("date_error"),
    )
    return (
        with_end_date(pages, time_zone)
        .withColumns(fields)
        .withColumn("sale_error", error)
    )


def with_end_date(pages: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add ``auction_end_date`` in ``time_zone``, and ``date_error`` for missing or invalid dates."""
    error = first_failure_message(
        ("NOT page.has_date_tag", "Could not find sale date"),
        ("coalesce(page.end_timestamp, '') = ''", "Sale date missing data-timestamp"),
        ("auction_end_date IS NULL", "Could not parse sale date"),
    )
    return pages.withColumn("auction_end_date", end_date(time_zone)).withColumn(
        "date_error", error
    )


def end_date(time_zone: str = "UTC") -> Column:
    return epoch_to_date(parse_integer("page.end_timestamp"), time_zone)

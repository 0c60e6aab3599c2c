"""Price and volume reports by make. Makes are grouped by ``make_key``, which normalizes case and whitespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions import variant
from lotledger.functions.text import fold
from lotledger.operators.keyed import aggregate, join_group_aggregates
from lotledger.operators.layout import evaluate_once

# The price of an unsold listing is only its highest bid, and a price of 0 is a parsing artifact.
IS_SALE = "sold AND sale_price > 0"
PRICE_IF_SALE = f"IF({IS_SALE}, sale_price, NULL)"


def with_make_key(listings: DataFrame) -> DataFrame:
    return listings.withColumn("make_key", fold("make"))


def sales(listings: DataFrame) -> DataFrame:
    """Filter to sold listings with a positive price and add ``make_key``."""
    return with_make_key(listings.filter(IS_SALE))


def monthly_trend(listings: DataFrame) -> DataFrame:
    """Compute volume, mean price, trailing 12-month mean and year-on-year ratio per make and month.

    Months without listings are included.
    """
    listings_with_month = with_make_key(listings).withColumn(
        "end_month", F.trunc("auction_end_date", "month")
    )
    monthly = aggregate(
        listings_with_month,
        ["make_key", "end_month"],
        "count(*) AS listing_count",
        f"count({PRICE_IF_SALE}) AS sale_count",
        f"sum({PRICE_IF_SALE}) AS turnover",
    )
    # There is now at most one row per make and month. Explode each row to fill the gap before the next one.
    month_window = "PARTITION BY make_key ORDER BY end_month"
    last_month = listings_with_month.selectExpr("max(end_month)").scalar()
    fill_until = F.coalesce(
        F.expr(f"add_months(lead(end_month) OVER ({month_window}), -1)"), last_month
    )
    gap_filled = (
        monthly.withColumn("until", fill_until)
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(until, end_month)))) AS later"
        )
        .selectExpr(
            "make_key",
            "add_months(end_month, later) AS end_month",
            *[
                f"IF(later = 0, {metric}, 0) AS {metric}"
                for metric in ("listing_count", "sale_count", "turnover")
            ],
        )
        .selectExpr("*", "try_divide(turnover, sale_count) AS mean_price")
    )
    over_trailing_year = (
        f"OVER ({month_window} ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)"
    )
    return gap_filled.selectExpr(
        "make_key",
        "end_month",
        "listing_count",
        "sale_count",
        "mean_price",
        f"try_divide(sum(turnover) {over_trailing_year}, sum(sale_count) {over_trailing_year}) AS trailing_mean_price",
        f"mean_price / lag(mean_price, 12) OVER ({month_window}) AS year_on_year",
    )


def sell_through(listings: DataFrame) -> DataFrame:
    """Compute sell-through rate and turnover by site, make and auction end year, with all subtotals."""
    dimensions = ["source_site", "make_key", "end_year"]
    # Pre-aggregate because the cube expands each input row into eight.
    pre_aggregated = aggregate(
        with_make_key(listings).withColumn("end_year", F.year("auction_end_date")),
        dimensions,
        "count(*) AS listings",
        "count_if(sold) AS sold",
        "sum(IF(sold, sale_price, 0)) AS takings",
    )
    totals = pre_aggregated.cube(*dimensions).agg(
        F.expr("int(grouping_id()) AS grouping_level"),
        F.expr("sum(listings) AS listing_count"),
        F.expr("sum(sold) AS sold_count"),
        F.expr("sum(sold) / sum(listings) AS sell_through"),
        F.expr("sum(takings) AS turnover"),
    )
    return totals.select(
        "grouping_level",
        *dimensions,
        "listing_count",
        "sold_count",
        "sell_through",
        "turnover",
    )


def record_sales(listings: DataFrame, per_make: int = 10) -> DataFrame:
    """Return the highest-priced sales for each make. Spark applies the limit in each task before the shuffle."""
    price_window = Window.partitionBy("make_key").orderBy(
        F.desc("sale_price"), "auction_end_date", "id"
    )
    ranked = sales(listings).withColumn("sale_rank", F.row_number().over(price_window))
    output_columns = [
        "id",
        "source_site",
        "source_listing_id",
        "model_raw",
        "year",
        "sale_price",
        "auction_end_date",
    ]
    return ranked.filter(ranked["sale_rank"] <= per_make).select(
        "make_key", "sale_rank", *output_columns
    )


def approximate_price_quantiles(
    listings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate sale price quantiles per site and make, with a relative rank error of at most ``rank_error``."""
    price_stats = aggregate(
        sales(listings),
        ["source_site", "make_key"],
        "count(*) AS sale_count",
        f"percentile_approx(sale_price, array(0.1, 0.5, 0.9, 0.99), {int(1 / rank_error)}) AS prices",
    )
    quantiles = [
        f"prices[{index}] AS {name}"
        for index, name in enumerate(["p10", "p50", "p90", "p99"])
    ]
    return price_stats.selectExpr("source_site", "make_key", "sale_count", *quantiles)


def equipment_prices(listings: DataFrame, min_sales: int = 5) -> DataFrame:
    """Compute the mean sale price per listed feature, both absolute and relative to the make average.

    Features with fewer than ``min_sales`` sales are excluded.
    """
    sold = sales(listings)
    make_prices = aggregate(sold, ["make_key"], "avg(sale_price) AS make_price")
    parsed = sold.withColumn("details", F.try_parse_json("listing_details_raw"))
    detail_lines = F.coalesce(
        *[
            variant.get("details", path, "array<variant>")
            for path in ("$", "$.highlighted_points")
        ]
    )
    features = F.array_distinct(
        F.transform(detail_lines, lambda line: fold(variant.as_string(line)))
    )
    feature_sales = join_group_aggregates(
        evaluate_once(parsed, "details"), make_prices, ["make_key"]
    ).select(
        F.explode(features).alias("feature"), "source_site", "sale_price", "make_price"
    )
    per_site = aggregate(
        feature_sales.filter("feature != ''"),
        ["feature", "source_site"],
        "count(*) AS sales",
        "sum(sale_price) AS turnover",
        "sum(sale_price / make_price) AS relative_turnover",
    )
    return aggregate(
        per_site,
        ["feature"],
        "sum(sales) AS sale_count",
        "count(*) AS site_count",
        "sum(turnover) / sum(sales) AS mean_price",
        "sum(relative_turnover) / sum(sales) AS relative_price",
    ).filter(f"sale_count >= {min_sales}")

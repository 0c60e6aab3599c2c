"""Valuation reports by model. Only listings that map to a canonical model are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.keyed import aggregate, join_group_aggregates
from lotledger.operators.layout import evaluate_once
from lotledger.operators.quantiles import describe_groups
from lotledger.plans.models import with_canonical_model
from lotledger.reports.market import IS_SALE, PRICE_IF_SALE
from lotledger.sources.scratch import stage

MODEL_KEY = ["make_key", "model"]


def _listings_with_model(listings: DataFrame, rules: DataFrame) -> DataFrame:
    return evaluate_once(with_canonical_model(listings, rules), "model").filter(
        "model IS NOT NULL"
    )


def price_guide(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute volume and exact sale price quartiles per model and model year."""
    priced = _listings_with_model(listings, rules).withColumn(
        "price", F.expr(PRICE_IF_SALE)
    )
    quartiles = {"p25": 0.25, "median_price": 0.5, "p75": 0.75}
    return describe_groups(priced, [*MODEL_KEY, "year"], "price", quartiles).selectExpr(
        *MODEL_KEY,
        "year",
        "row_count AS listing_count",
        "value_count AS sale_count",
        "minimum AS min_price",
        *quartiles,
        "maximum AS max_price",
        "mean AS mean_price",
    )


def price_outliers(
    listings: DataFrame, rules: DataFrame, factor: float = 4, min_group_size: int = 5
) -> DataFrame:
    """Return sold listings priced more than ``factor`` times above or below their model's median.

    These outliers are often parsing errors.
    """
    sold = _listings_with_model(listings.filter("sold"), rules)
    medians = describe_groups(
        sold, MODEL_KEY, "sale_price", {"median_price": 0.5}
    ).filter(f"value_count >= {min_group_size}")
    return (
        join_group_aggregates(
            sold, medians.select(*MODEL_KEY, "median_price", "value_count"), MODEL_KEY
        )
        .filter(
            f"sale_price > median_price * {factor} OR sale_price < median_price / {factor}"
        )
        .selectExpr(
            "id",
            *MODEL_KEY,
            "sale_price",
            "median_price",
            "value_count AS group_size",
            "IF(sale_price > median_price, 'high', 'low') AS direction",
        )
    )


def transmission_premium(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the weighted manual-to-automatic price ratio per model, using model years with sales of both."""
    per_model_year = aggregate(
        _listings_with_model(listings.filter(IS_SALE), rules),
        [*MODEL_KEY, "year"],
        "count_if(transmission = 'manual') AS manuals",
        "count_if(transmission = 'automatic') AS automatics",
        """avg(sale_price) FILTER (WHERE transmission = 'manual')
           / avg(sale_price) FILTER (WHERE transmission = 'automatic') AS ratio""",
    )
    return aggregate(
        per_model_year.filter("ratio IS NOT NULL"),
        MODEL_KEY,
        "count(*) AS year_count",
        "sum(manuals) AS manual_sales",
        "sum(automatics) AS automatic_sales",
        "sum(ratio * least(manuals, automatics)) / sum(least(manuals, automatics)) AS premium",
    )


def mileage_depreciation(
    listings: DataFrame,
    rules: DataFrame,
    min_sales: int = 5,
    min_mileage_span: int = 1000,
) -> DataFrame:
    """Estimate the fraction of value each model retains per 10,000 miles by regressing log price on mileage."""
    fitted = aggregate(
        _listings_with_model(
            listings.filter(f"{IS_SALE} AND mileage IS NOT NULL AND NOT tmu"), rules
        ),
        MODEL_KEY,
        "count(*) AS sale_count",
        "avg(mileage) AS mean_mileage",
        "exp(10000 * regr_slope(ln(sale_price), mileage)) AS factor_per_10k",
        "exp(avg(ln(sale_price))) AS typical_price",
        "max(mileage) - min(mileage) AS span",
    )
    return fitted.filter(
        f"sale_count >= {min_sales} AND span >= {min_mileage_span}"
    ).drop("span")


def comparable_sales(
    listings: DataFrame,
    rules: DataFrame,
    max_year_diff: int = 2,
    lookback_days: int = 365,
) -> DataFrame:
    """Compare each listing with sales of the same model and a similar model year in the prior ``lookback_days`` days.

    To avoid a pairwise self-join, sales are aggregated by day and then accumulated per model year
    and day, so each listing joins to a single aggregate row.
    """
    listings_with_period = _listings_with_model(listings, rules).selectExpr(
        "id",
        *MODEL_KEY,
        "year",
        f"floor(unix_date(auction_end_date) / {lookback_days}) AS period",
        f"pmod(unix_date(auction_end_date), {lookback_days}) AS day",
        "sale_price",
        f"{PRICE_IF_SALE} AS price",
    )
    listings_with_period = stage(listings_with_period)
    day_key = [*MODEL_KEY, "year", "period", "day"]
    return join_group_aggregates(
        listings_with_period,
        _trailing_sales(listings_with_period, day_key, max_year_diff),
        day_key,
    ).selectExpr(
        "id",
        "comparable_count",
        "mean_price",
        "min_price",
        "max_price",
        "sale_price / mean_price AS price_ratio",
    )


def _trailing_sales(
    listings_with_period: DataFrame, day_key: list[str], max_year_diff: int
) -> DataFrame:
    """Aggregate comparable sales for each model year and day that has a listing.

    Each period is as long as the lookback window, so a day's window covers the previous period from
    the same day offset onward, plus the current period up to the day before. Both parts are running
    aggregates that cost one update per day, whereas a sliding frame is recomputed for every row.
    """
    agg_funcs = {"sales": "sum", "turnover": "sum", "lowest": "min", "highest": "max"}
    daily = aggregate(
        listings_with_period,
        day_key,
        "count(price) AS sales",
        "sum(price) AS turnover",
        "min(price) AS lowest",
        "max(price) AS highest",
    )
    exploded = (
        daily.selectExpr(
            "*", f"explode(sequence(-{max_year_diff}, {max_year_diff})) AS years_off"
        )
        .selectExpr("*", "explode(array(0, 1)) AS periods_on")
        .selectExpr("*", "years_off = 0 AND periods_on = 0 AS has_listing")
        .filter("sales > 0 OR has_listing")
        .withColumns(
            {
                "year": F.expr("year + years_off"),
                "period": F.expr("period + periods_on"),
            }
        )
    )
    daily_comparables = aggregate(
        exploded,
        day_key,
        "any(has_listing) AS has_listing",
        *[
            f"{func}({metric}) FILTER (WHERE periods_on = 0) AS own_{metric}"
            for metric, func in agg_funcs.items()
        ],
        *[
            f"{func}({metric}) FILTER (WHERE periods_on = 1) AS prior_{metric}"
            for metric, func in agg_funcs.items()
        ],
    )
    partition_clause = f"PARTITION BY {', '.join(day_key[:-1])}"
    over_preceding_days = f"OVER ({partition_clause} ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    over_remaining_days = (
        f"OVER ({partition_clause} ORDER BY day DESC ROWS UNBOUNDED PRECEDING)"
    )
    running_aggregates = daily_comparables.selectExpr(
        *day_key,
        "has_listing",
        *[
            f"{func}(own_{metric}) {over_preceding_days} AS own_{metric}"
            for metric, func in agg_funcs.items()
        ],
        *[
            f"{func}(prior_{metric}) {over_remaining_days} AS prior_{metric}"
            for metric, func in agg_funcs.items()
        ],
    )
    return running_aggregates.filter("has_listing").selectExpr(
        *day_key,
        "zeroifnull(own_sales) + zeroifnull(prior_sales) AS comparable_count",
        "try_divide(zeroifnull(own_turnover) + zeroifnull(prior_turnover), comparable_count) AS mean_price",
        "least(own_lowest, prior_lowest) AS min_price",
        "greatest(own_highest, prior_highest) AS max_price",
    )

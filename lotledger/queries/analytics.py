"""Market analytics reports and predictive models."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lotledger.ml import predictors
from lotledger.queries.workspace import Workspace
from lotledger.reports import market, valuation, vehicles
from lotledger.schemas import DISCOVERED_LISTINGS, LISTINGS
from lotledger.sources.scratch import new_folder

# Models are trained on data before this timestamp and evaluated on later data.
TRAINING_CUTOFF = datetime(2026, 1, 1, tzinfo=UTC)


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).read(LISTINGS)


def _read_listings_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    workspace = Workspace(spark, data_dir)
    return workspace.read(LISTINGS), workspace.rules


def monthly_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume and mean price per make, with trailing-year figures and a year-on-year ratio."""
    return market.monthly_trend(_read_listings(spark, data_dir))


def sell_through_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sell-through and turnover by site, make and year, including all subtotals."""
    return market.sell_through(_read_listings(spark, data_dir))


def record_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced sales per make."""
    return market.record_sales(_read_listings(spark, data_dir))


def equipment_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the prices of cars with each common equipment item to prices for their make."""
    return market.equipment_prices(_read_listings(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate sale price quantiles per site and make."""
    return market.approximate_price_quantiles(_read_listings(spark, data_dir))


def model_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price guide: exact quartiles per canonical model and model year."""
    return valuation.price_guide(*_read_listings_and_rules(spark, data_dir))


def transmission_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the manual transmission price premium per model."""
    return valuation.transmission_premium(*_read_listings_and_rules(spark, data_dir))


def mileage_depreciation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's value retention per 10,000 miles."""
    return valuation.mileage_depreciation(*_read_listings_and_rules(spark, data_dir))


def comparable_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing to the trailing year's sales of the same model and similar age."""
    return valuation.comparable_sales(*_read_listings_and_rules(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose price is an outlier relative to their model's median."""
    return valuation.price_outliers(*_read_listings_and_rules(spark, data_dir))


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return relisted vehicles with their price changes and odometer rollbacks."""
    return vehicles.history(_read_listings(spark, data_dir))


def vehicle_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings by physical vehicle."""
    return vehicles.identity_groups(_read_listings(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly repeat-sales price index that controls for changes in vehicle mix."""
    return vehicles.repeat_sales_index(_read_listings(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, trailing-year and all-time distinct vehicle counts."""
    return vehicles.approximate_counts(_read_listings(spark, data_dir))


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each listing since the training cutoff."""
    listings, rules = _read_listings_and_rules(spark, data_dir)
    return predictors.predict_prices(
        listings, rules, TRAINING_CUTOFF.date(), new_folder(spark, "price-model")
    )


def sale_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sale probability of each listing since the training cutoff."""
    listings = _read_listings(spark, data_dir)
    return predictors.predict_sales(
        listings, TRAINING_CUTOFF.date(), new_folder(spark, "sale-model")
    )


def eligibility_from_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rejection probability of each pending or post-cutoff candidate from data known before fetching."""
    candidates = Workspace(spark, data_dir).read(DISCOVERED_LISTINGS)
    return predictors.predict_rejections(
        candidates, TRAINING_CUTOFF, new_folder(spark, "rejection-model")
    )

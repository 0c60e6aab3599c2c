"""Prediction jobs for sale price, sale probability and rejection probability.

Each job trains on data from before a cutoff, saves the model, scores the remaining rows, and writes
evaluation metrics to quality.json alongside the model. Scored rows are never used for training.
"""

from __future__ import annotations

import logging
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.ml import features
from lotledger.ml.linear import TokenModel
from lotledger.reports.market import PRICE_IF_SALE
from lotledger.sources.scratch import stage

_log = logging.getLogger(__name__)


def price_model(path: str) -> TokenModel:
    """Return a model that predicts the log sale price from :func:`features.with_price_tokens`."""
    return TokenModel(path, binary=False, prior_rows=2)


def sale_model(path: str) -> TokenModel:
    """Return a model that predicts sale probability from :func:`features.with_outcome_tokens`."""
    return TokenModel(path, binary=True, prior_rows=20, feature_count=2**14)


def rejection_model(path: str) -> TokenModel:
    """Return a model that predicts rejection probability from :func:`features.with_title_tokens`."""
    return TokenModel(path, binary=True, prior_rows=10)


def predict_prices(
    listings: DataFrame, rules: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Train on sales that ended before ``cutoff`` and predict the price of every listing from that date on."""
    df = features.with_price_tokens(listings, rules, cutoff).withColumn(
        "label", F.expr(f"ln({PRICE_IF_SALE})")
    )
    scored = _train_and_score(
        price_model(model_path),
        df,
        df["auction_end_date"] < cutoff,
        "sale_price",
        "sold",
    )
    return scored.selectExpr(
        "id", "sale_price", "sold", "exp(score) AS predicted_price"
    )


def predict_sales(listings: DataFrame, cutoff: date, model_path: str) -> DataFrame:
    """Train on auctions that ended before ``cutoff`` and predict sale probability for listings from that date on."""
    df = features.with_outcome_tokens(listings).withColumn(
        "label", F.expr("double(sold)")
    )
    scored = _train_and_score(
        sale_model(model_path), df, df["auction_end_date"] < cutoff, "sold"
    )
    return scored.selectExpr("id", "sold", "score AS sale_probability")


def predict_rejections(
    candidates: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on candidates with known eligibility discovered before ``cutoff``, and score all other candidates."""
    df = features.with_title_tokens(candidates).withColumn(
        "label", F.expr("double(NOT eligible)")
    )
    is_train = df["eligible"].isNotNull() & (df["discovered_at"] < cutoff)
    scored = _train_and_score(rejection_model(model_path), df, is_train, "eligible")
    return scored.selectExpr("id", "eligible", "score AS reject_probability")


def _train_and_score(
    model: TokenModel, df: DataFrame, is_train: Column, *passthrough_columns: str
) -> DataFrame:
    examples = stage(
        df.select(
            "id", *passthrough_columns, "tokens", "label", is_train.alias("is_past")
        )
    )
    fitted_model = model.train(examples.filter("is_past AND label IS NOT NULL"))
    scored = stage(
        model.score(fitted_model, examples.filter("NOT is_past")).drop("tokens")
    )
    _log.info(
        "model at %s on newer rows: %s", model.path, model.report(fitted_model, scored)
    )
    return scored

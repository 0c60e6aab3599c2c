"""Normalize model names using ordered mapping rules.

A rule matches a listing of the same make whose model contains the rule's token as a whole word,
ignoring case. If several rules match, the lowest rule_id takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.text import delimit_tokens, fold, normalize_whitespace
from lotledger.schemas import MODEL_MAPPINGS
from lotledger.sources.folder import TableFolder, create_local_dataframe

# Default makes and models, in priority order, used when the user supplies no rules.
BUILT_IN_MODELS = (
    ("BMW", "M3"),
    ("Porsche", "911"),
    ("Porsche", "Boxster"),
    ("Alfa Romeo", "Spider"),
    ("Honda", "S2000"),
    ("Ferrari", "360"),
    ("Mercedes-Benz", "E-Class"),
    ("Mazda", "Miata"),
    ("Mazda", "RX-7"),
    ("Toyota", "Supra"),
    ("Aston Martin", "Vantage"),
    ("Chevrolet", "Corvette"),
    ("Ford", "Mustang"),
    ("Porsche", "Cayman"),
    ("Cadillac", "CT5"),
    ("Audi", "R8"),
    ("Dodge", "Viper"),
    ("Acura", "NSX"),
)


def built_in_rules(spark: SparkSession) -> DataFrame:
    """Build a rule table from BUILT_IN_MODELS, using each model name as its token."""
    makes, models = map(list, zip(*BUILT_IN_MODELS))
    rule_ids = list(range(1, len(models) + 1))
    return create_local_dataframe(
        spark,
        MODEL_MAPPINGS.ddl,
        rule_id=rule_ids,
        make=makes,
        token=models,
        model_normalized=models,
    )


def load_rules(folder: TableFolder) -> DataFrame:
    """Read the folder's model_mappings table, falling back to the built-in rules if it is absent."""
    return (
        folder.read(MODEL_MAPPINGS)
        if folder.has(MODEL_MAPPINGS)
        else built_in_rules(folder.spark)
    )


def with_matching_rules(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``make_key`` and ``matching_rules``, the (rule_id, model) of each matching rule in priority order.

    Rules are collected into one row per make, so the join causes no fan-out or re-aggregation of
    listings. Spark broadcasts these rows if the rule table is small enough, and shuffles otherwise.
    """
    rule = F.struct(
        "rule_id",
        F.expr("model_normalized AS model"),
        delimit_tokens("token").alias("token"),
    )
    rules_by_make = rules.groupBy(fold("make").alias("make_key")).agg(
        F.sort_array(F.collect_list(rule)).alias("_rules")
    )
    normalized_df = listings.withColumns(
        {
            "make_key": fold("make"),
            "_model": delimit_tokens(normalize_whitespace("model_raw")),
        }
    )
    return normalized_df.join(rules_by_make, "make_key", "left").selectExpr(
        *listings.columns,
        "make_key",
        "filter(_rules, rule -> contains(_model, rule.token)) AS matching_rules",
    )


def with_canonical_model(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``make_key``, and the highest-priority match's ``rule_id`` and ``model`` (null if no rule matches)."""
    return with_matching_rules(listings, rules).selectExpr(
        *listings.columns,
        "make_key",
        "get(matching_rules, 0).rule_id AS rule_id",
        "get(matching_rules, 0).model AS model",
    )


def with_model_normalized(listings: DataFrame, rules: DataFrame) -> DataFrame:
    """Set ``model_normalized`` from make and model_raw."""
    base_df = listings.drop("model_normalized")
    return with_canonical_model(base_df, rules).selectExpr(
        *base_df.columns, "model AS model_normalized"
    )

"""Reports that track physical vehicles across auctions. A vehicle is identified by its make and a usable VIN."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.vehicles import vin_key
from lotledger.operators.components import connected_components
from lotledger.operators.keyed import aggregate, join_group_aggregates
from lotledger.operators.layout import evaluate_once
from lotledger.operators.ordered import with_running_aggregates
from lotledger.reports.market import IS_SALE, with_make_key
from lotledger.sources.folder import create_local_dataframe
from lotledger.sources.scratch import stage

VEHICLE_KEY = ["make_key", "vin_key"]
# Columns that must match between a listing and its relisting.
_RELISTING_KEY = ["make_key", "year", "model_raw", "mileage"]


def _with_vehicle_key(listings: DataFrame) -> DataFrame:
    return evaluate_once(
        with_make_key(listings).withColumn("vin_key", vin_key("vin")), *VEHICLE_KEY
    )


def _listings_with_vin(listings: DataFrame) -> DataFrame:
    return _with_vehicle_key(listings).filter("vin_key IS NOT NULL")


def history(listings: DataFrame) -> DataFrame:
    """For vehicles listed more than once, compare each listing with the previous one and flag odometer rollbacks."""
    vehicle_listings = _listings_with_vin(listings).selectExpr(
        "id",
        *VEHICLE_KEY,
        "auction_end_date",
        "sale_price",
        "source_site",
        "IF(tmu, NULL, mileage) AS odometer",
    )
    vehicle_history = with_running_aggregates(
        vehicle_listings,
        VEHICLE_KEY,
        ["auction_end_date", "id"],
        sums={"earlier": "1"},
        maxima={"highest_odometer": "odometer"},
        previous=["sale_price", "source_site"],
        group_sums={"appearances": "1"},
    )
    return vehicle_history.filter("appearances > 1").selectExpr(
        "id",
        *VEHICLE_KEY,
        "int(earlier + 1) AS appearance",
        "previous.id AS previous_id",
        "datediff(auction_end_date, previous.auction_end_date) AS days_between",
        "bigint(sale_price) - previous.sale_price AS price_change",
        "source_site != previous.source_site AS changed_site",
        "(odometer < highest_odometer) IS TRUE AS rollback",
    )


def identity_groups(listings: DataFrame, relisting_days: int = 90) -> DataFrame:
    """Group listings by physical vehicle, using connected components over VIN and relisting matches.

    Two listings match as a relisting if they have the same make, year, model and exact mileage, end
    at most ``relisting_days`` days apart, and at least one of them has no usable VIN.
    """
    keyed = _with_vehicle_key(listings).selectExpr(
        "id",
        "source_site",
        "vin_key",
        *_RELISTING_KEY,
        "unix_date(auction_end_date) AS day",
    )
    # Collapse listings with the same VIN into one node, so only relistings need edges.
    keyed = keyed.selectExpr("*", "coalesce(vin_key, '#' || id) AS vehicle")
    vehicle_key = ["make_key", "vehicle"]
    nodes = stage(
        join_group_aggregates(
            keyed, aggregate(keyed, vehicle_key, "min(id) AS node"), vehicle_key
        )
    )

    components = connected_components(_relisting_links(nodes, relisting_days))
    members = nodes.join(components, "node", "left").selectExpr(
        "id", "source_site", "coalesce(component, node) AS group_id"
    )
    groups = aggregate(
        members,
        ["group_id"],
        "count(*) AS group_size",
        "count(DISTINCT source_site) AS site_count",
    )
    return join_group_aggregates(members, groups, ["group_id"]).select(
        "id", "group_id", "group_size", "site_count"
    )


def _relisting_links(nodes: DataFrame, relisting_days: int) -> DataFrame:
    """Build at most three edges per listing, with the same connectivity as the full set of relisting pairs.

    Matching listings without a VIN that fall within ``relisting_days`` on the same side of a listing
    are already connected to each other, so one earlier, one same-day and one later edge are enough.
    """
    candidates = nodes.filter(
        "model_raw IS NOT NULL AND mileage > 0 AND mileage % 1000 != 0"
    )
    day_key = [*_RELISTING_KEY, "day"]
    day_window = f"PARTITION BY {', '.join(_RELISTING_KEY)} ORDER BY day"
    anchors = aggregate(
        candidates, day_key, "min(node) FILTER (WHERE vin_key IS NULL) AS anchor"
    ).selectExpr(
        *day_key,
        f"""array_compact(array(
                min(anchor) OVER ({day_window} RANGE BETWEEN {relisting_days} PRECEDING AND 1 PRECEDING),
                anchor,
                min(anchor) OVER ({day_window} RANGE BETWEEN 1 FOLLOWING AND {relisting_days} FOLLOWING))) AS anchors""",
    )
    linked = join_group_aggregates(
        candidates, anchors.filter("array_size(anchors) > 0"), day_key
    )
    return linked.selectExpr("node AS a", "explode(anchors) AS b")


def repeat_sales_index(listings: DataFrame, ridge: float = 0.01) -> DataFrame:
    """Compute a quarterly price index from consecutive sales of the same vehicle (earliest quarter = 100).

    Quarter effects are fitted to the log price ratios by ridge regression. Spark aggregates the sale
    pairs to one row per pair of quarters, so the size of the system solved on the driver depends
    only on the number of quarters.
    """
    sold = _listings_with_vin(listings.filter(IS_SALE)).select(
        "id", *VEHICLE_KEY, "auction_end_date", "sale_price"
    )
    pairs = with_running_aggregates(
        sold, VEHICLE_KEY, ["auction_end_date", "id"], previous=["sale_price"]
    ).selectExpr(
        "trunc(previous.auction_end_date, 'quarter') AS bought",
        "trunc(auction_end_date, 'quarter') AS resold",
        "ln(sale_price / previous.sale_price) AS growth",
    )
    pair_totals = aggregate(
        pairs.filter("bought != resold"),
        ["bought", "resold"],
        "count(*)",
        "sum(growth)",
    ).collect()

    quarters = sorted({quarter for row in pair_totals for quarter in row[:2]})
    quarter_to_index = {quarter: index for index, quarter in enumerate(quarters)}
    gram = np.zeros((len(quarters), len(quarters)))
    moments = np.zeros(len(quarters))
    for purchase_quarter, resale_quarter, count, log_ratio_sum in pair_totals:
        indices = [quarter_to_index[purchase_quarter], quarter_to_index[resale_quarter]]
        gram[np.ix_(indices, indices)] += [[count, -count], [-count, count]]
        moments[indices] += [-log_ratio_sum, log_ratio_sum]
    effects = np.linalg.solve(gram + ridge * np.eye(len(quarters)), moments)
    return create_local_dataframe(
        listings.sparkSession,
        "quarter_start date, pair_count bigint, price_index double",
        quarter_start=quarters,
        pair_count=[int(count) for count in gram.diagonal()],
        price_index=(100 * np.exp(effects - effects[:1])).tolist(),
    )


def approximate_counts(listings: DataFrame, precision: int = 15) -> DataFrame:
    """Estimate monthly, trailing 12-month and cumulative distinct vehicle counts.

    One HyperLogLog sketch of 2 ** ``precision`` buckets is built per month, and sketches are merged
    for the longer windows. The default has a standard error of about 0.6 percent.
    """
    monthly_sketches = aggregate(
        _listings_with_vin(listings),
        [F.trunc("auction_end_date", "month").alias("end_month")],
        "count(*) AS listing_count",
        f"hll_sketch_agg(vin_key || ' ' || make_key, {precision}) AS sketch",
    )
    month_window = "ORDER BY year(end_month) * 12 + month(end_month)"
    return monthly_sketches.selectExpr(
        "end_month",
        "listing_count",
        "hll_sketch_estimate(sketch) AS vehicles",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({month_window} RANGE 11 PRECEDING)) AS vehicles_12m",
        f"hll_sketch_estimate(hll_union_agg(sketch) OVER ({month_window} RANGE UNBOUNDED PRECEDING)) AS vehicles_to_date",
    )

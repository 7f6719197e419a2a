"""Delivery lanes: how far, how dear and how punctual deliveries are between two states."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import ratio_round2, to_cents

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance between two points in degrees, by the haversine formula; NULL if either is unknown."""
    half_lat, half_lng = F.radians(lat_b - lat_a) / 2, F.radians(lng_b - lng_a) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lng), 2)
    # Rounding can push h past 1 for opposite points; least() alone would skip a NULL.
    return F.when(h.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def postcode_centres(geolocation: DataFrame) -> DataFrame:
    """Per postcode prefix: the mean latitude and longitude of its staged sightings."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("prefix")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )


def _placed(people: DataFrame, kind: str, centres: DataFrame) -> DataFrame:
    """Ids, states and coordinates of customers or sellers that have a state."""
    place = people.where(F.col(f"{kind}_state").isNotNull()).join(
        centres, people[f"{kind}_zip_code_prefix"] == centres["prefix"], "left"
    )
    return place.select(
        f"{kind}_id", f"{kind}_state", F.col("lat").alias(f"{kind}_lat"), F.col("lng").alias(f"{kind}_lng")
    )


def delivery_lanes(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Per (seller state, customer state): orders, mean freight, late deliveries and mean distance.

    Over items whose order, customer and seller exist and have states, canceled orders
    included. An order is dated if both its delivery and its estimate are known, and late
    if delivered on a later calendar date than estimated. Freight and distance are means
    over items; items with an unlocated postcode count in all but the distance.

    Coordinates join the customers and sellers, not the items, so the largest table
    carries them but is not joined for them. Items are then summed per lane and order,
    which splits even a lane that holds most of them.
    """
    centres = postcode_centres(staged["geolocation"])
    delivered, promised = (
        F.to_date(f"order_{when}") for when in ("delivered_customer_date", "estimated_delivery_date")
    )
    orders = staged["shop_orders"].select(
        "order_id",
        "customer_id",
        (delivered.isNotNull() & promised.isNotNull()).alias("dated"),
        F.coalesce(delivered > promised, F.lit(False)).alias("late"),
    )
    orders = orders.join(_placed(staged["customers"], "customer", centres), "customer_id")
    items = staged["order_items"].select("order_id", "seller_id", "freight_value")
    items = items.join(orders, "order_id").join(_placed(staged["sellers"], "seller", centres), "seller_id")
    distance = great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    lane = ["seller_state", "customer_state"]
    per_order = items.groupBy(*lane, "order_id").agg(
        F.sum(to_cents(F.col("freight_value"))).alias("freight"),
        F.count("freight_value").alias("freights"),
        F.bool_or("dated").alias("dated"),
        F.bool_or("late").alias("late"),
        F.sum(distance).alias("km"),
        F.count(distance).alias("located"),
    )
    lanes = per_order.groupBy(*lane).agg(
        F.count(F.lit(1)).alias("orders"),
        ratio_round2(F.sum("freight"), F.sum("freights") * 100).alias("avg_freight_brl"),
        F.count_if("dated").alias("dated_orders"),
        F.count_if("late").alias("late_orders"),
        F.try_divide(F.sum("km"), F.sum("located")).alias("avg_distance_km"),
    )
    late = ratio_round2(F.col("late_orders"), F.col("dated_orders"), 100)
    return lanes.select(
        *lane, "orders", "avg_freight_brl", "dated_orders", "late_orders", late.alias("late_rate_pct"), "avg_distance_km"
    ).orderBy(*lane)

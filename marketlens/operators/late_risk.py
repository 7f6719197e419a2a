"""The chance that an order misses its promised delivery date, from how long earlier deliveries took."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RECENT_DAYS = 90
ROUTE_PRIOR_ORDERS = 200


def _routed(orders: DataFrame, staged: Mapping[str, DataFrame]) -> DataFrame:
    """``orders`` with a ``route``: seller state to customer state, ``*`` for sellers of several states."""
    places = staged["order_items"].select("order_id", "seller_id").join(
        staged["sellers"].select("seller_id", "seller_state"), "seller_id"
    )
    origin = places.groupBy("order_id").agg(
        F.when(F.min("seller_state") == F.max("seller_state"), F.min("seller_state")).otherwise("*").alias("origin")
    )
    customers = staged["customers"].select("customer_id", "customer_state")
    route = F.concat_ws(">", F.coalesce("origin", F.lit("?")), F.coalesce("customer_state", F.lit("?")))
    return orders.join(customers, "customer_id", "left").join(origin, "order_id", "left").withColumn("route", route)


def slower_than(events: DataFrame) -> DataFrame:
    """Per ``route`` and ``day``: the share of deliveries that take more days, and how many are ``known``.

    ``events`` has ``route``, ``day``, ``taken`` (deliveries that took so many days) and
    ``left`` (known deliveries whose order was only ``day - 1`` days old when observation
    ended). A slow delivery of a young order is not known yet, so plain shares would be
    too low. Each length is therefore compared only with orders old enough to show it:
    the product-limit estimate for right-truncated data. A null route holds all of them.
    """
    daily = events.groupBy("route", "day").agg(F.sum("taken").alias("taken"), F.sum("left").alias("left"))
    every = daily.withColumn("route", F.lit(None).cast("string"))
    daily = daily.union(every).groupBy("route", "day").agg(F.sum("taken").alias("taken"), F.sum("left").alias("left"))
    route = Window.partitionBy("route")
    up_to = route.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    longer = route.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    comparable = F.sum(F.col("taken") - F.col("left")).over(up_to)
    shorter = F.when(F.col("taken") > 0, 1 - F.col("taken") / comparable).otherwise(1.0)
    return daily.withColumn("shorter", shorter).select(
        "route",
        "day",
        (1 - F.coalesce(F.product("shorter").over(longer), F.lit(1.0))).alias("share"),
        F.sum("taken").over(route).alias("known"),
    )


def _event(day: Column, taken: int, left: int) -> Column:
    return F.struct(day.alias("day"), F.lit(taken).alias("taken"), F.lit(left).alias("left"))


def late_delivery_risk(
    staged: Mapping[str, DataFrame], recent_days: int = RECENT_DAYS, prior_orders: int = ROUTE_PRIOR_ORDERS
) -> DataFrame:
    """Per order of the last ``recent_days`` days with an estimated delivery: its chance to arrive later.

    The chance is the share of earlier deliveries that took more days than the order was
    promised in, on its own route and overall; the overall share counts like
    ``prior_orders`` deliveries of the route. Only deliveries up to the day before the
    recent ones count, and no order status, so what happens later changes nothing. It
    is NULL if there are none.

    Orders are first counted per route and number of days. What follows works on these
    counts, whose number depends on states and days and not on orders.
    """
    bought, delivered, promised = (
        F.to_date(f"order_{when}")
        for when in ("purchase_timestamp", "delivered_customer_date", "estimated_delivery_date")
    )
    orders = staged["shop_orders"].select(
        "order_id", "customer_id", bought.alias("bought"), delivered.alias("delivered"), promised.alias("promised")
    )
    until = orders.agg(F.date_sub(F.max("bought"), recent_days).alias("until"))
    orders = orders.join(F.broadcast(until), F.col("bought").isNotNull())
    recent = F.col("bought") > F.col("until")
    orders = _routed(orders.where((recent & F.col("promised").isNotNull()) | (~recent & (F.col("delivered") <= F.col("until")))), staged)

    took = F.greatest(F.datediff("delivered", "bought"), F.lit(0))
    age = F.datediff("until", "bought")
    allowed = F.datediff("promised", "bought")
    events = F.when(recent, F.array(_event(allowed, 0, 0))).otherwise(F.array(_event(took, 1, 0), _event(age + 1, 0, 1)))
    shares = slower_than(orders.select("route", F.inline(events)))

    overall, same_day = F.col("route").isNull(), Window.partitionBy("day")
    usual, all_known = (F.max(F.when(overall, F.col(c))).over(same_day) for c in ("share", "known"))
    risk = (F.col("known") * F.col("share") + prior_orders * F.col("usual")) / (F.col("known") + prior_orders)
    risks = shares.select("*", usual.alias("usual"), all_known.alias("all_known")).select(
        "route", "day", F.when(F.col("all_known") > 0, risk).alias("late_risk")
    )
    scored = orders.where(recent).select("order_id", "route", allowed.alias("day"))
    return scored.join(risks, ["route", "day"]).select("order_id", "late_risk")

"""The item-level fact table and the dimension and roll-ups it is built from.

Grain of the fact: one row per order item (per matching product row), plus one
row per order without items. Payment and review values are rolled up per order
first and then repeat on each of the order's items, so summing them over the
fact overcounts; the reports never do.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import fractional_days
from marketlens.functions.money import USD_RATE, cents_to_amount, convert_cents, to_cents

PRODUCT_ATTRIBUTES = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

ORDER_TIMESTAMPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

# Column order of the stored fact table.
FACT_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_status",
    *ORDER_TIMESTAMPS,
    "delivery_days",
    "order_item_id",
    "product_id",
    "seller_id",
    "product_category_name_english",
    "product_category_name_portuguese",
    "item_price_brl",
    "freight_value_brl",
    "item_gmv_brl",
    "item_gmv_usd",
    "payment_value_brl",
    "payment_value_usd",
    "payment_installment_count",
    "max_payment_installments",
    "avg_review_score",
    "review_count",
)


def dim_products(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Each staged product with its category in both languages and seven attributes.

    The English name matches the source name exactly (case and blanks matter);
    a NULL or untranslated category becomes ``'unknown'``. The translation table
    is a fixed list of categories, so Spark broadcasts it from its statistics.
    """
    names = category_names.select(
        F.col("product_category_name").alias("_source_name"),
        "product_category_name_english",
    )
    joined = products.join(
        names, products["product_category_name"] == names["_source_name"], "left"
    )
    return joined.select(
        "product_id",
        F.coalesce(F.col("product_category_name"), F.lit("unknown")).alias(
            "product_category_name_portuguese"
        ),
        F.coalesce(F.col("product_category_name_english"), F.lit("unknown")).alias(
            "product_category_name_english"
        ),
        *PRODUCT_ATTRIBUTES,
    )


def item_gmv(items: DataFrame, usd_rate: float = USD_RATE) -> DataFrame:
    """Add ``item_gmv_brl`` (price + freight, exact to the cent) and ``item_gmv_usd``.

    USD is the BRL value times ``usd_rate``, rounded half away from zero to the
    cent; both are NULL when price or freight is NULL.
    """
    gmv_cents = to_cents(F.col("price")) + to_cents(F.col("freight_value"))
    return items.withColumns(
        {
            "item_gmv_brl": cents_to_amount(gmv_cents),
            "item_gmv_usd": cents_to_amount(convert_cents(gmv_cents, usd_rate)),
        }
    )


def order_items_enriched(
    items: DataFrame, dim: DataFrame, usd_rate: float = USD_RATE
) -> DataFrame:
    """Items with GMV (price + freight) in BRL and USD and the product's category names.

    GMV is exact to the cent; USD is rounded half away from zero per item. An item
    with no matching product keeps NULL category names.
    """
    priced = item_gmv(items, usd_rate).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        F.col("price").alias("item_price_brl"),
        F.col("freight_value").alias("freight_value_brl"),
        "item_gmv_brl",
        "item_gmv_usd",
    )
    categories = dim.select(
        "product_id", "product_category_name_english", "product_category_name_portuguese"
    )
    return priced.join(categories, "product_id", "left").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "item_price_brl",
        "freight_value_brl",
        "item_gmv_brl",
        "item_gmv_usd",
        "product_category_name_english",
        "product_category_name_portuguese",
    )


def order_payment_agg(payments: DataFrame, usd_rate: float = USD_RATE) -> DataFrame:
    """Per order: total paid (BRL exact, USD rounded after summing), payment rows, max instalments."""
    total = F.sum(to_cents(F.col("payment_value")))
    return (
        payments.groupBy("order_id")
        .agg(
            total.alias("_paid_cents"),
            F.count(F.lit(1)).alias("payment_installment_count"),
            F.max("payment_installments").cast("long").alias("max_payment_installments"),
        )
        .select(
            "order_id",
            cents_to_amount(F.col("_paid_cents")).alias("payment_value_brl"),
            cents_to_amount(convert_cents(F.col("_paid_cents"), usd_rate)).alias(
                "payment_value_usd"
            ),
            "payment_installment_count",
            "max_payment_installments",
        )
    )


def order_review_agg(reviews: DataFrame) -> DataFrame:
    """Per order: unrounded mean of non-NULL scores and the number of review rows."""
    return reviews.groupBy("order_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"),
        F.count(F.lit(1)).alias("review_count"),
    )


def delivery_days(orders: DataFrame) -> DataFrame:
    """Per staged order: fractional days from purchase to customer delivery."""
    return orders.select(
        "order_id",
        fractional_days(
            F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
        ).alias("delivery_days"),
    )


def fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    items_enriched: DataFrame,
    payments_agg: DataFrame,
    reviews_agg: DataFrame,
) -> DataFrame:
    """Orders with their customer, items, payment and review roll-ups.

    One row per item of an existing order and one row per order without items; items
    without an order are dropped. Customer and roll-ups join first, one row per order,
    so the wide item rows move once.
    """
    people = customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    base = (
        orders.join(people, "customer_id", "left")
        .join(payments_agg, "order_id", "left")
        .join(reviews_agg, "order_id", "left")
        .withColumn(
            "delivery_days",
            fractional_days(
                F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
            ),
        )
    )
    return base.join(items_enriched, "order_id", "left").select(*FACT_COLUMNS)


def build_fact(
    staged: Mapping[str, DataFrame], usd_rate: float = USD_RATE, dim: DataFrame | None = None
) -> DataFrame:
    """The fact table from the staged tables, as one lazy plan.

    ``dim`` is a stored product dimension. Spark knows the size of a stored table and
    broadcasts it if it is small; without one the dimension is part of the plan.
    """
    if dim is None:
        dim = dim_products(staged["products"], staged["category_names"])
    return fact_orders(
        staged["shop_orders"],
        staged["customers"],
        order_items_enriched(staged["order_items"], dim, usd_rate),
        order_payment_agg(staged["order_payments"], usd_rate),
        order_review_agg(staged["order_reviews"]),
    )


def etl_quality_checks(orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Six audit counts over the staged orders and the fact, as ``(check_name, check_value)``.

    The fact counts come from one aggregate. The last three are NULL on an empty
    fact (``sum`` of flags, not ``count_if``, which gives 0 on empty input).
    """
    def flag(cond):
        return F.sum(F.when(cond, 1).otherwise(0))

    fact_counts = fact.agg(
        F.count(F.lit(1)).alias("fact_orders_row_count"),
        F.count_distinct("order_id").alias("distinct_orders_in_fact"),
        flag(F.col("order_id").isNull()).alias("null_order_id_in_fact"),
        flag(F.col("product_category_name_english") == "unknown").alias(
            "unknown_category_rows"
        ),
        flag(F.col("order_status") == "canceled").alias("cancelled_order_rows"),
    )
    order_count = orders.agg(F.count(F.lit(1)).alias("stg_orders_row_count"))
    names = [
        "fact_orders_row_count",
        "distinct_orders_in_fact",
        "null_order_id_in_fact",
        "unknown_category_rows",
        "cancelled_order_rows",
    ]
    fact_rows = fact_counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(n).cast("string").alias("check_value"))
                    for n in names
                ]
            )
        ).alias("c")
    ).select("c.*")
    order_rows = order_count.select(
        F.lit("stg_orders_row_count").alias("check_name"),
        F.col("stg_orders_row_count").cast("string").alias("check_value"),
    )
    return order_rows.unionByName(fact_rows)

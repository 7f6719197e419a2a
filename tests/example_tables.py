"""A six-order marketplace, small enough to work out every report by hand.

The tables are made up for the tests. Order ``oN`` belongs to customer id ``cN``;
``o1`` and ``o2`` belong to the same person ``u1``. Product ``p2`` has no category,
``p3`` has an untranslated one, and ``p9`` does not exist. ``o4``'s delivery date
is unreadable text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.raw import RAW_SCHEMAS, table_path


def _schema(name: str) -> str:
    return ", ".join(f"{c} {t}" for c, t in RAW_SCHEMAS[name])


ORDERS = [
    # order, customer, status, purchased, approved, carrier, delivered, estimate
    ("o1", "c1", "delivered", "2018-01-07 12:00:00", "2018-01-07 12:00:00", None, "2018-01-09 00:00:00", None),
    ("o2", "c2", "delivered", "2018-03-05 09:00:00", "2018-03-05 09:00:00", None, "2018-03-10 09:00:00", None),
    ("o3", "c3", "canceled", "2018-01-22 10:00:00", None, None, None, None),
    ("o4", "c4", "delivered", "2018-03-06 08:00:00", "2018-03-06 08:00:00", None, "junk", None),
    ("o5", "c5", "canceled", "2018-03-20 08:00:00", "2018-03-20 08:00:00", None, None, None),
    ("o6", "c6", "shipped", "2018-06-03 23:00:00", "2018-06-03 23:00:00", None, None, None),
]
CUSTOMERS = [
    ("c1", "u1", "01001", "city", "SP"),
    ("c2", "u1", "01001", "city", "SP"),
    ("c3", "u2", "01002", "city", "SP"),
    ("c4", "u3", "01003", "city", "RJ"),
    ("c5", "u4", "01004", "city", "RJ"),
    ("c6", "u5", "01005", "city", "MG"),
]
ITEMS = [
    ("o1", 1, "p1", "s1", "2018-01-08 00:00:00", 10.00, 2.03),
    ("o1", 2, "p1", "s1", "2018-01-08 00:00:00", 10.00, 2.03),
    ("o2", 1, "p1", "s1", "2018-03-06 00:00:00", 30.00, 6.09),
    ("o2", 2, "p2", "s2", "2018-03-06 00:00:00", 5.00, 0.00),
    ("o4", 1, "p3", "s2", "2018-03-07 00:00:00", 20.00, 0.00),
    ("o5", 1, "p2", "s2", "2018-03-21 00:00:00", 27.00, 1.00),
    ("o6", 1, "p9", "s2", "2018-06-04 00:00:00", 40.00, 0.00),
]
PAYMENTS = [
    ("o1", 1, "credit_card", 3, 20.00),
    ("o1", 2, "voucher", 1, 4.06),
    ("o2", 1, "credit_card", 2, 41.09),
]
REVIEWS = [
    ("r1", "o1", 5, None, None, "2018-01-10 00:00:00", "2018-01-11 00:00:00"),
    ("r2", "o1", 4, None, None, "2018-01-10 00:00:00", "2018-01-11 00:00:00"),
    ("r3", "o2", 2, None, None, "2018-03-11 00:00:00", "2018-03-12 00:00:00"),
]
PRODUCTS = [
    ("p1", "cat_a", 10.0, 100.0, 1.0, 500.0, 10.0, 10.0, 10.0),
    ("p2", None, None, None, None, 400.0, 10.0, 10.0, 10.0),
    ("p3", "cat_x", 12.0, 120.0, 2.0, 300.0, 10.0, 10.0, 10.0),
]
CATEGORY_NAMES = [("cat_a", "toys")]
SELLERS = [("s1", "01001", "city", "SP"), ("s2", "01002", "city", "SP")]
GEOLOCATION = [("01001", -23.5, -46.6, "city", "SP")]

ROWS = {
    "shop_orders": ORDERS,
    "customers": CUSTOMERS,
    "order_items": ITEMS,
    "order_payments": PAYMENTS,
    "order_reviews": REVIEWS,
    "products": PRODUCTS,
    "category_names": CATEGORY_NAMES,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
}


def example_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: spark.createDataFrame(rows, _schema(name)) for name, rows in ROWS.items()}


def write_tables(tables: dict[str, DataFrame], folder: str) -> str:
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(table_path(folder, name))
    return folder

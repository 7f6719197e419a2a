"""What customers buy together, and what their reviews say about each category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.sales import category_col

WORD = r"[\p{L}\p{M}]+"


def products_bought_together(items: DataFrame) -> DataFrame:
    """Pairs of products that share an order: orders with both, with each, and the lift.

    A lift above 1 means that the two meet more often than by chance. Orders with one
    product make no pair, so they are left out before the join of the baskets with
    themselves. The pairs are counted before the products' own counts are added.
    """
    baskets = items.select("order_id", "product_id").distinct()
    orders = baskets.agg(F.count_distinct("order_id")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    several = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    mixed = baskets.join(several, "order_id", "left_semi")
    pairs = (
        mixed.withColumnRenamed("product_id", "product_a")
        .join(mixed.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def category_review_words(reviews: DataFrame, fact: DataFrame) -> DataFrame:
    """Per category and word of its review comments: reviews with it, and mean scores with and without it.

    A word is a run of letters and combining marks in lower case. A review counts once in
    each category of its order, however often it holds the word. Scores are summed per
    category and word before the totals of the category are added, so a category that
    holds most reviews is spread over its words.
    """
    text = F.concat_ws("\n", "review_comment_title", "review_comment_message")
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower))
    told = reviews.where(F.col("review_score").isNotNull()).select("order_id", F.col("review_score").alias("score"), words.alias("words"))
    categories = fact.select("order_id", category_col().alias("category")).distinct()
    told = told.where(F.size("words") > 0).join(categories, "order_id")
    count, total = F.count(F.lit(1)), F.sum("score")
    every = told.groupBy("category").agg(count.alias("all_reviews"), total.alias("all_scores"))
    found = told.select("category", "score", F.explode("words").alias("word")).groupBy("category", "word").agg(
        count.alias("reviews"), total.alias("scores")
    )
    others = F.try_divide(F.col("all_scores") - F.col("scores"), F.col("all_reviews") - F.col("reviews"))
    return found.join(every, "category").select(
        "category",
        "word",
        "reviews",
        (F.col("scores") / F.col("reviews")).alias("avg_score_with"),
        others.alias("avg_score_without"),
    )

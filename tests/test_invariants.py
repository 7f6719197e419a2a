"""Properties that must hold on any input, checked on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.functions.money import to_cents
from marketlens.operators import customers, forecasting, model, sales
from marketlens.sources.raw import staged_from_raw


@pytest.fixture(scope="module")
def tables(spark, data_root):
    staged = staged_from_raw(spark, f"{data_root}/sf0.01")
    return staged, model.build_fact(staged).cache()


def test_every_staged_order_is_in_the_fact(tables):
    staged, fact = tables
    orders = staged["shop_orders"].select("order_id").distinct().count()
    assert fact.select("order_id").distinct().count() == orders


def test_category_totals_add_up_to_item_gmv(tables):
    _, fact = tables
    item_cents = fact.agg(F.sum(to_cents(F.col("item_gmv_brl")))).first()[0]
    totals = sales.top_categories_total_gmv(fact)
    assert totals.agg(F.sum(to_cents(F.col("total_gmv_brl")))).first()[0] == item_cents


def test_cohort_and_segment_totals_agree(tables):
    _, fact = tables
    retention = customers.cohort_retention(fact)
    assert {r.retention_rate_pct for r in retention.where("cohort_index = 0").collect()} == {100.0}
    cohort_total = retention.where("cohort_index = 0").agg(F.sum("cohort_size")).first()[0]
    rfm = customers.rfm_metrics(customers.rfm_base(fact))
    segments = customers.rfm_segment_sizes(rfm)
    assert segments.agg(F.sum("customers")).first()[0] == cohort_total == rfm.count()
    pct = segments.agg(F.sum("pct_of_customers")).first()[0]
    assert pct == pytest.approx(100.0, abs=0.05)


def test_quintiles_have_equal_sizes(tables):
    _, fact = tables
    rfm = customers.rfm_metrics(customers.rfm_base(fact))
    for score in ("r_score", "f_score", "m_score"):
        sizes = [r["count"] for r in rfm.groupBy(score).count().collect()]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_approximate_scores_stay_next_to_the_exact_ones(tables):
    _, fact = tables
    base = customers.rfm_base(fact)
    exact = customers.rfm_metrics(base)
    approx = customers.approx_rfm_scores(base)
    both = exact.join(approx, "customer_unique_id")
    persons = exact.count()
    assert approx.count() == both.count() == persons
    for score in ("r_score", "f_score", "m_score"):
        gaps = both.agg(
            F.max(F.abs(exact[score] - approx[score])).alias("worst"),
            F.count_if(exact[score] != approx[score]).alias("moved"),
        ).first()
        assert gaps.worst <= 1 and gaps.moved <= 0.02 * persons


def test_results_do_not_depend_on_partitioning(spark, data_root):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        fact = model.build_fact(staged_from_raw(spark, f"{data_root}/sf0.01"))
        return (
            sorted(sales.top_categories_total_gmv(fact).collect()),
            sorted(customers.rfm_metrics(customers.rfm_base(fact)).collect()),
            sorted(forecasting.fill_weekly_gaps(forecasting.weekly_category_gmv(fact)).collect()),
        )

    try:
        assert run(3) == run(11)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_report_plans_have_no_row_at_a_time_python(tables, capsys):
    _, fact = tables
    plans = [
        sales.top_categories_total_gmv(fact),
        sales.category_gmv_by_month(fact),
        sales.seller_performance(fact),
        customers.cohort_retention(fact),
        customers.churned_customers(fact),
        forecasting.fill_weekly_gaps(forecasting.weekly_category_gmv(fact)),
    ]
    for df in plans:
        df.explain()
    text = capsys.readouterr().out
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WholeStageCodegen" in text or "*(" in text

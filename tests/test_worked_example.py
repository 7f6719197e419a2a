"""Every report on the six-order example, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.operators import customers, forecasting, model, sales
from marketlens.plans import catalog
from marketlens.sources.raw import stage_tables
from tests.example_tables import example_tables, write_tables


@pytest.fixture(scope="module")
def staged(spark):
    return stage_tables(example_tables(spark))


@pytest.fixture(scope="module")
def fact(staged):
    return model.build_fact(staged).cache()


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_quality_checks(staged, fact):
    checks = {r.check_name: r.check_value for r in model.etl_quality_checks(staged["shop_orders"], fact).collect()}
    assert checks == {
        "stg_orders_row_count": "6",
        "fact_orders_row_count": "8",
        "distinct_orders_in_fact": "6",
        "null_order_id_in_fact": "0",
        "unknown_category_rows": "3",
        "cancelled_order_rows": "2",
    }


def test_quality_checks_on_empty_fact(staged, fact):
    rows = model.etl_quality_checks(staged["shop_orders"], fact.limit(0)).collect()
    checks = {r.check_name: r.check_value for r in rows}
    assert checks["fact_orders_row_count"] == "0"
    assert checks["unknown_category_rows"] is None
    assert checks["cancelled_order_rows"] is None
    assert checks["null_order_id_in_fact"] is None


def test_payment_rollup(staged):
    pay = by_key(model.order_payment_agg(staged["order_payments"]), "order_id")
    assert pay["o1"] == {
        "order_id": "o1",
        "payment_value_brl": 24.06,
        "payment_value_usd": 4.81,
        "payment_installment_count": 2,
        "max_payment_installments": 3,
    }


def test_unparseable_delivery_is_null(fact):
    o4 = fact.where("order_id = 'o4'").first()
    assert o4.order_delivered_customer_date is None and o4.delivery_days is None
    o1 = fact.where("order_id = 'o1'").first()
    assert o1.delivery_days == pytest.approx(1.5)


def test_category_totals(fact):
    totals = by_key(sales.top_categories_total_gmv(fact), "category")
    assert (totals["unknown"]["total_gmv_brl"], totals["unknown"]["total_gmv_usd"], totals["unknown"]["order_count"]) == (93.0, 18.6, 5)
    # USD is rounded per item, then summed: 2.41 + 2.41 + 7.22, not round(60.15 * 0.2).
    assert (totals["toys"]["total_gmv_brl"], totals["toys"]["total_gmv_usd"], totals["toys"]["order_count"]) == (60.15, 12.04, 2)


def test_funnel_counts_an_order_both_approved_and_canceled(fact):
    funnel = by_key(sales.conversion_funnel_by_category(fact, min_orders=1), "category")
    u = funnel["unknown"]
    assert (u["orders"], u["approved_orders"], u["canceled_orders"]) == (5, 4, 2)
    assert (u["approval_rate_pct"], u["cancellation_rate_pct"]) == (80.0, 40.0)
    t = funnel["toys"]
    assert (t["orders"], t["approved_orders"], t["canceled_orders"], t["approval_rate_pct"], t["cancellation_rate_pct"]) == (2, 2, 0, 100.0, 0.0)


def test_funnel_threshold_keeps_only_groups_at_the_threshold(fact):
    assert {r.category for r in sales.conversion_funnel_by_category(fact, min_orders=5).collect()} == {"unknown"}
    assert sales.conversion_funnel_by_category(fact, min_orders=6).count() == 0


def test_growth_compares_with_previous_month_present(fact):
    rows = {(r.order_month, r.category): r for r in sales.category_gmv_by_month(fact).collect()}
    assert rows[("2018-01", "toys")].gmv_brl == 24.06 and rows[("2018-01", "toys")].mom_growth_pct is None
    assert rows[("2018-03", "toys")].gmv_brl == 36.09 and rows[("2018-03", "toys")].mom_growth_pct == 50.0
    assert rows[("2018-01", "unknown")].gmv_brl is None
    assert rows[("2018-03", "unknown")].mom_growth_pct is None
    # June compares with March (no rows in April and May): (40 - 53) / 53.
    assert rows[("2018-06", "unknown")].mom_growth_pct == -24.53


def test_seller_means_are_weighted_by_items(fact):
    s1 = by_key(sales.seller_performance(fact, min_orders=1), "seller_id")["s1"]
    assert (s1["seller_gmv_brl"], s1["seller_orders"], s1["avg_delivery_days"], s1["avg_review_score"]) == (60.15, 2, 2.67, 3.67)
    assert sales.seller_performance(fact, min_orders=3).where("seller_id = 's1'").count() == 0


def test_delivery_vs_rating_drops_incomplete_rows(fact):
    rows = by_key(sales.delivery_time_vs_rating(fact, min_orders=1), "seller_id")
    # s2 sold in o2, o4, o5 and o6, but only o2 has both a delivery time and a score.
    assert rows["s1"]["order_count"] == 2 and rows["s2"]["order_count"] == 1
    assert rows["s2"]["avg_delivery_days"] == 5.0 and rows["s2"]["avg_review_score"] == 2.0


def test_cohort_retention_is_sparse(fact):
    rows = {(r.cohort_month, r.cohort_index): r for r in customers.cohort_retention(fact).collect()}
    jan, mar, jun = dt.date(2018, 1, 1), dt.date(2018, 3, 1), dt.date(2018, 6, 1)
    assert set(rows) == {(jan, 0), (jan, 2), (mar, 0), (jun, 0)}
    assert rows[(jan, 0)].retention_rate_pct == 100.0 and rows[(jan, 2)].retention_rate_pct == 50.0
    assert rows[(jan, 0)].cohort_size == 2 and rows[(mar, 0)].cohort_size == 2 and rows[(jun, 0)].cohort_size == 1


def test_retention_matrix_has_every_offset_column(fact):
    matrix = customers.retention_matrix(customers.cohort_retention(fact))
    assert matrix.columns == ["cohort_month"] + [str(i) for i in range(13)]
    jan = matrix.where("cohort_month = date'2018-01-01'").first()
    assert (jan["0"], jan["1"], jan["2"]) == (100.0, None, 50.0)


def test_churn_boundary_is_ninety_days(fact):
    churn = by_key(customers.churned_customers(fact), "customer_unique_id")
    assert set(churn) == {"u1", "u2"}
    assert churn["u2"]["days_since_last_order"] == 132 and churn["u1"]["days_since_last_order"] == 90


def test_monetary_merges_equal_items_unless_asked_not_to(fact):
    merged = by_key(customers.rfm_base(fact), "customer_unique_id")
    full = by_key(customers.rfm_base(fact, dedupe_item_values=False), "customer_unique_id")
    assert merged["u1"]["monetary"] == 53.12 and full["u1"]["monetary"] == 65.15
    assert merged["u2"]["monetary"] is None
    assert merged["u1"]["frequency"] == 2


def test_rfm_scores_and_segments(fact):
    rfm = by_key(customers.rfm_metrics(customers.rfm_base(fact)), "customer_unique_id")
    expected = {
        "u1": (2, 5, 5, "At-Risk"),
        "u2": (1, 1, 1, "Lost"),
        "u3": (3, 2, 2, "Potential"),
        "u4": (4, 3, 3, "Loyal"),
        "u5": (5, 4, 4, "Champions"),
    }
    got = {k: (v["r_score"], v["f_score"], v["m_score"], v["segment"]) for k, v in rfm.items()}
    assert got == expected


def test_segment_sizes_and_kpis(fact):
    rfm = customers.rfm_metrics(customers.rfm_base(fact))
    sizes = customers.rfm_segment_sizes(rfm)
    assert sum(r.customers for r in sizes.collect()) == 5
    kpis = customers.customer_kpis(customers.churned_customers(fact), sizes).first()
    assert (kpis.churned_customers, kpis.segments) == (2, 5)
    assert kpis.largest_segment == "At-Risk"  # all segments hold one person: ties go to the first name


def test_customer_kpis_without_segments(spark, fact):
    empty = spark.createDataFrame([], "segment string, customers bigint, pct_of_customers double")
    kpis = customers.customer_kpis(customers.churned_customers(fact), empty).first()
    assert (kpis.segments, kpis.largest_segment) == (0, "N/A")


def test_weekly_series_and_gap_filling(fact):
    weekly = forecasting.weekly_category_gmv(fact).where("category = 'toys'")
    assert {(r.week_start, r.weekly_gmv_brl) for r in weekly.collect()} == {
        (dt.date(2018, 1, 1), 24.06),
        (dt.date(2018, 3, 5), 36.09),
    }
    dense = forecasting.fill_weekly_gaps(forecasting.weekly_category_gmv(fact)).where("category = 'toys'").collect()
    assert len(dense) == 10 and sum(1 for r in dense if r.weekly_gmv_brl == 0) == 8


def test_catalog_runs_the_same_reports_from_raw_files(spark, scratch_dir):
    folder = write_tables(example_tables(spark), scratch_dir)
    totals = by_key(catalog.top_categories_total_gmv(spark, folder), "category")
    assert totals["toys"]["total_gmv_usd"] == 12.04
    staged = {r.table_name: (r.rows_read, r.rows_staged) for r in catalog.stage_raw_sources(spark, folder).collect()}
    assert staged["shop_orders"] == (6, 6) and len(staged) == 9

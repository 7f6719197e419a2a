"""Report runs save what their queries return, and the dashboard loads it back."""

from __future__ import annotations

import pytest

from marketlens.operators import customers, forecasting, sales
from marketlens.plans import catalog, dashboard, refresh, reports
from marketlens.sources.reports import read_report
from tests.example_tables import example_tables, write_tables


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def fact(spark, folder):
    return catalog._fact(spark, folder).cache()


@pytest.fixture(scope="module")
def loaded(spark, folder):
    return {r.report: r for r in catalog.dashboard_data_load(spark, folder).collect()}


def counts(run) -> dict[str, int]:
    return {r.report: r.rows for r in run.collect()}


def test_customer_run_saves_seven_reports_that_read_back_equal(spark, fact, folder, tmp_path):
    saved = counts(reports.customer_insights_reports(spark, catalog._stored_fact(spark, folder), str(tmp_path)))
    rfm = customers.rfm_metrics(customers.rfm_base(fact))
    retention = customers.cohort_retention(fact)
    expected = {
        "order_level": customers.order_level(fact),
        "customer_cohorts": customers.customer_cohorts(fact),
        "cohort_retention": retention,
        "churn_90_plus_days": customers.churned_customers(fact),
        "rfm_metrics": rfm,
        "rfm_segment_sizes": customers.rfm_segment_sizes(rfm),
        "retention_matrix": customers.retention_matrix(retention),
    }
    assert set(saved) == set(expected)
    for name, df in expected.items():
        back = read_report(spark, f"{tmp_path}/{name}", df.schema)
        rows = df.collect()
        assert saved[name] == len(rows) > 0
        assert sorted(map(str, back.collect())) == sorted(map(str, rows)), name


def test_business_run_saves_seven_reports(spark, fact, folder):
    saved = counts(catalog.business_insights_reports(spark, folder))
    assert len(saved) == 7
    for name, rows in saved.items():
        assert getattr(sales, name)(fact).count() == rows, name


def test_a_run_without_a_fact_fails(spark, tmp_path):
    for run in (reports.business_insights_reports, reports.customer_insights_reports, reports.demand_forecast_reports):
        with pytest.raises(Exception, match="PATH_NOT_FOUND"):
            run(spark, f"{tmp_path}/never_built", str(tmp_path))


def test_dashboard_loads_every_report_with_its_fields(fact, loaded):
    assert len(loaded) == 11
    schemas = {
        "churn_90_plus_days": customers.churned_customers(fact),
        "cohort_retention": customers.cohort_retention(fact),
        "rfm_segment_sizes": customers.rfm_segment_sizes(customers.rfm_metrics(customers.rfm_base(fact))),
    }
    for name, (family, _) in dashboard.REPORTS.items():
        if family == "business":
            schemas[name] = getattr(sales, name)(fact)
    for name, df in schemas.items():
        assert loaded[name].fields == [f"{f.name} {f.dataType.simpleString()}" for f in df.schema], name
        assert loaded[name].rows == df.count(), name
    assert loaded["forecast_metrics"].fields == ["category string", "mape_pct double"]
    assert loaded["forecasts"].rows == 12 * loaded["forecast_metrics"].rows > 0


def test_dashboard_without_saved_reports_is_empty_with_the_same_fields(spark, tmp_path, loaded):
    empty = {r.report: r for r in dashboard.contents(dashboard.load_dashboard(spark, str(tmp_path))).collect()}
    assert {name: r.fields for name, r in empty.items()} == {name: r.fields for name, r in loaded.items()}
    assert {r.rows for r in empty.values()} == {0}


def test_forecast_reports_agree_with_each_other(spark, fact, folder):
    ranking = [r.category for r in forecasting.top_categories_by_gmv(fact).limit(3).collect()]
    metrics = catalog.forecast_metrics(spark, folder).collect()
    backtest = catalog.sarima_backtest(spark, folder).where("status = 'ok'").toPandas()
    for row in metrics:
        weeks = backtest[backtest.category == row.category]
        actual = weeks.actual.where(weeks.actual.abs() >= 1e-6, 1e-6)
        mape = 100 * ((weeks.actual - weeks.predicted) / actual).abs().mean()
        assert row.mape_pct == pytest.approx(mape, abs=0.006) and row.test_weeks == 12
    assert [r.mape_pct for r in metrics] == sorted(r.mape_pct for r in metrics)

    summary = catalog.forecast_summary(spark, folder).first()
    modelled = {r.category for r in metrics}
    assert summary.modelled_categories == ", ".join(c for c in ranking if c in modelled)
    assert summary.categories == len(metrics)
    assert summary.mean_mape_pct == pytest.approx(sum(r.mape_pct for r in metrics) / len(metrics))

    timeline = catalog.forecast_timeline(spark, folder).toPandas()
    exported = catalog.forecast_export_by_category(spark, folder).toPandas()
    for category in ranking:
        weeks = timeline[timeline.category == category].sort_values("week_start")
        assert set(weeks.week_start.diff().dropna().map(lambda d: d.days)) == {7}
        future = weeks[weeks.kind == "forecast"]
        assert len(future) == 12 and future.week_start.min() > weeks[weeks.kind == "actual"].week_start.max()
        assert (future.lower_ci <= future.value).all() and (future.value <= future.upper_ci).all()
        saved = exported[exported.category == category].sort_values("week_start")
        assert list(saved.forecast) == pytest.approx(list(future.value))

    every = catalog.forecast_all_categories(spark, folder).toPandas()
    chosen = every[every.category.isin(modelled)].groupby("category").mape_pct.first()
    assert {c: round(m, 2) for c, m in chosen.items()} == pytest.approx({r.category: r.mape_pct for r in metrics}, abs=0.01)
    assert set(every.category) == {r.category for r in catalog.demand_series_status(spark, folder).collect()}


def test_full_refresh_lists_every_saved_output(spark, scratch_dir):
    write_tables(example_tables(spark), f"{scratch_dir}/raw")
    steps = refresh.full_refresh_run(spark, f"{scratch_dir}/raw", f"{scratch_dir}/run").collect()
    by_step = {}
    for row in steps:
        by_step.setdefault(row.step, {})[row.output] = row.rows
    assert list(by_step) == ["stage", "fact", "checks", "business", "customer", "forecast"]
    assert by_step["fact"] == {"fact_orders": 8} and by_step["checks"] == {"etl_quality_checks": 6}
    assert len(by_step["stage"]) == 9 and len(by_step["customer"]) == 7
    built = refresh.latest_build(spark, f"{scratch_dir}/run/fact")
    assert spark.read.parquet(f"{built}/fact_orders").count() == 8


def test_approximate_order_counts_are_close(spark, folder, fact):
    exact = {r.category: r for r in sales.top_categories_total_gmv(fact).collect()}
    for row in catalog.approx_category_order_counts(spark, folder).collect():
        assert row.total_gmv_brl == exact[row.category].total_gmv_brl
        assert abs(row[-1] - exact[row.category].order_count) <= max(1, 0.05 * exact[row.category].order_count)

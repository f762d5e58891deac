"""Hand-computed results on the small fixture snapshot."""

from __future__ import annotations

import datetime as dt

import pytest

from marketlens.plans import jobs

from .fixture import write_fixture


@pytest.fixture(scope="module")
def snap(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("fixture")))


def rows(df, key):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r.asDict() for r in df.collect()}


def d(s):
    return dt.date.fromisoformat(s)


def test_dim_customer_prefers_frequency_then_recency(spark, snap):
    got = rows(jobs.dim_customer(spark, snap), ["customer_unique_id"])
    assert (got["u1"]["customer_zip_code_prefix"], got["u1"]["customer_city"]) == (100, "a")
    assert (got["u2"]["customer_zip_code_prefix"], got["u2"]["customer_city"]) == (400, None)
    assert got["u3"]["customer_city"] == "e"


def test_timeline_flag_compares_with_approval(spark, snap):
    got = rows(jobs.fact_orders(spark, snap), ["order_id"])
    assert {k for k, v in got.items() if v["has_timeline_anomaly"]} == {"o1", "o2"}


def test_executive_metrics(spark, snap):
    got = rows(jobs.executive_metrics(spark, snap), ["month_start"])
    expect = {
        d("2016-01-01"): (220, 220, 2, 2, 110),
        d("2018-01-01"): (55, 55, 1, 1, 55),
        d("2018-02-01"): (33, 0, 1, 0, 0),
        d("2018-03-01"): (55, 55, 2, 2, 27.5),
    }
    assert set(got) == set(expect)
    for m, (g, n, go, no, aov) in expect.items():
        r = got[m]
        assert (r["gross_revenue"], r["net_revenue"], r["gross_orders"], r["net_orders"]) == (g, n, go, no)
        assert r["aov"] == pytest.approx(aov)


def test_sales_growth_skips_missing_months_and_zero_bases(spark, snap):
    got = rows(jobs.sales_growth(spark, snap), ["month_start"])
    mom = [got[d(m)]["mom_revenue_growth_pct"] for m in ("2016-01-01", "2018-01-01", "2018-02-01", "2018-03-01")]
    assert mom[0] is None and mom[1] == pytest.approx(-75) and mom[2] == pytest.approx(-100) and mom[3] is None
    assert got[d("2018-01-01")]["yoy_revenue_growth_pct"] == pytest.approx(-75)
    assert got[d("2018-03-01")]["yoy_revenue_growth_pct"] is None


def test_product_performance_ties_and_null_freight(spark, snap):
    got = rows(jobs.product_performance(spark, snap), ["product_id"])
    assert got["p1"]["net_revenue"] == 220 and got["p1"]["units_sold"] == 3
    assert got["p1"]["orders_containing_product"] == 2
    assert got["p1"]["avg_selling_price"] == pytest.approx(220 / 3)
    assert [got[p]["revenue_rank"] for p in ("p1", "p2", "p3")] == [1, 2, 2]
    assert [got[p]["units_rank"] for p in ("p1", "p2", "p3")] == [1, 2, 2]
    assert got["p2"]["category_name"] == "Uncategorized" and got["p3"]["category_name"] == "Uncategorized"


def test_category_share(spark, snap):
    got = rows(jobs.category_performance(spark, snap), ["category_name"])
    assert got["alpha"]["category_revenue_share_pct"] == 66.67
    assert got["Uncategorized"]["category_revenue_share_pct"] == 33.33


def test_customer_behavior(spark, snap):
    got = rows(jobs.customer_behavior(spark, snap), ["customer_unique_id"])
    assert set(got) == {"u1", "u2"}
    u1, u2 = got["u1"], got["u2"]
    assert (u1["total_orders"], u1["total_units"], u1["total_revenue"]) == (3, 4, 330)
    assert (u1["customer_lifetime_days"], u1["recency_days"], u1["is_at_risk"]) == (785, 26, False)
    assert u2["total_revenue"] is None and u2["recency_days"] == 806 and u2["is_at_risk"]


def test_new_vs_returning(spark, snap):
    got = rows(jobs.new_vs_returning(spark, snap), ["month_start"])
    assert {m: (r["new_customers"], r["returning_customers"]) for m, r in got.items()} == {
        d("2016-01-01"): (2, 0), d("2018-01-01"): (0, 1), d("2018-03-01"): (1, 1)}


def test_cohort_retention(spark, snap):
    got = rows(jobs.cohort_retention(spark, snap), ["cohort_month", "activity_month"])
    simple = {(k[0], r["months_since_first_purchase"]): (r["cohort_customers"], r["retention_rate_pct"])
              for k, r in got.items()}
    assert simple == {
        (d("2016-01-01"), 0): (2, 100.0), (d("2016-01-01"), 24): (2, 50.0), (d("2016-01-01"), 26): (2, 50.0),
        (d("2018-03-01"), 0): (1, 100.0)}


def test_delivery_time_floors_elapsed_days(spark, snap):
    got = rows(jobs.delivery_time_comparison(spark, snap), ["group_name"])
    assert got["Timeline Anomaly"]["orders"] == 2
    assert got["Timeline Anomaly"]["mean_days"] == 3.0 and got["Timeline Anomaly"]["median_days"] == 3.0
    assert got["Normal"]["orders"] == 0 and got["Normal"]["mean_days"] is None


def test_checks_fire_on_faults(spark, snap):
    summary = rows(jobs.raw_validation_summary(spark, snap), ["check_name"])
    assert summary["orders_without_order_items"]["issue_count"] == 1
    assert summary["orders_without_payments"]["issue_count"] == 4
    assert summary["invalid_payment_installments"]["status"] == "REVIEW"
    assert summary["customer_delivery_before_carrier"]["issue_count"] == 1
    assert len(summary) == 19
    blanks = rows(jobs.blank_translation_labels(spark, snap), ["check_name"])
    assert blanks["blank_product_category_name_english"]["invalid_rows"] == 1
    untranslated = rows(jobs.untranslated_categories(spark, snap), ["product_category_name"])
    assert set(untranslated) == {"cat_untranslated"}


def test_revenue_agrees_across_views(spark, snap):
    got = rows(jobs.revenue_reconciliation(spark, snap), ["view_name"])
    assert all(r["agrees"] for r in got.values()) and len(got) == 4
    assert got["executive_metrics"]["reference_total"] == 330

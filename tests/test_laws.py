"""Laws that tie the customer queries together, on a full snapshot and on the
snapshot with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from marketlens.plans import jobs


@pytest.fixture(params=["sf001", "odd"])
def snapshot(request):
    return request.getfixturevalue(request.param)


def test_new_plus_returning_is_active(spark, snapshot):
    pdf = jobs.new_vs_returning(spark, snapshot).toPandas()
    assert (pdf["new_customers"] + pdf["returning_customers"] == pdf["total_active_customers"]).all()
    assert (pdf["new_customer_pct"] + pdf["returning_customer_pct"]).between(99.98, 100.02).all()


def test_cohort_size_is_the_first_month_new_customers(spark, snapshot):
    cohorts = jobs.cohort_retention(spark, snapshot).toPandas()
    new = jobs.new_vs_returning(spark, snapshot).toPandas().set_index("month_start")["new_customers"]
    first = cohorts[cohorts["months_since_first_purchase"] == 0]
    assert (first["retention_rate_pct"] == 100.0).all()
    assert dict(zip(first["cohort_month"], first["cohort_customers"])) == new[new > 0].to_dict()
    assert (cohorts["retained_customers"] <= cohorts["cohort_customers"]).all()


def test_every_active_customer_has_one_behaviour_row(spark, snapshot):
    behavior = jobs.customer_behavior(spark, snapshot).toPandas()
    assert behavior["customer_unique_id"].is_unique
    assert (behavior["first_purchase_date"] <= behavior["last_purchase_date"]).all()
    assert (behavior["is_at_risk"] == (behavior["recency_days"] > 180)).all()
    churn = jobs.churn_rate_summary(spark, snapshot).toPandas().iloc[0]
    assert churn["customers"] == len(behavior)
    assert churn["at_risk_customers"] == int(behavior["is_at_risk"].sum())


def test_revenue_views_agree(spark, snapshot):
    pdf = jobs.revenue_reconciliation(spark, snapshot).toPandas()
    assert pdf["agrees"].all(), pdf


def test_cohort_value_uses_the_retention_cohorts(spark, snapshot):
    value = jobs.cohort_lifetime_value(spark, snapshot).toPandas()
    cohorts = jobs.cohort_retention(spark, snapshot).toPandas()
    first = cohorts[cohorts["months_since_first_purchase"] == 0]
    assert dict(zip(value["cohort_month"], value["cohort_customers"])) == \
        dict(zip(first["cohort_month"], first["cohort_customers"]))
    assert (value["months_observed"] >= 1).all()

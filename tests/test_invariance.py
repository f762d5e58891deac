"""Results do not depend on the session time zone or on the number of shuffle
partitions.

Timestamps carry no zone, so months, day counts and hour differences must
come out the same whatever zone the session is set to; and the result of a
query is a set of rows, so it must not change with the partitioning Spark
happens to choose.
"""

from __future__ import annotations

import pytest

from marketlens.plans import jobs

from .oracle import assert_same_rows

QUERIES = ["executive_metrics", "sales_growth", "customer_behavior", "cohort_retention",
           "anomaly_severity", "delivery_time_comparison", "product_performance", "temporal_coverage",
           "timeline_checks", "churn_characteristics"]


@pytest.fixture()
def setting(spark):
    """Set a session setting for one test and put the old value back afterwards."""
    saved = {}

    def apply(key, value):
        saved.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)
    yield apply
    for key, value in saved.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_in_any_session_time_zone(spark, sf001, name, setting):
    base = getattr(jobs, name)(spark, sf001).toPandas()
    setting("spark.sql.session.timeZone", "America/Sao_Paulo")
    assert_same_rows(getattr(jobs, name)(spark, sf001), base)
    setting("spark.sql.session.timeZone", "Asia/Kolkata")
    assert_same_rows(getattr(jobs, name)(spark, sf001), base)


@pytest.mark.parametrize("name", QUERIES)
def test_same_result_with_other_partitioning(spark, odd, name, setting):
    base = getattr(jobs, name)(spark, odd).toPandas()
    setting("spark.sql.shuffle.partitions", "3")
    setting("spark.sql.adaptive.enabled", "false")
    assert_same_rows(getattr(jobs, name)(spark, odd), base)

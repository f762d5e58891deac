"""Queries without a fixed SQL answer: invariants, error bounds and held-out accuracy."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from marketlens.plans import jobs
from marketlens.sources.raw import read_raw


def test_churn_model_ranks_held_out_people(spark, sf001):
    scored = jobs.churn_probability(spark, sf001)
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert scored.select("customer_unique_id").distinct().count() == scored.count()
    held = scored.where(F.col("customer_unique_id").endswith("0") | F.col("customer_unique_id").endswith("1"))
    counts = {r["label"]: r["count"] for r in held.groupBy("label").count().collect()}
    if min(counts.get(0, 0), counts.get(1, 0)) >= 30:
        auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label") \
            .evaluate(held.withColumn("label", F.col("label").cast("double")))
        assert auc >= 0.55


def test_rfm_scores_every_buying_customer_once(spark, sf001):
    rfm = jobs.rfm_segments(spark, sf001)
    behavior = jobs.customer_behavior(spark, sf001)
    assert rfm.count() == behavior.count() == rfm.select("customer_unique_id").distinct().count()
    bad = rfm.where(~F.col("r_score").between(1, 5) | ~F.col("f_score").between(1, 5)
                    | ~F.col("m_score").between(1, 5) | F.col("segment").isNull())
    assert bad.count() == 0
    # Better recency never gets a worse recency score.
    pdf = rfm.select("recency_days", "r_score").toPandas().sort_values("recency_days")
    assert pdf["r_score"].is_monotonic_decreasing


@pytest.mark.parametrize("snapshot", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, snapshot, request):
    data = request.getfixturevalue(snapshot)
    exact = {(r["table_name"], r["column_name"]): r["distinct_count"]
             for r in jobs.column_profile(spark, data).collect()}
    approx = {(r["table_name"], r["column_name"]): r for r in jobs.approx_column_profile(spark, data).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        est = approx[k]["approx_distinct_count"]
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n, (k, n, est)


def test_approx_delivery_quantiles_rank_bound(spark, sf001):
    got = jobs.approx_delivery_quantiles(spark, sf001).toPandas()
    orders = read_raw(spark, sf001).orders.where(
        (F.col("order_status") == "delivered") & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()).select(
        F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").alias("m"),
        (F.timestamp_diff("MICROSECOND", "order_purchase_timestamp", "order_delivered_customer_date")
         / 3.6e9).alias("h")).toPandas()
    for _, row in got.iterrows():
        vals = sorted(orders[orders["m"] == row["month_start"]]["h"])
        n = len(vals)
        assert n == row["orders"]
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == pytest.approx(row[col])]
            assert ranks, (row["month_start"], col)
            tol = max(1.0, 0.01 * n)
            assert min(abs(r - q * n) for r in ranks) <= tol + 1e-9


def test_kpi_levels_sum_to_total(spark, sf001):
    pdf = jobs.kpi_grouping_sets(spark, sf001).toPandas()
    total = pdf[pdf["level"] == "total"]
    assert len(total) == 1
    for level in ("month", "category", "city"):
        part = pdf[pdf["level"] == level]
        assert part["net_revenue"].sum() == pytest.approx(total["net_revenue"].iloc[0])
        assert part["units"].sum() == total["units"].iloc[0]


def test_analytics_report_sections(spark, sf001):
    pdf = jobs.analytics_validation_report(spark, sf001).toPandas()
    assert pdf.groupby("section").size().to_dict() == {
        "row_count": 7, "duplicate_keys": 7, "null_keys": 13, "orphans": 6, "other": 6}
    assert (pdf[pdf["section"].isin(["duplicate_keys", "null_keys", "orphans"])]["observed"] == 0).all()


def test_profiling_run_agrees_with_its_parts(spark, sf001):
    run = jobs.data_profiling_run(spark, sf001).toPandas()
    shapes = run[(run["section"] == "table_overview") & (run["metric"] == "rows")]
    overview = jobs.table_overview(spark, sf001).toPandas().set_index("dataset")["rows"]
    assert {r["item"]: r["value"] for _, r in shapes.iterrows()} == {k: float(v) for k, v in overview.items()}
    assert set(run["section"]) >= {"column_profile", "describe_numeric", "duplicate_row_count",
                                   "fanout_distribution", "relationship_cardinality", "domain_checks"}


def test_assessment_run_agrees_with_its_parts(spark, sf001):
    run = jobs.dataset_assessment_run(spark, sf001).toPandas()
    rules = run[(run["section"] == "timeline_rule_summary") & (run["metric"] == "violations")]
    direct = jobs.timeline_rule_summary(spark, sf001).toPandas().set_index("rule")["violations"]
    assert {r["item"]: r["value"] for _, r in rules.iterrows()} == {k: float(v) for k, v in direct.items()}
    assert isinstance(run, pd.DataFrame) and len(run) > 40

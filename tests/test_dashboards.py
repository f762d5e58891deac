"""Published dashboard tables, the run reports, and the churn model's evaluation and explanations."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import churn
from marketlens.operators.etl import AnalyticsModel
from marketlens.plans import jobs
from marketlens.plans.dashboards import dashboard_tables_publish
from marketlens.sources.raw import read_raw

from .conftest import data_root


@pytest.mark.parametrize("snapshot", ["sf0.001", "odd"])
def test_dashboard_tables_hold_the_queries_rows(spark, snapshot, scratch):
    raw_dir = os.path.join(data_root(), snapshot)
    report = {r["table_name"]: r["rows_written"]
              for r in dashboard_tables_publish(spark, AnalyticsModel(read_raw(spark, raw_dir)), scratch).collect()}
    assert len(report) == 11
    for name in ("executive_metrics", "kpi_cube", "customer_behavior"):
        published, expected = spark.table(f"dashboards.{name}"), getattr(jobs, name)(spark, raw_dir)
        assert published.columns == expected.columns
        assert published.count() == report[name] == expected.count()
        assert published.exceptAll(expected).count() == 0


def test_assessment_covers_all_sources_and_sections(spark, sf0001):
    rows = jobs.dataset_assessment_run(spark, sf0001).collect()
    assert {r["item"] for r in rows if r["section"] == "table_overview"} == {
        "raw_customers", "raw_orders", "raw_order_items", "raw_payments", "raw_products", "raw_sellers", "raw_reviews"}
    assert {"relationship_cardinality", "domain_checks", "timeline_rule_summary", "payment_validity"} <= {
        r["section"] for r in rows}


def test_profile_names_types_and_most_frequent_values(spark, sf0001):
    texts = {(r["item"], r["metric"]): r["text"] for r in jobs.data_profiling_run(spark, sf0001).collect() if r["text"]}
    assert texts["raw_order_items/price", "data_type"] == "decimal(12,2)"
    assert texts["raw_orders/order_status", "top"] == "delivered"


def test_evaluation_matches_counting_pairs(spark):
    # Made-up scores, with ties across both labels; the last person is not held out.
    people = [("a0", 1, 0.9), ("b0", 1, 0.5), ("c1", 0, 0.5), ("d1", 0, 0.2), ("e1", 1, 0.1), ("f0", 0, 0.0), ("g7", 0, 1.0)]
    scored = spark.createDataFrame(people, "customer_unique_id string, label int, churn_probability double")
    rows = {r["threshold_pct"]: r for r in churn.churn_model_evaluation(scored).collect()}
    held = people[:-1]
    pairs = [(p > q) + (p == q) / 2 for _, y, p in held if y for _, z, q in held if not z]
    assert sorted(rows) == list(range(101))
    for t, r in rows.items():
        flagged = [y for _, y, p in held if p >= t / 100]
        assert (r["people"], r["churned"], r["flagged"], r["flagged_churned"]) == (6, 3, len(flagged), sum(flagged))
        assert r["precision"] == (sum(flagged) / len(flagged) if flagged else None)
        assert r["recall"] == sum(flagged) / 3
        assert r["auc"] == pytest.approx(sum(pairs) / len(pairs))
    empty = churn.churn_model_evaluation(scored.where("false")).collect()
    assert len(empty) == 101 and all(r["people"] == 0 and r["auc"] is None for r in empty)


def test_churn_model_finds_held_out_people(spark):
    row = jobs.churn_model_evaluation(spark, os.path.join(data_root(), "sf0.1")).first()
    assert min(row["churned"], row["people"] - row["churned"]) >= 30
    assert row["auc"] >= 0.55


def test_explanations_add_up_to_the_log_odds(spark, sf0001):
    rows = jobs.churn_explanations(spark, sf0001)
    per_person = rows.groupBy("customer_unique_id", "churn_probability").agg(
        F.sum("contribution").alias("c"), F.count("*").alias("n"), F.max("factor_rank").alias("last"))
    rest = per_person.where("churn_probability > 0 and churn_probability < 1") \
        .select((F.log(F.col("churn_probability") / (1 - F.col("churn_probability"))) - F.col("c")).alias("rest"))
    low, high = rest.agg(F.min("rest"), F.max("rest")).first()
    assert high - low < 1e-6
    assert per_person.where(f"n != {len(churn.FACTS)} or last != n").count() == 0
    assert rows.where("explanation is null or explanation like '%\\_%'").count() == 0

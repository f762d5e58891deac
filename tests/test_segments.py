"""Planted groups of customers are found, in any order of rows; forecasts keep what held-out people spent to themselves."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecast
from marketlens.operators.etl import AnalyticsModel
from marketlens.operators.segments import automatic_segments
from marketlens.plans import jobs
from marketlens.sources.raw import read_raw

from .conftest import data_root

SCHEMA = "customer_unique_id string, recency_days int, total_orders long, total_revenue double"


def _planted():
    rng = np.random.default_rng(1)
    groups = [(5, 1, 20), (400, 1, 30), (10, 30, 4000), (300, 25, 90)]  # made-up kinds of customer
    return [(f"{g}-{i}", int(r * rng.uniform(0.9, 1.1)), int(o), float(v * rng.uniform(0.9, 1.1)))
            for g, (r, o, v) in enumerate(groups) for i in range(60)]


def test_planted_groups_are_found_in_any_order(spark):
    rows = _planted()
    found, tried = automatic_segments(spark.createDataFrame(rows, SCHEMA).repartition(7))
    segments = {r.customer_unique_id: r.segment for r in found.collect()}
    assert {len({s for p, s in segments.items() if p[0] == g}) for g in "0123"} == {1}
    assert set(segments.values()) == {1, 2, 3, 4}
    assert found.agg(F.min("fit"), F.avg("fit")).first()[1] > 0.9
    assert {r.segments for r in tried.collect()} == set(range(2, 11)) and tried.orderBy(F.desc("mean_fit")).first()[0] == 4
    again, _ = automatic_segments(spark.createDataFrame(rows[::-1], SCHEMA).repartition(3))
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in found.collect()}


@pytest.mark.parametrize("rows", [[], [("a", 3, 1, None)], [("a", 3, 1, 5.0), ("b", 3, 1, 5.0)]])
def test_people_alike_form_one_segment(spark, rows):
    found, tried = automatic_segments(spark.createDataFrame(rows, SCHEMA))
    assert [tuple(r)[1:] for r in found.collect()] == [(1, 0.0)] * len(rows) and tried.count() == 0


def test_two_kinds_of_people_need_two_segments(spark):
    found, _ = automatic_segments(spark.createDataFrame([("a", 3, 1, 5.0), ("b", 3, 9, -5.0), ("c", 3, 9, None)], SCHEMA))
    rows = {r.customer_unique_id: r.segment for r in found.collect()}
    assert rows["b"] == rows["c"] != rows["a"] and found.where("fit = 1").count() == 3


def test_forecast_on_held_out_people(spark):
    folder = os.path.join(data_root(), "sf0.1")
    got = jobs.customer_value_forecast(spark, folder)
    known = jobs.customer_churn_features(spark, folder).select("customer_unique_id", (
        F.col("revenue") * 180 / (F.col("recency_days") + F.col("lifetime_days") + 1)).alias("average"))
    held = got.join(known, "customer_unique_id").where(F.col("customer_unique_id").rlike("[01]$")).toPandas()
    assert (held.actual_revenue > 0).sum() >= 50 and got.where("next_revenue < 0 or tested_revenue < 0").isEmpty()
    assert 0.5 < held.tested_revenue.sum() / held.actual_revenue.sum() < 2
    best = held.nlargest(len(held) // 10, "tested_revenue")
    assert best.actual_revenue.sum() >= 0.2 * held.actual_revenue.sum()
    assert ((held.tested_revenue - held.actual_revenue) ** 2).mean() < ((held.average - held.actual_revenue) ** 2).mean()


def test_forecast_ignores_what_held_out_people_spent(spark, sf001):
    """Doubling the later spending of held-out people changes no forecast for the tested window."""
    raw = read_raw(spark, sf001)
    m = AnalyticsModel(raw)
    args = m.fact_orders, raw.payments, raw.reviews
    later = m.fact_orders.where(F.col("customer_unique_id").rlike("[01]$")).select("order_id", "order_purchase_timestamp")
    last = m.fact_orders.where("order_status = 'delivered'").agg(F.max("order_purchase_timestamp")).first()[0]
    raised = m.fact_order_items.join(later, "order_id", "left").withColumn("price", F.when(
        F.datediff(F.lit(last), "order_purchase_timestamp") < 180, F.col("price") * 2).otherwise(F.col("price"))).drop("order_purchase_timestamp")

    def tested(items):
        rows = forecast.customer_value_forecast(args[0], items, *args[1:]).where("tested_revenue is not null").collect()
        return {r.customer_unique_id: r.tested_revenue for r in rows}
    assert tested(raised) == pytest.approx(tested(m.fact_order_items), rel=1e-6)

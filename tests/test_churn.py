"""Churn model outputs without a fixed answer: checked against brute force on
the same fitted model, and against data built so that one feature decides."""

from __future__ import annotations

import math
import random

import pandas as pd
import pytest

from marketlens.operators import churn
from marketlens.plans import jobs


@pytest.fixture(scope="module")
def facts(spark, sf001):
    m = jobs.model(spark, sf001)
    return m.fact_orders, m.fact_order_items, m.raw.payments, m.raw.reviews


def test_high_risk_is_the_top_of_all_current_scores(spark, sf001, facts):
    fitted, _ = churn.trained_churn_model(*facts)
    scores = churn.current_churn_scores(fitted, *facts).cache()
    got = churn.high_risk_customers(scores, k=25).toPandas()
    every = scores.toPandas()
    # Brute force: keep people inside the window, sort, take the first 25.
    want = every[every["days_since_last_order"] <= 180] \
        .sort_values(["churn_probability", "customer_unique_id"], ascending=[False, True]).head(25)
    assert list(got["position"]) == list(range(1, 26))
    assert list(got["customer_unique_id"]) == list(want["customer_unique_id"])
    assert got["churn_probability"].tolist() == pytest.approx(want["churn_probability"].tolist())
    # Everyone who bought is scored once, with a probability and a named factor.
    behavior = jobs.customer_behavior(spark, sf001)
    assert every["customer_unique_id"].is_unique
    assert every["churn_probability"].between(0, 1).all()
    assert set(every["main_risk_factor"]) <= set(churn.FEATURES)
    assert len(every) >= behavior.count()
    scores.unpersist()


def test_drivers_rank_the_deciding_feature_first(spark):
    # Made-up training rows: churn is decided by days since the last order.
    rng = random.Random(7)
    rows = []
    for i in range(600):
        days = float(rng.randint(0, 400))
        feats = {f: float(rng.randint(0, 5)) for f in churn.FEATURES}
        feats["days_since_last"] = days
        label = 1 if days + rng.gauss(0, 40) > 200 else 0
        rows.append({"customer_unique_id": f"p{i:04d}", "label": label, **feats})
    training = spark.createDataFrame(pd.DataFrame(rows))
    drivers = churn.churn_drivers(churn.fit_churn_model(training), training).toPandas()
    assert sorted(drivers["importance_rank"]) == list(range(1, len(churn.FEATURES) + 1))
    first = drivers[drivers["importance_rank"] == 1].iloc[0]
    assert first["feature"] == "days_since_last"
    assert first["direction"] == "raises churn"
    assert first["odds_ratio_per_sd"] == pytest.approx(math.exp(first["coefficient_per_sd"]))


def test_characteristics_counts_cover_the_population(spark, facts):
    got = churn.churn_characteristics(*facts).toPandas().set_index("feature")
    labelled = churn.churn_training_set(*facts).groupBy("label").count().toPandas() \
        .set_index("label")["count"].to_dict()
    assert got.loc["orders_before", "churned_customers"] == labelled.get(1, 0)
    assert got.loc["orders_before", "returning_customers"] == labelled.get(0, 0)
    # The cutoff population only holds people who bought on or before it.
    assert (got.loc["orders_before", ["churned_mean", "returning_mean"]] >= 1).all()

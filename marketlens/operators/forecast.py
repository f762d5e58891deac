"""What each customer will spend next.

Most people never return, and those who do differ widely. So there are two
models: the probability that a person buys again within the window (logistic
regression) and the amount spent by those who do (linear regression of its
logarithm). The forecast is their product, scaled so that the people learnt from
add up to what they really spent. Both models learn from the past: features as
they stood one window before the latest purchase, and what people spent since.
Applied to today's features they forecast the next window.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import item_revenue
from ..runtime import materialize
from .churn import _dated_orders, customer_features, held_out_by_suffix
from .customers import RISK_DAYS, reference_date

INPUTS = ("orders_before", "days_since_last", "tenure_days", "revenue_before", "units_before")


def _inputs(features: DataFrame) -> DataFrame:
    """Logarithms, so that one very large customer doesn't dominate."""
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0.0))).alias(f"ln_{c}") for c in INPUTS]
    return features.select("customer_unique_id", *logs, (F.col("orders_before") > 1).cast("double").alias("returned_before"))


def fit_spending(training: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Learn ``spent`` from the columns of ``_inputs``; the result adds ``prediction`` to such rows."""
    columns = [f"ln_{c}" for c in INPUTS] + ["returned_before"]
    back = F.col("spent") > 0
    most, = training.agg(F.max("spent")).first()
    prepare = Pipeline(stages=[VectorAssembler(inputCols=columns, outputCol="raw"),
                               StandardScaler(inputCol="raw", outputCol="features", withMean=True)]).fit(training)
    known = materialize(prepare.transform(training).select("features", "spent", back.cast("int").alias("back"), F.log("spent").alias("ln_spent")))
    returns = LogisticRegression(labelCol="back", probabilityCol="p", predictionCol="_b", rawPredictionCol="_r", regParam=0.001).fit(known)
    amount = LinearRegression(labelCol="ln_spent", predictionCol="ln_amount", regParam=0.3).fit(known.where(back))

    def expected(rows: DataFrame) -> DataFrame:
        # No forecast leaves the range of amounts that were ever spent.
        spent = F.least(F.exp("ln_amount"), F.lit(most))
        return amount.transform(returns.transform(rows)).withColumn("prediction", vector_to_array("p")[1] * spent)

    real, forecast = expected(known).agg(F.sum("spent"), F.sum("prediction")).first()
    return lambda rows: expected(prepare.transform(rows)).withColumn("prediction", F.col("prediction") * (real / forecast))


def customer_value_forecast(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                            held_out: Callable[[Column], Column] = held_out_by_suffix(), window_days: int = RISK_DAYS) -> DataFrame:
    """Expected revenue of each person in the next window, and the same forecast tested on the last one.

    ``next_revenue`` covers the ``window_days`` after the latest delivered purchase
    date. ``tested_revenue`` was made one window earlier, from data up to then, and
    ``actual_revenue`` is what followed; both are NULL for people who had not bought
    yet. What held-out people spent is never learnt from. If nobody spent anything
    in the last window, all forecasts are 0.
    """
    today = reference_date(orders)
    cut = F.date_sub(today, window_days)
    later = _dated_orders(orders).where(F.col("_date") > cut).join(items, "order_id") \
        .groupBy("customer_unique_id").agg(F.coalesce(F.sum(item_revenue()), F.lit(0)).cast("double").alias("spent"))
    then = materialize(_inputs(customer_features(orders, items, payments, reviews, cut))
                       .join(later, "customer_unique_id", "left").na.fill(0.0, ["spent"]))
    now = _inputs(customer_features(orders, items, payments, reviews, today))
    training = then.where(~held_out(F.col("customer_unique_id")))
    if training.where(F.col("spent") > 0).isEmpty():
        tested, following = (d.withColumn("prediction", F.lit(0.0)) for d in (then, now))
    else:
        model = fit_spending(training)
        tested, following = model(then), model(now)
    return following.select("customer_unique_id", F.col("prediction").alias("next_revenue")).join(
        tested.select("customer_unique_id", F.col("prediction").alias("tested_revenue"), F.col("spent").alias("actual_revenue")),
        "customer_unique_id", "left")

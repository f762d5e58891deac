"""Customer behaviour, new versus returning customers and cohort retention.

A customer is a person (``customer_unique_id``). Activity means a delivered
order with a purchase time. Per-person month sets are small (bounded by the
calendar span of the data, not by its size), so they are collected per person
and exploded, which needs one shuffle by person and one by month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import count_pct, month_start, ratio
from ..functions.rules import PURCHASE
from .sales import is_delivered, order_revenue

RISK_DAYS = 180


def dated_delivered(orders: DataFrame) -> DataFrame:
    return orders.where(is_delivered() & F.col(PURCHASE).isNotNull())


def reference_date(orders: DataFrame) -> Column:
    """Latest purchase date of any delivered order, as a scalar subquery column."""
    return dated_delivered(orders).agg(F.max(F.col(PURCHASE).cast("date"))).scalar()


def customer_behavior(orders: DataFrame, items: DataFrame, risk_days: int = RISK_DAYS) -> DataFrame:
    """Per person with a dated delivered order that has items: dates, orders, units,
    revenue, average order value, lifetime, recency and an at-risk flag.

    Recency runs to the latest delivered purchase date in the data, counting
    orders without items; at risk means recency strictly above ``risk_days``.
    """
    per_order = dated_delivered(orders).select(
        "order_id", "customer_unique_id", F.col(PURCHASE).cast("date").alias("_date")) \
        .join(order_revenue(items), "order_id", "inner")
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.min("_date").alias("first_purchase_date"),
        F.max("_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("order_units").alias("total_units"),
        F.sum("order_revenue").alias("_revenue"),
    )
    recency = F.datediff(F.col("_ref"), F.col("last_purchase_date"))
    return per_person.withColumn("_ref", reference_date(orders)).select(
        "customer_unique_id", "first_purchase_date", "last_purchase_date",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("total_units").cast("long").alias("total_units"),
        F.col("_revenue").cast("double").alias("total_revenue"),
        ratio("_revenue", "total_orders").alias("avg_order_value"),
        F.datediff("last_purchase_date", "first_purchase_date").cast("int").alias("customer_lifetime_days"),
        recency.cast("int").alias("recency_days"),
        (recency > F.lit(risk_days)).alias("is_at_risk"),
    )


def active_months(orders: DataFrame) -> DataFrame:
    """One row per (person, month) with activity, and the person's first month."""
    per_person = dated_delivered(orders).groupBy("customer_unique_id").agg(
        F.collect_set(month_start(PURCHASE)).alias("_months"))
    return per_person.select(
        "customer_unique_id",
        F.array_min("_months").alias("first_month"),
        F.explode("_months").alias("month_start"),
    )


def new_vs_returning(orders: DataFrame) -> DataFrame:
    """Per month: active people who are new (first active month) or returning."""
    act = active_months(orders)
    is_new = F.col("month_start") == F.col("first_month")
    m = act.groupBy("month_start").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(~is_new).alias("returning_customers"),
    ).withColumn("total_active_customers", F.col("new_customers") + F.col("returning_customers"))
    return m.select(
        "month_start",
        F.col("new_customers").cast("long").alias("new_customers"),
        F.col("returning_customers").cast("long").alias("returning_customers"),
        F.col("total_active_customers").cast("long").alias("total_active_customers"),
        count_pct("new_customers", "total_active_customers").alias("new_customer_pct"),
        count_pct("returning_customers", "total_active_customers").alias("returning_customer_pct"),
    )


def month_offset(later: str, earlier: str) -> Column:
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-month cohort active in each later month; empty cells omitted."""
    cells = active_months(orders).groupBy(
        F.col("first_month").alias("cohort_month"), F.col("month_start").alias("activity_month")
    ).agg(F.count(F.lit(1)).alias("retained_customers"))
    cells = cells.withColumn("months_since_first_purchase",
                             month_offset("activity_month", "cohort_month").cast("int"))
    # One row per (cohort, month): the window per cohort spans at most the
    # calendar span of the data.
    size = F.max(F.when(F.col("months_since_first_purchase") == 0, F.col("retained_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return cells.select(
        "cohort_month", "activity_month", "months_since_first_purchase",
        size.cast("long").alias("cohort_customers"),
        F.col("retained_customers").cast("long").alias("retained_customers"),
        count_pct("retained_customers", size).alias("retention_rate_pct"),
    )

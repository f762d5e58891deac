"""Monthly sales figures: executive metrics, growth and status mix.

Revenue is item revenue (price + freight) of fact items, never payments.
"Net" means orders with status exactly 'delivered', flagged orders included.
Months come from the purchase time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import count_pct, growth_pct, item_revenue, month_start, ratio
from ..functions.rules import PURCHASE

DELIVERED = "delivered"


def is_delivered(status: str = "order_status"):
    return F.coalesce(F.col(status) == F.lit(DELIVERED), F.lit(False))


def order_revenue(items: DataFrame) -> DataFrame:
    """Per order: sum of item revenue (NULL when no item has a full price and freight)
    and the number of item rows."""
    return items.groupBy("order_id").agg(
        F.sum(item_revenue()).alias("order_revenue"),
        F.count(F.lit(1)).alias("order_units"),
    )


def monthly_order_figures(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month (NULL purchase time is its own month): revenue and order
    counts, gross and net, as exact decimals and counts."""
    per_order = orders.select("order_id", "order_status", month_start(PURCHASE).alias("month_start")) \
        .join(order_revenue(items).select("order_id", "order_revenue"), "order_id", "left")
    return per_order.groupBy("month_start").agg(
        F.coalesce(F.sum("order_revenue"), F.lit(0)).alias("gross_revenue"),
        F.coalesce(F.sum(F.when(is_delivered(), F.col("order_revenue"))), F.lit(0)).alias("net_revenue"),
        F.count(F.lit(1)).alias("gross_orders"),
        F.count_if(is_delivered()).alias("net_orders"),
    )


def executive_metrics(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Monthly gross and net revenue, gross and net orders, and average order value.

    ``orders`` is the order fact and ``items`` the item fact. An order without
    items still counts; empty sums are 0; aov = net revenue / net orders,
    unrounded, 0 when there is no delivered order.
    """
    m = monthly_order_figures(orders, items)
    return m.select(
        F.year("month_start").cast("int").alias("year"),
        F.month("month_start").cast("int").alias("month"),
        "month_start",
        F.col("gross_revenue").cast("double").alias("gross_revenue"),
        F.col("net_revenue").cast("double").alias("net_revenue"),
        F.col("gross_orders").cast("long").alias("gross_orders"),
        F.col("net_orders").cast("long").alias("net_orders"),
        F.coalesce(ratio("net_revenue", "net_orders"), F.lit(0.0)).alias("aov"),
    )


def sales_growth(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Month-over-month and year-over-year growth of delivered revenue and orders.

    The previous month is the nearest earlier month that has any order; the
    previous year is the nearest earlier present month with the same calendar
    month number. Growth is NULL for a NULL or zero base. The windows run over
    one row per month, so their single partition stays small at any scale.
    """
    m = monthly_order_figures(orders, items).where(F.col("month_start").isNotNull()) \
        .select("month_start", "net_revenue", "net_orders")
    by_month = Window.orderBy("month_start")
    same_month = Window.partitionBy(F.month("month_start")).orderBy("month_start")
    g = m.select(
        "month_start", "net_revenue", "net_orders",
        F.lag("net_revenue").over(by_month).alias("pm_rev"),
        F.lag("net_orders").over(by_month).alias("pm_orders"),
        F.lag("net_revenue").over(same_month).alias("py_rev"),
        F.lag("net_orders").over(same_month).alias("py_orders"),
    )
    return g.select(
        "month_start",
        F.col("net_revenue").cast("double").alias("net_revenue"),
        F.col("net_orders").cast("long").alias("net_orders"),
        F.col("pm_rev").cast("double").alias("previous_month_revenue"),
        growth_pct("net_revenue", "pm_rev").alias("mom_revenue_growth_pct"),
        F.col("pm_orders").cast("long").alias("previous_month_orders"),
        growth_pct("net_orders", "pm_orders").alias("mom_orders_growth_pct"),
        F.col("py_rev").cast("double").alias("previous_year_revenue"),
        growth_pct("net_revenue", "py_rev").alias("yoy_revenue_growth_pct"),
        F.col("py_orders").cast("long").alias("previous_year_orders"),
        growth_pct("net_orders", "py_orders").alias("yoy_orders_growth_pct"),
    )


def monthly_status_mix(orders: DataFrame) -> DataFrame:
    """Orders per purchase month and status with the status's share of the month.

    NULL purchase times are left out; a NULL status is its own group.
    """
    cells = orders.where(F.col(PURCHASE).isNotNull()) \
        .groupBy(month_start(PURCHASE).alias("month_start"), "order_status") \
        .agg(F.count(F.lit(1)).alias("order_count"))
    month_total = F.sum("order_count").over(Window.partitionBy("month_start"))
    return cells.select(
        "month_start", "order_status", F.col("order_count").cast("long").alias("order_count"),
        count_pct(F.col("order_count"), month_total).alias("pct_of_month_total"),
    )

"""How customers pay: payment types and installment plans per purchase month.

Payments are those of fact orders (any status), placed in the month of their
order's purchase time; orders without a purchase time form their own NULL
month, as in the monthly executive figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import money_pct, month_start
from ..functions.rules import PURCHASE

# Installment bands as (label, fewest, most installments); a NULL, zero or
# negative count is its own band.
INSTALLMENT_BANDS = (
    ("1", 1, 1),
    ("2-3", 2, 3),
    ("4-6", 4, 6),
    ("7-12", 7, 12),
    ("over 12", 13, None),
)
NO_INSTALLMENTS = "none or invalid"


def installment_band(n: Column) -> Column:
    out = F.when(n.isNull() | (n <= 0), F.lit(NO_INSTALLMENTS))
    for label, lo, hi in INSTALLMENT_BANDS:
        cond = n >= lo if hi is None else n.between(lo, hi)
        out = out.when(cond, F.lit(label))
    return out


def payment_mix_by_month(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per purchase month, payment type and installment band: payments, orders,
    total payment value, and its share of the month's payment value.

    One grouped aggregate over the payments; the month totals for the shares
    are a window over the aggregated cells, a handful per month.
    """
    months = orders.select("order_id", month_start(PURCHASE).alias("month_start"))
    rows = payments.join(months, "order_id", "inner") \
        .withColumn("installment_band", installment_band(F.col("payment_installments")))
    cells = rows.groupBy("month_start", "payment_type", "installment_band").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_value").alias("_value"),
    )
    month_total = F.sum("_value").over(Window.partitionBy("month_start"))
    return cells.select(
        "month_start", "payment_type", "installment_band",
        F.col("payments").cast("long").alias("payments"),
        F.col("orders").cast("long").alias("orders"),
        F.col("_value").cast("double").alias("payment_value"),
        money_pct(F.col("_value"), month_total).alias("value_share_pct"),
    )

"""Assessment of order lifecycle anomalies and odd payments.

An order is anomalous when it breaks any of the four lifecycle rules of
``functions.rules``. Payments are odd when their value is zero or negative,
or their installment count is. Each measure is one or two aggregates over
the raw tables; summaries that must exist even when nothing is found are
global aggregates, which always return a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import (
    count_pct, floor_days_between, hours_between, money_pct, month_start, round_half_up,
)
from ..functions.rules import (
    APPROVED, CARRIER, DELIVERED, LIFECYCLE_RULES, PURCHASE, breaks_any_rule, broken, rules_broken_count,
)
from ..functions.stats import exact_quantiles
from .quality import union_all


def timeline_rule_summary(orders: DataFrame) -> DataFrame:
    """Violations of each lifecycle rule and their percent of all orders, one scan."""
    row = orders.agg(F.count(F.lit(1)).alias("_total"),
                     *[F.count_if(broken(name)).alias(f"_r{i}") for i, (name, _, _) in enumerate(LIFECYCLE_RULES)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").cast("long").alias("violations"),
                 count_pct(F.col(f"_r{i}"), F.col("_total")).alias("percent"))
        for i, (name, _, _) in enumerate(LIFECYCLE_RULES)
    ])))


def anomalous_order_count(orders: DataFrame) -> DataFrame:
    """Total violations, distinct anomalous orders, all orders and the anomalous percent."""
    k = rules_broken_count()
    row = orders.agg(F.coalesce(F.sum(k), F.lit(0)).alias("v"), F.count_if(k > 0).alias("u"),
                     F.count(F.lit(1)).alias("t"))
    return row.select(F.col("v").cast("long").alias("violation_rows"),
                      F.col("u").cast("long").alias("unique_orders"),
                      F.col("t").cast("long").alias("total_orders"),
                      count_pct("u", "t").alias("percent"))


def rules_violated_histogram(orders: DataFrame) -> DataFrame:
    """How many orders break exactly k lifecycle rules, for each k >= 1 that occurs."""
    k = orders.select(rules_broken_count().alias("rules_violated")).where(F.col("rules_violated") > 0)
    return k.groupBy("rules_violated").agg(F.count(F.lit(1)).cast("long").alias("orders")) \
        .select(F.col("rules_violated").cast("int").alias("rules_violated"), "orders")


# The two main inversion types: name, the time that came too late, the time
# it should have preceded. Size is (late - early) in hours.
SEVERITY_TYPES = (
    ("approval_after_carrier", APPROVED, CARRIER),
    ("carrier_after_delivery", CARRIER, DELIVERED),
)


def _summary_rows(df: DataFrame, groups: list[tuple[str, "F.Column", "F.Column"]], group_col: str) -> DataFrame:
    """count, mean, std, min, max per named subset (cond, value), from one aggregate."""
    aggs = []
    for i, (_, cond, value) in enumerate(groups):
        v = F.when(cond, value)
        aggs += [F.count_if(cond).alias(f"_n{i}"), F.avg(v).alias(f"_mean{i}"),
                 F.stddev_samp(v).alias(f"_std{i}"), F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
    row = df.agg(*aggs)
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias(group_col), F.col(f"_n{i}").cast("long").alias("count"),
                 F.col(f"_mean{i}").cast("double").alias("mean"), F.col(f"_std{i}").cast("double").alias("std"),
                 F.col(f"_min{i}").cast("double").alias("min"), F.col(f"_max{i}").cast("double").alias("max"))
        for i, (name, _, _) in enumerate(groups)
    ])))


def anomaly_severity(orders: DataFrame) -> DataFrame:
    """Size in hours of the two main inversions: count, mean, std, min, quartiles, max."""
    groups = [(name, F.coalesce(F.col(late) > F.col(early), F.lit(False)), hours_between(early, late))
              for name, late, early in SEVERITY_TYPES]
    summary = _summary_rows(orders, groups, "anomaly_type")
    sizes = union_all([orders.where(cond).select(F.lit(name).alias("anomaly_type"), value.alias("hours"))
                       for name, cond, value in groups])
    quart = exact_quantiles(sizes, ["anomaly_type"], "hours", (0.25, 0.5, 0.75), ("p25", "p50", "p75")) \
        .drop("_count")
    j = summary.join(quart, "anomaly_type", "left")
    return j.select("anomaly_type", "count",
                    *[round_half_up(c).alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")])


def anomalies_by_month(orders: DataFrame) -> DataFrame:
    """Orders approved after their carrier pickup, per purchase month."""
    hits = orders.where(broken("approval_after_carrier") & F.col(PURCHASE).isNotNull())
    return hits.groupBy(month_start(PURCHASE).alias("month_start")) \
        .agg(F.count(F.lit(1)).cast("long").alias("orders"))


def anomalies_by_status(orders: DataFrame) -> DataFrame:
    """Status mix of anomalous orders and of each main inversion type; zero cells dropped."""
    scopes = [("any_rule", breaks_any_rule()),
              ("approval_after_carrier", broken("approval_after_carrier")),
              ("carrier_after_delivery", broken("carrier_after_delivery"))]
    per_status = orders.where(F.col("order_status").isNotNull()).groupBy("order_status").agg(
        *[F.count_if(cond).alias(f"_s{i}") for i, (_, cond) in enumerate(scopes)])
    long = per_status.select("order_status", F.inline(F.array(*[
        F.struct(F.lit(name).alias("scope"), F.col(f"_s{i}").cast("long").alias("orders"))
        for i, (name, _) in enumerate(scopes)
    ])))
    return long.where(F.col("orders") > 0).select("scope", "order_status", "orders")


def anomalous_order_ids(orders: DataFrame) -> DataFrame:
    return orders.where(breaks_any_rule()).select("order_id").distinct()


def anomaly_payment_impact(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of all payment value that belongs to anomalous orders."""
    marked = payments.select("order_id", "payment_value") \
        .join(anomalous_order_ids(orders).withColumn("_hit", F.lit(True)), "order_id", "left")
    row = marked.agg(
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("payment_value"))), F.lit(0)).alias("a"),
        F.coalesce(F.sum("payment_value"), F.lit(0)).alias("t"),
    )
    return row.select(F.col("a").cast("double").alias("anomalous_value"),
                      F.col("t").cast("double").alias("total_value"),
                      money_pct("a", "t").alias("percent"))


def delivery_time_comparison(orders: DataFrame) -> DataFrame:
    """Mean and exact median of whole days from purchase to delivery, normal vs anomalous."""
    dated = orders.where(F.col(PURCHASE).isNotNull() & F.col(DELIVERED).isNotNull()).select(
        floor_days_between(PURCHASE, DELIVERED).alias("days"),
        F.when(breaks_any_rule(), F.lit("Timeline Anomaly")).otherwise(F.lit("Normal")).alias("group_name"))
    groups = [(g, F.col("group_name") == g, F.col("days")) for g in ("Normal", "Timeline Anomaly")]
    summary = _summary_rows(dated, groups, "group_name")
    med = exact_quantiles(dated, ["group_name"], "days", (0.5,), ("median_days",)).drop("_count")
    j = summary.join(med, "group_name", "left")
    return j.select("group_name", F.col("count").alias("orders"),
                    round_half_up("mean").alias("mean_days"), F.col("median_days").cast("double"))


# Payments -----------------------------------------------------------------------

def non_positive(value: str = "payment_value"):
    return F.coalesce(F.col(value) <= 0, F.lit(False))


def payment_validity(payments: DataFrame) -> DataFrame:
    """Counts, shares, value and affected orders of non-positive payments, one scan."""
    bad = non_positive()
    row = payments.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(bad).alias("invalid"),
        F.count_if(F.col("payment_value") > 0).alias("positive"),
        F.coalesce(F.sum(F.when(bad, F.col("payment_value"))), F.lit(0)).alias("invalid_value"),
        F.sum("payment_value").alias("all_value"),
        F.count_distinct(F.when(bad, F.col("order_id"))).alias("affected"),
    )
    valid = F.col("total") - F.col("invalid")
    return row.select(
        F.col("total").cast("long").alias("total_payments"),
        F.col("invalid").cast("long").alias("invalid_payments"),
        valid.cast("long").alias("valid_payments"),
        F.col("positive").cast("long").alias("positive_payments"),
        count_pct("invalid", "total").alias("invalid_pct"),
        count_pct(valid, F.col("total")).alias("valid_pct"),
        F.col("invalid_value").cast("double").alias("invalid_value"),
        money_pct("invalid_value", "all_value", 4).alias("invalid_value_share_pct"),
        F.col("affected").cast("long").alias("affected_orders"),
    )


def _order_status(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_status").dropDuplicates(["order_id"])


def invalid_payment_breakdown(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Non-positive payments counted by payment type and by their order's status."""
    bad = payments.where(non_positive())
    by_type = bad.where(F.col("payment_type").isNotNull()).groupBy("payment_type") \
        .agg(F.count(F.lit(1)).alias("payments")) \
        .select(F.lit("payment_type").alias("dimension"), F.col("payment_type").alias("value"), "payments")
    by_status = bad.select("order_id").join(_order_status(orders), "order_id", "inner") \
        .where(F.col("order_status").isNotNull()).groupBy("order_status") \
        .agg(F.count(F.lit(1)).alias("payments")) \
        .select(F.lit("order_status").alias("dimension"), F.col("order_status").alias("value"), "payments")
    return by_type.unionByName(by_status).withColumn("payments", F.col("payments").cast("long"))


PAYMENT_COLUMNS = ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")


def invalid_payment_detail(payments: DataFrame, orders: DataFrame, n: int = 20) -> DataFrame:
    """The first n non-positive payments by order and sequence, with their order's status."""
    first = payments.where(non_positive()).select(*PAYMENT_COLUMNS) \
        .orderBy("order_id", "payment_sequential").limit(n)
    return first.join(_order_status(orders), "order_id", "left").select(*PAYMENT_COLUMNS, "order_status")


def split_payment_histogram(payments: DataFrame) -> DataFrame:
    """For non-positive payment records: how many payment records their order has."""
    per_order = payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(non_positive()).alias("bad"))
    return per_order.where(F.col("bad") > 0).groupBy("n").agg(F.sum("bad").alias("records")) \
        .select(F.col("n").cast("long").alias("payment_records"), F.col("records").cast("long").alias("records"))


def payment_reconciliation(payments: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per non-positive payment: its order's status, item value and total paid.

    Items and payments are narrowed to the orders concerned before they are
    aggregated.
    """
    bad = payments.where(non_positive()).select("order_id", "payment_sequential", "payment_type", "payment_value")
    ids = bad.select("order_id").distinct()
    order_items = items.join(ids, "order_id", "left_semi").distinct()
    item_value = order_items.groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0)))
        .alias("order_value"))
    paid = payments.join(ids, "order_id", "left_semi").groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("payment_value"), F.lit(0))).alias("total_payment_value"))
    j = bad.join(_order_status(orders), "order_id", "left").join(item_value, "order_id", "left") \
        .join(paid, "order_id", "left")
    return j.select("order_id", "payment_sequential", "payment_type",
                    F.col("payment_value").cast("double").alias("payment_value"), "order_status",
                    F.col("order_value").cast("double").alias("order_value"),
                    F.col("total_payment_value").cast("double").alias("total_payment_value"))


def installment_anomalies(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments with zero or negative installments, their order's status, and whether
    the order also has a non-positive payment."""
    rows = payments.where(F.col("payment_installments") <= 0).select(*PAYMENT_COLUMNS)
    bad_orders = payments.where(non_positive()).select("order_id").distinct().withColumn("_bad", F.lit(True))
    j = rows.join(_order_status(orders), "order_id", "left").join(bad_orders, "order_id", "left")
    return j.select(*PAYMENT_COLUMNS, "order_status",
                    F.coalesce(F.col("_bad"), F.lit(False)).alias("shares_order_with_invalid_payment"))


def followup_payment_pattern(payments: DataFrame) -> DataFrame:
    """Follow-up payments (sequence 2 or higher): total, by installments and by type."""
    f = payments.where(F.col("payment_sequential") >= 2)
    total = f.agg(F.count(F.lit(1)).alias("payments")) \
        .select(F.lit("total").alias("dimension"), F.lit("all").alias("value"), "payments")
    by_inst = f.where(F.col("payment_installments").isNotNull()).groupBy("payment_installments") \
        .agg(F.count(F.lit(1)).alias("payments")) \
        .select(F.lit("payment_installments").alias("dimension"),
                F.col("payment_installments").cast("string").alias("value"), "payments")
    by_type = f.where(F.col("payment_type").isNotNull()).groupBy("payment_type") \
        .agg(F.count(F.lit(1)).alias("payments")) \
        .select(F.lit("payment_type").alias("dimension"), F.col("payment_type").alias("value"), "payments")
    return union_all([total, by_inst, by_type]).withColumn("payments", F.col("payments").cast("long"))


# Approximate delivery-time quantiles per month: sketch accuracy 10,000 keeps
# the rank error near 0.01% of each month's orders.
DELIVERY_SKETCH_ACCURACY = 10_000


def approx_delivery_quantiles(orders: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery hours per purchase month."""
    delivered = orders.where((F.col("order_status") == "delivered") & F.col(PURCHASE).isNotNull()
                             & F.col(DELIVERED).isNotNull()) \
        .select(month_start(PURCHASE).alias("month_start"), hours_between(PURCHASE, DELIVERED).alias("h"))
    q = delivered.groupBy("month_start").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.percentile_approx("h", [0.5, 0.9, 0.99], DELIVERY_SKETCH_ACCURACY).alias("_q"))
    return q.select("month_start", "orders", F.col("_q")[0].alias("p50_hours"),
                    F.col("_q")[1].alias("p90_hours"), F.col("_q")[2].alias("p99_hours"))

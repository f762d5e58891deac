"""The tables behind the dashboards, published together under fixed names."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.rules import PURCHASE
from ..operators import customers, etl, insights, products, sales
from ..operators.quality import union_all
from ..runtime import materialize, parallelism
from .published import PublishedTables, new_version


def kept_by_order(facts: DataFrame) -> DataFrame:
    """``facts`` grouped and sorted by order, and kept so until unpersisted. Joins by order then move neither side."""
    return facts.repartition(parallelism(facts.sparkSession), "order_id").sortWithinPartitions("order_id") \
        .persist(StorageLevel.MEMORY_AND_DISK)


def shared_facts(model: etl.AnalyticsModel) -> tuple[DataFrame, DataFrame]:
    """The order and item facts with the columns that the dashboards need, from one state of the raw data."""
    orders = materialize(model.fact_orders.select("order_id", "customer_unique_id", "order_status", PURCHASE))
    items = etl.fact_order_items(model.raw.order_items, orders, model.raw.products, model.raw.sellers)
    return orders, materialize(items.select("order_id", "product_id", "price", "freight_value"))


def dashboard_tables(model: etl.AnalyticsModel, facts: tuple[DataFrame, DataFrame], by_order: tuple[DataFrame, DataFrame]) -> dict[str, DataFrame]:
    """The eleven tables, all computed from one copy of the facts and dimensions.

    ``by_order`` holds the same facts grouped by order. The cube takes them as
    they are: its tasks would otherwise do all its groupings at once.
    """
    dim_product, dim_customer = materialize(model.dim_product), materialize(model.dim_customer)
    orders, items = by_order
    behavior = materialize(customers.customer_behavior(orders, items))
    return {
        "executive_metrics": sales.executive_metrics(orders, items),
        "sales_growth": sales.sales_growth(orders, items),
        "monthly_status_mix": sales.monthly_status_mix(orders),
        "product_performance": products.product_performance(orders, items, dim_product),
        "category_performance": products.category_performance(orders, items, dim_product),
        "category_trend": products.category_trend(orders, items, dim_product),
        "customer_behavior": behavior,
        "new_vs_returning": customers.new_vs_returning(orders),
        "cohort_retention": customers.cohort_retention(orders),
        "churn_rate_summary": insights.churn_rate_summary(behavior),
        "kpi_cube": insights.kpi_cube(*facts, dim_product, dim_customer),
    }


def dashboard_tables_publish(spark: SparkSession, model: AnalyticsModel, folder: str) -> DataFrame:
    """Write the tables under ``folder`` and publish them as ``dashboards.<name>``, all or none.

    Returns the number of rows of each table. A run that fails before the end
    leaves the tables published before.
    """
    facts = shared_facts(model)
    by_order = tuple(kept_by_order(f) for f in facts)
    try:
        tables = dashboard_tables(model, facts, by_order)
        target = PublishedTables(spark, folder, "dashboards", {n: df.schema for n, df in tables.items()})
        version = new_version()
        written = {name: target.write(version, name, df) for name, df in tables.items()}
    finally:
        for kept in by_order:
            kept.unpersist()
    target.publish(version)
    return union_all([df.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit(name).alias("table_name"), "rows_written")
                      for name, df in written.items()])

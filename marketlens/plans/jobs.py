"""One job per result: ``job(spark, raw_dir) -> DataFrame``.

``raw_dir`` holds the nine raw tables as Parquet (``<raw_dir>/<table>.parquet``).
Each job reads them lazily with their fixed schemas, derives the analytics
tables it needs and returns the result. Most results are lazy; jobs that rank,
take exact quantiles, fit a model or write tables run Spark work first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.exprs import packed_id
from ..functions.rules import PURCHASE
from ..operators import (
    assessment, churn, cities, customers, delivery, etl, forecast, geolocation, insights, payments, products, profiling, quality,
    sales, segments,
)
from ..runtime import materialize, work_dir
from ..sources.raw import read_raw
from . import dashboards, layers, reports


def model(spark: SparkSession, raw_dir: str) -> etl.AnalyticsModel:
    return etl.AnalyticsModel(read_raw(spark, raw_dir))


# Analytics layer -----------------------------------------------------------

def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).dim_customer


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).dim_product


def dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).dim_seller


def fact_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).fact_orders


def fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).fact_order_items


def fact_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).fact_payments


def fact_reviews(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model(spark, raw_dir).fact_reviews


# Sales ---------------------------------------------------------------------

def executive_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return sales.executive_metrics(m.fact_orders, m.fact_order_items)


def sales_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return sales.sales_growth(m.fact_orders, m.fact_order_items)


def monthly_status_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sales.monthly_status_mix(model(spark, raw_dir).fact_orders)


# Products, categories, sellers ---------------------------------------------

def product_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return products.product_performance(m.fact_orders, m.fact_order_items, m.dim_product)


def category_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return products.category_performance(m.fact_orders, m.fact_order_items, m.dim_product)


def category_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return products.category_trend(m.fact_orders, m.fact_order_items, m.dim_product)


def seller_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return products.seller_performance(m.fact_orders, m.fact_order_items, m.raw.sellers)


# Customers -----------------------------------------------------------------

def customer_behavior(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return customers.customer_behavior(m.fact_orders, m.fact_order_items)


def new_vs_returning(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.new_vs_returning(model(spark, raw_dir).fact_orders)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    return customers.cohort_retention(model(spark, raw_dir).fact_orders)


# Extensions over customers and revenue -----------------------------------------

def churn_rate_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return insights.churn_rate_summary(customers.customer_behavior(m.fact_orders, m.fact_order_items))


def repeat_purchase_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return insights.repeat_purchase_rate(m.fact_orders, m.fact_order_items, m.dim_product)


def top_customers_by_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return insights.top_customers_by_value(customers.customer_behavior(m.fact_orders, m.fact_order_items))


def kpi_grouping_sets(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return insights.kpi_grouping_sets(m.fact_orders, m.fact_order_items, m.dim_product, m.dim_customer)


def kpi_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return insights.kpi_cube(m.fact_orders, m.fact_order_items, m.dim_product, m.dim_customer)


def revenue_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    fo, fi = m.fact_orders, m.fact_order_items
    views = {
        "executive_metrics": sales.executive_metrics(fo, fi),
        # Ranks and names add nothing to a total, so these two views are added up before them.
        "product_performance": products.sales_by("product_id", fo, fi),
        "category_performance": products.category_performance(fo, fi, m.dim_product),
        "seller_performance": products.sales_by("seller_id", fo, fi),
    }
    return insights.revenue_reconciliation(views, fo, fi)


def rfm_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return insights.rfm_segments(m.fact_orders, m.fact_order_items)


def review_score_by_delivery(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return delivery.review_score_by_delivery(m.fact_orders, m.fact_reviews)


def seller_delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return delivery.seller_delivery_performance(m.fact_orders, m.fact_order_items, m.raw.sellers)


def delivery_time_by_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return delivery.delivery_time_by_distance(m.fact_orders, m.fact_order_items, m.raw.orders, m.raw.customers, m.raw.sellers,
                                              geolocation.geolocation_centroids(m.raw.geolocation))


def revenue_change_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return products.revenue_change_drivers(m.fact_orders, m.fact_order_items, m.dim_product)


def payment_mix_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return payments.payment_mix_by_month(m.fact_orders, m.fact_payments)


def geolocation_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return geolocation.geolocation_centroids(read_raw(spark, raw_dir).geolocation)


def city_standardization(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return cities.city_standardization(raw.customers, raw.sellers, raw.geolocation)


def cohort_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return insights.cohort_lifetime_value(m.fact_orders, m.fact_order_items)


def segment_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return insights.segment_distribution(insights.rfm_segments(m.fact_orders, m.fact_order_items))


def churn_probability(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return churn.churn_probability(m.fact_orders, m.fact_order_items, m.raw.payments, m.raw.reviews)


def customer_value_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return forecast.customer_value_forecast(m.fact_orders, m.fact_order_items, m.raw.payments, m.raw.reviews)


def automatic_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Everyone's segment. The mean fit of each number of segments tried is kept in the job's folder, under ``tried``."""
    m = model(spark, raw_dir)
    found, tried = segments.automatic_segments(customers.customer_behavior(m.fact_orders, m.fact_order_items))
    tried.coalesce(1).write.mode("overwrite").parquet(f"{work_dir(spark, 'automatic_segments', raw_dir)}/tried")
    return found


def churn_window_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.churn_window_validation(model(spark, raw_dir).fact_orders)


def customer_churn_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return churn.customer_churn_features(m.fact_orders, m.fact_order_items, m.fact_payments, m.fact_reviews)


def churn_model_evaluation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return churn.churn_model_evaluation(churn_probability(spark, raw_dir))


def churn_explanations(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    fitted, data = churn.trained_churn_model(m.fact_orders, m.fact_order_items, m.raw.payments, m.raw.reviews)
    return churn.churn_explanations(fitted, data)


def churn_characteristics(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return churn.churn_characteristics(m.fact_orders, m.fact_order_items, m.raw.payments, m.raw.reviews)


def churn_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    fitted, data = churn.trained_churn_model(m.fact_orders, m.fact_order_items, m.raw.payments, m.raw.reviews)
    return churn.churn_drivers(fitted, data)


def _purchases(m: etl.AnalyticsModel) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Orders, items, payments and reviews with the columns that customer figures need.

    Training, scoring and purchase histories each read them several times, so the
    order and item facts are computed once, the items from the orders found. All
    four carry the order id in its packed form, which only serves to join them.
    """
    orders = materialize(m.fact_orders.select("order_id", "customer_unique_id", "order_status", PURCHASE))
    items = etl.fact_order_items(m.raw.order_items, orders, m.raw.products, m.raw.sellers)
    packed = lambda rows, *columns: rows.select(packed_id("order_id").alias("order_id"), *columns)
    return (packed(orders, "customer_unique_id", "order_status", PURCHASE), materialize(packed(items, "price", "freight_value")),
            packed(m.raw.payments, "payment_installments", "payment_type"), packed(m.raw.reviews, "review_score", "review_creation_date"))


def customer_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    args = orders, items, *_ = _purchases(m)
    fitted, _ = churn.trained_churn_model(*args)
    return insights.customer_detail(
        m.dim_customer, customers.customer_behavior(orders, items), insights.rfm_segments(orders, items),
        churn.current_churn_scores(fitted, *args))


def high_risk_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    args = _purchases(model(spark, raw_dir))
    fitted, _ = churn.trained_churn_model(*args)
    return churn.high_risk_customers(churn.current_churn_scores(fitted, *args))


# Raw-layer checks ----------------------------------------------------------------

def row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = model(spark, raw_dir)
    return quality.row_counts(m.raw, m)


def key_uniqueness(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.key_uniqueness(read_raw(spark, raw_dir))


def required_nulls(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.required_nulls(read_raw(spark, raw_dir))


def orphan_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.orphan_rows(read_raw(spark, raw_dir))


def childless_parents(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.childless_parents(read_raw(spark, raw_dir))


def childless_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.childless_by_status(read_raw(spark, raw_dir))


def childless_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.childless_detail(read_raw(spark, raw_dir))


def order_child_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.order_child_counts(read_raw(spark, raw_dir))


def payment_sequence_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.payment_sequence_gaps(read_raw(spark, raw_dir).payments)


def domain_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.domain_checks(read_raw(spark, raw_dir))


def coordinate_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.coordinate_checks(read_raw(spark, raw_dir).geolocation)


def timeline_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.timeline_checks(read_raw(spark, raw_dir))


def status_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.status_distribution(read_raw(spark, raw_dir).orders)


def shared_review_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.shared_review_ids(read_raw(spark, raw_dir).reviews)


def review_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.review_conflicts(read_raw(spark, raw_dir).reviews)


def geolocation_duplicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.geolocation_duplicates(read_raw(spark, raw_dir).geolocation)


def blank_translation_labels(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.blank_translation_labels(read_raw(spark, raw_dir).category_translation)


def untranslated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return quality.untranslated_categories(raw.products, raw.category_translation)


def top_repeated_identities(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.top_repeated_identities(read_raw(spark, raw_dir).customers)


def identity_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.identity_summary(read_raw(spark, raw_dir).customers)


def completeness_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.completeness_profile(read_raw(spark, raw_dir))


def raw_validation_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.raw_validation_summary(read_raw(spark, raw_dir))


def constraint_gate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.constraint_gate(read_raw(spark, raw_dir))


# Analytics-layer checks ------------------------------------------------------------

def multi_payment_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.multi_payment_orders(model(spark, raw_dir).fact_payments)


def flag_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.flag_reconciliation(model(spark, raw_dir))


def flag_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.flag_distribution(model(spark, raw_dir))


# Profiling -----------------------------------------------------------------------

def table_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.table_overview(read_raw(spark, raw_dir).by_name())


def preview_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.preview_rows(read_raw(spark, raw_dir).orders, "order_id", 5)


def column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.column_profile(read_raw(spark, raw_dir).by_name())


def approx_column_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.approx_column_profile(read_raw(spark, raw_dir).by_name())


def describe_numeric(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.describe_numeric(read_raw(spark, raw_dir).by_name())


def describe_categorical(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.describe_categorical(read_raw(spark, raw_dir).by_name())


def duplicate_row_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.duplicate_row_count(read_raw(spark, raw_dir).by_name(), profiling.raw_keys())


def fanout_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return profiling.fanout_distribution(raw.customers, raw.reviews)


def temporal_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return profiling.order_review_coverage(raw.orders, raw.reviews)


def missing_delivery_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.missing_delivery_by_status(read_raw(spark, raw_dir).orders)


def shared_review_sample(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.shared_review_sample(read_raw(spark, raw_dir).reviews)


def shared_review_consistency(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return profiling.shared_review_consistency(raw.reviews, raw.orders, raw.customers)


def relationship_cardinality(spark: SparkSession, raw_dir: str) -> DataFrame:
    return profiling.relationship_cardinality(read_raw(spark, raw_dir).by_name())


# Anomaly and payment assessment ------------------------------------------------------

def timeline_rule_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.timeline_rule_summary(read_raw(spark, raw_dir).orders)


def anomalous_order_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.anomalous_order_count(read_raw(spark, raw_dir).orders)


def rules_violated_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.rules_violated_histogram(read_raw(spark, raw_dir).orders)


def anomaly_severity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.anomaly_severity(read_raw(spark, raw_dir).orders)


def anomalies_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.anomalies_by_month(read_raw(spark, raw_dir).orders)


def anomalies_by_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.anomalies_by_status(read_raw(spark, raw_dir).orders)


def anomaly_payment_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return assessment.anomaly_payment_impact(raw.orders, raw.payments)


def delivery_time_comparison(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.delivery_time_comparison(read_raw(spark, raw_dir).orders)


def approx_delivery_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.approx_delivery_quantiles(read_raw(spark, raw_dir).orders)


def payment_validity(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.payment_validity(read_raw(spark, raw_dir).payments)


def invalid_payment_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return assessment.invalid_payment_breakdown(raw.payments, raw.orders)


def invalid_payment_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return assessment.invalid_payment_detail(raw.payments, raw.orders)


def split_payment_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.split_payment_histogram(read_raw(spark, raw_dir).payments)


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return assessment.payment_reconciliation(raw.payments, raw.order_items, raw.orders)


def installment_anomalies(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = read_raw(spark, raw_dir)
    return assessment.installment_anomalies(raw.payments, raw.orders)


def followup_payment_pattern(spark: SparkSession, raw_dir: str) -> DataFrame:
    return assessment.followup_payment_pattern(read_raw(spark, raw_dir).payments)


# Layers ----------------------------------------------------------------------------

def raw_layer_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the sources under ``raw_dir`` into a raw layer kept under the checkpoint folder."""
    return layers.raw_layer_load(spark, raw_dir, work_dir(spark, "warehouse", raw_dir))


def analytics_layer_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and publish the analytics layer from the raw tables under ``raw_dir``."""
    return layers.analytics_layer_refresh(spark, read_raw(spark, raw_dir), work_dir(spark, "warehouse", raw_dir))


def dashboard_tables_publish(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the dashboard tables as ``dashboards.<name>`` from the raw tables under ``raw_dir``."""
    return dashboards.dashboard_tables_publish(spark, model(spark, raw_dir), work_dir(spark, "dashboards", raw_dir))


def analytics_validation_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Post-build checks of the analytics layer as it is built from ``raw_dir``."""
    return quality.analytics_validation_report(model(spark, raw_dir).tables())


def layer_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    return layers.layer_catalog(spark, raw_dir, work_dir(spark, "warehouse", raw_dir))


# End-to-end reports ------------------------------------------------------------------

def data_profiling_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.data_profiling_run(read_raw(spark, raw_dir))


def dataset_assessment_run(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.dataset_assessment_run(read_raw(spark, raw_dir))

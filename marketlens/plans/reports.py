"""End-to-end profiling and assessment reports in one long table each.

Each report runs the individual profiles or assessments and stacks their
figures as (section, item, metric, value, text) rows, so one result carries every
measure and a dashboard can filter by section. Numbers are in ``value``; types
and most frequent values are in ``text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import assessment, profiling, quality
from ..sources.raw import RawTables

REPORT_SCHEMA = ("section", "item", "metric", "value", "text")


def to_long(df: DataFrame, section: str, item_cols: Sequence[str | Column], metrics: Sequence[str],
            texts: Sequence[str] = ()) -> DataFrame:
    """Stack the metric and text columns of ``df`` into (section, item, metric, value, text) rows.

    ``item`` joins the item columns with '/' (NULL parts read 'NULL').
    """
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("NULL"))
             for c in item_cols]
    item = F.concat_ws("/", *parts) if parts else F.lit("all")
    return df.select(
        F.lit(section).alias("section"), item.alias("item"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"),
                                    (F.lit(None) if m in texts else F.col(m)).cast("double").alias("value"),
                                    (F.col(m) if m in texts else F.lit(None)).cast("string").alias("text"))
                           for m in [*metrics, *texts]])),
    )


def data_profiling_run(raw: RawTables) -> DataFrame:
    """Profile all nine raw tables: shapes, columns, numeric summaries, duplicates,
    key fan-out, rule violations and relationship cardinality."""
    tables = raw.by_name()
    parts = [
        to_long(profiling.table_overview(tables), "table_overview", ["dataset"], ["rows", "columns"]),
        to_long(profiling.column_profile(tables), "column_profile", ["table_name", "column_name"],
                ["non_null_count", "null_count", "distinct_count"], ["data_type"]),
        to_long(profiling.describe_numeric(tables), "describe_numeric", ["table_name", "column_name"],
                ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        to_long(profiling.describe_categorical(tables), "describe_categorical", ["table_name", "column_name"],
                ["count", "unique", "freq"], ["top"]),
        to_long(profiling.duplicate_row_count(tables, profiling.raw_keys()), "duplicate_row_count",
                ["table_name"], ["full_row_duplicates", "key_duplicates"]),
        to_long(profiling.fanout_distribution(raw.customers, raw.reviews), "fanout_distribution",
                ["measure", "n"], ["keys", "percent"]),
        to_long(quality.domain_checks(raw), "domain_checks", ["check_name"], ["invalid_rows"]),
        to_long(quality.coordinate_checks(raw.geolocation), "coordinate_checks", ["check_name"], ["invalid_rows"]),
        to_long(quality.timeline_checks(raw), "timeline_checks", ["check_name"], ["anomaly_rows"]),
        to_long(profiling.relationship_cardinality(tables), "relationship_cardinality", ["relationship"],
                ["null_keys", "orphan_rows", "parents_without_children", "parents_with_children",
                 "parents_with_one", "parents_with_many", "max_children"]),
        to_long(profiling.missing_delivery_by_status(raw.orders), "missing_delivery_by_status",
                ["order_status"], ["missing_delivered_date"]),
    ]
    return quality.union_all(parts)


def dataset_assessment_run(raw: RawTables) -> DataFrame:
    """Assess seven raw tables: sizes, repeated rows, value rules, how the tables relate,
    order timelines with their severity, trend and payment impact, and odd payments
    beside the value of their orders' items."""
    o, p = raw.orders, raw.payments
    sources = {n: df for n, df in raw.by_name().items() if n not in ("raw_geolocation", "raw_category_translation")}
    reconciled = assessment.payment_reconciliation(p, raw.order_items, o)
    inst = assessment.installment_anomalies(p, o).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if("shares_order_with_invalid_payment").alias("sharing_invalid_order"))
    parts = [
        to_long(profiling.table_overview(sources), "table_overview", ["dataset"], ["rows", "columns"]),
        to_long(profiling.duplicate_row_count(sources, profiling.raw_keys()), "duplicate_row_count",
                ["table_name"], ["full_row_duplicates", "key_duplicates"]),
        to_long(quality.domain_checks(raw), "domain_checks", ["check_name"], ["invalid_rows"]),
        to_long(profiling.relationship_cardinality(sources), "relationship_cardinality", ["relationship"],
                ["null_keys", "orphan_rows", "parents_without_children", "parents_with_children",
                 "parents_with_one", "parents_with_many", "max_children"]),
        to_long(reconciled, "payment_reconciliation", ["order_id", "payment_sequential"],
                ["payment_value", "order_value", "total_payment_value"], ["order_status"]),
        to_long(assessment.timeline_rule_summary(o), "timeline_rule_summary", ["rule"], ["violations", "percent"]),
        to_long(assessment.anomalous_order_count(o), "anomalous_order_count", [],
                ["violation_rows", "unique_orders", "total_orders", "percent"]),
        to_long(assessment.rules_violated_histogram(o), "rules_violated_histogram", ["rules_violated"], ["orders"]),
        to_long(assessment.anomaly_severity(o), "anomaly_severity", ["anomaly_type"],
                ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        to_long(assessment.anomalies_by_month(o), "anomalies_by_month", ["month_start"], ["orders"]),
        to_long(assessment.anomalies_by_status(o), "anomalies_by_status", ["scope", "order_status"], ["orders"]),
        to_long(assessment.anomaly_payment_impact(o, p), "anomaly_payment_impact", [],
                ["anomalous_value", "total_value", "percent"]),
        to_long(assessment.delivery_time_comparison(o), "delivery_time_comparison", ["group_name"],
                ["orders", "mean_days", "median_days"]),
        to_long(assessment.payment_validity(p), "payment_validity", [],
                ["total_payments", "invalid_payments", "valid_payments", "positive_payments", "invalid_pct",
                 "valid_pct", "invalid_value", "invalid_value_share_pct", "affected_orders"]),
        to_long(assessment.invalid_payment_breakdown(p, o), "invalid_payment_breakdown", ["dimension", "value"],
                ["payments"]),
        to_long(assessment.split_payment_histogram(p), "split_payment_histogram", ["payment_records"], ["records"]),
        to_long(inst, "installment_anomalies", [], ["payments", "sharing_invalid_order"]),
        to_long(assessment.followup_payment_pattern(p), "followup_payment_pattern", ["dimension", "value"],
                ["payments"]),
    ]
    return quality.union_all(parts)

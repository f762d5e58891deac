"""Data-quality checks of the raw and analytics layers.

Checks report and never change data. A counting check returns its row even
when the count is 0. They are built from four shared kernels:

* ``rule_counts``: any number of row rules of one table in a single scan;
* ``key_groups``: key values held by several rows (one grouped aggregate);
* ``orphan_counts``: child rows without a parent (counted per key, then one
  left join to the distinct parent keys gives both totals);
* ``childless``: parents without a child (an anti join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import blank, count_pct, strictly_before
from ..functions.rules import TIMELINE_CHECKS
from ..schema import (
    ANALYTICS_RELATIONSHIPS, ANALYTICS_TABLES, DOCUMENTED_FLAG_COUNTS, DOCUMENTED_ROW_COUNTS,
    RAW_RELATIONSHIPS, RAW_TABLES, Relationship,
)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, Column]],
                name_col: str = "check_name", value_col: str = "invalid_rows") -> DataFrame:
    """One row per rule with the number of rows where it is true, from one scan."""
    row = df.agg(*[F.count_if(rule).alias(f"_r{i}") for i, (_, rule) in enumerate(rules)])
    return row.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias(name_col), F.col(f"_r{i}").cast("long").alias(value_col))
        for i, (name, _) in enumerate(rules)
    ])))


def key_groups(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: key values (NULL as a value) held by several rows, and the surplus rows."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).cast("long").alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n") - 1)), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def key_label(table: str, key: Sequence[str]) -> str:
    return f"{table}.{key[0]}" if len(key) == 1 else f"{table}.({', '.join(key)})"


def orphan_counts(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row: child rows whose key matches no parent (a NULL key counts), and all child rows.

    Child rows are counted per key before the join, so a key that holds a large
    share of them reaches the join as one row.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0)).cast("long")
    return per_key.join(parents, key, "left").agg(
        total(F.when(F.col("_hit").isNull(), F.col("_n"))).alias("orphan_rows"),
        total(F.col("_n")).alias("child_rows"),
    )


def childless(parent: DataFrame, child: DataFrame, key: str) -> DataFrame:
    """Parent rows whose key appears in no child row."""
    return parent.join(child.select(key).where(F.col(key).isNotNull()), key, "left_anti")


def _tables(raw) -> dict[str, DataFrame]:
    return raw.by_name()


# Sizes and keys -------------------------------------------------------------

def row_counts(raw, model) -> DataFrame:
    """Row counts of the nine raw and seven analytics tables beside documented sizes."""
    frames = []
    for name, df in list(_tables(raw).items()) + list(model.tables().items()):
        frames.append(df.agg(F.count(F.lit(1)).cast("long").alias("actual_rows"))
                      .select(F.lit(name).alias("table_name"), "actual_rows"))
    counts = union_all(frames)
    expected = F.create_map(*[x for k, v in DOCUMENTED_ROW_COUNTS.items() for x in (F.lit(k), F.lit(v))])
    return counts.select(
        "table_name", "actual_rows",
        expected[F.col("table_name")].cast("long").alias("expected_rows"),
    ).withColumn("passed", F.col("actual_rows") == F.col("expected_rows"))


def key_uniqueness(raw) -> DataFrame:
    """For the eight keyed raw tables: key groups with several rows and their surplus rows."""
    frames = []
    tables = _tables(raw)
    for name, spec in RAW_TABLES.items():
        if not spec.key:
            continue
        frames.append(key_groups(tables[name], spec.key)
                      .select(F.lit(key_label(name, spec.key)).alias("check_name"),
                              "duplicate_groups", "surplus_rows"))
    return union_all(frames)


# Raw required columns checked for NULLs, table by table.
REQUIRED_RAW_COLUMNS = (
    ("raw_customers", ("customer_id", "customer_unique_id")),
    ("raw_orders", ("order_id", "customer_id")),
    ("raw_order_items", ("order_id", "order_item_id", "product_id", "seller_id")),
    ("raw_payments", ("order_id", "payment_sequential")),
    ("raw_products", ("product_id",)),
    ("raw_sellers", ("seller_id",)),
    ("raw_reviews", ("review_id", "order_id")),
)


def required_nulls(raw) -> DataFrame:
    """NULL counts of the raw key and required columns, one scan per table."""
    tables = _tables(raw)
    return union_all([
        rule_counts(tables[t], [(f"{t}.{c}", F.col(c).isNull()) for c in cols], "column_name", "null_rows")
        for t, cols in REQUIRED_RAW_COLUMNS
    ])


# Relationships ------------------------------------------------------------------

def _orphans(tables: dict[str, DataFrame], rels: Sequence[Relationship]) -> DataFrame:
    return union_all([
        orphan_counts(tables[r.child], tables[r.parent], r.key)
        .select(F.lit(r.name).alias("relationship"), "orphan_rows", "child_rows")
        for r in rels
    ])


def orphan_rows(raw) -> DataFrame:
    """Child rows without a parent for the six raw relationships, with a verdict."""
    o = _orphans(_tables(raw), RAW_RELATIONSHIPS)
    return o.withColumn("status", F.when(F.col("orphan_rows") == 0, "PASSED").otherwise("FAILED"))


def _count_rows(df: DataFrame, name: str, name_col: str, value_col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias(value_col)) \
        .select(F.lit(name).alias(name_col), value_col)


def childless_parents(raw) -> DataFrame:
    """Orders without items, orders without payments, customer records without orders."""
    return union_all([
        _count_rows(childless(raw.orders, raw.order_items, "order_id"),
                    "orders_without_order_items", "check_name", "affected_count"),
        _count_rows(childless(raw.orders, raw.payments, "order_id"),
                    "orders_without_payments", "check_name", "affected_count"),
        _count_rows(childless(raw.customers, raw.orders, "customer_id"),
                    "customers_without_orders", "check_name", "affected_count"),
    ])


def childless_by_status(raw) -> DataFrame:
    """Orders without any item, per order status (NULL status is its own row)."""
    c = childless(raw.orders, raw.order_items, "order_id").groupBy("order_status") \
        .agg(F.count(F.lit(1)).cast("long").alias("order_count"))
    return c.select(F.lit("orders_without_items_by_status").alias("check_name"),
                    "order_status", "order_count")


EARLY_STATUSES = ("created", "invoiced", "shipped")
DETAIL_COLUMNS = ("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at")


def childless_detail(raw, statuses: Sequence[str] = EARLY_STATUSES) -> DataFrame:
    """Itemless orders in early statuses, and all orders without a payment."""
    no_items = childless(raw.orders, raw.order_items, "order_id") \
        .where(F.col("order_status").isin(*statuses)) \
        .select(F.lit("order_items").alias("missing"), *DETAIL_COLUMNS)
    no_pay = childless(raw.orders, raw.payments, "order_id") \
        .select(F.lit("payments").alias("missing"), *DETAIL_COLUMNS)
    return no_items.unionByName(no_pay)


def order_child_counts(raw) -> DataFrame:
    """Per order: distinct items, payments and reviews, 0 when absent.

    Each child is aggregated by order_id before the joins, so every join
    input is already partitioned by order_id and the joins add no exchange.
    """
    items = raw.order_items.groupBy("order_id").agg(F.count_distinct("order_item_id").alias("i"))
    pays = raw.payments.groupBy("order_id").agg(F.count_distinct("payment_sequential").alias("p"))
    revs = raw.reviews.groupBy("order_id").agg(F.count_distinct("review_id").alias("r"))
    o = raw.orders.select("order_id", "order_status") \
        .join(items, "order_id", "left").join(pays, "order_id", "left").join(revs, "order_id", "left")
    return o.select(
        "order_id", "order_status",
        F.coalesce("i", F.lit(0)).cast("long").alias("order_item_count"),
        F.coalesce("p", F.lit(0)).cast("long").alias("payment_count"),
        F.coalesce("r", F.lit(0)).cast("long").alias("review_count"),
    )


def payment_sequence_gaps(payments: DataFrame) -> DataFrame:
    """Orders whose sorted distinct sequence numbers skip a value.

    Distinct integers between min and max leave no gap exactly when there are
    max - min + 1 of them, so one grouped aggregate suffices (no window).
    """
    per_order = payments.where(F.col("payment_sequential").isNotNull()).groupBy("order_id").agg(
        F.min("payment_sequential").alias("lo"), F.max("payment_sequential").alias("hi"),
        F.count_distinct("payment_sequential").alias("n"))
    gaps = per_order.agg(F.count_if(F.col("hi") - F.col("lo") + 1 > F.col("n")).cast("long")
                         .alias("orders_with_gaps"))
    return gaps.select(F.lit("payment_sequential_gaps").alias("check_name"), "orders_with_gaps")


# Value domains ------------------------------------------------------------------

def _out_of_1_to_5(c: str) -> Column:
    return ~F.col(c).between(1, 5)


def domain_checks(raw) -> DataFrame:
    """Lenient (NULL passes) and strict value-domain rules, one scan per table."""
    score = "review_score"
    reviews = rule_counts(raw.reviews, [
        ("review_score_out_of_range", _out_of_1_to_5(score)),
        ("review_score_missing_or_out_of_range", F.col(score).isNull() | _out_of_1_to_5(score)),
    ])
    pays = rule_counts(raw.payments, [
        ("payment_value_negative", F.col("payment_value") < 0),
        ("installments_non_positive", F.col("payment_installments") <= 0),
        ("payment_value_non_positive", F.col("payment_value") <= 0),
    ])
    items = rule_counts(raw.order_items, [
        ("price_negative", F.col("price") < 0),
        ("freight_negative", F.col("freight_value") < 0),
        ("price_non_positive", F.col("price") <= 0),
    ])
    return union_all([reviews, pays, items])


def coordinate_checks(geolocation: DataFrame) -> DataFrame:
    """Latitude outside ±90 and longitude outside ±180; bounds and NULL pass."""
    return rule_counts(geolocation, [
        ("latitude_out_of_range", ~F.col("geolocation_lat").between(-90, 90)),
        ("longitude_out_of_range", ~F.col("geolocation_lng").between(-180, 180)),
    ])


def timeline_checks(raw) -> DataFrame:
    """Lifecycle times running backwards, one count per rule."""
    tables = _tables(raw)
    frames = []
    for table in ("raw_orders", "raw_reviews"):
        rules = [(name, strictly_before(later, earlier))
                 for name, t, later, earlier in TIMELINE_CHECKS if t == table]
        frames.append(rule_counts(tables[table], rules, "check_name", "anomaly_rows"))
    return union_all(frames)


def status_distribution(orders: DataFrame) -> DataFrame:
    """Overall status mix with each status's percentage of all orders."""
    per_status = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy())
    return per_status.select(
        "order_status", F.col("order_count").cast("long").alias("order_count"),
        count_pct(F.col("order_count"), total).alias("percentage"),
    )


# Reviews ------------------------------------------------------------------------

def shared_review_id_keys(reviews: DataFrame) -> DataFrame:
    """Review ids linked to two or more distinct orders, with their row counts."""
    return reviews.groupBy("review_id").agg(
        F.count_distinct("order_id").alias("_orders"), F.count(F.lit(1)).alias("_rows"),
    ).where(F.col("_orders") >= 2)


def shared_review_ids(reviews: DataFrame) -> DataFrame:
    shared = shared_review_id_keys(reviews)
    return shared.agg(
        F.count(F.lit(1)).cast("long").alias("duplicated_review_id_count"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("affected_rows"),
    )


REVIEW_ATTRIBUTES = (
    ("review_score", "score_variations"),
    ("review_comment_title", "title_variations"),
    ("review_comment_message", "message_variations"),
    ("review_creation_date", "creation_date_variations"),
    ("review_answer_timestamp", "answer_timestamp_variations"),
)


def review_conflicts(reviews: DataFrame) -> DataFrame:
    """Shared review ids whose copies disagree on an attribute (NULL is no conflict).

    The shared ids are found first, so the five distinct counts run only over
    the few rows that carry them.
    """
    ids = shared_review_id_keys(reviews).select("review_id")
    shared_rows = reviews.join(ids, "review_id", "left_semi")
    per_id = shared_rows.groupBy("review_id").agg(
        *[F.count_distinct(c).cast("long").alias(out) for c, out in REVIEW_ATTRIBUTES])
    return per_id.where(F.greatest(*[F.col(out) for _, out in REVIEW_ATTRIBUTES]) > 1)


# Duplicates, translations, identities ---------------------------------------------

def geolocation_duplicates(geolocation: DataFrame) -> DataFrame:
    """Total, distinct (NULLs equal, text exact) and surplus geolocation rows, in one scan.

    The distinct count runs over a struct of all columns, which is never NULL,
    so rows holding NULLs are counted too.
    """
    row = geolocation.agg(F.count(F.lit(1)).alias("t"),
                          F.count_distinct(F.struct(*geolocation.columns)).alias("d"))
    return row.select(F.inline(F.array(
        F.struct(F.lit("total_rows").alias("metric"), F.col("t").cast("long").alias("value")),
        F.struct(F.lit("distinct_rows").alias("metric"), F.col("d").cast("long").alias("value")),
        F.struct(F.lit("surplus_rows").alias("metric"), (F.col("t") - F.col("d")).cast("long").alias("value")),
    )))


def blank_translation_labels(translation: DataFrame) -> DataFrame:
    """Missing, empty or space-only names in the category translation table."""
    return rule_counts(translation, [
        ("blank_product_category_name", blank("product_category_name")),
        ("blank_product_category_name_english", blank("product_category_name_english")),
    ])


def untranslated_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Categories used by products that have no translation row, with their product count."""
    used = products.where(F.col("product_category_name").isNotNull()) \
        .groupBy("product_category_name").agg(F.count(F.lit(1)).cast("long").alias("product_count"))
    return used.join(translation.select("product_category_name"), "product_category_name", "left_anti")


def top_repeated_identities(customers: DataFrame, k: int = 20) -> DataFrame:
    """The k people with the most customer records (more than one), most first."""
    per_person = customers.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).cast("long").alias("source_customer_records"))
    return per_person.where(F.col("source_customer_records") > 1) \
        .orderBy(F.desc("source_customer_records"), F.asc("customer_unique_id")).limit(k)


def identity_summary(customers: DataFrame) -> DataFrame:
    s = customers.agg(F.count(F.lit(1)).alias("r"), F.count_distinct("customer_unique_id").alias("u"))
    return s.select(
        F.col("r").cast("long").alias("source_customer_records"),
        F.col("u").cast("long").alias("unique_business_customers"),
        (F.col("r") - F.col("u")).cast("long").alias("additional_source_records"),
    )


# Columns whose completeness is reported, table by table.
COMPLETENESS_COLUMNS = (
    ("raw_orders", ("order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                    "order_delivered_customer_date", "order_estimated_delivery_date")),
    ("raw_reviews", ("review_score", "review_comment_title", "review_comment_message")),
    ("raw_products", ("product_category_name", "product_weight_g", "product_length_cm",
                      "product_height_cm", "product_width_cm")),
)


def completeness_profile(raw) -> DataFrame:
    """Non-NULL counts of chosen columns beside each table's total, one scan per table."""
    tables = _tables(raw)
    frames = []
    for t, cols in COMPLETENESS_COLUMNS:
        row = tables[t].agg(F.count(F.lit(1)).alias("_t"),
                            *[F.count(c).alias(f"_c{i}") for i, c in enumerate(cols)])
        frames.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("_t").cast("long").alias("total_rows"),
                     F.col(f"_c{i}").cast("long").alias("present_rows"))
            for i, c in enumerate(cols)
        ]))))
    return union_all(frames)


# Analytics-layer checks ------------------------------------------------------------

def multi_payment_orders(fact_payments: DataFrame) -> DataFrame:
    per_order = fact_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_order.agg(F.count_if(F.col("_n") >= 2).cast("long").alias("affected_orders")) \
        .select(F.lit("orders_with_multiple_payments").alias("check_name"), "affected_orders")


def _flag_rows(model) -> DataFrame:
    """(flag_name, flag_value, row_count) for both anomaly flags, four rows."""
    frames = []
    for df, flag in ((model.fact_orders, "has_timeline_anomaly"),
                     (model.fact_payments, "has_installments_anomaly")):
        row = df.agg(F.count_if(~F.col(flag)).alias("f"), F.count_if(F.col(flag)).alias("t"))
        frames.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(flag).alias("flag_name"), F.lit(v).alias("flag_value"),
                     F.col(c).cast("long").alias("row_count"))
            for v, c in ((False, "f"), (True, "t"))
        ]))))
    return union_all(frames)


# Check name of each flag's true count in the reconciliation.
FLAG_CHECKS = {
    "has_timeline_anomaly": "timeline_anomaly_orders",
    "has_installments_anomaly": "installments_anomaly_payments",
}


def flag_reconciliation(model, expected: dict[str, int] = DOCUMENTED_FLAG_COUNTS) -> DataFrame:
    """Flagged orders and payments beside expected counts."""
    names = F.create_map(*[x for k, v in FLAG_CHECKS.items() for x in (F.lit(k), F.lit(v))])
    wanted = F.create_map(*[x for k, v in expected.items() for x in (F.lit(k), F.lit(v))])
    rows = _flag_rows(model).where(F.col("flag_value")) \
        .select(names[F.col("flag_name")].alias("check_name"), F.col("row_count").alias("flagged"))
    return rows.select("check_name", "flagged",
                       wanted[F.col("check_name")].cast("long").alias("expected")) \
        .withColumn("passed", F.col("flagged") == F.col("expected"))


def flag_distribution(model) -> DataFrame:
    """False and true counts of both anomaly flags."""
    return _flag_rows(model)


def raw_validation_summary(raw) -> DataFrame:
    """The nineteen closing checks of the raw layer with a PASS or REVIEW verdict."""
    tables = _tables(raw)
    orphans = _orphans(tables, RAW_RELATIONSHIPS) \
        .select(F.col("relationship").alias("check_name"), F.col("orphan_rows").alias("issue_count"))
    childless_counts = union_all([
        _count_rows(childless(raw.orders, raw.order_items, "order_id"),
                    "orders_without_order_items", "check_name", "issue_count"),
        _count_rows(childless(raw.orders, raw.payments, "order_id"),
                    "orders_without_payments", "check_name", "issue_count"),
    ])
    domains = union_all([
        rule_counts(raw.reviews, [("review_score_domain", _out_of_1_to_5("review_score"))],
                    "check_name", "issue_count"),
        rule_counts(raw.payments, [("negative_payment_values", F.col("payment_value") < 0),
                                   ("invalid_payment_installments", F.col("payment_installments") <= 0)],
                    "check_name", "issue_count"),
        rule_counts(raw.order_items, [("negative_product_prices", F.col("price") < 0)],
                    "check_name", "issue_count"),
    ])
    timeline = timeline_checks(raw).where(F.col("check_name") != "carrier_before_approval") \
        .select("check_name", F.col("anomaly_rows").alias("issue_count"))
    gaps = payment_sequence_gaps(raw.payments) \
        .select("check_name", F.col("orders_with_gaps").alias("issue_count"))
    allc = union_all([orphans, childless_counts, domains, timeline, gaps])
    return allc.withColumn("status", F.when(F.col("issue_count") == 0, "PASS").otherwise("REVIEW"))


# Key columns of the analytics tables checked for NULLs, beside the keys.
ANALYTICS_NULL_CHECKS = (
    ("dim_customer", ("customer_unique_id",)),
    ("dim_product", ("product_id",)),
    ("dim_seller", ("seller_id",)),
    ("fact_orders", ("order_id", "customer_unique_id")),
    ("fact_order_items", ("order_id", "order_item_id", "product_id", "seller_id")),
    ("fact_payments", ("order_id", "payment_sequential")),
    ("fact_reviews", ("review_id", "order_id")),
)


def analytics_validation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Post-build checks of the seven analytics tables in one long report.

    ``tables`` maps each analytics table name to its DataFrame, as built in
    memory or as read back from the published layer.
    """
    frames = []
    for name, df in tables.items():
        frames.append(_count_rows(df, name, "check_name", "observed")
                      .withColumn("section", F.lit("row_count")))
    for name, spec in ANALYTICS_TABLES.items():
        frames.append(key_groups(tables[name], spec.key)
                      .select(F.lit("duplicate_keys").alias("section"),
                              F.lit(key_label(name, spec.key)).alias("check_name"),
                              F.col("duplicate_groups").alias("observed")))
    for name, cols in ANALYTICS_NULL_CHECKS:
        frames.append(rule_counts(tables[name], [(f"{name}.{c}", F.col(c).isNull()) for c in cols],
                                  "check_name", "observed").withColumn("section", F.lit("null_keys")))
    frames.append(_orphans(tables, ANALYTICS_RELATIONSHIPS)
                  .select(F.lit("orphans").alias("section"), F.col("relationship").alias("check_name"),
                          F.col("orphan_rows").alias("observed")))
    fo, fi, fp = tables["fact_orders"], tables["fact_order_items"], tables["fact_payments"]
    other = [
        _count_rows(childless(fo, fi, "order_id"), "orders_without_order_items", "check_name", "observed"),
        _count_rows(childless(fo, fp, "order_id"), "orders_without_payments", "check_name", "observed"),
        multi_payment_orders(fp).select("check_name", F.col("affected_orders").alias("observed")),
        rule_counts(fo, [("timeline_anomaly_orders", F.col("has_timeline_anomaly"))], "check_name", "observed"),
        rule_counts(fp, [("installments_anomaly", F.col("has_installments_anomaly"))], "check_name", "observed"),
        shared_review_ids(tables["fact_reviews"])
        .select(F.lit("duplicated_review_ids").alias("check_name"),
                F.col("duplicated_review_id_count").alias("observed")),
    ]
    frames.append(union_all(other).withColumn("section", F.lit("other")))
    return union_all([f.select("section", "check_name", F.col("observed").cast("long").alias("observed"))
                      for f in frames])


# Write gate -------------------------------------------------------------------

def keys_are_unique(df: DataFrame, key: Sequence[str]) -> bool:
    """Whether no key value comes up twice, from a count of hashes alone.

    Equal keys have equal hashes. False can also mean that two different keys share a hash.
    """
    return df.groupBy(F.xxhash64(*key).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).isEmpty()


def constraint_violations(df: DataFrame, spec, check_key: bool = True) -> DataFrame:
    """Violations of one table's key, NOT NULL and length constraints, one row each.

    'primary_key' counts rows beyond the first of each key value, so exact
    repeats count. Nothing is reported for a table without a key except its
    NULL and length rules.
    """
    frames = []
    if spec.key and check_key:
        pk = key_groups(df, spec.key).select(
            F.lit("primary_key").alias("constraint_name"), F.col("surplus_rows").alias("violations"))
        frames.append(pk)
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.not_null]
    rules += [(f"max_length:{c}", F.length(F.col(c)) > n) for c, n in spec.limits.items()]
    if rules:
        frames.append(rule_counts(df, rules, "constraint_name", "violations"))
    out = union_all(frames)
    return out.select(F.lit(spec.name).alias("table_name"), "constraint_name",
                      F.col("violations").cast("long").alias("violations"),
                      (F.col("violations") == 0).alias("passed"))


def constraint_gate(raw) -> DataFrame:
    """Key, NOT NULL and length violations of the eight keyed raw tables."""
    tables = _tables(raw)
    return union_all([constraint_violations(tables[n], s) for n, s in RAW_TABLES.items() if s.key])

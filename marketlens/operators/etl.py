"""Raw layer → analytics layer: three dimensions and four facts.

Orders are re-keyed from the per-order customer record to the person
(``customer_unique_id``); odd rows are kept and flagged, never corrected.
Facts keep only rows whose references resolve, so every analytics foreign
key holds. The functions are lazy transforms; ``AnalyticsModel`` builds each
table once per plan so that queries sharing a fact share its exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import PURCHASE, timeline_flag
from ..schema import (
    DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, FACT_ORDER_ITEMS, FACT_ORDERS,
    FACT_PAYMENTS, FACT_REVIEWS, ORDER_TIMES,
)
from ..sources.raw import RawTables

ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def dim_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per person with the address most of their records carry.

    Ties on that count go to the address whose records have the latest
    purchase over all their orders (any status); an address without a dated
    order ranks last; NULL address parts compare equal. The last tie-break is
    the smallest address, NULLs last, so the result is deterministic.
    """
    last_purchase = orders.groupBy("customer_id").agg(F.max(PURCHASE).alias("_last"))
    records = customers.select("customer_id", "customer_unique_id", *ADDRESS) \
        .join(last_purchase, "customer_id", "left")
    per_address = records.groupBy("customer_unique_id", *ADDRESS).agg(
        F.count(F.lit(1)).alias("_records"), F.max("_last").alias("_last"))
    # min over a struct compares field by field: most records, then latest
    # purchase, then the smallest address; a NULL counts as the greatest value.
    newest_first = F.expr("timestamp_ntz'1970-01-01 00:00:00' - _last")
    nulls_last = [part for c in ADDRESS for part in (F.isnull(c).alias(f"_no_{c}"), F.col(c))]
    best = per_address.groupBy("customer_unique_id").agg(
        F.min(F.struct(-F.col("_records"), F.isnull("_last"), newest_first.alias("_age"), *nulls_last)).alias("_best"))
    return best.select("customer_unique_id", *[F.col(f"_best.{c}").alias(c) for c in ADDRESS]) \
        .select(*DIM_CUSTOMER.columns)


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """products with ``product_category_name_english`` from the translation table.

    The match is exact (case-sensitive, untrimmed); untranslated products stay
    with NULL. The translation table has one row per native name.
    """
    names = translation.select("product_category_name", "product_category_name_english")
    return products.join(names, "product_category_name", "left")


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    return product_categories(products, translation).select(*DIM_PRODUCT.columns)


def dim_seller(sellers: DataFrame) -> DataFrame:
    return sellers.select(*DIM_SELLER.columns)


def fact_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customer records, keyed to the person, with the timeline flag.

    Orders whose customer_id is unknown are left out. The flag marks carrier
    pickup strictly before approval or delivery strictly before pickup; a
    comparison with NULL never flags.
    """
    people = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    joined = orders.join(people, "customer_id", "inner")
    return joined.select(
        "order_id", "customer_unique_id", "order_status", *ORDER_TIMES,
        timeline_flag().alias("has_timeline_anomaly"),
    ).select(*FACT_ORDERS.columns)


def _known(rows: DataFrame, parents: DataFrame | None, key: str) -> DataFrame:
    """The rows whose key a parent has. Without ``parents``, the caller has already left out the others."""
    return rows if parents is None else rows.join(parents.select(key), key, "left_semi")


def fact_order_items(items: DataFrame, orders_fact: DataFrame | None, products: DataFrame | None,
                     sellers: DataFrame | None) -> DataFrame:
    """Distinct item rows whose order is a fact order and whose product and seller exist.

    Items are hash-partitioned by order_id once. The semi join with the
    orders, the removal of exact repeats and every later per-order aggregate
    or join on order_id reuse that partitioning, so none of them adds an
    exchange of the item rows. The product and seller checks are semi joins
    too; the planner broadcasts those sides while their size allows and
    shuffles them otherwise, with adaptive execution splitting a hot product.
    """
    kept = _known(_known(items, products, "product_id"), sellers, "seller_id")
    if orders_fact is not None:
        kept = _known(kept.repartition("order_id"), orders_fact, "order_id")
    return kept.select(*FACT_ORDER_ITEMS.columns).distinct()


def fact_payments(payments: DataFrame, orders_fact: DataFrame | None) -> DataFrame:
    """Payments of fact orders, flagged when the installment count is zero or negative."""
    kept = _known(payments, orders_fact, "order_id")
    return kept.select(
        *[c for c in FACT_PAYMENTS.columns if c != "has_installments_anomaly"],
        F.coalesce(F.col("payment_installments") <= 0, F.lit(False)).alias("has_installments_anomaly"),
    )


def fact_reviews(reviews: DataFrame, orders_fact: DataFrame | None) -> DataFrame:
    """Reviews of fact orders, one row per (review, order); shared review ids stay."""
    kept = _known(reviews, orders_fact, "order_id")
    return kept.select(*FACT_REVIEWS.columns)


class AnalyticsModel:
    """The analytics layer derived lazily from one raw snapshot.

    Each table is built once per model, so a query that uses a fact twice
    plans it once and Spark can reuse its exchanges.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.raw.customers, self.raw.orders)

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.raw.products, self.raw.category_translation)

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dim_seller(self.raw.sellers)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return fact_orders(self.raw.orders, self.raw.customers)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return fact_order_items(self.raw.order_items, self.fact_orders,
                                self.raw.products, self.raw.sellers)

    @cached_property
    def fact_payments(self) -> DataFrame:
        return fact_payments(self.raw.payments, self.fact_orders)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return fact_reviews(self.raw.reviews, self.fact_orders)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_seller": self.dim_seller,
            "fact_orders": self.fact_orders,
            "fact_order_items": self.fact_order_items,
            "fact_payments": self.fact_payments,
            "fact_reviews": self.fact_reviews,
        }

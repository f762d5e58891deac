"""Bringing the analytics layer up to date after changes in the raw layer.

Comparing the raw tables with the state that the published layer was built from
gives the changed keys. From these follow the rows of each analytics table that
may differ: a late customer record brings in its older orders and all that hangs
on them, a product that disappears takes its items along. Only those rows are
built anew; the others are taken over as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exprs import packed_id, unpacked_id
from ..operators import etl
from ..operators.quality import union_all
from ..runtime import materialize
from ..schema import ANALYTICS_TABLES
from ..sources.raw import RawTables
from .layers import LayerStore, enforce_gate
from .published import new_version


# The text ids by which the rows of each raw table are found.
IDS = {
    "raw_customers": ("customer_id", "customer_unique_id"), "raw_orders": ("order_id", "customer_id"), "raw_order_items": ("order_id",),
    "raw_payments": ("order_id",), "raw_reviews": ("order_id",), "raw_products": ("product_id",), "raw_sellers": ("seller_id",),
    "raw_category_translation": ("product_category_name",),
}


def _digest(df: DataFrame, without: tuple[str, ...]) -> list[Column]:
    """128 bits that stand for a row's other columns. Different rows share them by chance about once in 10^38 pairs."""
    values = [F.col(f"`{c}`") for c in df.columns if c not in without]
    values += [v.isNull() for v in values]
    return [F.xxhash64(F.lit(seed), *values).alias(f"_digest{seed}") for seed in (1, 2)]


def changed_rows(before: DataFrame, after: DataFrame, ids: tuple[str, ...]) -> DataFrame:
    """The ``ids`` of rows that one table holds more often than the other. NULLs count as equal.

    Rows are compared by their ids and a digest of the rest, so long texts are not shuffled.
    """
    def side(df: DataFrame, more: int) -> DataFrame:
        df = df.select(after.columns)
        return df.select(*[packed_id(c).alias(c) for c in ids], *_digest(df, ids), F.lit(more).alias("_more"))

    both = side(before, -1).union(side(after, 1))
    return both.groupBy(*ids, "_digest1", "_digest2").agg(F.sum("_more").alias("_more")).where(F.col("_more") != 0) \
        .select(*[unpacked_id(c).alias(c) for c in ids])


def _keys(key: str, *sources: DataFrame) -> DataFrame:
    """The distinct values of ``key`` in all ``sources``."""
    return reduce(DataFrame.union, [s.select(key) for s in sources]).where(F.col(key).isNotNull()).distinct()


def affected_keys(before: RawTables, after: RawTables) -> dict[str, DataFrame]:
    """For each analytics table, the values of its first key column whose rows may differ."""
    old, new = before.by_name(), after.by_name()
    changed = {n: materialize(changed_rows(old[n], new[n], ids)) for n, ids in IDS.items()}

    def touching(table: str, key: str, keys: DataFrame) -> DataFrame:
        """Earlier and present rows of a raw table that refer to one of ``keys``."""
        return old[table].union(new[table]).join(keys, key, "left_semi")

    customers, orders = changed["raw_customers"], changed["raw_orders"]
    fact_orders = materialize(_keys("order_id", orders, touching("raw_orders", "customer_id", _keys("customer_id", customers))))
    people = _keys("customer_unique_id", customers, touching("raw_customers", "customer_id", _keys("customer_id", orders)))

    def came_or_went(table: str, key: str) -> DataFrame:
        """Keys that only one of the two states has."""
        sides = changed[table].select(key).distinct()
        both = old[table].select(key).join(sides, key, "left_semi").distinct().join(new[table].select(key), key, "left_semi")
        return sides.join(both, key, "left_anti")

    items = [touching("raw_order_items", key, came_or_went(table, key))
             for table, key in (("raw_products", "product_id"), ("raw_sellers", "seller_id"))]
    renamed = _keys("product_category_name", changed["raw_category_translation"])
    return {
        "dim_customer": people,
        "dim_product": _keys("product_id", changed["raw_products"], new["raw_products"].join(renamed, "product_category_name", "left_semi")),
        "dim_seller": _keys("seller_id", changed["raw_sellers"]),
        "fact_orders": fact_orders,
        "fact_order_items": _keys("order_id", fact_orders, changed["raw_order_items"], *items),
        "fact_payments": _keys("order_id", fact_orders, changed["raw_payments"]),
        "fact_reviews": _keys("order_id", fact_orders, changed["raw_reviews"]),
    }


def _rebuilt(table: str, keys: DataFrame, raw: RawTables, orders: DataFrame | None) -> DataFrame:
    """The rows of an analytics table for ``keys``; facts other than orders need the new order fact."""
    def only(df: DataFrame, key: str, wanted: DataFrame = keys) -> DataFrame:
        return df.join(wanted.select(key), key, "left_semi").select(df.columns)

    if table == "dim_customer":
        records = only(raw.customers, "customer_unique_id")
        return etl.dim_customer(records, only(raw.orders, "customer_id", records))
    if table == "dim_product":
        return etl.dim_product(only(raw.products, "product_id"), raw.category_translation)
    if table == "dim_seller":
        return etl.dim_seller(only(raw.sellers, "seller_id"))
    if table == "fact_orders":
        return etl.fact_orders(only(raw.orders, "order_id"), raw.customers)
    if table == "fact_order_items":
        return etl.fact_order_items(only(raw.order_items, "order_id"), orders, raw.products, raw.sellers)
    build, rows = {"fact_payments": (etl.fact_payments, raw.payments), "fact_reviews": (etl.fact_reviews, raw.reviews)}[table]
    return build(only(rows, "order_id"), orders)


def _differences(before: DataFrame, after: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row: keys inserted, updated (another value) and deleted. Both sides have the key and a digest of the rest."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*key).alias("key"), F.struct("_digest1", "_digest2").alias(name))

    both = side(before, "old").join(side(after, "new"), "key", "full")
    old, new = F.col("old"), F.col("new")
    return both.agg(F.count_if(old.isNull()).alias("rows_inserted"),
                    F.count_if(old.isNotNull() & new.isNotNull() & (old != new)).alias("rows_updated"),
                    F.count_if(new.isNull()).alias("rows_deleted"))


def incremental_refresh(spark: SparkSession, before: RawTables, after: RawTables, warehouse: str) -> DataFrame:
    """Update the published analytics tables from the raw state ``before`` to ``after``; one report row per table.

    ``before`` must be the state that the published version was built from. The
    updated tables equal a full refresh and are published together. A run that
    stops earlier leaves the published ones as they were, and can simply be
    repeated. If nothing changed, nothing is written.
    """
    layer = LayerStore(warehouse).analytics(spark)
    published, version = layer.read(), new_version()
    keys = {name: materialize(k) for name, k in affected_keys(before, after).items()}
    anything = any(not k.isEmpty() for k in keys.values())
    updated, reports = {}, []
    for name, spec in ANALYTICS_TABLES.items():
        first = spec.key[0] if name != "fact_reviews" else "order_id"
        old = published[name]
        if anything:
            fresh = enforce_gate(materialize(_rebuilt(name, keys[name], after, updated.get("fact_orders"))), spec)
            updated[name] = layer.write(version, name, old.join(keys[name], first, "left_anti").select(spec.columns).unionByName(fresh))
        else:
            fresh, updated[name] = old.limit(0), old
        short = lambda df: df.select(*spec.key, *_digest(df, spec.key))
        # The keys are distinct, and before an inner join the rows are shortened first.
        counts = _differences(short(old.select(spec.columns)).join(keys[name], first), short(fresh.select(spec.columns)), spec.key)
        total = updated[name].agg(F.count("*")).scalar()
        reports.append(materialize(counts.select(F.lit(name).alias("table_name"), "*", total.alias("rows_total"))))
    if anything:
        layer.publish(version)
    return union_all(reports)

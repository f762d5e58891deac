"""Building and publishing the raw and analytics layers.

Layout under a warehouse folder:

    raw/<table>/                      the raw layer, replaced on each load
    raw_quarantine/<table>/           rejected raw rows with the rule they break
    analytics/tables/<table>/         the analytics tables, one folder per version
    analytics/quarantine/<v>/<table>/ rows a fact left out, with the relationship
    analytics/manifest/               one row per published version

A raw table is replaced only after its rows pass the write gate. The
analytics layer is written to a new version, checked, and published as a
whole (see ``published``), so readers see either the previous seven tables or
the new seven. Both layers can be read by name: ``raw.raw_orders``,
``analytics.fact_orders``. The names belong to the warehouse loaded last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import packed_id, unpacked_id
from ..operators import etl, quality
from ..schema import ANALYTICS_TABLES, RAW_TABLES, TableSpec, ddl, sql_type
from ..runtime import materialize, parallelism
from ..sources.csv import load_csv
from ..sources.raw import RawTables, read_table, table_path
from .published import PublishedTables, new_version


class GateError(RuntimeError):
    """A table broke its key, NOT NULL or length constraints and was not written."""


class LayerStore:
    """Paths of one warehouse folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def raw(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def raw_quarantine(self, table: str) -> str:
        return f"{self.root}/raw_quarantine/{table}"

    def analytics_quarantine(self, v: str, table: str) -> str:
        return f"{self.root}/analytics/quarantine/{v}/{table}"

    def analytics(self, spark: SparkSession) -> PublishedTables:
        return PublishedTables(spark, f"{self.root}/analytics", "analytics",
                               {n: s.schema for n, s in ANALYTICS_TABLES.items()})


# Raw load ---------------------------------------------------------------------

def _row_rule(spec: TableSpec):
    """The first row-level rule a row breaks, or NULL: a NULL key or required
    column, or a text longer than its limit."""
    rule = None
    checks = [(f"not_null:{c}", F.col(c).isNull()) for c in spec.not_null]
    checks += [(f"max_length:{c}", F.coalesce(F.length(F.col(c)) > n, F.lit(False)))
               for c, n in spec.limits.items()]
    for name, cond in checks:
        rule = F.when(cond, F.lit(name)) if rule is None else rule.when(cond, F.lit(name))
    return rule if rule is not None else F.lit(None).cast("string")


def enforce_gate(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Raise GateError if ``df`` breaks any key, NOT NULL or length constraint; return df.

    Keys are compared in full only if their hashes leave a doubt.
    """
    doubtful = bool(spec.key) and not quality.keys_are_unique(df, spec.key)
    broken = quality.constraint_violations(df, spec, check_key=doubtful).where(~F.col("passed")) \
        .select("constraint_name", "violations").collect()
    if broken:
        detail = ", ".join(f"{r['constraint_name']}={r['violations']}" for r in broken)
        raise GateError(f"{spec.name}: write refused ({detail})")
    return df


def classify_raw(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of one source with their copy count and verdict.

    Returns the source columns plus ``_copies`` (how many identical input
    rows) and ``_rule`` (NULL when accepted, else the rule broken). Rows that
    share a key but differ elsewhere are all rejected as 'key_conflict'. A
    table without a key keeps every row apart, copies included.

    Exact copies collapse in the map-side partial aggregate, before any
    shuffle. Conflicting keys are found first, from a count per key, and
    written out. The join that marks their rows then has two plain inputs,
    which lets adaptive execution split a key that very many rows share.
    """
    cols = spec.columns
    tagged = df.select(*cols).withColumn("_rule", _row_rule(spec))
    if not spec.key:
        return tagged.withColumn("_copies", F.lit(1).cast("long"))
    distinct = materialize(tagged.groupBy(*cols, "_rule").agg(F.count(F.lit(1)).alias("_copies")))
    conflicts = distinct.groupBy(*spec.key).agg(F.count(F.lit(1)).alias("_variants")) \
        .where(F.col("_variants") > 1).select(*spec.key, F.lit("key_conflict").alias("_conflict"))
    conflicts = materialize(conflicts.repartition(parallelism(df.sparkSession)))
    return distinct.join(conflicts, list(spec.key), "left") \
        .select(*cols, "_copies", F.coalesce("_rule", "_conflict").alias("_rule"))


def load_raw_table(spark: SparkSession, source: DataFrame, spec: TableSpec, store: LayerStore) -> DataFrame:
    """Quarantine, gate and replace one raw table; return its one-row load report."""
    classified = classify_raw(source, spec)
    accepted = F.col("_rule").isNull()
    rows = classified.where(accepted).select(*spec.columns)
    enforce_gate(rows, spec)
    rows.write.mode("overwrite").parquet(store.raw(spec.name))
    classified.where(~accepted).write.mode("overwrite").parquet(store.raw_quarantine(spec.name))
    written = spark.read.parquet(store.raw(spec.name)).agg(F.count(F.lit(1))).scalar()
    report = classified.agg(
        F.sum("_copies").alias("rows_read"),
        F.sum(F.when(accepted, F.col("_copies") - 1)).alias("rows_repeated"),
        F.sum(F.when(~accepted, F.col("_copies"))).alias("rows_rejected"),
    )
    return report.select(F.lit(spec.name).alias("table_name"),
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                           for c in ("rows_read", "rows_repeated", "rows_rejected")],
                         written.cast("long").alias("rows_written"))


def raw_layer_load(spark: SparkSession, source_dir: str, warehouse: str, fmt: str = "parquet") -> DataFrame:
    """Load the nine sources into the raw layer; one report row per source.

    ``fmt`` is 'parquet' for ``<source_dir>/<table>.parquet`` sources or
    'csv' for ``<source_dir>/<table>.csv`` files. Exact repeats are stored
    once; rows with a NULL key or required column, an over-long text, or a
    key shared with a different row go to quarantine with the rule broken.
    The loaded tables can be read by name, such as ``raw.raw_orders``.
    """
    store = LayerStore(warehouse)
    create_raw_layer(spark, store, {n: s.schema for n, s in RAW_TABLES.items()})
    reports = []
    for name, spec in RAW_TABLES.items():
        if fmt == "csv":
            source = load_csv(spark, f"{source_dir.rstrip('/')}/{name}.csv", spec)
        else:
            source = read_table(spark, source_dir, spec)
        reports.append(load_raw_table(spark, source, spec, store))
        spark.catalog.refreshTable(f"raw.{name}")
    return quality.union_all(reports)


def read_raw_layer(spark: SparkSession, warehouse: str) -> RawTables:
    """The raw layer as written by ``raw_layer_load``."""
    store = LayerStore(warehouse)
    t = {n: spark.read.schema(s.schema).parquet(store.raw(n)) for n, s in RAW_TABLES.items()}
    return RawTables(*[t[n] for n in RAW_TABLES])


# Analytics refresh ---------------------------------------------------------------

FEW_IDS = 200_000  # so many can go to every task


def _without_parent(key: str, parents: DataFrame, *children: DataFrame) -> DataFrame:
    """The distinct values of ``key`` in ``children`` that no parent has; NULL never has one."""
    seen = [parents.where(F.col(key).isNotNull()).select(packed_id(key).alias("id"), F.lit(True).alias("known"))]
    seen += [c.select(packed_id(key).alias("id"), F.lit(False).alias("known")) for c in children]
    return quality.union_all(seen).groupBy("id").agg(F.bool_or("known").alias("known")) \
        .where(~F.col("known")).select(unpacked_id("id").alias(key))


def unknown_references(raw: RawTables, orders_fact: DataFrame) -> dict[str, DataFrame]:
    """For each key column, the values in raw rows that refer to nothing.

    Only ids are shuffled. There are few such values as a rule, and then telling
    the rows apart moves none of them.
    """
    children = {"customer_id": (raw.customers, raw.orders), "product_id": (raw.products, raw.order_items),
                "seller_id": (raw.sellers, raw.order_items),
                "order_id": (orders_fact, raw.order_items, raw.payments, raw.reviews)}
    found = {key: materialize(_without_parent(key, *tables)) for key, tables in children.items()}
    return {key: F.broadcast(ids) if ids.count() <= FEW_IDS else ids for key, ids in found.items()}


def _flag_unknown(rows: DataFrame, unknown: DataFrame, key: str, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: whether the row's key is among ``unknown``."""
    ids = unknown.select(F.col(key).alias("_unknown"), F.lit(True).alias(flag))
    return rows.join(ids, rows[key].eqNullSafe(ids["_unknown"]), "left").drop("_unknown").na.fill(False, [flag])


def _told_apart(raw: RawTables, unknown: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """The raw rows of each fact with the ``relationship`` that they break, or NULL."""
    broken = {"fact_orders": (raw.orders, {"customer_id": "orders → customers"}),
              "fact_order_items": (raw.order_items, {"order_id": "order_items → orders", "product_id": "order_items → products",
                                                     "seller_id": "order_items → sellers"}),
              "fact_payments": (raw.payments, {"order_id": "payments → orders"}),
              "fact_reviews": (raw.reviews, {"order_id": "reviews → orders"})}
    out = {}
    for name, (rows, relationships) in broken.items():
        flags = {f"_{key}": relationship for key, relationship in relationships.items()}
        for key in relationships:
            rows = _flag_unknown(rows, unknown[key], key, f"_{key}")
        first = F.coalesce(*[F.when(F.col(flag), F.lit(relationship)) for flag, relationship in flags.items()])
        out[name] = rows.withColumn("relationship", first).drop(*flags)
    return out


def quarantined_rows(raw: RawTables, model: etl.AnalyticsModel, unknown: Mapping[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Distinct raw rows each fact leaves out, tagged with the broken relationship."""
    told = _told_apart(raw, unknown or unknown_references(raw, model.fact_orders))
    return {name: rows.where(F.col("relationship").isNotNull()).distinct() for name, rows in told.items()}


def _foreign_key_breaks(tables: Mapping[str, DataFrame]) -> list[str]:
    links: dict[tuple[str, str], list[DataFrame]] = {}
    for r in quality.ANALYTICS_RELATIONSHIPS:
        links.setdefault((r.key, r.parent), []).append(tables[r.child])
    if all(_without_parent(key, tables[parent], *children).isEmpty() for (key, parent), children in links.items()):
        return []
    counts = quality._orphans(tables, quality.ANALYTICS_RELATIONSHIPS) \
        .where(F.col("orphan_rows") > 0).collect()
    return [f"{r['relationship']}={r['orphan_rows']}" for r in counts]


def analytics_layer_refresh(spark: SparkSession, raw: RawTables, warehouse: str) -> DataFrame:
    """Build, gate and publish the seven analytics tables; one report row per table.

    Dimensions are written before facts, and the order fact before those that
    refer to it. Each table must have a unique key and no NULL required column,
    and every foreign key must resolve; only then is the version published.
    """
    store = LayerStore(warehouse)
    layer, version = store.analytics(spark), new_version()
    model = etl.AnalyticsModel(raw)
    written = {name: layer.write(version, name, getattr(model, name))
               for name in ("dim_customer", "dim_product", "dim_seller", "fact_orders")}
    unknown = unknown_references(raw, written["fact_orders"])
    known = {name: rows.where(F.col("relationship").isNull()) for name, rows in _told_apart(raw, unknown).items()}
    for name, fact in (("fact_order_items", etl.fact_order_items(known["fact_order_items"], None, None, None)),
                       ("fact_payments", etl.fact_payments(known["fact_payments"], None)),
                       ("fact_reviews", etl.fact_reviews(known["fact_reviews"], None))):
        written[name] = layer.write(version, name, fact)
    for name, df in written.items():
        enforce_gate(df, ANALYTICS_TABLES[name])
    breaks = _foreign_key_breaks(written)
    if breaks:
        raise GateError("foreign keys broken: " + ", ".join(breaks))
    for name, df in quarantined_rows(raw, model, unknown).items():
        df.write.mode("overwrite").parquet(store.analytics_quarantine(version, name))
    layer.publish(version)
    reports = []
    for name, df in written.items():
        q = (spark.read.parquet(store.analytics_quarantine(version, name))
             .agg(F.count(F.lit(1)).alias("q")) if name.startswith("fact_") else None)
        row = df.agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
        if q is not None:
            row = row.withColumn("rows_quarantined", q.select(F.col("q").cast("long")).scalar())
        else:
            row = row.withColumn("rows_quarantined", F.lit(0).cast("long"))
        reports.append(row.select(F.lit(name).alias("table_name"), "rows_written", "rows_quarantined"))
    return quality.union_all(reports)


def published_version(spark: SparkSession, warehouse: str) -> str | None:
    """The latest published analytics version, or None before the first publish."""
    return LayerStore(warehouse).analytics(spark).current()


def read_analytics_layer(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The seven tables of the latest published version."""
    return LayerStore(warehouse).analytics(spark).read()


# Catalog ----------------------------------------------------------------------------

def create_raw_layer(spark: SparkSession, store: LayerStore, schemas: Mapping[str, T.StructType]) -> None:
    """Create the raw namespace and its nine tables if absent, and let the names read from this warehouse."""
    spark.sql("CREATE DATABASE IF NOT EXISTS raw")
    for name, schema in schemas.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS raw.{name} ({ddl(schema)}) USING parquet LOCATION '{store.raw(name)}'")
        spark.sql(f"ALTER TABLE raw.{name} SET LOCATION '{store.raw(name)}'")


def create_layers(spark: SparkSession, warehouse: str, raw_schemas: Mapping[str, T.StructType]) -> None:
    """Create the raw and analytics namespaces and their sixteen tables if absent.

    Existing tables and their data are kept.
    """
    store = LayerStore(warehouse)
    create_raw_layer(spark, store, raw_schemas)
    store.analytics(spark).create()


def layer_catalog(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Create the layers if absent and list every table column with its type.

    The raw tables take the names and types the given sources carry.
    """
    raw_schemas = {n: spark.read.parquet(table_path(source_dir, n)).schema for n in RAW_TABLES}
    create_layers(spark, warehouse, raw_schemas)
    rows = []
    for layer in ("raw", "analytics"):
        names = list(RAW_TABLES) if layer == "raw" else list(ANALYTICS_TABLES)
        for name in names:
            for i, f in enumerate(spark.table(f"{layer}.{name}").schema.fields, start=1):
                rows.append((layer, name, i, f.name, sql_type(f.dataType)))
    schema = "layer string, table_name string, ordinal int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)

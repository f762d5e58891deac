"""Raw load, write gate, analytics publish, catalog and CSV/timestamp sources."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marketlens.functions.exprs import packed_id, unpacked_id
from marketlens.operators import etl
from marketlens.plans import layers
from marketlens.plans.published import PublishedTables
from marketlens.schema import RAW_ORDERS, RAW_SELLERS, RAW_TABLES
from marketlens.sources.csv import load_csv, parse_timestamps
from marketlens.sources.raw import read_raw

from .fixture import write_fixture


def _by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture()
def dirty_sellers(spark, scratch):
    """Sellers with an exact repeat, a key conflict, a NULL key and an over-long state."""
    rows = [
        ("s1", 1000, "sao paulo", "SP"),
        ("s1", 1000, "sao paulo", "SP"),      # exact repeat: stored once
        ("s2", 2000, "rio", "RJ"),
        ("s2", 2000, "Rio", "RJ"),            # same key, different city: both rejected
        (None, 3000, "curitiba", "PR"),        # NULL key: rejected
        ("s3", 4000, "recife", "PER"),         # state longer than 2: rejected
        ("s4", None, None, None),              # NULL optional columns: accepted
    ]
    folder = os.path.join(scratch, "src")
    write_fixture(spark, folder)
    spark.createDataFrame(rows, RAW_SELLERS.schema).coalesce(1) \
        .write.mode("overwrite").parquet(os.path.join(folder, "raw_sellers.parquet"))
    return folder


def test_raw_load_quarantines_and_counts(spark, dirty_sellers, scratch):
    wh = os.path.join(scratch, "wh")
    report = _by(layers.raw_layer_load(spark, dirty_sellers, wh), "table_name")
    s = report["raw_sellers"]
    assert (s["rows_read"], s["rows_repeated"], s["rows_rejected"], s["rows_written"]) == (7, 1, 4, 2)
    for r in report.values():
        assert r["rows_read"] == r["rows_written"] + r["rows_repeated"] + r["rows_rejected"]
    q = _by(spark.read.parquet(layers.LayerStore(wh).raw_quarantine("raw_sellers"))
            .groupBy("_rule").agg(F.sum("_copies").alias("n")), "_rule")
    assert {k: v["n"] for k, v in q.items()} == {
        "key_conflict": 2, "not_null:seller_id": 1, "max_length:seller_state": 1}
    loaded = sorted(r["seller_id"] for r in spark.read.parquet(layers.LayerStore(wh).raw("raw_sellers")).collect())
    assert loaded == ["s1", "s4"]


def test_raw_load_rerun_is_identical(spark, dirty_sellers, scratch):
    wh = os.path.join(scratch, "wh")
    layers.raw_layer_load(spark, dirty_sellers, wh).collect()
    first = {n: sorted(map(tuple, spark.read.parquet(layers.LayerStore(wh).raw(n)).collect()), key=repr)
             for n in RAW_TABLES}
    layers.raw_layer_load(spark, dirty_sellers, wh).collect()
    again = {n: sorted(map(tuple, spark.read.parquet(layers.LayerStore(wh).raw(n)).collect()), key=repr)
             for n in RAW_TABLES}
    assert first == again


def test_gate_refuses_duplicate_keys(spark):
    df = spark.createDataFrame([("o1", "c1", None, None, None, None, None, None)] * 2, RAW_ORDERS.schema)
    with pytest.raises(layers.GateError):
        layers.enforce_gate(df, RAW_ORDERS)


def test_analytics_publish_and_read_back(spark, scratch):
    src = write_fixture(spark, os.path.join(scratch, "src"))
    wh = os.path.join(scratch, "wh")
    assert layers.published_version(spark, wh) is None
    report = _by(layers.analytics_layer_refresh(spark, read_raw(spark, src), wh), "table_name")
    assert report["fact_orders"]["rows_written"] == 6 and report["dim_customer"]["rows_quarantined"] == 0
    first = layers.published_version(spark, wh)
    tables = layers.read_analytics_layer(spark, wh)
    assert tables["fact_order_items"].count() == 6
    layers.analytics_layer_refresh(spark, read_raw(spark, src), wh).collect()
    second = layers.published_version(spark, wh)
    assert second != first
    again = layers.read_analytics_layer(spark, wh)
    for name in tables:
        assert sorted(map(repr, again[name].collect())) == sorted(map(repr, tables[name].collect()))


def test_published_tables_are_read_by_name(spark, scratch):
    src = write_fixture(spark, os.path.join(scratch, "src"))
    raw = read_raw(spark, src)
    layers.analytics_layer_refresh(spark, raw, os.path.join(scratch, "wh")).collect()
    assert spark.table("analytics.fact_orders").count() == 6
    # A refused refresh leaves the published rows; here a product id occurs twice.
    twice = read_raw(spark, src)
    twice.products = twice.products.unionByName(twice.products.where(F.col("product_id") == "p1"))
    with pytest.raises(layers.GateError):
        layers.analytics_layer_refresh(spark, twice, os.path.join(scratch, "wh"))
    assert spark.table("analytics.fact_orders").count() == 6
    # A second warehouse takes the names over, with its own rows.
    raw.orders = raw.orders.where("false")
    layers.analytics_layer_refresh(spark, raw, os.path.join(scratch, "other")).collect()
    assert spark.table("analytics.fact_orders").count() == 0


def test_raw_load_keeps_every_geolocation_row_and_creates_names(spark, scratch):
    src, wh = write_fixture(spark, os.path.join(scratch, "src")), os.path.join(scratch, "wh")
    rows = [(None, None, None, "recife", "PE"), (1, None, None, "recife", "PE"), (1, None, None, "recife", "PE")]
    spark.createDataFrame(rows, RAW_TABLES["raw_geolocation"].schema) \
        .write.mode("overwrite").parquet(os.path.join(src, "raw_geolocation.parquet"))
    report = _by(layers.raw_layer_load(spark, src, wh), "table_name")["raw_geolocation"]
    assert (report["rows_read"], report["rows_repeated"], report["rows_rejected"], report["rows_written"]) == (3, 0, 0, 3)
    assert spark.table("raw.raw_geolocation").count() == 3
    for name in RAW_TABLES:
        assert spark.table(f"raw.{name}").count() == spark.read.parquet(layers.LayerStore(wh).raw(name)).count()


def test_items_without_a_parent_are_quarantined(spark, scratch):
    raw = read_raw(spark, write_fixture(spark, os.path.join(scratch, "src")))
    raw.products = raw.products.where("product_id != 'p1'")
    kept = etl.AnalyticsModel(raw)
    left_out = layers.quarantined_rows(raw, kept)["fact_order_items"]
    assert left_out.where("relationship = 'order_items → products'").count() > 0
    assert left_out.count() + kept.fact_order_items.count() == raw.order_items.distinct().count()


def test_rows_are_told_apart_where_they_lie(spark, scratch):
    raw = read_raw(spark, write_fixture(spark, os.path.join(scratch, "src")))
    unknown = layers.unknown_references(raw, etl.AnalyticsModel(raw).fact_orders)
    for rows in layers._told_apart(raw, unknown).values():
        assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()


def test_packed_ids_come_back_unchanged(spark):
    ids = ["00ff", "00FF", "0ff", "", "s1", "São", "0a\n", "01", None]
    rows = spark.createDataFrame([(i,) for i in ids], "id string").withColumn("p", packed_id("id"))
    got = rows.withColumn("back", unpacked_id("p")).collect()
    assert [r.back for r in got] == ids and len({r.p and bytes(r.p) for r in got}) == len(ids)


def test_failed_refresh_publishes_nothing(spark, scratch):
    src = write_fixture(spark, os.path.join(scratch, "src"))
    wh = os.path.join(scratch, "wh")
    raw = read_raw(spark, src)
    # Two products under one id make the product dimension break its key.
    raw.products = raw.products.unionByName(raw.products.where(F.col("product_id") == "p1"))
    with pytest.raises(layers.GateError):
        layers.analytics_layer_refresh(spark, raw, wh)
    assert layers.published_version(spark, wh) is None


def test_layer_catalog_is_idempotent(spark, scratch):
    src = write_fixture(spark, os.path.join(scratch, "src"))
    wh = os.path.join(scratch, "wh")
    first = sorted(map(tuple, layers.layer_catalog(spark, src, wh).collect()))
    second = sorted(map(tuple, layers.layer_catalog(spark, src, wh).collect()))
    assert first == second
    assert ("analytics", "fact_orders", 9, "has_timeline_anomaly", "boolean") in first
    assert ("raw", "raw_order_items", 6, "price", "decimal(12,2)") in first
    assert len([r for r in first if r[0] == "raw"]) == sum(len(s.columns) for s in RAW_TABLES.values())


def test_csv_load_keeps_quoting_rules(spark, scratch):
    path = os.path.join(scratch, "raw_reviews.csv")
    # Made-up review rows for the test: a comment with a line break and a
    # doubled quote, a quoted empty comment, and a bare empty one.
    with open(path, "w", encoding="utf-8") as f:
        f.write("review_id,order_id,review_score,review_comment_title,review_comment_message,"
                "review_creation_date,review_answer_timestamp\n")
        f.write('r1,o1,5,,"first line\nsays ""great""",2018-01-01 00:00:00,2018-01-02 10:00:00\n')
        f.write('r2,o2,4,"",,2018-01-03 00:00:00,\n')
    got = {r["review_id"]: r for r in load_csv(spark, path, RAW_TABLES["raw_reviews"]).collect()}
    assert got["r1"]["review_comment_message"] == 'first line\nsays "great"'
    assert got["r1"]["review_comment_title"] is None
    assert got["r2"]["review_comment_title"] == "" and got["r2"]["review_comment_message"] is None
    assert got["r1"]["review_answer_timestamp"] == dt.datetime(2018, 1, 2, 10, 0)


def test_parse_timestamps_turns_bad_text_into_null(spark):
    df = spark.createDataFrame([("a", "2018-01-02 03:04:05"), ("b", "  2018-01-02 03:04:05  "),
                                ("c", "not a date"), ("d", None)], "id string, t string")
    got = {r["id"]: r["t"] for r in parse_timestamps(df, ["t"]).collect()}
    assert got == {"a": dt.datetime(2018, 1, 2, 3, 4, 5), "b": dt.datetime(2018, 1, 2, 3, 4, 5),
                   "c": None, "d": None}


def test_names_never_mix_two_sources(spark, scratch):
    """While a second folder publishes, all names show rows of one folder."""
    schemas = {n: RAW_SELLERS.schema for n in ("one", "two", "three")}

    def rows(of):
        return spark.createDataFrame([(of, 1, None, None)], RAW_SELLERS.schema)

    def shown():
        return {r.seller_id for n in schemas for r in spark.table(f"mixed.{n}").collect()}

    first, second = (PublishedTables(spark, os.path.join(scratch, f), "mixed", schemas) for f in ("a", "b"))
    for layer, version in ((first, "v1"), (second, "v2")):
        for name in schemas:
            layer.write(version, name, rows(version))
    first.publish("v1")
    assert shown() == {"v1"}
    second.create()  # listing another folder leaves the published rows readable
    assert shown() == {"v1"}
    seen, sql = [], spark.sql

    class Watched:
        """The session, looking at all names after each statement."""
        def __getattr__(self, name):
            return getattr(spark, name)

        def sql(self, text):
            out = sql(text)
            seen.append(shown())
            return out

    second.spark = Watched()
    second.publish("v2")
    assert shown() == {"v2"} and len(seen) == 4 and all(s == {"v1"} for s in seen)
    first.create()
    assert shown() == {"v2"} and first.current() == "v1"

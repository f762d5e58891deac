"""Streaming state: how it is spread, and that a restart goes on with it."""

from __future__ import annotations

import os

from marketlens.schema import RAW_ORDERS
from marketlens.streaming.ingest import read_ingested_orders, start_order_ingest


def test_state_follows_the_cores_and_the_session_keeps_its_settings(spark, scratch):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.streaming.stateStore.providerClass")}
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    source, table, checkpoint = (os.path.join(scratch, n) for n in ("source", "table", "checkpoint"))
    try:
        for ids in (["a", "b"], ["b", "c"]):  # b arrives again after the restart
            rows = [(i, "c", "delivered", None, None, None, None, None) for i in ids]
            spark.createDataFrame(rows, RAW_ORDERS.schema).coalesce(1).write.mode("append").parquet(source)
            start_order_ingest(spark, source, table, checkpoint, state_partitions=3).awaitTermination()
            assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before["spark.sql.shuffle.partitions"])
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before["spark.sql.streaming.stateStore.providerClass"]
    assert sorted(r.order_id for r in read_ingested_orders(spark, table).collect()) == ["a", "b", "c"]
    assert sorted(p for p in os.listdir(f"{checkpoint}/state/0") if p.isdigit()) == ["0", "1", "2"]

"""Ingest orders as an unbounded stream into the raw orders table.

New files dropped into the source folder are read as a stream with the fixed
schema. Each order id is stored once: the streaming de-duplication keeps
every order id seen in the state store, so a replayed or repeated row is
dropped however late it arrives, and no watermark ever drops a late order.
The Parquet file sink commits each micro-batch in its metadata log and the
checkpoint records source progress, so a stopped job resumes where it left
off without loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..schema import RAW_ORDERS

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE = {
    PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",  # one store for a join instead of four
}


@contextmanager
def stateful_query(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Settings for a stateful query started inside the ``with`` block; the session gets its own back afterwards.

    State is kept in RocksDB (on local disk, with each batch's changes saved to
    the checkpoint), unless the session chose a state store of its own. Each state
    partition opens and commits its stores in every batch, however few rows
    arrive, so there are only as many as the cluster has cores, or
    ``partitions``. A query keeps the number it was first started with.
    """
    provider = spark.conf.get(PROVIDER, None)
    settings = {"spark.sql.shuffle.partitions": str(partitions or spark.sparkContext.defaultParallelism)}
    if not provider or provider.endswith(("HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider")):
        settings |= ROCKSDB_STATE
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def order_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(RAW_ORDERS.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def start_order_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Start the ingest; with ``available_now`` it stops once the files present are processed."""
    deduped = order_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["order_id"])
    writer = (deduped.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_dir)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with stateful_query(spark, state_partitions):
        return writer.start(table_dir)


def read_ingested_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ingested raw orders table (only committed micro-batches are visible)."""
    return spark.read.schema(RAW_ORDERS.schema).parquet(table_dir)

"""Monthly executive metrics kept current while orders and items stream in.

* Orders and items are de-duplicated in the state store (an order by id, an
  item by all its columns), so replayed rows after a restart never count twice.
* Orders join the customer records (a stream-static join) to keep only fact
  orders and to learn their purchase month and status; items keep only
  known products and sellers.
* Items meet their order in a stream-stream inner join without watermark:
  whichever side arrives first waits in state, so an item may come before or
  after its order and nothing is dropped for lateness. The price is state
  that grows with the number of orders and items ever seen; it lives in the
  RocksDB state store on local disk, is partitioned by order id, and is
  checkpointed incrementally.
* Every micro-batch yields deltas: one per new fact order (order counts) and
  one per newly joined item (revenue). ``foreachBatch`` adds them to the
  previous snapshot of the month table and writes the result as the snapshot
  of that batch id. A batch re-run after a failure reads the same previous
  snapshot and overwrites its own snapshot, so the results are exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.exprs import item_revenue, month_start, ratio
from ..functions.rules import PURCHASE
from ..schema import RAW_ORDER_ITEMS, RAW_ORDERS
from .ingest import stateful_query

SUMS = ("gross_revenue", "net_revenue", "gross_orders", "net_orders")


def _stream(spark: SparkSession, schema, path: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def metric_deltas(orders: DataFrame, items: DataFrame, customers: DataFrame,
                  products: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per-row deltas (month_start, delivered, orders, revenue) from the two streams."""
    fact_orders = orders.dropDuplicates(["order_id"]) \
        .join(customers.select("customer_id"), "customer_id", "left_semi") \
        .select("order_id", month_start(PURCHASE).alias("month_start"),
                F.coalesce(F.col("order_status") == "delivered", F.lit(False)).alias("delivered"))
    valid_items = items.dropDuplicates(RAW_ORDER_ITEMS.columns) \
        .join(products.select("product_id"), "product_id", "left_semi") \
        .join(sellers.select("seller_id"), "seller_id", "left_semi") \
        .select("order_id", item_revenue().alias("revenue"))
    order_deltas = fact_orders.select("month_start", "delivered", F.lit(1).alias("orders"),
                                      F.lit(None).cast("decimal(13,2)").alias("revenue"))
    revenue_deltas = fact_orders.join(valid_items, "order_id", "inner") \
        .select("month_start", "delivered", F.lit(0).alias("orders"), "revenue")
    return order_deltas.unionByName(revenue_deltas)


def _batch_totals(deltas: DataFrame) -> DataFrame:
    delivered = F.col("delivered")
    return deltas.groupBy("month_start").agg(
        F.sum("revenue").alias("gross_revenue"),
        F.sum(F.when(delivered, F.col("revenue"))).alias("net_revenue"),
        F.sum("orders").alias("gross_orders"),
        F.sum(F.when(delivered, F.col("orders"))).alias("net_orders"),
    )


def _written(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table in ``folder``, or None if there is none yet.

    Any other failure to read it is raised: the batch then fails and is
    retried, instead of starting over without the earlier totals.
    """
    try:
        return spark.read.parquet(folder)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _previous_snapshot(spark: SparkSession, results_dir: str, batch_id: int) -> DataFrame | None:
    """The snapshot the batch builds on.

    Batch ids are consecutive across restarts and a batch commits only after
    writing its snapshot, so the previous one is normally ``batch_id - 1``,
    read directly: the cost stays the same however many batches have run.
    Only if that folder is missing is the whole results folder searched.
    """
    previous = _written(spark, f"{results_dir}/batch={batch_id - 1}") if batch_id > 0 else None
    if previous is not None:
        return previous
    all_batches = _written(spark, results_dir)
    if all_batches is None:
        return None
    earlier = all_batches.where(F.col("batch") < batch_id)
    latest = earlier.agg(F.max("batch")).scalar()
    return earlier.where(F.col("batch") == latest).drop("batch")


def merge_batch(spark: SparkSession, results_dir: str):
    """The foreachBatch function: add a batch's deltas to the latest snapshot."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        totals = _batch_totals(batch)
        prev = _previous_snapshot(spark, results_dir, batch_id)
        if prev is None:
            merged = totals
        else:
            j = prev.alias("p").join(totals.alias("t"), F.col("p.month_start").eqNullSafe(F.col("t.month_start")),
                                     "full_outer")
            merged = j.select(
                F.coalesce(F.col("p.month_start"), F.col("t.month_start")).alias("month_start"),
                *[(F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"t.{c}"), F.lit(0))).alias(c)
                  for c in SUMS])
        snapshot = merged.select(
            "month_start",
            F.coalesce(F.col("gross_revenue"), F.lit(0)).cast("decimal(24,2)").alias("gross_revenue"),
            F.coalesce(F.col("net_revenue"), F.lit(0)).cast("decimal(24,2)").alias("net_revenue"),
            F.coalesce(F.col("gross_orders"), F.lit(0)).cast("long").alias("gross_orders"),
            F.coalesce(F.col("net_orders"), F.lit(0)).cast("long").alias("net_orders"),
        )
        snapshot.coalesce(1).write.mode("overwrite").parquet(f"{results_dir}/batch={batch_id}")
    return merge


def start_executive_metrics(spark: SparkSession, orders_dir: str, items_dir: str, customers: DataFrame,
                            products: DataFrame, sellers: DataFrame, results_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True, state_partitions: int | None = None) -> StreamingQuery:
    """Start the metrics stream over order and item files arriving in two folders."""
    orders = _stream(spark, RAW_ORDERS.schema, orders_dir, max_files_per_trigger)
    items = _stream(spark, RAW_ORDER_ITEMS.schema, items_dir, max_files_per_trigger)
    deltas = metric_deltas(orders, items, customers, products, sellers)
    writer = deltas.writeStream.foreachBatch(merge_batch(spark, results_dir)) \
        .option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    with stateful_query(spark, state_partitions):
        return writer.start()


def read_executive_metrics(spark: SparkSession, results_dir: str) -> DataFrame:
    """The latest month table, in the columns of the batch executive metrics."""
    all_batches = spark.read.parquet(results_dir)
    latest = all_batches.where(F.col("batch") == all_batches.agg(F.max("batch")).scalar())
    return latest.select(
        F.year("month_start").cast("int").alias("year"),
        F.month("month_start").cast("int").alias("month"),
        "month_start",
        F.col("gross_revenue").cast("double").alias("gross_revenue"),
        F.col("net_revenue").cast("double").alias("net_revenue"),
        "gross_orders", "net_orders",
        F.coalesce(ratio("net_revenue", "net_orders"), F.lit(0.0)).alias("aov"),
    )

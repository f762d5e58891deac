"""Read the raw layer from a directory of Parquet tables.

Each table is read with its fixed schema from the registry, so Spark never
infers types from file footers and every later operator sees the same types.
Reading is lazy: nothing is scanned until a query runs, and each query's
projection and filters are pushed into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..schema import RAW_TABLES, TableSpec


def table_path(base_dir: str, name: str) -> str:
    """Location of one table: '<base>/<name>.parquet', or '<base>/<name>' if that exists."""
    base = base_dir.rstrip("/")
    plain = f"{base}/{name}"
    if "://" not in base and not os.path.exists(f"{plain}.parquet") and os.path.isdir(plain):
        return plain
    return f"{plain}.parquet"


def read_table(spark: SparkSession, base_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.schema).parquet(table_path(base_dir, spec.name))


@dataclass
class RawTables:
    """The nine raw tables of one snapshot, as lazy DataFrames."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    payments: DataFrame
    products: DataFrame
    sellers: DataFrame
    reviews: DataFrame
    geolocation: DataFrame
    category_translation: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {f"raw_{k}": v for k, v in self.__dict__.items()}


def read_raw(spark: SparkSession, base_dir: str) -> RawTables:
    """Lazily read the nine raw tables under ``base_dir``."""
    t = {name: read_table(spark, base_dir, spec) for name, spec in RAW_TABLES.items()}
    return RawTables(
        customers=t["raw_customers"],
        orders=t["raw_orders"],
        order_items=t["raw_order_items"],
        payments=t["raw_payments"],
        products=t["raw_products"],
        sellers=t["raw_sellers"],
        reviews=t["raw_reviews"],
        geolocation=t["raw_geolocation"],
        category_translation=t["raw_category_translation"],
    )

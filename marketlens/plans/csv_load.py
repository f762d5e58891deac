"""Loading the nine source CSV files, each as a whole or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.quality import union_all
from ..schema import RAW_TABLES, sql_type
from ..sources.csv import csv_records, parse_records
from .published import PublishedTables, new_version


def csv_source_load(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Load ``<source_dir>/<table>.csv`` into typed tables and describe every column loaded.

    A source is a file or a folder of files. One value that does not fit its
    column's type keeps that whole source out: its table is empty, the others
    load. The tables are written under ``target`` and become readable together,
    as ``source.<table>``. Returns per column its type, the table's rows, the rows
    with a value, and the characters of all values of a text column.
    """
    layer, version = PublishedTables(spark, target, "source", {n: s.schema for n, s in RAW_TABLES.items()}), new_version()
    reports = []
    for name, spec in RAW_TABLES.items():
        # The files also hold the parser's column of malformed records. Readers don't
        # see it, and in a table that stays it is NULL throughout.
        loaded = layer.write(version, name, parse_records(csv_records(spark, f"{source_dir.rstrip('/')}/{name}.csv"), spec))
        written = spark.read.schema("malformed string").parquet(layer.folder(version, name))
        if not written.where(F.col("malformed").isNotNull()).isEmpty():
            loaded = layer.write(version, name, spark.createDataFrame([], spec.schema))
        reports.append(_columns_loaded(name, loaded))
    layer.publish(version)
    return union_all(reports)


def _columns_loaded(name: str, loaded: DataFrame) -> DataFrame:
    fields = loaded.schema.fields
    figures = loaded.agg(F.count("*").alias("rows"), *[x for i, f in enumerate(fields) for x in (
        F.count(f.name).alias(f"present{i}"),
        (F.coalesce(F.sum(F.length(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType)
         else F.lit(None).cast("long")).alias(f"characters{i}"))])
    return figures.select(F.inline(F.array(*[F.struct(
        F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(sql_type(f.dataType)).alias("data_type"),
        F.col("rows").alias("loaded_rows"), F.col(f"present{i}").alias("present_rows"),
        F.col(f"characters{i}").alias("text_characters")) for i, f in enumerate(fields)])))

"""Helpers shared by the corpus operators: saved tables, unused column names, links to components."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor repeats no earlier step."""
    path = f"{checkpoint_root(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(wanted: str, taken: Iterable[str]) -> str:
    """``wanted``, with underscores in front until no column in ``taken`` has that name."""
    lowered = {c.lower() for c in taken}
    while wanted.lower() in lowered:
        wanted = "_" + wanted
    return wanted


def fold_of(key: Column, folds: int = 5) -> Column:
    """A row's fold: CRC-32 of its key as text, modulo ``folds``. A NULL key counts as empty text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b`` long): one row ``node``, ``root`` per linked node.

    ``root`` is the smallest node of the component. Large-star and small-star
    steps alternate: each hangs neighbours on a smaller node, so no task ever
    holds a component, and the number of rounds grows with the logarithm of
    the component's size. The state is saved after each round.
    """
    def star(edges: DataFrame, large: bool) -> DataFrame:
        ends = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if large else \
            edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = ends.join(least, "a")
        if large:
            moved = moved.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")) \
                .union(least.select("a", F.col("m").alias("b")))
        return moved.where(F.col("a") != F.col("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = saved(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    before = state(edges)
    while before[0]:
        edges = saved(star(star(edges, True), False), "links")
        now = state(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(edges.select(F.col("b"), F.col("b")).distinct())

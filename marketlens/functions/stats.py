"""Distributed rank and exact quantiles.

``rank() over (order by v desc)`` and exact percentiles both need a global
order. Spark evaluates an unpartitioned window in one task, and the exact
``percentile`` aggregate merges every distinct value of a group in one task,
so neither survives a table with billions of rows. Both helpers here use the
same plan instead:

1. count rows per group and distinct value (a partial aggregate, so a value
   that holds a third of all rows collapses to one row per map task before
   the shuffle);
2. range-partition the counts by group and value: the partitions are of about
   equal size, and a very large group is spread over many of them;
3. take running counts inside each group's part of a partition;
4. add the rows of the group's earlier partitions, from a table with at most
   one row more per group than there are partitions.

The results are exact: the partitions only decide which task sorts which value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import materialize, parallelism


def _positions(counts: DataFrame, groups: list[str], order: list[Column], buckets: int | None) -> DataFrame:
    """``counts`` (a row per group and value, ``_n`` rows each) with ``_start`` and ``_count``.

    ``_start`` is the number of the group's rows that come before the value in
    ``order``, ``_count`` the number of all its rows.
    """
    buckets = max(2, buckets or parallelism(counts.sparkSession))
    # Kept, because both uses below must see the same partitions.
    placed = materialize(counts.repartitionByRange(buckets, *groups, *order).withColumn("_b", F.spark_partition_id()))
    part = [*groups, "_b"]
    inside = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy(*part).agg(F.sum("_n").alias("_bn")).select(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(part)],
        F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_off"), F.sum("_bn").over(group).alias("_count"))
    same = [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(part)]
    return placed.withColumn("_before", F.coalesce(F.sum("_n").over(inside), F.lit(0))) \
        .join(offsets, same).withColumn("_start", F.col("_off") + F.col("_before")) \
        .drop("_b", "_before", "_off", *[f"_o{i}" for i in range(len(part))])


def desc_rank(df: DataFrame, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + number of rows with a strictly greater ``value``.

    NULL counts as the greatest value and ties share a rank, leaving gaps:
    the same numbers as ``rank() over (order by value desc nulls first)``,
    without moving all rows into one partition.
    """
    return desc_ranks(df, {value: out}, buckets)


def desc_ranks(df: DataFrame, ranks: dict[str, str], buckets: int | None = None) -> DataFrame:
    """``desc_rank`` for several value columns at once (value column → rank column).

    All ranks come from one table of value counts, in which each row fills the
    column of its own rank only. The input is read for the counts and for the
    join back, so it is materialized once first. The sort is spread over
    ``buckets`` tasks (default: the shuffle parallelism).
    """
    df = materialize(df)
    held = [f"_v{i}" for i in range(len(ranks))]
    of_rank = lambda i: F.struct(F.lit(i).alias("_rank"), *[
        (F.col(v) if i == j else F.lit(None).cast(df.schema[v].dataType)).alias(h) for j, (v, h) in enumerate(zip(ranks, held))])
    counts = df.select(F.inline(F.array(*[of_rank(i) for i in range(len(ranks))]))) \
        .groupBy("_rank", *held).agg(F.count(F.lit(1)).alias("_n"))
    placed = _positions(counts, ["_rank"], [F.col(h).desc_nulls_first() for h in held], buckets)
    out = df
    for i, (value, name) in enumerate(ranks.items()):
        own = placed.where(F.col("_rank") == i).select(F.col(held[i]).alias("_value"), (F.col("_start") + 1).cast("int").alias(name))
        out = out.join(own, out[value].eqNullSafe(F.col("_value"))).drop("_value")
    return out


def exact_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Exact quantiles of ``value`` per group, without holding any group's values in one task.

    The quantile q sits at 0-based position q * (n - 1) of the group's sorted
    non-NULL values; between two ranks it is interpolated linearly (the rule
    of pandas and of the SQL ``percentile`` function). Returns one row per
    group with a non-NULL value: the group columns, ``_count`` and one column
    per name. ``buckets`` defaults to the shuffle parallelism.
    """
    g = list(groups) or ["_all"]
    if not groups:
        df = df.withColumn("_all", F.lit(0))
    counts = df.select(*g, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull()) \
        .groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_n"))
    placed = _positions(counts, g, [F.col("_v").asc()], buckets)
    position = [F.lit(float(q)) * (F.col("_count") - 1) for q in probs]
    at = lambda p: F.max(F.when((p >= F.col("_start")) & (p < F.col("_start") + F.col("_n")), F.col("_v")))
    picked = placed.groupBy(*g).agg(
        F.max("_count").alias("_count"),
        *[at(f(p)).alias(f"_{side}{i}") for i, p in enumerate(position) for side, f in (("low", F.floor), ("high", F.ceil))])
    between = [F.col(f"_low{i}") + (F.col(f"_high{i}") - F.col(f"_low{i}")) * (p - F.floor(p)) for i, p in enumerate(position)]
    out = picked.select(*g, "_count", *[b.alias(name) for b, name in zip(between, names)])
    return out if groups else out.drop("_all")

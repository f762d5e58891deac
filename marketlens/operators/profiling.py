"""Profiling of any table: shapes, column statistics, duplicates, fan-out and
relationship cardinality.

Every profile is a distributed aggregate. Per-column profiles scan each
table once; quantiles use the distributed exact plan of
``functions.stats``; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.exprs import count_pct
from ..functions.stats import exact_quantiles
from ..schema import ORDER_TIMES, RAW_RELATIONSHIPS, RAW_TABLES, Relationship, sql_type
from .quality import shared_review_id_keys, union_all

# log2 of the register count of the distinct-count sketches: 2^14 registers
# give a relative standard error of about 0.8%.
HLL_LG_K = 14

# Types the sketch hashes directly; other values are hashed through their
# text form, which is one-to-one for dates, timestamps and decimals.
_SKETCH_TYPES = (T.IntegerType, T.LongType)


def table_overview(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and columns of every table."""
    return union_all([
        df.agg(F.count(F.lit(1)).cast("long").alias("rows"))
        .select(F.lit(name).alias("dataset"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))
        for name, df in tables.items()
    ])


def preview_rows(df: DataFrame, key: str | Sequence[str], n: int = 5) -> DataFrame:
    """The n rows with the smallest key, a repeatable preview (a top-k, not a sort)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.orderBy(*[F.asc(k) for k in keys]).limit(n)


def approx_distinct(df: DataFrame, c: str) -> "F.Column":
    """Estimated distinct non-NULL values of a column, from a HyperLogLog sketch.

    The sketch is one fixed-size binary buffer per task, merged across tasks,
    so the cost stays a single pass whatever the number of distinct values.
    (The built-in ``approx_count_distinct`` keeps its registers as separate
    buffer fields, and at this precision compiling the aggregate for a wide
    table costs more than the scan.)
    """
    field = df.schema[c]
    # The sketch skips empty strings, so texts get a character in front.
    v = F.col(c) if isinstance(field.dataType, _SKETCH_TYPES) else F.concat(F.lit("="), F.col(c).cast("string"))
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(v, HLL_LG_K)), F.lit(0))


def _column_profile(name: str, df: DataFrame, approx: bool) -> DataFrame:
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(c).alias(f"_nn{i}"))
        if approx:
            aggs.append(approx_distinct(df, c).alias(f"_d{i}"))
        else:
            aggs.append(F.count_distinct(c).alias(f"_d{i}"))
    row = df.agg(*aggs)
    types = dict((f.name, sql_type(f.dataType)) for f in df.schema.fields)
    out_col = "approx_distinct_count" if approx else "distinct_count"
    out_type = "double" if approx else "long"
    return row.select(F.inline(F.array(*[
        F.struct(
            F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
            F.lit(types[c]).alias("data_type"),
            F.col(f"_nn{i}").cast("long").alias("non_null_count"),
            (F.col("_rows") - F.col(f"_nn{i}")).cast("long").alias("null_count"),
            F.col(f"_d{i}").cast(out_type).alias(out_col),
        )
        for i, c in enumerate(cols)
    ])))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: type, non-NULL and NULL counts, exact distinct non-NULL values."""
    return union_all([_column_profile(n, df, approx=False) for n, df in tables.items()])


def approx_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """As ``column_profile`` but with HyperLogLog distinct counts (about 1% error)."""
    return union_all([_column_profile(n, df, approx=True) for n, df in tables.items()])


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.DecimalType,
                                       T.DoubleType, T.FloatType))]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("p25", "p50", "p75")


def describe_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max of every numeric column.

    Moments come from one aggregate per table (a row even for an empty
    table); quartiles from the distributed exact quantile plan over the
    long form (table, column, value).
    """
    moments, longs = [], []
    for name, df in tables.items():
        cols = _numeric_columns(df)
        if not cols:
            continue
        aggs = []
        for i, c in enumerate(cols):
            v = F.col(c)
            aggs += [F.count(v).alias(f"_n{i}"),
                     F.try_divide(F.sum(v).cast("double"), F.count(v).cast("double")).alias(f"_mean{i}"),
                     F.stddev_samp(v.cast("double")).alias(f"_std{i}"),
                     F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
        row = df.agg(*aggs)
        moments.append(row.select(F.inline(F.array(*[
            F.struct(
                F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                F.col(f"_n{i}").cast("long").alias("count"),
                F.col(f"_mean{i}").cast("double").alias("mean"),
                F.col(f"_std{i}").cast("double").alias("std"),
                F.col(f"_min{i}").cast("double").alias("min"),
                F.col(f"_max{i}").cast("double").alias("max"),
            )
            for i, c in enumerate(cols)
        ]))))
        longs.append(df.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("double").alias("value"))
            for c in cols
        ]))))
    stats = union_all(moments)
    quart = exact_quantiles(union_all(longs), ["table_name", "column_name"], "value",
                            QUARTILES, QUARTILE_NAMES).drop("_count")
    joined = stats.join(quart, ["table_name", "column_name"], "left")
    return joined.select("table_name", "column_name", "count", "mean", "std", "min",
                         *QUARTILE_NAMES, "max")


def describe_categorical(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per text column: non-NULL count, distinct values, the most frequent value and its count.

    A tie for most frequent goes to the greatest value.
    """
    longs = []
    for name, df in tables.items():
        cols = _string_columns(df)
        if cols:
            longs.append(df.select(F.inline(F.array(*[
                F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(c).alias("value"))
                for c in cols
            ]))))
    per_value = union_all(longs).groupBy("table_name", "column_name", "value") \
        .agg(F.count(F.lit(1)).alias("_n"))
    # A column of an empty table has no value rows; this one keeps it in the result.
    listed = union_all([df.sparkSession.range(1).select(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                                        F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("_n"))
                        for name, df in tables.items() for c in _string_columns(df)])
    per_value = per_value.unionByName(listed)
    present = F.col("value").isNotNull()
    per_col = per_value.groupBy("table_name", "column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0)).cast("long").alias("count"),
        F.count_if(present).cast("long").alias("unique"),
        F.max(F.when(present, F.struct("_n", "value"))).alias("_top"),
    )
    return per_col.select("table_name", "column_name", "count", "unique",
                          F.col("_top.value").alias("top"), F.col("_top._n").cast("long").alias("freq"))


def duplicate_row_count(tables: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Surplus rows over all columns (NULLs equal) and over the table's key (NULL without a key)."""
    frames = []
    for name, df in tables.items():
        key = keys.get(name) or ()
        aggs = [F.count(F.lit(1)).alias("_rows"),
                F.count_distinct(F.struct(*df.columns)).alias("_distinct")]
        if key:
            aggs.append(F.count_distinct(F.struct(*key)).alias("_keys"))
        row = df.agg(*aggs)
        key_dups = (F.col("_rows") - F.col("_keys")) if key else F.lit(None)
        frames.append(row.select(
            F.lit(name).alias("table_name"),
            (F.col("_rows") - F.col("_distinct")).cast("long").alias("full_row_duplicates"),
            key_dups.cast("long").alias("key_duplicates"),
        ))
    return union_all(frames)


def fanout_histogram(df: DataFrame, key: str, value: str, measure: str) -> DataFrame:
    """For each n, how many keys have exactly n distinct values, and their percent of all keys."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key) \
        .agg(F.count_distinct(value).alias("n"))
    hist = per_key.groupBy("n").agg(F.count(F.lit(1)).alias("keys"))
    total = F.sum("keys").over(Window.partitionBy())
    return hist.select(F.lit(measure).alias("measure"), F.col("n").cast("long").alias("n"),
                       F.col("keys").cast("long").alias("keys"), count_pct(F.col("keys"), total).alias("percent"))


def fanout_distribution(customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Records per person and orders per review id."""
    return fanout_histogram(customers, "customer_unique_id", "customer_id", "records_per_person") \
        .unionByName(fanout_histogram(reviews, "review_id", "order_id", "orders_per_review"))


def temporal_coverage(frames: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Earliest and latest value of each listed timestamp column, one scan per table."""
    out = []
    for df, cols in frames:
        row = df.agg(*[x for i, c in enumerate(cols)
                       for x in (F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"))])
        out.append(row.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_lo{i}").alias("min_value"),
                     F.col(f"_hi{i}").alias("max_value"))
            for i, c in enumerate(cols)
        ]))))
    return union_all(out)


def order_review_coverage(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    return temporal_coverage([(orders, ORDER_TIMES),
                              (reviews, ("review_creation_date", "review_answer_timestamp"))])


def missing_delivery_by_status(orders: DataFrame) -> DataFrame:
    """Orders without a customer delivery date per non-NULL status; zero counts kept."""
    return orders.where(F.col("order_status").isNotNull()).groupBy("order_status").agg(
        F.count_if(F.col("order_delivered_customer_date").isNull()).cast("long").alias("missing_delivered_date"))


def shared_review_sample(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows, by review and order id, of reviews shared between orders."""
    ids = shared_review_id_keys(reviews).select("review_id")
    rows = reviews.join(ids, "review_id", "left_semi").select(
        "review_id", "order_id", "review_score", "review_creation_date", "review_answer_timestamp")
    return rows.orderBy("review_id", "order_id").limit(n)


def shared_review_consistency(reviews: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """For shared review ids: histograms of distinct scores and of distinct people."""
    ids = shared_review_id_keys(reviews).select("review_id")
    rows = reviews.join(ids, "review_id", "left_semi").select("review_id", "order_id", "review_score")
    people = orders.select("order_id", "customer_id") \
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner") \
        .select("order_id", "customer_unique_id")
    with_people = rows.join(people, "order_id", "left")
    per_id = with_people.groupBy("review_id").agg(
        F.count_distinct("review_score").alias("review_score"),
        F.count_distinct("customer_unique_id").alias("customer_unique_id"),
    )
    long = per_id.select(F.inline(F.array(
        F.struct(F.lit("review_score").alias("attribute"), F.col("review_score").alias("distinct_values")),
        F.struct(F.lit("customer_unique_id").alias("attribute"),
                 F.col("customer_unique_id").alias("distinct_values")),
    )))
    return long.groupBy("attribute", "distinct_values").agg(F.count(F.lit(1)).cast("long").alias("review_ids")) \
        .select("attribute", F.col("distinct_values").cast("long").alias("distinct_values"), "review_ids")


def relationship_profile(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row: NULL child keys, orphan rows, parents with no / any / one / many children, maximum.

    Children are counted per key (a partial aggregate), then fully outer
    joined to the parent rows, and one aggregate reads every measure.
    """
    per_key = child.groupBy(F.col(key).alias("_ck")).agg(F.count(F.lit(1)).alias("_n"))
    parents = parent.select(F.col(key).alias("_pk"), F.lit(True).alias("_p"))
    j = per_key.join(parents, per_key["_ck"] == parents["_pk"], "full_outer")
    child_side = F.col("_n").isNotNull()
    parent_side = F.col("_p").isNotNull()
    kids = F.coalesce(F.col("_n"), F.lit(0))
    return j.agg(
        F.coalesce(F.sum(F.when(child_side & F.col("_ck").isNull(), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(child_side & F.col("_ck").isNotNull() & ~parent_side, F.col("_n"))),
                   F.lit(0)).alias("orphan_rows"),
        F.count_if(parent_side & (kids == 0)).alias("parents_without_children"),
        F.count_if(parent_side & (kids > 0)).alias("parents_with_children"),
        F.count_if(parent_side & (kids == 1)).alias("parents_with_one"),
        F.count_if(parent_side & (kids >= 2)).alias("parents_with_many"),
        F.coalesce(F.max(F.when(parent_side, kids)), F.lit(0)).alias("max_children"),
    )


def relationship_cardinality(tables: Mapping[str, DataFrame],
                             rels: Sequence[Relationship] = RAW_RELATIONSHIPS) -> DataFrame:
    cols = ["null_keys", "orphan_rows", "parents_without_children", "parents_with_children",
            "parents_with_one", "parents_with_many", "max_children"]
    return union_all([
        relationship_profile(tables[r.child], tables[r.parent], r.key)
        .select(F.lit(r.name).alias("relationship"), *[F.col(c).cast("long").alias(c) for c in cols])
        for r in rels
    ])


def raw_keys() -> dict[str, tuple[str, ...]]:
    return {n: s.key for n, s in RAW_TABLES.items()}

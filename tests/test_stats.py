"""The distributed rank and quantile plans against brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions import stats
from marketlens.functions.stats import desc_ranks, exact_quantiles


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # Many ties (a tenth of the rows share one value) and some NULLs.
        v = None if i % 97 == 0 else (5.0 if i % 10 == 0 else float(rng.randint(0, 400)))
        rows.append((f"k{i}", ["a", "b", "c"][i % 3], v, rng.randint(0, 3)))
    return spark.createDataFrame(rows, "key string, grp string, v double, w int")


def test_bucketed_rank_equals_window_rank(spark, values):
    got = desc_ranks(values, {"v": "rv", "w": "rw"}, buckets=7)
    want = values.select("*",
                         F.rank().over(Window.orderBy(F.col("v").desc_nulls_first())).alias("rv"),
                         F.rank().over(Window.orderBy(F.col("w").desc_nulls_first())).alias("rw"))
    g = {r["key"]: (r["rv"], r["rw"]) for r in got.collect()}
    w = {r["key"]: (r["rv"], r["rw"]) for r in want.collect()}
    assert g == w


def test_single_task_rank_path_agrees(spark, values):
    small = desc_ranks(values, {"v": "rv"})
    big = desc_ranks(values, {"v": "rv"}, buckets=5)
    assert sorted((r["key"], r["rv"]) for r in small.collect()) == \
        sorted((r["key"], r["rv"]) for r in big.collect())


def _pandas_quantiles(pdf, probs):
    out = {}
    for g, part in pdf.dropna(subset=["v"]).groupby("grp"):
        out[g] = [part["v"].quantile(q, interpolation="linear") for q in probs]
    return out


def test_quantiles_match_pandas(spark, values):
    probs = (0.1, 0.25, 0.5, 0.75, 0.99)
    names = [f"q{i}" for i in range(len(probs))]
    got = exact_quantiles(values, ["grp"], "v", probs, names, buckets=6)
    want = _pandas_quantiles(values.toPandas(), probs)
    rows = {r["grp"]: [r[n] for n in names] for r in got.collect()}
    assert set(rows) == set(want)
    for g in want:
        assert rows[g] == pytest.approx(want[g])


def test_quantiles_do_not_depend_on_the_buckets(spark, values):
    probs, names = (0.25, 0.5, 0.75), ("a", "b", "c")
    fast = exact_quantiles(values, ["grp"], "v", probs, names, buckets=1)
    slow = exact_quantiles(values, ["grp"], "v", probs, names, buckets=4)
    f = {r["grp"]: (r["_count"], r["a"], r["b"], r["c"]) for r in fast.collect()}
    s = {r["grp"]: (r["_count"], r["a"], r["b"], r["c"]) for r in slow.collect()}
    assert f.keys() == s.keys()
    for k in f:
        assert f[k] == pytest.approx(s[k])


def test_quantiles_of_a_single_value_and_no_group(spark):
    df = spark.createDataFrame(pd.DataFrame({"v": [3.0]}))
    r = exact_quantiles(df, [], "v", (0.25, 0.5), ("a", "b"), buckets=2).first()
    assert (r["_count"], r["a"], r["b"]) == (1, 3.0, 3.0)


def test_a_hot_group_is_spread_over_many_tasks(spark, monkeypatch):
    kept, materialize = [], stats.materialize
    monkeypatch.setattr(stats, "materialize", lambda df: kept.append(materialize(df)) or kept[-1])
    df = spark.range(8000).select(F.when(F.col("id") % 10 == 0, "small").otherwise("hot").alias("grp"), F.col("id").alias("v"))
    got = {r["grp"]: r["m"] for r in exact_quantiles(df, ["grp"], "v", [0.5], ["m"], buckets=8).collect()}
    assert got == {"small": 3995.0, "hot": 4000.0}
    sizes = [r["count"] for r in kept[0].where("grp = 'hot'").groupBy("_b").count().collect()]
    assert len(sizes) >= 6 and max(sizes) < 8000 / 3

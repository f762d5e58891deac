"""Empty strings, empty tables and unreadable snapshots."""

import os

import pytest

from marketlens.operators.profiling import approx_distinct, describe_categorical
from marketlens.streaming.metrics import _previous_snapshot


def test_empty_strings_are_values(spark):
    df = spark.createDataFrame([("",), ("a",), (None,), ("",)], "v string")
    assert df.agg(approx_distinct(df, "v")).first()[0] == 2


def test_empty_table_keeps_its_columns(spark):
    full = spark.createDataFrame([("x", 1), ("x", 2), ("", 3)], "a string, n int")
    got = {(r.table_name, r.column_name): (r["count"], r["unique"], r["top"], r["freq"])
           for r in describe_categorical({"full": full, "none": full.limit(0)}).collect()}
    assert got == {("full", "a"): (3, 2, "x", 2), ("none", "a"): (0, 0, None, None)}


def test_unreadable_snapshot_fails_the_batch(spark, scratch):
    assert _previous_snapshot(spark, scratch + "/none", 3) is None
    os.makedirs(scratch + "/batch=2")
    with open(scratch + "/batch=2/part-0.parquet", "w") as f:  # deliberately corrupted for the test
        f.write("no parquet")
    with pytest.raises(Exception):
        _previous_snapshot(spark, scratch, 3)

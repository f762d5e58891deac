"""Whole CSV sources: line breaks across blocks of a file, NULL and empty texts, and one bad value."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.plans.csv_load import csv_source_load
from marketlens.schema import RAW_REVIEWS, RAW_SELLERS, RAW_TABLES
from marketlens.sources.csv import _placed_lines, csv_records, parse_records

# Made-up review texts with everything that a careless reader would trip over.
MESSAGES = ['plain', '', None, ' padded ', 'two\nlines', '"quoted"', 'a,b', 'last\n', '\nfirst', 'é😀', 'x\n\n"\n,"\ny', 'a\r\nb', '"\n']


def _written(rows, header, end="\n"):
    """CSV text with NULL as nothing and an empty text as two quotes."""
    def field(v):
        if v is None:
            return ""
        v = str(v)
        return '"' + v.replace('"', '""') + '"' if v == "" or any(c in v for c in ',"\n\r') else v
    return "".join(",".join(map(field, r)) + end for r in [header, *rows])


def _review(i, message):
    return (f"r{i}", f"o{i}", i % 5 + 1, None, message, "2020-01-02 00:00:00", "2020-01-03 04:05:06")


@pytest.mark.parametrize("block, end", [(64, "\n"), (1000, "\n"), (1 << 27, "\n"), (300, "\r\n")])
def test_line_breaks_across_blocks(spark, scratch, block, end):
    rows = [_review(i, MESSAGES[i * 7 % len(MESSAGES)]) for i in range(400)]
    for part in (0, 1):
        with open(os.path.join(scratch, f"part{part}.csv"), "w", newline="", encoding="utf-8") as f:
            f.write(_written(rows[part::2], [f"h{k}" for k in range(7)], end))
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        got = parse_records(csv_records(spark, scratch), RAW_REVIEWS).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert all(r.malformed is None for r in got)
    found = {r.review_id: (r.order_id, r.review_score, r.review_comment_title, r.review_comment_message) for r in got}
    assert len(got) == 400 and found == {r[0]: r[1:5] for r in rows}


def test_lines_without_breaks_stay_where_they_are(spark, scratch):
    header = "a,b\n"
    for name in ("plain", "broken"):
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8") as f:
            # Made-up rows; one of them repeats the header's text.
            f.write(header + "".join(f"{name}{i},x\n" for i in range(50)) + header + ('"two\nlines",x\n' if name == "broken" else ""))
    lines = spark.read.text(scratch).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.col("value").rlike('^[^"]*"[^"]*$').cast("int").alias("odd"))
    moved = _placed_lines(lines).where("not plain")
    assert {r["value"] for r in moved.where("file like '%plain.csv'").collect()} == {header.strip()}
    records = csv_records(spark, scratch)
    assert sorted(r.record for r in records.collect()) == sorted(
        [f"{name}{i},x" for name in ("plain", "broken") for i in range(50)] + [header.strip()] * 2 + ['"two\nlines",x'])
    assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()


def test_one_bad_value_keeps_its_source_out(spark, scratch):
    values = {"string": "x", "int": "7", "decimal(12,2)": "1.50", "decimal(12,3)": "1.5", "decimal(12,8)": "-8.25",
              "timestamp_ntz": "2020-01-02 03:04:05"}
    for name, spec in RAW_TABLES.items():
        row = [values[f.dataType.simpleString()] for f in spec.schema.fields]
        rows = [row, row]
        if name == "raw_sellers":
            rows = [row, ["s", "12x", "c", "ST"]]
        if name == "raw_payments":
            rows = [row, row[:-1]]
        with open(os.path.join(scratch, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(_written(rows, ["any name"] * len(row)))
    report = csv_source_load(spark, scratch, os.path.join(scratch, "out")).collect()
    assert len(report) == sum(len(s.columns) for s in RAW_TABLES.values())
    assert {r.table_name for r in report if r.loaded_rows == 0} == {"raw_sellers", "raw_payments"}
    assert all(r.loaded_rows in (0, 2) and r.present_rows == r.loaded_rows for r in report)
    assert all((r.text_characters == r.loaded_rows) if r.data_type == "string" else r.text_characters is None for r in report)
    assert spark.table("source.raw_order_items").first().price == Decimal("1.50")
    assert spark.table("source.raw_sellers").schema == RAW_SELLERS.schema

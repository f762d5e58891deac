"""The write gate counts every key, NULL and length violation."""

from __future__ import annotations

from marketlens.operators.quality import constraint_violations
from marketlens.schema import RAW_SELLERS


def test_gate_counts_violations(spark):
    # Made-up sellers: one id three times, a missing id and a state that is too long.
    rows = [("s1", 1, "recife", "PE"), ("s1", 1, "recife", "PE"), ("s1", 2, None, None), (None, 3, "rio", "RJ"),
            ("s2", 4, "rio", "RIO")]
    result = constraint_violations(spark.createDataFrame(rows, RAW_SELLERS.schema), RAW_SELLERS).collect()
    broken = {r["constraint_name"]: r["violations"] for r in result if not r["passed"]}
    assert broken == {"primary_key": 2, "not_null:seller_id": 1, "max_length:seller_state": 1}
    assert all(r["violations"] == 0 for r in result if r["passed"])

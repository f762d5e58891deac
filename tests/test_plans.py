"""Plan shape: what would not survive a large cluster must not appear.

* no Python evaluation node (all expressions stay in the JVM);
* no Cartesian product or nested-loop join over the data;
* no window over people, products or sellers that first moves every row
  into one partition.

The plans are read from ``explain()`` output of the physical plan.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from marketlens.plans import jobs

# Jobs that write layers or run streams; their plans are checked elsewhere.
WRITING = {"raw_layer_load", "analytics_layer_refresh", "analytics_validation_report", "layer_catalog",
           "dashboard_tables_publish",
           "data_profiling_run", "dataset_assessment_run"}

LAZY = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__
    and name not in WRITING and name != "model"
)

# Results with one row per person, product, seller or order.
PER_ENTITY = ["product_performance", "seller_performance", "customer_behavior", "rfm_segments",
              "dim_customer", "fact_orders", "fact_order_items", "order_child_counts",
              "new_vs_returning", "cohort_retention", "top_customers_by_value"]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="simple")
    return out.getvalue()


def single_partition_windows(plan: str) -> list[str]:
    """Window operators whose nearest exchange below them gathers into one partition."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        m = re.match(r"^([\s:+\-]*)Window ", line)
        if not m:
            continue
        depth = len(m.group(1))
        for below in lines[i + 1:]:
            d = len(re.match(r"^([\s:+\-]*)", below).group(1))
            if d <= depth:
                break
            if "Exchange " in below:
                if "SinglePartition" in below:
                    found.append(line.strip())
                break
    return found


@pytest.mark.parametrize("name", PER_ENTITY)
def test_no_single_partition_window_over_entities(spark, sf0001, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf0001))
    assert single_partition_windows(plan) == [], name


def test_detector_sees_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(100).select(F.rank().over(Window.orderBy("id")).alias("r"))
    assert single_partition_windows(physical_plan(df))

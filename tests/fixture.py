"""A small hand-computed marketplace snapshot written as Parquet raw tables.

Every item has seller s1. Product p1 translates to 'alpha', p2 has a
category without translation, p3 has no category. The expected figures in
the tests were worked out by hand from these rows.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import SparkSession

from marketlens.schema import RAW_TABLES


def ts(s: str | None):
    if s is None:
        return None
    fmt = "%Y-%m-%d %H:%M" if " " in s else "%Y-%m-%d"
    return dt.datetime.strptime(s, fmt)


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


# (order, customer, person, zip, city, state, status, purchase, approved, carrier, delivered, items)
ORDERS = [
    ("o1", "c1", "u1", 100, "a", "SP", "delivered", "2016-01-10 23:00", "2016-01-12", "2016-01-11", "2016-01-15",
     [("p1", 100, 10), ("p1", 100, 10)]),
    ("o2", "c2", "u1", 200, "b", "RJ", "delivered", "2018-03-05", None, "2018-03-08", "2018-03-07", [("p2", 50, 5)]),
    ("o3", "c3", "u1", 100, "a", "SP", "delivered", "2018-01-20", None, None, None, [("p3", 50, 5)]),
    ("o4", "c4", "u2", 400, None, "MG", "canceled", "2018-02-01", None, None, None, [("p1", 30, 3)]),
    ("o5", "c5", "u2", 300, "d", "MG", "delivered", "2016-01-15", None, None, None, [("p1", 20, None)]),
    ("o6", "c6", "u3", 500, "e", "BA", "delivered", "2018-03-31", None, None, None, []),
]


def write_fixture(spark: SparkSession, folder: str) -> str:
    customers, orders, items = [], [], []
    for o, c, u, z, city, st, status, p, a, cr, d, its in ORDERS:
        customers.append((c, u, z, city, st))
        orders.append((o, c, status, ts(p), ts(a), ts(cr), ts(d), None))
        for i, (prod, price, freight) in enumerate(its, start=1):
            items.append((o, i, prod, "s1", None, money(price), money(freight)))
    rows = {
        "raw_customers": customers,
        "raw_orders": orders,
        "raw_order_items": items,
        "raw_payments": [("o1", 1, "credit_card", 1, money(220)), ("o2", 1, "voucher", 0, money(0))],
        "raw_products": [("p1", "cat_a", None, None, None, None, None, None, None),
                         ("p2", "cat_untranslated", None, None, None, None, None, None, None),
                         ("p3", None, None, None, None, None, None, None, None)],
        "raw_sellers": [("s1", 1000, "sao paulo", "SP")],
        "raw_reviews": [("r1", "o1", 5, None, "", ts("2016-01-16"), ts("2016-01-17"))],
        "raw_geolocation": [(100, Decimal("-23.5"), Decimal("-46.6"), "a", "SP")],
        "raw_category_translation": [("cat_a", "alpha"), ("cat_unused", "   ")],
    }
    for name, spec in RAW_TABLES.items():
        spark.createDataFrame(rows[name], spec.schema).coalesce(1) \
            .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder

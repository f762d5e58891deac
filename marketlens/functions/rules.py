"""Order lifecycle rules.

An order normally moves purchase → approval → carrier pickup → customer
delivery. The assessment rules catch the four inversions below; the fact
flag uses only the two that compare with the carrier pickup. A rule is true
only when both times are present and strictly out of order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .exprs import strictly_before

PURCHASE = "order_purchase_timestamp"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"

# The four lifecycle rules: name, the time that should be earlier, the time
# that should be later. A rule is broken when the earlier time is strictly
# after the later one.
LIFECYCLE_RULES: tuple[tuple[str, str, str], ...] = (
    ("purchase_after_approval", PURCHASE, APPROVED),
    ("approval_after_carrier", APPROVED, CARRIER),
    ("carrier_after_delivery", CARRIER, DELIVERED),
    ("purchase_after_delivery", PURCHASE, DELIVERED),
)


def broken(rule: str) -> Column:
    """True when the named lifecycle rule is broken."""
    for name, earlier, later in LIFECYCLE_RULES:
        if name == rule:
            return strictly_before(later, earlier)
    raise KeyError(rule)


def rules_broken_count() -> Column:
    """Number of the four lifecycle rules an order breaks."""
    total = F.lit(0)
    for name, _, _ in LIFECYCLE_RULES:
        total = total + broken(name).cast("int")
    return total


def breaks_any_rule() -> Column:
    return rules_broken_count() > 0


def timeline_flag() -> Column:
    """The analytics fact flag: carrier before approval or delivery before carrier."""
    return strictly_before(CARRIER, APPROVED) | strictly_before(DELIVERED, CARRIER)


# Timeline checks of the raw layer: check name, table, the time that must not
# be strictly earlier, and the time it is compared with.
TIMELINE_CHECKS: tuple[tuple[str, str, str, str], ...] = (
    ("approval_before_purchase", "raw_orders", APPROVED, PURCHASE),
    ("carrier_before_purchase", "raw_orders", CARRIER, PURCHASE),
    ("customer_delivery_before_purchase", "raw_orders", DELIVERED, PURCHASE),
    ("customer_delivery_before_carrier", "raw_orders", DELIVERED, CARRIER),
    ("estimated_delivery_before_purchase", "raw_orders", ESTIMATED, PURCHASE),
    ("carrier_before_approval", "raw_orders", CARRIER, APPROVED),
    ("review_answer_before_creation", "raw_reviews", "review_answer_timestamp", "review_creation_date"),
)

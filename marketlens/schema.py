"""Table registry: schemas, keys, required columns, text limits and relationships.

The raw layer holds one table per source file, typed but not cleaned. The
analytics layer holds three dimensions and four facts built from it. Every
operator in the library reads its column names from here, and the load and
publish jobs use the keys, required columns and limits as their write gate.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STRING = T.StringType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(12, 2)
WEIGHT = T.DecimalType(12, 3)
COORD = T.DecimalType(12, 8)
BOOL = T.BooleanType()

# Text length limits of the raw layer: ids 50 characters, city and category
# names 100, order status and payment type 30, state codes 2.
ID_LIMIT = 50
NAME_LIMIT = 100
LABEL_LIMIT = 30
STATE_LIMIT = 2


@dataclass(frozen=True)
class TableSpec:
    """A table of either layer.

    ``key`` is the primary key (empty for a table without one), ``required``
    the columns that must not be NULL besides the key, ``limits`` the maximum
    character length of text columns.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    limits: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def not_null(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(self.key + self.required))


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_CUSTOMERS = TableSpec(
    "raw_customers",
    _struct(
        ("customer_id", STRING),
        ("customer_unique_id", STRING),
        ("customer_zip_code_prefix", INT),
        ("customer_city", STRING),
        ("customer_state", STRING),
    ),
    key=("customer_id",),
    required=("customer_unique_id",),
    limits={"customer_id": ID_LIMIT, "customer_unique_id": ID_LIMIT,
            "customer_city": NAME_LIMIT, "customer_state": STATE_LIMIT},
)

ORDER_TIMES = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)

RAW_ORDERS = TableSpec(
    "raw_orders",
    _struct(
        ("order_id", STRING),
        ("customer_id", STRING),
        ("order_status", STRING),
        *[(c, TS) for c in ORDER_TIMES],
    ),
    key=("order_id",),
    required=("customer_id",),
    limits={"order_id": ID_LIMIT, "customer_id": ID_LIMIT, "order_status": LABEL_LIMIT},
)

RAW_ORDER_ITEMS = TableSpec(
    "raw_order_items",
    _struct(
        ("order_id", STRING),
        ("order_item_id", INT),
        ("product_id", STRING),
        ("seller_id", STRING),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    key=("order_id", "order_item_id"),
    required=("product_id", "seller_id"),
    limits={"order_id": ID_LIMIT, "product_id": ID_LIMIT, "seller_id": ID_LIMIT},
)

RAW_PAYMENTS = TableSpec(
    "raw_payments",
    _struct(
        ("order_id", STRING),
        ("payment_sequential", INT),
        ("payment_type", STRING),
        ("payment_installments", INT),
        ("payment_value", MONEY),
    ),
    key=("order_id", "payment_sequential"),
    limits={"order_id": ID_LIMIT, "payment_type": LABEL_LIMIT},
)

PRODUCT_MEASURES = (
    ("product_name_length", INT),
    ("product_description_length", INT),
    ("product_photos_qty", INT),
    ("product_weight_g", WEIGHT),
    ("product_length_cm", MONEY),
    ("product_height_cm", MONEY),
    ("product_width_cm", MONEY),
)

RAW_PRODUCTS = TableSpec(
    "raw_products",
    _struct(("product_id", STRING), ("product_category_name", STRING), *PRODUCT_MEASURES),
    key=("product_id",),
    limits={"product_id": ID_LIMIT, "product_category_name": NAME_LIMIT},
)

RAW_SELLERS = TableSpec(
    "raw_sellers",
    _struct(
        ("seller_id", STRING),
        ("seller_zip_code_prefix", INT),
        ("seller_city", STRING),
        ("seller_state", STRING),
    ),
    key=("seller_id",),
    limits={"seller_id": ID_LIMIT, "seller_city": NAME_LIMIT, "seller_state": STATE_LIMIT},
)

RAW_REVIEWS = TableSpec(
    "raw_reviews",
    _struct(
        ("review_id", STRING),
        ("order_id", STRING),
        ("review_score", INT),
        ("review_comment_title", STRING),
        ("review_comment_message", STRING),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    key=("review_id", "order_id"),
    limits={"review_id": ID_LIMIT, "order_id": ID_LIMIT},
)

RAW_GEOLOCATION = TableSpec(
    "raw_geolocation",
    _struct(
        ("geolocation_zip_code_prefix", INT),
        ("geolocation_lat", COORD),
        ("geolocation_lng", COORD),
        ("geolocation_city", STRING),
        ("geolocation_state", STRING),
    ),
    limits={"geolocation_city": NAME_LIMIT, "geolocation_state": STATE_LIMIT},
)

RAW_CATEGORY_TRANSLATION = TableSpec(
    "raw_category_translation",
    _struct(("product_category_name", STRING), ("product_category_name_english", STRING)),
    key=("product_category_name",),
    limits={"product_category_name": NAME_LIMIT, "product_category_name_english": NAME_LIMIT},
)

RAW_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        RAW_CUSTOMERS, RAW_ORDERS, RAW_ORDER_ITEMS, RAW_PAYMENTS, RAW_PRODUCTS,
        RAW_SELLERS, RAW_REVIEWS, RAW_GEOLOCATION, RAW_CATEGORY_TRANSLATION,
    )
}

# Analytics layer -----------------------------------------------------------

DIM_CUSTOMER = TableSpec(
    "dim_customer",
    _struct(
        ("customer_unique_id", STRING),
        ("customer_zip_code_prefix", INT),
        ("customer_city", STRING),
        ("customer_state", STRING),
    ),
    key=("customer_unique_id",),
)

DIM_PRODUCT = TableSpec(
    "dim_product",
    _struct(
        ("product_id", STRING),
        ("product_category_name", STRING),
        ("product_category_name_english", STRING),
        *PRODUCT_MEASURES,
    ),
    key=("product_id",),
)

DIM_SELLER = TableSpec("dim_seller", RAW_SELLERS.schema, key=("seller_id",))

FACT_ORDERS = TableSpec(
    "fact_orders",
    _struct(
        ("order_id", STRING),
        ("customer_unique_id", STRING),
        ("order_status", STRING),
        *[(c, TS) for c in ORDER_TIMES],
        ("has_timeline_anomaly", BOOL),
    ),
    key=("order_id",),
    required=("customer_unique_id", "has_timeline_anomaly"),
)

FACT_ORDER_ITEMS = TableSpec(
    "fact_order_items",
    RAW_ORDER_ITEMS.schema,
    key=("order_id", "order_item_id"),
    required=("product_id", "seller_id"),
)

FACT_PAYMENTS = TableSpec(
    "fact_payments",
    _struct(*[(f.name, f.dataType) for f in RAW_PAYMENTS.schema.fields],
            ("has_installments_anomaly", BOOL)),
    key=("order_id", "payment_sequential"),
    required=("has_installments_anomaly",),
)

FACT_REVIEWS = TableSpec("fact_reviews", RAW_REVIEWS.schema, key=("review_id", "order_id"))

ANALYTICS_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, FACT_ORDERS,
              FACT_ORDER_ITEMS, FACT_PAYMENTS, FACT_REVIEWS)
}


@dataclass(frozen=True)
class Relationship:
    """A parent-child link by one key column, named 'child → parent'."""

    name: str
    child: str
    parent: str
    key: str


# The six parent-child relationships of the raw layer.
RAW_RELATIONSHIPS = (
    Relationship("orders → customers", "raw_orders", "raw_customers", "customer_id"),
    Relationship("order_items → orders", "raw_order_items", "raw_orders", "order_id"),
    Relationship("order_items → products", "raw_order_items", "raw_products", "product_id"),
    Relationship("order_items → sellers", "raw_order_items", "raw_sellers", "seller_id"),
    Relationship("payments → orders", "raw_payments", "raw_orders", "order_id"),
    Relationship("reviews → orders", "raw_reviews", "raw_orders", "order_id"),
)

# The same six links between the analytics tables.
ANALYTICS_RELATIONSHIPS = (
    Relationship("fact_orders → dim_customer", "fact_orders", "dim_customer", "customer_unique_id"),
    Relationship("fact_order_items → fact_orders", "fact_order_items", "fact_orders", "order_id"),
    Relationship("fact_order_items → dim_product", "fact_order_items", "dim_product", "product_id"),
    Relationship("fact_order_items → dim_seller", "fact_order_items", "dim_seller", "seller_id"),
    Relationship("fact_payments → fact_orders", "fact_payments", "fact_orders", "order_id"),
    Relationship("fact_reviews → fact_orders", "fact_reviews", "fact_orders", "order_id"),
)

# Row counts of the public marketplace dataset the model was designed on;
# used by the row-count check as its expected figures.
DOCUMENTED_ROW_COUNTS = {
    "raw_customers": 99441,
    "raw_orders": 99441,
    "raw_order_items": 112650,
    "raw_payments": 103886,
    "raw_products": 32951,
    "raw_sellers": 3095,
    "raw_reviews": 99224,
    "raw_geolocation": 1000163,
    "raw_category_translation": 71,
    "dim_customer": 96096,
    "dim_product": 32951,
    "dim_seller": 3095,
    "fact_orders": 99441,
    "fact_order_items": 112650,
    "fact_payments": 103886,
    "fact_reviews": 99224,
}

# Anomaly flag counts documented for that dataset.
DOCUMENTED_FLAG_COUNTS = {
    "timeline_anomaly_orders": 1382,
    "installments_anomaly_payments": 2,
}


def sql_type(dt: T.DataType) -> str:
    """Lower-case SQL type name, e.g. 'decimal(12,2)' or 'timestamp_ntz'."""
    return dt.simpleString().lower()


def ddl(schema: T.StructType) -> str:
    """The columns as SQL writes them in a table definition."""
    return ", ".join(f"`{f.name}` {sql_type(f.dataType)}" for f in schema.fields)

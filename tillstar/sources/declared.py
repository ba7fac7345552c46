"""Schemas and keys of the eight source tables that the shop exports.

Types are declared, not inferred, because surrogate keys hash values as strings: an inferred zip prefix
would lose its leading zero, and a price read as a double would be formatted as ``1.2E7``.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

EXPORT_DATE = "export_date"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_MONEY = DecimalType(18, 2)
_TIME = TimestampNTZType()


@dataclass(frozen=True)
class Source:
    """A source table. If ``dated``, every export is retained; otherwise only the latest full snapshot is."""

    name: str
    key: tuple[str, ...]
    dated: bool
    schema: StructType

    @property
    def raw_name(self) -> str:
        """The raw table name."""
        return f"raw_{self.name}"

    @property
    def landed_name(self) -> str:
        """The table name in the landing area, as derived from the CSV file names."""
        return self.name.upper()

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.schema.names if name not in self.key]

    @property
    def raw_schema(self) -> StructType:
        """The raw table schema, with the export date appended for dated sources."""
        date_fields = [StructField(EXPORT_DATE, DateType())] if self.dated else []
        return StructType([*self.schema.fields, *date_fields])


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CUSTOMERS = Source(
    "customers",
    key=("customer_id",),
    dated=False,
    schema=_build_schema(
        customer_id=_TEXT,
        customer_unique_id=_TEXT,
        customer_zip_code_prefix=_TEXT,
        customer_city=_TEXT,
        customer_state=_TEXT,
    ),
)
SELLERS = Source(
    "sellers",
    key=("seller_id",),
    dated=False,
    schema=_build_schema(
        seller_id=_TEXT,
        seller_zip_code_prefix=_TEXT,
        seller_city=_TEXT,
        seller_state=_TEXT,
    ),
)
PRODUCTS = Source(
    "products",
    key=("product_id",),
    dated=False,
    schema=_build_schema(
        product_id=_TEXT,
        product_category_name=_TEXT,
        product_name_lenght=_INT,
        product_description_lenght=_INT,
        product_photos_qty=_INT,
        product_weight_g=_INT,
        product_length_cm=_INT,
        product_height_cm=_INT,
        product_width_cm=_INT,
    ),
)
TRANSLATIONS = Source(
    "product_category_name_translation",
    key=("product_category_name",),
    dated=False,
    schema=_build_schema(
        product_category_name=_TEXT, product_category_name_english=_TEXT
    ),
)
ORDERS = Source(
    "orders",
    key=("order_id",),
    dated=True,
    schema=_build_schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        order_status=_TEXT,
        order_purchase_timestamp=_TIME,
        order_approved_at=_TIME,
        order_delivered_carrier_date=_TIME,
        order_delivered_customer_date=_TIME,
        order_estimated_delivery_date=_TIME,
    ),
)
ORDER_ITEMS = Source(
    "order_items",
    key=("order_id", "order_item_id"),
    dated=True,
    schema=_build_schema(
        order_id=_TEXT,
        order_item_id=_LONG,
        product_id=_TEXT,
        seller_id=_TEXT,
        shipping_limit_date=_TIME,
        price=_MONEY,
        freight_value=_MONEY,
    ),
)
PAYMENTS = Source(
    "order_payments",
    key=("order_id", "payment_sequential"),
    dated=True,
    schema=_build_schema(
        order_id=_TEXT,
        payment_sequential=_INT,
        payment_type=_TEXT,
        payment_installments=_INT,
        payment_value=_MONEY,
    ),
)
REVIEWS = Source(
    "order_reviews",
    key=("review_id", "order_id"),
    dated=True,
    schema=_build_schema(
        review_id=_TEXT,
        order_id=_TEXT,
        review_score=_INT,
        review_comment_title=_TEXT,
        review_comment_message=_TEXT,
        review_creation_date=_TIME,
        review_answer_timestamp=_TIME,
    ),
)

SOURCES = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    TRANSLATIONS,
    ORDERS,
    ORDER_ITEMS,
    PAYMENTS,
    REVIEWS,
)
DATED_SOURCES = tuple(source for source in SOURCES if source.dated)
LANDED_SOURCES = {source.landed_name: source for source in SOURCES}

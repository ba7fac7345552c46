"""The star schema: five dimensions and three fact tables, each with a surrogate key and data quality checks.

A surrogate key hashes all columns of its row, so a changed row gets a new key and the incremental tables
keep it alongside its earlier versions.

Note that ``customer_id`` has two meanings. In the raw tables, ``dim_orders`` and ``fact_order_items`` it
identifies an address record; in ``dim_customers`` it identifies the customer account. Join orders to the
customer dimensions on ``customer_id = customer_address_id``.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.keys import surrogate_key
from tillstar.operators.checks import Check, not_null, unique, unique_combination
from tillstar.operators.joins import salted_left_join
from tillstar.operators.skew import NO_HOT_KEYS, detect_hot_keys
from tillstar.operators.versions import UNSEEN, mark_unseen
from tillstar.session import written
from tillstar.sources.declared import (
    CUSTOMERS,
    EXPORT_DATE,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
    Source,
)
from tillstar.sources.raw import RawTables, get_export_columns
from tillstar.sources.tables import Table

# English names for categories missing from the source translation table.
MANUAL_TRANSLATIONS = {
    "portateis_cozinha_e_preparadores_de_alimentos": "portable kitchen appliances and food preparers",
    "pc_gamer": "pc_gamer",
}
ORDER_ITEM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)


@dataclass(frozen=True)
class Model:
    """Definition of a table in the star schema.

    ``derive`` builds its rows, with the surrogate ``key`` as the first column and the export date, if the raw rows
    have one, as the last. ``source_id`` is the column that traces a row back to the source system. Every table is
    checked for a unique, non-null key and for a unique combination of its other columns, excluding the ``borrowed``
    columns looked up from a ``joined`` dated source. ``unique`` and ``required`` list additional columns for
    uniqueness and not-null checks.
    """

    name: str
    source: Source
    derive: Callable[[RawTables], DataFrame]
    key: str
    source_id: str
    required: tuple[str, ...]
    unique: tuple[str, ...] = ()
    borrowed: tuple[str, ...] = ()
    joined: tuple[Source, ...] = ()

    @property
    def incremental(self) -> bool:
        """Whether loads append to the table instead of rebuilding it."""
        return self.source.dated

    @property
    def group(self) -> str:
        """The table name prefix: ``dim`` or ``fact``."""
        return self.name.partition("_")[0]

    def offered(
        self, raw: RawTables, table: Table | None = None, one_export: bool = False
    ) -> DataFrame:
        """Return an incremental model's candidate rows, flagging those to append to ``table`` as ``unseen``."""
        derived_df = self.derive(raw)
        date_col = (
            None if one_export or not get_export_columns(derived_df) else EXPORT_DATE
        )
        if (table and table.is_large) or (date_col and self.joined):
            # These loads read the rows more than once, so materialize them to avoid recomputing the join and hashes.
            derived_df = written(derived_df)
        # A hot surrogate key can only come from a hot order, so hot key detection can usually be skipped.
        hot_order_filters = [
            hot_orders.contain_row()
            for hot_orders in map(raw.hot_orders, (self.source, *self.joined))
            if hot_orders
        ]
        hot_keys = (
            detect_hot_keys(derived_df.filter(reduce(or_, hot_order_filters)), self.key)
            if hot_order_filters
            else NO_HOT_KEYS
        )
        existing_keys = table.keys_like(derived_df, self.key) if table else None
        return mark_unseen(
            derived_df,
            self.key,
            existing_keys,
            date_col,
            hot_keys,
            screen=table is not None,
        )

    def rows(self, raw: RawTables) -> DataFrame:
        """Return the rows the table would contain after loading all exports, without writing the table."""
        return (
            self.offered(raw).filter(UNSEEN).drop(UNSEEN, EXPORT_DATE)
            if self.incremental
            else self.derive(raw)
        )

    def checks(self, columns: Iterable[str]) -> list[Check]:
        """Return the model's data quality checks, given its table's columns."""
        return [
            *map(unique, (self.key, *self.unique)),
            *map(not_null, (self.key, *self.required)),
            unique_combination(
                *[name for name in columns if name not in (self.key, *self.borrowed)]
            ),
        ]


def translate_category(category_col: str, translation_col: str) -> Column:
    """Return the category's manual translation, falling back to ``translation_col``."""
    overrides = [
        F.when(F.col(category_col) == name, english_name)
        for name, english_name in MANUAL_TRANSLATIONS.items()
    ]
    return F.coalesce(*overrides, translation_col)


def _with_surrogate_key(df: DataFrame, key: str) -> DataFrame:
    hash_cols = [name for name in df.columns if name != EXPORT_DATE]
    return df.select(surrogate_key(*hash_cols).alias(key), "*")


def _select_with_export_date(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.select(*columns, *get_export_columns(df))


def _derive_customers(raw: RawTables) -> DataFrame:
    accounts_df = raw[CUSTOMERS].select("customer_unique_id", "customer_id")
    return _with_surrogate_key(
        accounts_df.toDF("customer_id", "customer_address_id"), "customer_sk"
    )


def _derive_addresses(raw: RawTables) -> DataFrame:
    addresses_df = (
        raw[CUSTOMERS].select(*CUSTOMERS.schema.names).drop("customer_unique_id")
    )
    return _with_surrogate_key(
        addresses_df.withColumnRenamed("customer_id", "customer_address_id"),
        "customer_address_sk",
    )


def _derive_sellers(raw: RawTables) -> DataFrame:
    return _with_surrogate_key(raw[SELLERS].select(*SELLERS.schema.names), "seller_sk")


def _derive_products(raw: RawTables) -> DataFrame:
    """Build the product rows. Keys hash the source translation, so editing manual translations never changes them."""
    category_col, translation_col = TRANSLATIONS.schema.names
    measure_cols = [name for name in PRODUCTS.values if name != category_col]
    return (
        raw[PRODUCTS]
        .filter(F.col(category_col).isNotNull())
        .join(raw[TRANSLATIONS], category_col, "left")
        .select(
            surrogate_key("product_id", translation_col, *measure_cols).alias(
                "product_sk"
            ),
            "product_id",
            translate_category(category_col, translation_col).alias(category_col),
            *[
                F.col(name).alias(name.replace("lenght", "length"))
                for name in measure_cols
            ],
        )
    )


def _derive_orders(raw: RawTables) -> DataFrame:
    return _with_surrogate_key(
        _select_with_export_date(raw[ORDERS], ORDERS.schema.names), "order_sk"
    )


def _lines(raw: RawTables) -> DataFrame:
    """Join order items to orders from the same export. Items that arrive before their order get a null customer."""
    order_customers_df = _select_with_export_date(
        raw[ORDERS], ["order_id", "customer_id"]
    )
    join_keys = ["order_id", *get_export_columns(order_customers_df)]
    items_df = salted_left_join(
        raw[ORDER_ITEMS],
        order_customers_df,
        join_keys,
        raw.hot_orders(ORDER_ITEMS),
        raw.hot_orders(ORDERS),
    )
    return _with_surrogate_key(
        _select_with_export_date(items_df, ORDER_ITEM_FACT_COLUMNS), "order_item_sk"
    )


def _derive_payments(raw: RawTables) -> DataFrame:
    return _with_surrogate_key(
        _select_with_export_date(raw[PAYMENTS], PAYMENTS.schema.names),
        "order_payment_sk",
    )


def _derive_reviews(raw: RawTables) -> DataFrame:
    non_comment_cols = [
        name for name in REVIEWS.schema.names if not name.startswith("review_comment_")
    ]
    return _with_surrogate_key(
        _select_with_export_date(raw[REVIEWS], non_comment_cols), "order_review_sk"
    )


DIM_CUSTOMERS = Model(
    "dim_customers",
    CUSTOMERS,
    _derive_customers,
    key="customer_sk",
    source_id="customer_address_id",
    required=("customer_id",),
)
DIM_CUSTOMER_ADDRESS = Model(
    "dim_customer_address",
    CUSTOMERS,
    _derive_addresses,
    key="customer_address_sk",
    source_id="customer_address_id",
    required=("customer_address_id",),
    unique=("customer_address_id",),
)
DIM_SELLER = Model(
    "dim_seller",
    SELLERS,
    _derive_sellers,
    key="seller_sk",
    source_id="seller_id",
    required=("seller_id",),
    unique=("seller_id",),
)
DIM_PRODUCTS = Model(
    "dim_products",
    PRODUCTS,
    _derive_products,
    key="product_sk",
    source_id="product_id",
    required=("product_id", "product_category_name"),
    unique=("product_id",),
)
DIM_ORDERS = Model(
    "dim_orders",
    ORDERS,
    _derive_orders,
    key="order_sk",
    source_id="order_id",
    required=("order_id",),
)
FACT_ORDER_ITEMS = Model(
    "fact_order_items",
    ORDER_ITEMS,
    _lines,
    key="order_item_sk",
    source_id="order_id",
    required=("order_id",),
    borrowed=("customer_id",),
    joined=(ORDERS,),
)
FACT_ORDER_PAYMENTS = Model(
    "fact_order_payments",
    PAYMENTS,
    _derive_payments,
    key="order_payment_sk",
    source_id="order_id",
    required=("order_id",),
)
FACT_ORDER_REVIEWS = Model(
    "fact_order_reviews",
    REVIEWS,
    _derive_reviews,
    key="order_review_sk",
    source_id="order_id",
    required=("review_id",),
)

MODELS = (
    DIM_CUSTOMERS,
    DIM_CUSTOMER_ADDRESS,
    DIM_SELLER,
    DIM_PRODUCTS,
    DIM_ORDERS,
    FACT_ORDER_ITEMS,
    FACT_ORDER_PAYMENTS,
    FACT_ORDER_REVIEWS,
)


def select_models(selection: str) -> list[Model]:
    """Return the models matching a comma-separated list of groups and table names, e.g. ``dim,fact_order_items``."""
    requested_names = {name.strip().lower() for name in selection.split(",")}
    unknown = requested_names - {
        name for model in MODELS for name in (model.name, model.group)
    }
    if unknown:
        raise ValueError(f"No such model or group: {', '.join(sorted(unknown))}")
    return [model for model in MODELS if requested_names & {model.name, model.group}]

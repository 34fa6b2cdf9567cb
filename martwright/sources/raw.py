"""The nine raw export tables: their declared schemas and how to read them.

Raw tables arrive as the CSV reader types them: ids and times are text, zip
prefixes are integers and measures are doubles.  ``lenght`` is the real
spelling of two product columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

RAW_SCHEMAS: dict[str, str] = {
    "customers_dataset": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
        "customer_city string, customer_state string"
    ),
    "geolocation_dataset": (
        "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
    "orders_dataset": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string"
    ),
    "order_items_dataset": (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    ),
    "order_payments_dataset": (
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double"
    ),
    "order_reviews_dataset": (
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "products_dataset": (
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "sellers_dataset": (
        "seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string"
    ),
    "product_category_name_translation": (
        "product_category_name string, product_category_name_english string"
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# tables exported beside the nine above, which staging and the star schema do not use
EXTRA_SCHEMAS = {
    "order_status_history": "order_id string, change_seq bigint, order_status string, changed_at string",
}

# where a raw table may be cut to be read in parts: hexadecimal ids by their first digit, zip prefixes by ten thousands.
# The category translation is small and has no such key.
_FIRST_DIGITS = list("123456789abcdef")
READ_RANGES: dict[str, tuple[str, list[str] | list[int]]] = {
    "customers_dataset": ("customer_id", _FIRST_DIGITS),
    "geolocation_dataset": ("geolocation_zip_code_prefix", list(range(10_000, 100_000, 10_000))),
    "orders_dataset": ("order_id", _FIRST_DIGITS),
    "order_items_dataset": ("order_id", _FIRST_DIGITS),
    "order_payments_dataset": ("order_id", _FIRST_DIGITS),
    "order_reviews_dataset": ("order_id", _FIRST_DIGITS),
    "products_dataset": ("product_id", _FIRST_DIGITS),
    "sellers_dataset": ("seller_id", _FIRST_DIGITS),
}

RawSource = Callable[[str], DataFrame]
"""A function from raw table name to its DataFrame."""


def parquet_folder(spark: SparkSession, folder: str) -> RawSource:
    """Raw tables stored as ``{folder}/{name}.parquet``.

    Columns are selected by name in the declared order, so Catalyst prunes the
    scan to what each job needs and pushes filters into the Parquet reader.
    """
    folder = folder.rstrip("/")

    def read(name: str) -> DataFrame:
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        if name in RAW_SCHEMAS:
            cols = [c.strip().split(" ")[0] for c in RAW_SCHEMAS[name].split(",")]
            df = df.select(*cols)
        return df

    return read

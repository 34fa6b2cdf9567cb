"""Staging: nine cleaned projections of the raw exports, row for row.

No staging step filters or de-duplicates; each keeps every raw row.  The small
differences in trimming between tables are deliberate and part of the
published behaviour (sellers and location points keep edge spaces in the city,
payments keep them in the type).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.columns import (
    cast_int_half_even,
    cast_money,
    cast_wall_clock,
    fill_null,
    normalize_case,
    pad_zip,
    title_case,
    trim_spaces,
)
from martwright.sources.raw import RawSource, parquet_folder

NO_COMMENT = "No Comment"
UNKNOWN = "unknown"


def clean_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "customer_id",
        "customer_unique_id",
        pad_zip("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        title_case(trim_spaces("customer_city")).alias("customer_city"),
        normalize_case("customer_state", upper=True, trim=True).alias("customer_state"),
    )


def clean_geolocation(raw: DataFrame) -> DataFrame:
    return raw.select(
        pad_zip("geolocation_zip_code_prefix").alias("geolocation_zip_code_prefix"),
        "geolocation_lat",
        "geolocation_lng",
        title_case("geolocation_city").alias("geolocation_city"),
        normalize_case("geolocation_state", upper=True, trim=False).alias("geolocation_state"),
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "seller_id",
        pad_zip("seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        title_case("seller_city").alias("seller_city"),
        normalize_case("seller_state", upper=True, trim=True).alias("seller_state"),
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        "customer_id",
        normalize_case("order_status", upper=False, trim=True).alias("order_status"),
        cast_wall_clock("order_purchase_timestamp").alias("order_purchase_ts"),
        cast_wall_clock("order_approved_at").alias("order_approved_ts"),
        cast_wall_clock("order_delivered_carrier_date").alias("order_delivered_carrier_ts"),
        cast_wall_clock("order_delivered_customer_date").alias("order_delivered_customer_ts"),
        cast_wall_clock("order_estimated_delivery_date").alias("order_estimated_delivery_ts"),
    )


def clean_order_items(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        cast_wall_clock("shipping_limit_date").alias("shipping_limit_ts"),
        cast_money("price").alias("price"),
        cast_money("freight_value").alias("freight_value"),
    )


def clean_order_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        "order_id",
        "payment_sequential",
        normalize_case("payment_type", upper=False, trim=False).alias("payment_type"),
        "payment_installments",
        "payment_value",
    )


def clean_order_reviews(raw: DataFrame) -> DataFrame:
    return raw.select(
        "review_id",
        "order_id",
        "review_score",
        fill_null("review_comment_title", NO_COMMENT).alias("review_comment_title"),
        fill_null("review_comment_message", NO_COMMENT).alias("review_comment_message"),
        cast_wall_clock("review_creation_date").alias("review_creation_date"),
        cast_wall_clock("review_answer_timestamp").alias("review_answer_timestamp"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    return raw.select(
        "product_id",
        "product_category_name",
        cast_int_half_even("product_name_lenght").alias("product_name_length"),
        cast_int_half_even("product_description_lenght").alias("product_description_length"),
        cast_int_half_even("product_photos_qty").alias("product_photos_qty"),
        cast_money("product_weight_g").alias("product_weight_g"),
        cast_money("product_length_cm").alias("product_length_cm"),
        cast_money("product_height_cm").alias("product_height_cm"),
        cast_money("product_width_cm").alias("product_width_cm"),
    )


def clean_category_translation(raw: DataFrame) -> DataFrame:
    return raw.select(
        fill_null("product_category_name", UNKNOWN).alias("product_category_name"),
        fill_null("product_category_name_english", UNKNOWN).alias("product_category_name_english"),
    )


# staged relation name -> (raw table, cleaning function)
STAGING_STEPS = {
    "stg_customers": ("customers_dataset", clean_customers),
    "stg_geolocation": ("geolocation_dataset", clean_geolocation),
    "stg_sellers": ("sellers_dataset", clean_sellers),
    "stg_orders": ("orders_dataset", clean_orders),
    "stg_order_items": ("order_items_dataset", clean_order_items),
    "stg_order_payments": ("order_payments_dataset", clean_order_payments),
    "stg_order_reviews": ("order_reviews_dataset", clean_order_reviews),
    "stg_products": ("products_dataset", clean_products),
    "stg_category_translation": ("product_category_name_translation", clean_category_translation),
}


@dataclass
class Staged:
    """The nine staged relations, built lazily from a raw source.

    Each attribute is a plain DataFrame: building it runs nothing, and Catalyst
    inlines the staging projection into whatever job reads it.
    """

    raw: RawSource
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            table, clean = STAGING_STEPS[name]
            self._cache[name] = clean(self.raw(table))
        return self._cache[name]

    def replaced(self, **relations: DataFrame) -> Staged:
        """The same staged relations with some of them swapped (for instance only new orders)."""
        current = {name: self.get(name) for name in STAGING_STEPS}
        return Staged(self.raw, {**current, **relations})

    customers = property(lambda self: self.get("stg_customers"))
    geolocation = property(lambda self: self.get("stg_geolocation"))
    sellers = property(lambda self: self.get("stg_sellers"))
    orders = property(lambda self: self.get("stg_orders"))
    order_items = property(lambda self: self.get("stg_order_items"))
    order_payments = property(lambda self: self.get("stg_order_payments"))
    order_reviews = property(lambda self: self.get("stg_order_reviews"))
    products = property(lambda self: self.get("stg_products"))
    category_translation = property(lambda self: self.get("stg_category_translation"))


def staged_from_folder(spark: SparkSession, folder: str) -> Staged:
    return Staged(parquet_folder(spark, folder))


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    return staged_from_folder(spark, folder).customers


def stg_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    return staged_from_folder(spark, folder).geolocation


def stg_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return staged_from_folder(spark, folder).sellers


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staged_from_folder(spark, folder).orders


def stg_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return staged_from_folder(spark, folder).order_items


def stg_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    return staged_from_folder(spark, folder).order_payments


def stg_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return staged_from_folder(spark, folder).order_reviews


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    return staged_from_folder(spark, folder).products


def stg_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    return staged_from_folder(spark, folder).category_translation


# --- Reference SQL (DuckDB, over the raw tables registered under their names) ---

def _title_sql(expr: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({expr}, '[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
        f"lambda p: upper(substr(p, 1, 1)) || lower(substr(p, 2))), '')"
    )


STG_CUSTOMERS_SQL = f"""
select customer_id, customer_unique_id,
       lpad(cast(customer_zip_code_prefix as varchar), 5, '0') as customer_zip_code_prefix,
       {_title_sql("trim(customer_city, ' ')")} as customer_city,
       upper(trim(customer_state, ' ')) as customer_state
from customers_dataset
"""

STG_GEOLOCATION_SQL = f"""
select lpad(cast(geolocation_zip_code_prefix as varchar), 5, '0') as geolocation_zip_code_prefix,
       geolocation_lat, geolocation_lng,
       {_title_sql("geolocation_city")} as geolocation_city,
       upper(geolocation_state) as geolocation_state
from geolocation_dataset
"""

STG_SELLERS_SQL = f"""
select seller_id,
       lpad(cast(seller_zip_code_prefix as varchar), 5, '0') as seller_zip_code_prefix,
       {_title_sql("seller_city")} as seller_city,
       upper(trim(seller_state, ' ')) as seller_state
from sellers_dataset
"""

STG_ORDERS_SQL = """
select order_id, customer_id, lower(trim(order_status, ' ')) as order_status,
       cast(order_purchase_timestamp as timestamp) as order_purchase_ts,
       cast(order_approved_at as timestamp) as order_approved_ts,
       cast(order_delivered_carrier_date as timestamp) as order_delivered_carrier_ts,
       cast(order_delivered_customer_date as timestamp) as order_delivered_customer_ts,
       cast(order_estimated_delivery_date as timestamp) as order_estimated_delivery_ts
from orders_dataset
"""

STG_ORDER_ITEMS_SQL = """
select order_id, order_item_id, product_id, seller_id,
       cast(shipping_limit_date as timestamp) as shipping_limit_ts,
       cast(price as decimal(18,2)) as price,
       cast(freight_value as decimal(18,2)) as freight_value
from order_items_dataset
"""

STG_ORDER_PAYMENTS_SQL = """
select order_id, payment_sequential, lower(payment_type) as payment_type,
       payment_installments, payment_value
from order_payments_dataset
"""

STG_ORDER_REVIEWS_SQL = """
select review_id, order_id, review_score,
       coalesce(review_comment_title, 'No Comment') as review_comment_title,
       coalesce(review_comment_message, 'No Comment') as review_comment_message,
       cast(review_creation_date as timestamp) as review_creation_date,
       cast(review_answer_timestamp as timestamp) as review_answer_timestamp
from order_reviews_dataset
"""

STG_PRODUCTS_SQL = """
select product_id, product_category_name,
       cast(round_even(product_name_lenght, 0) as integer) as product_name_length,
       cast(round_even(product_description_lenght, 0) as integer) as product_description_length,
       cast(round_even(product_photos_qty, 0) as integer) as product_photos_qty,
       cast(product_weight_g as decimal(18,2)) as product_weight_g,
       cast(product_length_cm as decimal(18,2)) as product_length_cm,
       cast(product_height_cm as decimal(18,2)) as product_height_cm,
       cast(product_width_cm as decimal(18,2)) as product_width_cm
from products_dataset
"""

STG_CATEGORY_TRANSLATION_SQL = """
select coalesce(product_category_name, 'unknown') as product_category_name,
       coalesce(product_category_name_english, 'unknown') as product_category_name_english
from product_category_name_translation
"""

STAGING_SQL = {
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_geolocation": STG_GEOLOCATION_SQL,
    "stg_sellers": STG_SELLERS_SQL,
    "stg_orders": STG_ORDERS_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "stg_order_payments": STG_ORDER_PAYMENTS_SQL,
    "stg_order_reviews": STG_ORDER_REVIEWS_SQL,
    "stg_products": STG_PRODUCTS_SQL,
    "stg_category_translation": STG_CATEGORY_TRANSLATION_SQL,
}


def with_staging_sql(body: str, needs: tuple[str, ...] = tuple(STAGING_SQL)) -> str:
    """Prefix a query with the staging relations it reads, as common table expressions."""
    ctes = ",\n".join(f"{name} as ({STAGING_SQL[name]})" for name in needs)
    return f"with {ctes}\n{body}"

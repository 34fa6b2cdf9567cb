"""Intermediate relations of the star-schema build, each usable on its own.

The facts and dimensions are compositions of these steps; exposing them lets a
data team inspect any stage (which item rows an order has, which zip centroid a
customer received, which key a purchase day maps to) over the whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.columns import to_day
from martwright.operators.joins import bounded_broadcast, lookup_join
from martwright.plans.dimensions import Dimensions, zip_centroid_table
from martwright.plans.facts import payment_totals, star_sql
from martwright.plans.staging import Staged, staged_from_folder, with_staging_sql


def order_item_rows(staged: Staged) -> DataFrame:
    """Inner join of staged orders and items: orders without items and orphan items drop."""
    orders = staged.orders.select("order_id", "customer_id", "order_status", "order_purchase_ts")
    items = staged.order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price",
                                      "freight_value")
    return orders.join(items, "order_id", "inner")


def review_item_rows(staged: Staged) -> DataFrame:
    """Each review once per item of its order (two inner joins on ``order_id``)."""
    reviews = staged.order_reviews.select("review_id", "order_id", "review_score", "review_creation_date")
    return reviews.join(staged.orders.select("order_id", "customer_id"), "order_id", "inner").join(
        staged.order_items.select("order_id", "order_item_id", "seller_id"), "order_id", "inner")


def customers_with_centroid(staged: Staged) -> DataFrame:
    """Customer records with their zip's rounded mean point; an unknown zip gives NULLs."""
    c = bounded_broadcast(zip_centroid_table(staged.geolocation))
    cust = staged.customers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip_code"))
    return cust.join(c, cust["zip_code"] == c["zip_code_prefix"], "left").drop("zip_code_prefix")


def products_with_english(staged: Staged) -> DataFrame:
    """Products with the English category; a NULL or untranslated category gives NULL, not 'unknown'."""
    return staged.products.select("product_id", "product_category_name").join(
        staged.category_translation, "product_category_name", "left").select(
        "product_id", "product_category_name", "product_category_name_english")


def items_with_payment_total(staged: Staged) -> DataFrame:
    """Order item rows with the order's summed payments (NULL when unpaid); payments never multiply items."""
    return order_item_rows(staged).select("order_id", "order_item_id", "price").join(
        payment_totals(staged.order_payments), "order_id", "left")


def items_with_dimension_keys(staged: Staged, dims: Dimensions) -> DataFrame:
    """Order item rows with customer, seller and product keys; a miss keeps the row with a NULL key."""
    rows = order_item_rows(staged).select("order_id", "order_item_id", "customer_id", "seller_id", "product_id")
    for dim, natural, key in ((dims.customers, "customer_id", "customer_key"),
                              (dims.sellers, "seller_id", "seller_key"),
                              (dims.products, "product_id", "product_key")):
        rows = lookup_join(rows, dim.df.select(natural, key), natural, right_rows=dim.rows)
    return rows.select("order_id", "order_item_id", "customer_key", "seller_key", "product_key")


def orders_with_date_key(staged: Staged, dims: Dimensions) -> DataFrame:
    """Staged orders with the key of their purchase day; a NULL purchase time gets no key."""
    dates = bounded_broadcast(dims.dates.df.select("full_date", "date_key"))
    orders = staged.orders.select("order_id", "order_purchase_ts")
    return orders.join(dates, to_day(orders["order_purchase_ts"]) == dates["full_date"], "left").select(
        "order_id", "order_purchase_ts", "date_key")


def purchase_days(staged: Staged) -> DataFrame:
    """Distinct calendar days of purchase, NULL kept once."""
    return staged.orders.select(to_day("order_purchase_ts").alias("full_date")).distinct()


def observed_days(staged: Staged) -> DataFrame:
    """Distinct purchase or review-creation days, without duplicates (a set union)."""
    return purchase_days(staged).unionByName(
        staged.order_reviews.select(to_day("review_creation_date").alias("full_date"))).distinct()


def items_with_order_total(staged: Staged) -> DataFrame:
    """Order item rows with the sum of the order's prices repeated on each row."""
    rows = order_item_rows(staged).select("order_id", "order_item_id", "price")
    return rows.withColumn("order_total", F.sum("price").over(Window.partitionBy("order_id")))


def join_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return order_item_rows(staged_from_folder(spark, folder))


def join_review_items(spark: SparkSession, folder: str) -> DataFrame:
    return review_item_rows(staged_from_folder(spark, folder))


def join_zip_centroid(spark: SparkSession, folder: str) -> DataFrame:
    return customers_with_centroid(staged_from_folder(spark, folder))


def join_category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return products_with_english(staged_from_folder(spark, folder))


def join_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return items_with_payment_total(staged_from_folder(spark, folder))


def join_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    return items_with_dimension_keys(staged, Dimensions(staged).build_all())


def join_date_key(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    return orders_with_date_key(staged, Dimensions(staged))


def distinct_days(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_days(staged_from_folder(spark, folder))


def union_dates(spark: SparkSession, folder: str) -> DataFrame:
    return observed_days(staged_from_folder(spark, folder))


def sort_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Observed days in ascending order with the NULL day last (a range-partitioned global sort)."""
    return observed_days(staged_from_folder(spark, folder)).orderBy(F.col("full_date").asc_nulls_last())


def order_price_total(spark: SparkSession, folder: str) -> DataFrame:
    return items_with_order_total(staged_from_folder(spark, folder))


# --- Reference SQL (DuckDB) ---

JOIN_ORDER_ITEMS_SQL = with_staging_sql("""
select o.order_id, o.customer_id, o.order_status, o.order_purchase_ts, i.order_item_id, i.product_id, i.seller_id,
       i.price, i.freight_value
from stg_orders o join stg_order_items i on i.order_id = o.order_id
""", ("stg_orders", "stg_order_items"))

JOIN_REVIEW_ITEMS_SQL = with_staging_sql("""
select r.order_id, r.review_id, r.review_score, r.review_creation_date, o.customer_id, i.order_item_id, i.seller_id
from stg_order_reviews r join stg_orders o on o.order_id = r.order_id join stg_order_items i on i.order_id = r.order_id
""", ("stg_orders", "stg_order_items", "stg_order_reviews"))

JOIN_ZIP_CENTROID_SQL = with_staging_sql("""
, c as (select geolocation_zip_code_prefix as z,
               cast(round(cast(avg(geolocation_lat) as decimal(38,12)), 2) as decimal(9,2)) as geolocation_lat,
               cast(round(cast(avg(geolocation_lng) as decimal(38,12)), 2) as decimal(9,2)) as geolocation_lng
        from stg_geolocation group by 1)
select s.customer_id, s.customer_zip_code_prefix as zip_code, c.geolocation_lat, c.geolocation_lng
from stg_customers s left join c on c.z = s.customer_zip_code_prefix
""", ("stg_customers", "stg_geolocation"))

JOIN_CATEGORY_LOOKUP_SQL = with_staging_sql("""
select p.product_id, p.product_category_name, t.product_category_name_english
from stg_products p left join stg_category_translation t on t.product_category_name = p.product_category_name
""", ("stg_products", "stg_category_translation"))

JOIN_PAYMENT_TOTALS_SQL = with_staging_sql("""
, pay as (select order_id, cast(sum(cast(payment_value as decimal(30,8))) as double) as payment_value
          from stg_order_payments group by 1)
select o.order_id, i.order_item_id, i.price, pay.payment_value
from stg_orders o join stg_order_items i on i.order_id = o.order_id left join pay on pay.order_id = o.order_id
""", ("stg_orders", "stg_order_items", "stg_order_payments"))

JOIN_DIMENSION_KEYS_SQL = star_sql("""
select o.order_id, i.order_item_id, c.customer_key, s.seller_key, p.product_key
from stg_orders o join stg_order_items i on i.order_id = o.order_id
left join dim_customers c on c.customer_id = o.customer_id
left join dim_sellers s on s.seller_id = i.seller_id
left join dim_products p on p.product_id = i.product_id
""")

JOIN_DATE_KEY_SQL = star_sql("""
select o.order_id, o.order_purchase_ts, d.date_key
from stg_orders o left join dim_date d on d.full_date = cast(o.order_purchase_ts as date)
""")

DISTINCT_DAYS_SQL = with_staging_sql(
    "select distinct cast(order_purchase_ts as date) as full_date from stg_orders", ("stg_orders",))

UNION_DATES_SQL = with_staging_sql("""
select cast(order_purchase_ts as date) as full_date from stg_orders
union select cast(review_creation_date as date) from stg_order_reviews
""", ("stg_orders", "stg_order_reviews"))

SORT_DATES_SQL = UNION_DATES_SQL

ORDER_PRICE_TOTAL_SQL = with_staging_sql("""
select o.order_id, i.order_item_id, i.price, sum(i.price) over (partition by o.order_id) as order_total
from stg_orders o join stg_order_items i on i.order_id = o.order_id
""", ("stg_orders", "stg_order_items"))

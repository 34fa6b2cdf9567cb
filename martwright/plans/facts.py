"""Facts of the star schema: sales (one row per order item) and reviews.

Plan shape for ``fact_sales`` (checked with ``explain``):

* surrogate keys are looked up on the narrow sides first: items get seller and
  product keys, orders get customer and purchase-day keys.  A dimension is
  broadcast only when its counted size is small; otherwise it is a sort-merge
  join that adaptive execution may still split for a hot seller.
* orders and items then meet in one shuffle on ``order_id``; payments are summed
  per order before joining (partial aggregation, no row multiplication), and
  the per-order price total is a window over the same ``order_id`` partitioning,
  so it adds no shuffle.

Lookups on unique natural keys do not change the row set, so joining them
before the order join gives the same rows as the textbook order (join, then
look up); duplicate natural keys multiply rows in both orders alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.columns import MONEY, guarded_share, to_day
from martwright.operators.joins import bounded_broadcast, lookup_join
from martwright.plans.dimensions import Dimensions
from martwright.plans.staging import Staged, staged_from_folder, with_staging_sql


def payment_totals(stg_payments: DataFrame) -> DataFrame:
    """Sum of payments per order, any type.  Summed exactly as decimals, returned as double."""
    return stg_payments.groupBy("order_id").agg(
        F.sum(F.col("payment_value").cast("decimal(30,8)")).cast("double").alias("payment_value"))


def allocate_payment(pairs: DataFrame) -> DataFrame:
    """Add ``order_total`` (sum of prices over the order's rows) and ``payment_allocated``."""
    by_order = Window.partitionBy("order_id")
    return pairs.withColumn("order_total", F.sum("price").over(by_order)).withColumn(
        "payment_allocated", guarded_share("price", "order_total", "payment_value"))


def build_item_payment_shares(staged: Staged) -> DataFrame:
    orders = staged.orders.select("order_id")
    items = staged.order_items.select("order_id", "order_item_id", "price")
    pairs = orders.join(items, "order_id", "inner").join(
        payment_totals(staged.order_payments), "order_id", "left")
    return allocate_payment(pairs).select(
        "order_id", "order_item_id", "price", F.col("order_total").cast(MONEY).alias("order_total"),
        "payment_value", "payment_allocated")


def orders_with_customer_key(staged: Staged, dims: Dimensions) -> DataFrame:
    """``order_id``, ``order_purchase_ts`` and ``customer_key`` of every order row, as both facts need them."""
    return lookup_join(staged.orders.select("order_id", "customer_id", "order_purchase_ts"),
                       dims.customers.df.select("customer_id", "customer_key"), "customer_id",
                       right_rows=dims.customers.rows).drop("customer_id")


def _date_keys(dims: Dimensions) -> DataFrame:
    # one row per observed calendar day: bounded by the calendar, not by the data volume
    return bounded_broadcast(dims.dates.df.select("full_date", "date_key"))


def product_categories(staged: Staged) -> DataFrame:
    """``(product_id, category)``: the English category name of each staged product (NULL if none)."""
    return staged.products.select("product_id", "product_category_name").join(
        staged.category_translation, "product_category_name", "left").select(
        "product_id", F.col("product_category_name_english").alias("category"))


ALL_SALES_KEYS = ("customer", "seller", "product", "date")


def build_fact_sales(staged: Staged, dims: Dimensions, keys: tuple[str, ...] = ALL_SALES_KEYS,
                     with_category: bool = False, keyed_orders: DataFrame | None = None) -> DataFrame:
    """Sales fact rows; ``keys`` limits which surrogate keys are looked up, ``with_category`` adds ``category``.

    ``keyed_orders`` are the rows of ``orders_with_customer_key`` where the caller already has them.

    Natural keys of the dimensions are unique, so leaving a lookup out never
    changes the rows, the price totals or the payment shares; reports that need
    only a seller key do not pay for numbering customers.
    """
    items = staged.order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    if "seller" in keys:
        items = lookup_join(items, dims.sellers.df.select("seller_id", "seller_key"), "seller_id",
                            right_rows=dims.sellers.rows)
    if "product" in keys:
        items = lookup_join(items, dims.products.df.select("product_id", "product_key"), "product_id",
                            right_rows=dims.products.rows)
    if with_category:
        items = items.join(product_categories(staged), "product_id", "left")
    orders = staged.orders.select("order_id", "order_purchase_ts")
    if "customer" in keys:
        orders = orders_with_customer_key(staged, dims) if keyed_orders is None else keyed_orders
    if "date" in keys:
        dates = _date_keys(dims)
        orders = orders.join(dates, to_day(orders["order_purchase_ts"]) == dates["full_date"], "left")
    pairs = orders.join(items, "order_id", "inner").join(
        payment_totals(staged.order_payments), "order_id", "left")
    wanted = [f"{k}_key" for k in ALL_SALES_KEYS if k in keys] + ["category"] * with_category
    return allocate_payment(pairs).select(
        *wanted, "order_id", "order_item_id", "price", "freight_value", "payment_value", "order_purchase_ts",
        "payment_allocated")


def build_fact_reviews(staged: Staged, dims: Dimensions, keyed_orders: DataFrame | None = None) -> DataFrame:
    reviews = staged.order_reviews.select(
        "order_id", "review_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date")
    dates = _date_keys(dims)
    reviews = reviews.join(dates, to_day(reviews["review_creation_date"]) == dates["full_date"], "left")
    orders = (orders_with_customer_key(staged, dims) if keyed_orders is None else keyed_orders).select(
        "order_id", "customer_key")
    items = lookup_join(staged.order_items.select("order_id", "seller_id"),
                        dims.sellers.df.select("seller_id", "seller_key"), "seller_id",
                        right_rows=dims.sellers.rows)
    joined = reviews.join(orders, "order_id", "inner").join(items, "order_id", "inner")
    return joined.select("review_id", "customer_key", "seller_key", "date_key", "review_score",
                         "review_comment_title", "review_comment_message")


def order_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return payment_totals(staged_from_folder(spark, folder).order_payments)


def item_payment_shares(spark: SparkSession, folder: str) -> DataFrame:
    return build_item_payment_shares(staged_from_folder(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    return build_fact_sales(staged, Dimensions(staged).build_all())


def fact_reviews(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    return build_fact_reviews(staged, Dimensions(staged).build_all(("customers", "sellers", "dates")))


# --- Reference SQL (DuckDB) ---

PAYMENT_TOTALS_BODY = """
select order_id, cast(sum(cast(payment_value as decimal(30,8))) as double) as payment_value
from stg_order_payments group by order_id
"""

ORDER_PAYMENT_TOTALS_SQL = with_staging_sql(PAYMENT_TOTALS_BODY, ("stg_order_payments",))

ITEM_PAYMENT_SHARES_SQL = with_staging_sql(f"""
, pay as ({PAYMENT_TOTALS_BODY}),
pairs as (
  select o.order_id, i.order_item_id, i.price, p.payment_value
  from stg_orders o join stg_order_items i on o.order_id = i.order_id
  left join pay p on p.order_id = o.order_id),
tot as (select *, sum(price) over (partition by order_id) as t from pairs)
select order_id, order_item_id, price, cast(t as decimal(18,2)) as order_total, payment_value,
       case when t > 0 then cast(price as double) / cast(t as double) * payment_value else 0 end
         as payment_allocated
from tot
""", ("stg_orders", "stg_order_items", "stg_order_payments"))

# The fact queries read the dimension SQL as further common table expressions.
FACT_SALES_BODY = f"""
, pay as ({PAYMENT_TOTALS_BODY}),
pairs as (
  select c.customer_key, s.seller_key, pr.product_key, d.date_key, o.order_id, i.order_item_id,
         i.price, i.freight_value, p.payment_value, o.order_purchase_ts
  from stg_orders o join stg_order_items i on o.order_id = i.order_id
  left join pay p on p.order_id = o.order_id
  left join dim_customers c on c.customer_id = o.customer_id
  left join dim_sellers s on s.seller_id = i.seller_id
  left join dim_products pr on pr.product_id = i.product_id
  left join dim_date d on d.full_date = cast(o.order_purchase_ts as date)),
tot as (select *, sum(price) over (partition by order_id) as t from pairs)
select customer_key, seller_key, product_key, date_key, order_id, order_item_id, price, freight_value,
       payment_value, order_purchase_ts,
       case when t > 0 then cast(price as double) / cast(t as double) * payment_value else 0 end
         as payment_allocated
from tot
"""

FACT_REVIEWS_BODY = """
select r.review_id, c.customer_key, s.seller_key, d.date_key, r.review_score,
       r.review_comment_title, r.review_comment_message
from stg_order_reviews r
join stg_orders o on o.order_id = r.order_id
join stg_order_items i on i.order_id = r.order_id
left join dim_customers c on c.customer_id = o.customer_id
left join dim_sellers s on s.seller_id = i.seller_id
left join dim_date d on d.full_date = cast(r.review_creation_date as date)
"""


def _dims_ctes() -> str:
    from martwright.plans import dimensions as d

    parts = [f"{name} as ({sql})" for name, sql in (
        ("dim_customers", d.DIM_CUSTOMERS_SQL), ("dim_sellers", d.DIM_SELLERS_SQL),
        ("dim_products", d.DIM_PRODUCTS_SQL), ("dim_date", d.DIM_DATE_SQL))]
    return ",\n".join(parts)


def star_sql(body: str) -> str:
    """Wrap a query over staging and dimension relations into one DuckDB statement."""
    return with_staging_sql(f", {_dims_ctes()}\n{body}")


FACT_SALES_SQL = star_sql(FACT_SALES_BODY)
FACT_REVIEWS_SQL = star_sql(FACT_REVIEWS_BODY)

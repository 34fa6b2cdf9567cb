"""Order data for outsiders: coded ids and places so coarse that no buyer can be recognised."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import month_start
from martwright.operators.joins import bounded_broadcast
from martwright.plans.staging import Staged, staged_from_folder, with_staging_sql
from martwright.session import new_work_dir, stored
from martwright.sources.store import TableStore

ANYWHERE = "*"
LEAST_BUYERS = 10
ZIP_DIGITS = 5


def code(secret: str, id_col: str) -> Column:
    """The same code for the same id in every table; without the secret it can't be computed from an id."""
    return F.sha2(F.concat(F.lit(secret), F.col(id_col)).cast("binary"), 256)


def zip_regions(buyers: DataFrame, least: int = LEAST_BUYERS) -> DataFrame:
    """The region of each zip, from rows of ``zip`` and ``buyer``: the longest beginning that enough buyers share.

    Zips that fewer than ``least`` different buyers have are merged with others of
    the same first four digits that are left over too, then three, and so on.
    Zips that stay too rare are missing from the result.
    """
    left = stored(buyers.where("zip IS NOT NULL AND buyer IS NOT NULL").distinct(), "zip-buyers")
    regions = None
    for length in range(ZIP_DIGITS, 0, -1):
        counts = left.withColumn("region", F.substring("zip", 1, length)).groupBy("region").agg(
            F.count_distinct("buyer").alias("buyers"))
        # no more regions than zips of five characters
        big = bounded_broadcast(counts.where(F.col("buyers") >= least).select("region"))
        marked = stored(left.join(big, F.substring("zip", 1, length) == F.col("region"), "left"), "zip-regions")
        found = marked.where("region IS NOT NULL").select("zip", "region").distinct()
        regions = found if regions is None else regions.unionByName(found)
        left = marked.where("region IS NULL").drop("region")
    return regions


def release_tables(staged: Staged, secret: str, least: int = LEAST_BUYERS) -> dict[str, DataFrame]:
    """The tables to hand out: ``orders``, ``items``, ``payments`` and ``review_scores``, joined by ``order_code``.

    None holds an original id, a city, an exact time or free text.  Repeated rows
    are released once.  Orders whose customer or zip is unknown, or whose region
    would have fewer than ``least`` buyers, get the region ``*``.
    """
    buyers = staged.customers.select("customer_id", F.col("customer_unique_id").alias("buyer"),
                                     F.col("customer_zip_code_prefix").alias("zip"))
    orders = stored(staged.orders.select("order_id", "customer_id", "order_status", "order_purchase_ts").dropDuplicates(
        ["order_id"]).join(buyers, "customer_id", "left"), "orders-with-buyers")
    regions = bounded_broadcast(zip_regions(orders.select("zip", "buyer"), least))
    order_code = code(secret, "order_id").alias("order_code")
    return {
        "orders": orders.join(regions, "zip", "left").select(
            order_code, code(secret, "buyer").alias("buyer_code"), F.coalesce("region", F.lit(ANYWHERE)).alias("region"),
            month_start("order_purchase_ts").alias("purchase_month"), "order_status"),
        "items": staged.order_items.distinct().select(
            order_code, "order_item_id", code(secret, "product_id").alias("product_code"),
            code(secret, "seller_id").alias("seller_code"), "price", "freight_value"),
        "payments": staged.order_payments.distinct().select(
            order_code, "payment_sequential", "payment_type", "payment_installments", "payment_value"),
        "review_scores": staged.order_reviews.distinct().select(
            order_code, code(secret, "review_id").alias("review_code"), "review_score"),
    }


def release_orders(staged: Staged, store: TableStore, secret: str, least: int = LEAST_BUYERS) -> None:
    """Store the tables to hand out and publish them together."""
    version = store.new_version()
    store.commit({name: store.write(name, table, version, rows=0)[0]
                  for name, table in release_tables(staged, secret, least).items()}, {"layer": "release"})


def anonymised_order_release(spark: SparkSession, folder: str, secret: str = "secret") -> DataFrame:
    """Store a release in a new folder and return its orders.  Give a secret of your own for data that leaves the house."""
    store = TableStore(spark, new_work_dir(spark, "release"))
    release_orders(staged_from_folder(spark, folder), store, secret)
    return store.read("orders")


def _regions_sql() -> str:
    """One step per length: ``left5`` holds all orders' zips and buyers, each later one those without a region yet."""
    steps = []
    for n in range(ZIP_DIGITS, 0, -1):
        steps.append(f"""r{n} as (select left(zip, {n}) as region from left{n} where zip is not null
       group by 1 having count(distinct buyer) >= {LEAST_BUYERS})""")
        steps.append(f"left{n - 1} as (select * from left{n} where left(zip, {n}) not in (select region from r{n}))")
    return ",\n".join(steps)


ANONYMISED_ORDER_RELEASE_SQL = with_staging_sql(f"""
, c as (select distinct customer_id, customer_unique_id as buyer, customer_zip_code_prefix as zip from stg_customers),
o as (select distinct order_id, order_status, order_purchase_ts, buyer, zip from stg_orders left join c using (customer_id)),
left5 as (select distinct zip, buyer from o),
{_regions_sql()},
found as ({" union all ".join(f"select distinct zip, left(zip, {n}) as region from left{n} where left(zip, {n}) in (from r{n})"
                              for n in range(ZIP_DIGITS, 0, -1))})
select sha256('secret' || order_id) as order_code, sha256('secret' || buyer) as buyer_code, coalesce(region, '*') as region,
       cast(date_trunc('month', order_purchase_ts) as date) as purchase_month, order_status
from o left join found using (zip)
""", ("stg_customers", "stg_orders"))

"""One nested record per order with everything known about it, for customer service and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.plans.facts import product_categories
from martwright.plans.order_history import status_changes
from martwright.plans.staging import Staged, staged_from_folder, with_staging_sql
from martwright.sources.raw import parquet_folder


def _list_per_order(rows: DataFrame, name: str, fields: list[str], order: list[str]) -> DataFrame:
    """The distinct ``rows`` of each order as a list of ``fields``, sorted by ``order``.

    Whole rows are collected, so that rows which differ only in another column
    both stay.  An order has a handful of rows in each table, and repeats are
    dropped before the shuffle.
    """
    others = [c for c in rows.columns if c not in order and c != "order_id"]

    def chosen(row: Column) -> Column:
        return F.struct(*[row[f].alias(f) for f in fields])

    return rows.groupBy("order_id").agg(
        F.transform(F.sort_array(F.collect_set(F.struct(*order, *others))), chosen).alias(name))


def build_order_documents(staged: Staged, history: DataFrame) -> DataFrame:
    """One row per order with its buyer and the lists ``items``, ``payments``, ``reviews`` and ``status_changes``.

    Every list is grouped by order first, so the joins that follow neither
    multiply rows nor shuffle again.  A list without rows is empty; the buyer of
    an unknown customer record is NULL.
    """
    items = staged.order_items.join(product_categories(staged), "product_id", "left")
    lists = [
        _list_per_order(items, "items", ["order_item_id", "product_id", "category", "seller_id", "price", "freight_value"],
                        ["order_item_id"]),
        _list_per_order(staged.order_payments, "payments",
                        ["payment_sequential", "payment_type", "payment_installments", "payment_value"],
                        ["payment_sequential"]),
        _list_per_order(staged.order_reviews, "reviews",
                        ["review_id", "review_score", "review_comment_title", "review_comment_message",
                         "review_creation_date"], ["review_creation_date", "review_id"]),
        _list_per_order(status_changes(history).withColumnRenamed("at", "changed_at"), "status_changes",
                        ["change_seq", "order_status", "changed_at"], ["changed_at", "change_seq"]),
    ]
    buyers = staged.customers.select("customer_id", "customer_unique_id", "customer_state")
    orders = staged.orders.select("order_id", "customer_id", "order_status", "order_purchase_ts").join(
        buyers, "customer_id", "left").dropDuplicates(["order_id"])
    names = []
    for rows in lists:
        orders = orders.join(rows, "order_id", "left")
        names.append(F.coalesce(rows.columns[1], F.array()).alias(rows.columns[1]))
    return orders.select("order_id", "order_status", "order_purchase_ts", "customer_unique_id", "customer_state", *names)


def order_documents(spark: SparkSession, folder: str) -> DataFrame:
    return build_order_documents(staged_from_folder(spark, folder), parquet_folder(spark, folder)("order_status_history"))


ORDER_DOCUMENTS_SQL = with_staging_sql("""
, cat as (select distinct product_id, product_category_name_english as category
          from stg_products left join stg_category_translation using (product_category_name)),
i as (select order_id, list({'order_item_id': order_item_id, 'product_id': product_id, 'category': category,
                             'seller_id': seller_id, 'price': price, 'freight_value': freight_value}
                            order by order_item_id) as items
      from (select distinct * from stg_order_items) left join cat using (product_id) group by 1),
p as (select order_id, list({'payment_sequential': payment_sequential, 'payment_type': payment_type,
                             'payment_installments': payment_installments, 'payment_value': payment_value}
                            order by payment_sequential) as payments
      from (select distinct * from stg_order_payments) group by 1),
r as (select order_id, list({'review_id': review_id, 'review_score': review_score, 'review_comment_title': review_comment_title,
                             'review_comment_message': review_comment_message, 'review_creation_date': review_creation_date}
                            order by review_creation_date, review_id) as reviews
      from (select distinct * from stg_order_reviews) group by 1),
h as (select order_id, list({'change_seq': change_seq, 'order_status': lower(trim(order_status, ' ')),
                             'changed_at': cast(changed_at as timestamp)}
                            order by cast(changed_at as timestamp), change_seq) as status_changes
      from (select distinct * from order_status_history) group by 1),
o as (select distinct order_id, customer_id, order_status, order_purchase_ts from stg_orders),
c as (select distinct customer_id, customer_unique_id, customer_state from stg_customers)
select order_id, order_status, order_purchase_ts, customer_unique_id, customer_state, coalesce(items, []),
       coalesce(payments, []), coalesce(reviews, []), coalesce(status_changes, [])
from o left join c using (customer_id) left join i using (order_id) left join p using (order_id)
       left join r using (order_id) left join h using (order_id)
""")

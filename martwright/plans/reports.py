"""Sales, delivery and review reports over the staged tables and the star schema.

Every report is an aggregate job.  Where a report only needs some surrogate
keys, the sales fact is built with just those lookups (``build_fact_sales``
``keys=``), and category names come from the product lookup without numbering
products at all.  Top-k and running figures use the skew-safe operators in
``martwright.operators.ranking``.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.columns import (
    SUM_MONEY,
    days_between,
    great_circle_km,
    month_start,
    to_day,
    words,
)
from martwright.operators.joins import bounded_broadcast, lookup_join
from martwright.operators.ranking import exact_median_by_group, top_k_per_group
from martwright.plans.dimensions import Dimensions, zip_centroid_table
from martwright.plans.facts import FACT_REVIEWS_BODY, FACT_SALES_BODY, build_fact_sales, product_categories, star_sql
from martwright.plans.staging import Staged, staged_from_folder, with_staging_sql
from martwright.session import stored
from martwright.sources.raw import parquet_folder


def _money_sum(c: str) -> F.Column:
    return F.sum(c).cast(SUM_MONEY)


def _sales_totals() -> list:
    return [F.count(F.lit(1)).alias("items"), F.count_distinct("order_id").alias("orders"),
            _money_sum("price").alias("revenue"), _money_sum("freight_value").alias("freight"),
            F.sum("payment_allocated").alias("allocated")]


def build_monthly_sales_by_category(staged: Staged, dims: Dimensions) -> DataFrame:
    fact = build_fact_sales(staged, dims, keys=(), with_category=True)
    out = fact.groupBy(month_start("order_purchase_ts").alias("month"), "category").agg(*_sales_totals())
    return out.select("month", "category", "items", "orders", "revenue", "freight", "allocated")


def monthly_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    return build_monthly_sales_by_category(staged, Dimensions(staged))


def build_daily_order_summary(staged: Staged) -> DataFrame:
    fact = build_fact_sales(staged, Dimensions(staged), keys=())
    return fact.groupBy(to_day("order_purchase_ts").alias("day")).agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"),
        _money_sum("price").alias("revenue"), F.sum("payment_allocated").alias("allocated"))


def daily_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    return build_daily_order_summary(staged_from_folder(spark, folder))


def build_seller_sales_summary(staged: Staged, dims: Dimensions) -> DataFrame:
    fact = build_fact_sales(staged, dims, keys=("seller",))
    return fact.groupBy("seller_key").agg(
        *_sales_totals(), F.min("order_purchase_ts").alias("first_sale_ts"),
        F.max("order_purchase_ts").alias("last_sale_ts"))


def seller_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    return build_seller_sales_summary(staged, Dimensions(staged))


def _review_scores(df: DataFrame, group: str, rows_name: str) -> DataFrame:
    low = F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)
    return df.groupBy(group).agg(
        F.count_distinct("review_id").alias("reviews"), F.count(F.lit(1)).alias(rows_name),
        F.avg("review_score").alias("avg_score"), F.avg(low).alias("low_share"))


def build_seller_review_scores(staged: Staged, dims: Dimensions) -> DataFrame:
    reviews = staged.order_reviews.select("order_id", "review_id", "review_score")
    orders = staged.orders.select("order_id")
    items = lookup_join(staged.order_items.select("order_id", "seller_id"),
                        dims.sellers.df.select("seller_id", "seller_key"), "seller_id",
                        right_rows=dims.sellers.rows)
    units = reviews.join(orders, "order_id").join(items, "order_id")
    return _review_scores(units, "seller_key", "review_rows").select(
        "seller_key", "reviews", "review_rows", "avg_score", "low_share")


def seller_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    return build_seller_review_scores(staged, Dimensions(staged))


def build_category_review_scores(staged: Staged) -> DataFrame:
    reviews = staged.order_reviews.select("order_id", "review_id", "review_score")
    items = staged.order_items.select("order_id", "product_id").join(
        product_categories(staged), "product_id", "left")
    units = reviews.join(staged.orders.select("order_id"), "order_id").join(items, "order_id")
    return _review_scores(units, "category", "units").select("category", "units", "reviews", "avg_score",
                                                             "low_share")


def category_review_scores(spark: SparkSession, folder: str) -> DataFrame:
    return build_category_review_scores(staged_from_folder(spark, folder))


def build_payment_type_mix(raw_payments: DataFrame) -> DataFrame:
    return raw_payments.groupBy(F.lower(F.btrim("payment_type", F.lit(" "))).alias("payment_type")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("payment_value").cast("decimal(30,8)")).cast("double").alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return build_payment_type_mix(parquet_folder(spark, folder)("order_payments_dataset"))


def _late(o: DataFrame) -> F.Column:
    return F.coalesce(F.col("order_delivered_customer_ts") > F.col("order_estimated_delivery_ts"), F.lit(False))


def build_order_status_funnel(staged: Staged) -> DataFrame:
    orders = staged.orders.distinct()
    with_items = staged.order_items.select("order_id").distinct().withColumn("has_item", F.lit(True))
    flagged = orders.join(with_items, "order_id", "left").select(
        "order_id", "order_status", F.coalesce("has_item", F.lit(False)).alias("has_item"),
        _late(orders).alias("late"))
    # one row per status and order, so that each count below is a plain sum
    orders = flagged.groupBy("order_status", "order_id").agg(
        F.bool_or("has_item").alias("has_item"), F.bool_or("late").alias("late"))
    counted = orders.groupBy("order_status").agg(
        F.count("order_id").alias("orders"), F.count_if("has_item").alias("with_items"),
        F.count_if("late").alias("delivered_late"))
    total = staged.orders.select("order_id").distinct().count()
    return counted.select("order_status", "orders", (F.col("orders") / F.lit(total)).alias("share"), "with_items",
                          "delivered_late")


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return build_order_status_funnel(staged_from_folder(spark, folder))


def _delivered_orders(staged: Staged) -> DataFrame:
    orders = staged.orders.where(
        (F.col("order_status") == "delivered") & F.col("order_purchase_ts").isNotNull()
        & F.col("order_delivered_customer_ts").isNotNull()).distinct()
    states = staged.customers.select("customer_id", F.col("customer_state").alias("state"))
    return orders.join(states, "customer_id", "left").withColumn(
        "delivery_days", days_between("order_delivered_customer_ts", "order_purchase_ts"))


def build_delivery_performance_by_state(staged: Staged) -> DataFrame:
    d = _delivered_orders(staged)
    out = d.groupBy("state").agg(
        F.count_distinct("order_id").alias("delivered_orders"), F.avg("delivery_days").alias("avg_delivery_days"),
        F.count_distinct(F.when(_late(d), F.col("order_id"))).alias("late_orders"))
    return out.withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))


def delivery_performance_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return build_delivery_performance_by_state(staged_from_folder(spark, folder))


def build_late_delivery_orders(staged: Staged) -> DataFrame:
    late = staged.orders.where(F.col("order_delivered_customer_ts") > F.col("order_estimated_delivery_ts"))
    states = staged.customers.select("customer_id", F.col("customer_state").alias("state"))
    return late.join(states, "customer_id", "left").select(
        "order_id", "state", F.col("order_estimated_delivery_ts").alias("estimated_ts"),
        F.col("order_delivered_customer_ts").alias("delivered_ts"),
        F.datediff(to_day("order_delivered_customer_ts"), to_day("order_estimated_delivery_ts")).alias("days_late"),
    ).distinct()


def late_delivery_orders(spark: SparkSession, folder: str) -> DataFrame:
    return build_late_delivery_orders(staged_from_folder(spark, folder))


def build_freight_ratio_by_category(staged: Staged) -> DataFrame:
    items = staged.order_items.select("product_id", "price", "freight_value").join(
        product_categories(staged), "product_id", "left")
    out = items.groupBy("category").agg(F.count(F.lit(1)).alias("items"), _money_sum("price").alias("price_total"),
                                        _money_sum("freight_value").alias("freight_total"))
    ratio = F.when(F.col("price_total") != 0, F.col("freight_total").cast("double") / F.col("price_total").cast("double"))
    return out.withColumn("freight_ratio", ratio)


def freight_ratio_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return build_freight_ratio_by_category(staged_from_folder(spark, folder))


def build_top_sellers_by_month(staged: Staged, dims: Dimensions, k: int = 10) -> DataFrame:
    fact = build_fact_sales(staged, dims, keys=("seller",)).where(
        F.col("seller_key").isNotNull() & F.col("order_purchase_ts").isNotNull())
    per = fact.groupBy(month_start("order_purchase_ts").alias("month"), "seller_key").agg(
        _money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"))
    top = top_k_per_group(per, ["month"], [F.col("revenue").desc_nulls_last(), F.col("seller_key").asc()], k,
                          salt_cols=["seller_key"])
    return top.select("month", "rank", "seller_key", "revenue", "items")


def top_sellers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    return build_top_sellers_by_month(staged, Dimensions(staged))


CUBE_COLUMNS = ("month", "category", "state")


def _cube_cells(place: F.Column) -> F.Column:
    """The eight cells of the cube that a place (month, category and state) counts in.

    ``no_month`` and the like tell a column that is summed over from one that is NULL in the data.
    """
    levels = product((True, False), repeat=len(CUBE_COLUMNS))
    return F.array(*[F.struct(*[F.lit(int(not kept)).alias(f"no_{c}") for c, kept in zip(CUBE_COLUMNS, level)],
                              *[F.when(F.lit(kept), place[c]).alias(c) for c, kept in zip(CUBE_COLUMNS, level)])
                     for level in levels])


def _distinct_per_cell(rows: DataFrame, id_col: str) -> DataFrame:
    """How many different ids each cell has: every id adds one to each cell it is found in.

    An id is in no more places than there are months, categories and states, and
    only sums per cell are shuffled after that.
    """
    places = rows.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.collect_set(F.struct(*CUBE_COLUMNS)).alias("places"))
    cells = F.array_distinct(F.flatten(F.transform("places", _cube_cells)))
    return places.select(F.explode(cells).alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("n"))


def build_sales_cube(staged: Staged) -> DataFrame:
    """Sold items grouped by every combination of month, category and customer state, with distinct orders and buyers."""
    orders = staged.orders.select("order_id", "customer_id", month_start("order_purchase_ts").alias("month")).join(
        staged.customers.select("customer_id", "customer_unique_id", F.col("customer_state").alias("state")),
        "customer_id", "left")
    items = staged.order_items.select("order_id", "product_id", "price").join(
        product_categories(staged), "product_id", "left")
    small = stored(orders.join(items, "order_id").groupBy(*CUBE_COLUMNS, "order_id", "customer_unique_id").agg(
        F.count(F.lit(1)).alias("items"), _money_sum("price").alias("price")), "cube-rows")
    # sums per place first: the cube repeats every row eight times
    sums = small.groupBy(F.struct(*CUBE_COLUMNS).alias("place")).agg(
        F.sum("items").alias("items"), _money_sum("price").alias("revenue")).select(
        F.explode(_cube_cells(F.col("place"))).alias("cell"), "items", "revenue")
    none = F.lit(0).cast("long")
    parts = sums.withColumns({"orders": none, "buyers": none})
    for id_col, count in (("order_id", "orders"), ("customer_unique_id", "buyers")):
        counted = _distinct_per_cell(small, id_col).withColumnRenamed("n", count).withColumns(
            {"items": none, "revenue": F.lit(None).cast(SUM_MONEY)})
        parts = parts.unionByName(counted, allowMissingColumns=True)
    cube = parts.groupBy("cell").agg(
        F.sum("items").alias("items"), F.coalesce(F.sum("orders"), none).alias("orders"),
        F.coalesce(F.sum("buyers"), none).alias("buyers"), _money_sum("revenue").alias("revenue")).select("cell.*", "items", "orders",
                                                                                                       "buyers", "revenue")
    grouped = F.concat_ws("+", *[F.when(F.col(f"no_{c}") == 0, F.lit(c)) for c in CUBE_COLUMNS])
    return cube.select(F.when(grouped == "", "total").otherwise(grouped).alias("level"), *CUBE_COLUMNS,
                       "items", "orders", "buyers", "revenue")


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return build_sales_cube(staged_from_folder(spark, folder))


def build_top_products_by_category(staged: Staged, dims: Dimensions, k: int = 5) -> DataFrame:
    fact = build_fact_sales(staged, dims, keys=("product",), with_category=True).where("product_key IS NOT NULL")
    per = fact.groupBy("category", "product_key").agg(
        F.count(F.lit(1)).alias("items"), _money_sum("price").alias("revenue"))
    top = top_k_per_group(per, ["category"], [F.col("items").desc(), F.col("product_key").asc()], k,
                          salt_cols=["product_key"])
    return top.select("category", "rank", "product_key", "items", "revenue")


def top_products_by_category(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    return build_top_products_by_category(staged, Dimensions(staged))


def build_running_revenue_by_seller(staged: Staged, dims: Dimensions) -> DataFrame:
    fact = build_fact_sales(staged, dims, keys=("seller",)).where(
        F.col("seller_key").isNotNull() & F.col("order_purchase_ts").isNotNull())
    per = fact.groupBy("seller_key", month_start("order_purchase_ts").alias("month")).agg(
        _money_sum("price").alias("revenue"))
    # after aggregation a seller has one row per active month, so this window is small per seller
    upto = Window.partitionBy("seller_key").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("seller_key", "month", "revenue",
                      F.sum("revenue").over(upto).cast(SUM_MONEY).alias("cumulative_revenue"),
                      F.row_number().over(Window.partitionBy("seller_key").orderBy("month")).alias("months_active"))


def running_revenue_by_seller(spark: SparkSession, folder: str) -> DataFrame:
    staged = staged_from_folder(spark, folder)
    return build_running_revenue_by_seller(staged, Dimensions(staged))


def build_seller_customer_distance(staged: Staged) -> DataFrame:
    centroids = bounded_broadcast(zip_centroid_table(staged.geolocation))
    cust = staged.customers.select("customer_id", F.col("customer_state").alias("state"),
                                   F.col("customer_zip_code_prefix").alias("z")).join(
        centroids.select(F.col("zip_code_prefix").alias("z"), F.col("geolocation_lat").alias("c_lat"),
                         F.col("geolocation_lng").alias("c_lng")), "z", "inner")
    sell = staged.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("z")).join(
        centroids.select(F.col("zip_code_prefix").alias("z"), F.col("geolocation_lat").alias("s_lat"),
                         F.col("geolocation_lng").alias("s_lng")), "z", "inner")
    orders = staged.orders.select("order_id", "customer_id").join(cust.drop("z"), "customer_id", "inner")
    items = staged.order_items.select("order_id", "seller_id", "freight_value").join(sell.drop("z"), "seller_id",
                                                                                      "inner")
    pairs = orders.join(items, "order_id", "inner").where(
        F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull() & F.col("s_lat").isNotNull()
        & F.col("s_lng").isNotNull())
    dist = great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return pairs.groupBy("state").agg(F.count(F.lit(1)).alias("items"), F.avg(dist).alias("avg_distance_km"),
                                      F.avg(F.col("freight_value").cast("double")).alias("avg_freight"))


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    return build_seller_customer_distance(staged_from_folder(spark, folder))


def build_multi_seller_orders(stg_items: DataFrame) -> DataFrame:
    return stg_items.groupBy("order_id").agg(
        F.count_distinct("seller_id").alias("sellers"), F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_item_id").alias("distinct_items")).where(F.col("sellers") >= 2)


def multi_seller_orders(spark: SparkSession, folder: str) -> DataFrame:
    return build_multi_seller_orders(staged_from_folder(spark, folder).order_items)


def build_category_basket_pairs(staged: Staged) -> DataFrame:
    # an order's distinct categories are bounded by the size of the category lookup
    baskets = staged.order_items.select("order_id", "product_id").join(
        product_categories(staged), "product_id", "inner").where(F.col("category").isNotNull()).select(
        "order_id", "category").distinct()
    sets = baskets.groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("cats")).where("size(cats) > 1")
    later = F.transform("cats", lambda a, i: F.transform(
        F.slice("cats", i + 2, F.size("cats")), lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))))
    pairs = sets.select(F.explode(F.flatten(later)).alias("pair")).groupBy("pair.category_a", "pair.category_b").agg(
        F.count(F.lit(1)).alias("orders"))
    per_cat = baskets.groupBy(F.col("category").alias("category_a")).agg(F.count(F.lit(1)).alias("a_orders"))
    return pairs.join(per_cat, "category_a", "left").select(
        "category_a", "category_b", "orders", (F.col("orders") / F.col("a_orders")).alias("share_of_a"))


def category_basket_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return build_category_basket_pairs(staged_from_folder(spark, folder))


def build_review_response_times(stg_reviews: DataFrame) -> DataFrame:
    rows = stg_reviews.distinct().select(
        "review_score", (days_between("review_answer_timestamp", "review_creation_date") * 24.0).alias("hours"))
    stats = rows.groupBy("review_score").agg(F.count(F.lit(1)).alias("reviews"), F.avg("hours").alias("mean_hours"))
    med = exact_median_by_group(rows, "review_score", "hours", "median_hours")
    return stats.join(med, "review_score", "left")


def review_response_times(spark: SparkSession, folder: str) -> DataFrame:
    return build_review_response_times(staged_from_folder(spark, folder).order_reviews)


def build_review_word_counts(raw_reviews: DataFrame, k: int = 20) -> DataFrame:
    def marked(sorted_words):
        """Each word, and whether it is its first occurrence in the message."""
        return F.transform(sorted_words, lambda w, i: F.struct(
            w.alias("word"), ((i == 0) | (F.get(sorted_words, i - 1) != w)).alias("first")))

    messages = raw_reviews.distinct().where(F.col("review_comment_message").isNotNull())
    # as the one element of an array, the sorted words are computed once per message
    occurrences = messages.select("review_score", F.explode(F.flatten(F.transform(
        F.array(F.sort_array(words("review_comment_message"))), marked))).alias("w"))
    totals = occurrences.groupBy("review_score", F.col("w.word").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("w.first").alias("reviews"))
    top = top_k_per_group(totals, ["review_score"], [F.col("occurrences").desc(), F.col("word").asc()], k,
                          salt_cols=["word"])
    return top.select("review_score", "rank", "word", "occurrences", "reviews")


def review_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    return build_review_word_counts(parquet_folder(spark, folder)("order_reviews_dataset"))


def build_seller_delivery_scorecard(staged: Staged) -> DataFrame:
    """Per seller: delivered orders, on-time share, mean days late when late, and low-review share.

    Orders count once per seller however many of its items they hold; reviews
    are summed per order before meeting the (seller, order) pairs, so a hot
    seller is combined by partial aggregation rather than gathered in one task.
    """
    delivered = staged.orders.where(
        (F.col("order_status") == "delivered") & F.col("order_delivered_customer_ts").isNotNull()
        & F.col("order_estimated_delivery_ts").isNotNull()).select(
        "order_id", days_between("order_delivered_customer_ts", "order_estimated_delivery_ts").alias("late_by")
    ).distinct()
    pairs = staged.order_items.select("seller_id", "order_id").distinct().join(delivered, "order_id", "inner")
    per_review = staged.order_reviews.groupBy("review_id", "order_id").agg(F.min("review_score").alias("score"))
    per_order = per_review.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.count_if(F.col("score") <= 2).alias("n_low"))
    scored = pairs.join(per_order, "order_id", "left")
    out = scored.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(F.when(F.col("late_by") <= 0, 1.0).otherwise(0.0)).alias("on_time_share"),
        F.avg(F.when(F.col("late_by") > 0, F.col("late_by"))).alias("avg_days_late"),
        F.coalesce(F.sum("n_reviews"), F.lit(0)).cast("long").alias("reviews"),
        (F.sum("n_low") / F.sum("n_reviews")).alias("low_review_share"))
    return out


def seller_delivery_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return build_seller_delivery_scorecard(staged_from_folder(spark, folder))


# --- Reference SQL (DuckDB) ---

_FACT_SALES_CTE = FACT_SALES_BODY.replace(
    "\n, pay as", "with pay as", 1)

MONTHLY_SALES_BY_CATEGORY_SQL = star_sql(f"""
, fs as ({_FACT_SALES_CTE})
select cast(date_trunc('month', order_purchase_ts) as date) as month, p.product_category_name_english as category,
       count(*) as items, count(distinct order_id) as orders, cast(sum(price) as decimal(28,2)) as revenue,
       cast(sum(freight_value) as decimal(28,2)) as freight, sum(payment_allocated) as allocated
from fs left join dim_products p on fs.product_key = p.product_key group by 1, 2
""")

DAILY_ORDER_SUMMARY_SQL = star_sql(f"""
, fs as ({_FACT_SALES_CTE})
select cast(order_purchase_ts as date) as day, count(distinct order_id) as orders, count(*) as items,
       cast(sum(price) as decimal(28,2)) as revenue, sum(payment_allocated) as allocated
from fs group by 1
""")

SELLER_SALES_SUMMARY_SQL = star_sql(f"""
, fs as ({_FACT_SALES_CTE})
select seller_key, count(*) as items, count(distinct order_id) as orders,
       cast(sum(price) as decimal(28,2)) as revenue, cast(sum(freight_value) as decimal(28,2)) as freight,
       sum(payment_allocated) as allocated, min(order_purchase_ts) as first_sale_ts,
       max(order_purchase_ts) as last_sale_ts
from fs group by 1
""")

_FACT_REVIEWS_CTE = FACT_REVIEWS_BODY

SELLER_REVIEW_SCORES_SQL = star_sql(f"""
, fr as ({_FACT_REVIEWS_CTE})
select seller_key, count(distinct review_id) as reviews, count(*) as review_rows, avg(review_score) as avg_score,
       avg(case when review_score <= 2 then 1.0 else 0.0 end) as low_share
from fr group by 1
""")

CATEGORY_REVIEW_SCORES_SQL = star_sql("""
, u as (select r.review_id, r.review_score, p.product_category_name_english as category
        from stg_order_reviews r join stg_orders o on o.order_id = r.order_id
        join stg_order_items i on i.order_id = r.order_id
        left join dim_products p on p.product_id = i.product_id)
select category, count(*) as units, count(distinct review_id) as reviews, avg(review_score) as avg_score,
       avg(case when review_score <= 2 then 1.0 else 0.0 end) as low_share
from u group by 1
""")

PAYMENT_TYPE_MIX_SQL = """
select lower(trim(payment_type, ' ')) as payment_type, count(*) as payments, count(distinct order_id) as orders,
       cast(sum(cast(payment_value as decimal(30,8))) as double) as total_value,
       avg(payment_installments) as avg_installments
from order_payments_dataset group by 1
"""

ORDER_STATUS_FUNNEL_SQL = with_staging_sql("""
, o as (select distinct * from stg_orders),
i as (select distinct order_id from stg_order_items),
tot as (select count(distinct order_id) as n from o)
select order_status, count(distinct o.order_id) as orders,
       count(distinct o.order_id) / (select n from tot) as share,
       count(distinct case when i.order_id is not null then o.order_id end) as with_items,
       count(distinct case when order_delivered_customer_ts > order_estimated_delivery_ts then o.order_id end)
         as delivered_late
from o left join i on o.order_id = i.order_id group by 1
""", ("stg_orders", "stg_order_items"))

DELIVERY_PERFORMANCE_BY_STATE_SQL = with_staging_sql("""
, d as (select distinct * from stg_orders where order_status = 'delivered' and order_purchase_ts is not null
        and order_delivered_customer_ts is not null),
j as (select d.*, c.customer_state as state,
             (epoch_us(order_delivered_customer_ts) - epoch_us(order_purchase_ts)) / 1e6 / 86400.0 as dd
      from d left join stg_customers c on c.customer_id = d.customer_id)
select state, count(distinct order_id) as delivered_orders, avg(dd) as avg_delivery_days,
       count(distinct case when order_delivered_customer_ts > order_estimated_delivery_ts then order_id end)
         as late_orders,
       count(distinct case when order_delivered_customer_ts > order_estimated_delivery_ts then order_id end)
         / count(distinct order_id) as late_share
from j group by 1
""", ("stg_orders", "stg_customers"))

LATE_DELIVERY_ORDERS_SQL = with_staging_sql("""
select distinct o.order_id, c.customer_state as state, o.order_estimated_delivery_ts as estimated_ts,
       o.order_delivered_customer_ts as delivered_ts,
       cast(date_diff('day', cast(o.order_estimated_delivery_ts as date), cast(o.order_delivered_customer_ts as date))
            as integer) as days_late
from stg_orders o left join stg_customers c on c.customer_id = o.customer_id
where o.order_delivered_customer_ts > o.order_estimated_delivery_ts
""", ("stg_orders", "stg_customers"))

FREIGHT_RATIO_BY_CATEGORY_SQL = with_staging_sql("""
, c as (select p.product_id, t.product_category_name_english as category from stg_products p
        left join stg_category_translation t on p.product_category_name = t.product_category_name)
select category, count(*) as items, cast(sum(price) as decimal(28,2)) as price_total,
       cast(sum(freight_value) as decimal(28,2)) as freight_total,
       case when sum(price) <> 0 then cast(sum(freight_value) as double) / cast(sum(price) as double) end
         as freight_ratio
from stg_order_items i left join c on c.product_id = i.product_id group by 1
""", ("stg_order_items", "stg_products", "stg_category_translation"))

TOP_SELLERS_BY_MONTH_SQL = star_sql(f"""
, fs as ({_FACT_SALES_CTE}),
m as (select cast(date_trunc('month', order_purchase_ts) as date) as month, seller_key,
             cast(sum(price) as decimal(28,2)) as revenue, count(*) as items
      from fs where seller_key is not null and order_purchase_ts is not null group by 1, 2),
r as (select *, cast(row_number() over (partition by month order by revenue desc nulls last, seller_key) as integer)
             as rank from m)
select month, rank, seller_key, revenue, items from r where rank <= 10
""")

TOP_PRODUCTS_BY_CATEGORY_SQL = star_sql(f"""
, fs as ({_FACT_SALES_CTE}),
m as (select p.product_category_name_english as category, fs.product_key, count(*) as items,
             cast(sum(price) as decimal(28,2)) as revenue
      from fs left join dim_products p on p.product_key = fs.product_key
      where fs.product_key is not null group by 1, 2),
r as (select *, cast(row_number() over (partition by category order by items desc, product_key) as integer) as rank
      from m)
select category, rank, product_key, items, revenue from r where rank <= 5
""")

RUNNING_REVENUE_BY_SELLER_SQL = star_sql(f"""
, fs as ({_FACT_SALES_CTE}),
m as (select seller_key, cast(date_trunc('month', order_purchase_ts) as date) as month,
             cast(sum(price) as decimal(28,2)) as revenue
      from fs where seller_key is not null and order_purchase_ts is not null group by 1, 2)
select seller_key, month, revenue,
       cast(sum(revenue) over (partition by seller_key order by month) as decimal(28,2)) as cumulative_revenue,
       cast(row_number() over (partition by seller_key order by month) as integer) as months_active
from m
""")

SELLER_CUSTOMER_DISTANCE_SQL = star_sql(f"""
, fs as ({_FACT_SALES_CTE}),
j as (select sc.customer_state as state, fs.freight_value,
             c.geolocation_lat as clat, c.geolocation_lng as clng, s.geolocation_lat as slat, s.geolocation_lng as slng
      from fs join dim_customers c on c.customer_key = fs.customer_key
      join dim_sellers s on s.seller_key = fs.seller_key
      join stg_customers sc on sc.customer_id = c.customer_id
      where c.geolocation_lat is not null and c.geolocation_lng is not null
        and s.geolocation_lat is not null and s.geolocation_lng is not null)
select state, count(*) as items,
       avg(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(cast(clat as double)) - radians(cast(slat as double))) / 2), 2)
           + cos(radians(cast(slat as double))) * cos(radians(cast(clat as double)))
           * pow(sin((radians(cast(clng as double)) - radians(cast(slng as double))) / 2), 2))))) as avg_distance_km,
       avg(cast(freight_value as double)) as avg_freight
from j group by 1
""")

MULTI_SELLER_ORDERS_SQL = with_staging_sql("""
select order_id, count(distinct seller_id) as sellers, count(*) as items, count(distinct order_item_id) as distinct_items
from stg_order_items group by 1 having count(distinct seller_id) >= 2
""", ("stg_order_items",))

CATEGORY_BASKET_PAIRS_SQL = with_staging_sql("""
, c as (select p.product_id, t.product_category_name_english as category from stg_products p
        left join stg_category_translation t on p.product_category_name = t.product_category_name),
b as (select distinct i.order_id, c.category from stg_order_items i join c on c.product_id = i.product_id
      where c.category is not null),
pairs as (select x.category as category_a, y.category as category_b, count(*) as orders
          from b x join b y on x.order_id = y.order_id and x.category < y.category group by 1, 2),
a as (select category, count(*) as n from b group by 1)
select category_a, category_b, orders, orders / a.n as share_of_a from pairs join a on a.category = pairs.category_a
""", ("stg_order_items", "stg_products", "stg_category_translation"))

REVIEW_RESPONSE_TIMES_SQL = with_staging_sql("""
, r as (select distinct * from stg_order_reviews),
h as (select review_score,
             (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 1e6 / 86400.0 * 24.0 as hours
      from r)
select review_score, count(*) as reviews, avg(hours) as mean_hours, median(hours) as median_hours
from h group by 1
""", ("stg_order_reviews",))

REVIEW_WORD_COUNTS_SQL = """
with r as (select distinct * from order_reviews_dataset where review_comment_message is not null),
m as (select row_number() over () as mid, review_score,
             regexp_extract_all(lower(review_comment_message), '[\\p{L}\\p{Nd}]+') as ws from r),
w as (select mid, review_score, unnest(ws) as word from m),
t as (select review_score, word, count(*) as occurrences, count(distinct mid) as reviews from w group by 1, 2),
k as (select *, cast(row_number() over (partition by review_score order by occurrences desc, word) as integer) as rank
      from t)
select review_score, rank, word, occurrences, reviews from k where rank <= 20
"""

SELLER_DELIVERY_SCORECARD_SQL = with_staging_sql("""
, d as (select distinct order_id,
               (epoch_us(order_delivered_customer_ts) - epoch_us(order_estimated_delivery_ts)) / 1e6 / 86400.0 as late_by
        from stg_orders where order_status = 'delivered' and order_delivered_customer_ts is not null
          and order_estimated_delivery_ts is not null),
p as (select distinct seller_id, order_id from stg_order_items),
r as (select order_id, count(*) as n_reviews, count(*) filter (where score <= 2) as n_low
      from (select review_id, order_id, min(review_score) as score from stg_order_reviews group by 1, 2) group by 1),
j as (select p.seller_id, d.late_by, r.n_reviews, r.n_low from p join d on d.order_id = p.order_id
      left join r on r.order_id = p.order_id)
select seller_id, count(*) as delivered_orders, avg(case when late_by <= 0 then 1.0 else 0.0 end) as on_time_share,
       avg(case when late_by > 0 then late_by end) as avg_days_late, cast(coalesce(sum(n_reviews), 0) as bigint) as reviews,
       sum(n_low) / sum(n_reviews) as low_review_share
from j group by 1
""", ("stg_orders", "stg_order_items", "stg_order_reviews"))

SALES_CUBE_SQL = with_staging_sql("""
, f as (select cast(date_trunc('month', o.order_purchase_ts) as date) as month, t.product_category_name_english as category,
               c.customer_state as state, o.order_id, c.customer_unique_id, i.price
        from stg_orders o join stg_order_items i on i.order_id = o.order_id
        left join stg_customers c on c.customer_id = o.customer_id
        left join stg_products p on p.product_id = i.product_id
        left join stg_category_translation t on t.product_category_name = p.product_category_name)
select case when grouping(month) + grouping(category) + grouping(state) = 3 then 'total' else concat_ws('+',
         case when grouping(month) = 0 then 'month' end, case when grouping(category) = 0 then 'category' end,
         case when grouping(state) = 0 then 'state' end) end as level,
       month, category, state, count(*) as items, count(distinct order_id) as orders,
       count(distinct customer_unique_id) as buyers, cast(sum(price) as decimal(28,2)) as revenue
from f group by cube (month, category, state)
""", ("stg_orders", "stg_order_items", "stg_customers", "stg_products", "stg_category_translation"))

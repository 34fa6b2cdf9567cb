"""Approximate answers with stated error, and reproducible sampling.

* distinct buyers per month: HyperLogLog++ (``approx_count_distinct``) with a
  1% relative standard deviation, replaced by an exact count for months whose
  estimate is small, so small counts are exact;
* delivery-day quantiles: ``percentile_approx`` with accuracy 10,000, a rank
  error of at most n / 10,000;
* most sold products: a frequent-items sketch per partition, merged; its counts are
  off by a small share of all items at most;
* a per-status sample of exactly ceil(n / 100) orders: each order gets a seeded
  hash priority and the smallest priorities are kept, found from a priority
  histogram so no status is ranked in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.functions.columns import days_between, month_start
from martwright.operators.joins import bounded_broadcast
from martwright.plans.customers import buyer_orders
from martwright.plans.staging import Staged, staged_from_folder
from martwright.session import stored
from martwright.sources.raw import parquet_folder


def build_approx_distinct_buyers_by_month(staged: Staged, rsd: float = 0.01,
                                          exact_below: int = 1000) -> DataFrame:
    purchases = stored(buyer_orders(staged).where(F.col("order_purchase_ts").isNotNull()).select(
        month_start("order_purchase_ts").alias("month"), "customer_unique_id", "order_id"), "purchases")
    # counted apart from the orders: in one aggregate with a distinct count, every order would carry a sketch of its own
    estimates = purchases.groupBy("month").agg(F.approx_count_distinct("customer_unique_id", rsd).alias("estimate"))
    orders = purchases.select("month", "order_id").distinct().groupBy("month").agg(F.count("order_id").alias("orders"))
    # months are bounded by the calendar; the small ones are counted exactly
    small = bounded_broadcast(estimates.where(F.col("estimate") < exact_below).select("month"))
    exact = purchases.join(small, "month", "left_semi").select("month", "customer_unique_id").distinct() \
        .groupBy("month").agg(F.count(F.lit(1)).alias("exact"))
    return estimates.join(orders, "month").join(exact, "month", "left").select(
        "month", F.coalesce("exact", "estimate").cast("long").alias("buyers_estimate"), "orders")


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return build_approx_distinct_buyers_by_month(staged_from_folder(spark, folder))


def build_approx_delivery_days_quantiles(staged: Staged, accuracy: int = 10_000) -> DataFrame:
    orders = staged.orders.where(
        (F.col("order_status") == "delivered") & F.col("order_purchase_ts").isNotNull()
        & F.col("order_delivered_customer_ts").isNotNull()).distinct()
    states = staged.customers.select("customer_id", F.col("customer_state").alias("state"))
    values = orders.join(states, "customer_id", "left").select(
        "state", days_between("order_delivered_customer_ts", "order_purchase_ts").alias("days"))
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return values.groupBy("state").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "state", "orders", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days"))


def approx_delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return build_approx_delivery_days_quantiles(staged_from_folder(spark, folder))


def build_approx_top_products(raw_items: DataFrame, tracked: int = 20_000, report_share: float = 0.00375) -> DataFrame:
    """Products with at least ``report_share`` of all rows by their estimate.

    The sketch tracks 20,000 products, which keeps estimates within 0.025% of
    all rows.  Every product with 0.5% of rows is therefore reported and none
    under 0.25%; no more than 400 products can hold that much each.
    """
    total = raw_items.count()
    top = raw_items.select(F.explode(F.expr(f"approx_top_k(product_id, 400, {tracked})")).alias("top"))
    return top.where(F.col("top.count") >= F.lit(report_share * total)).select(
        F.col("top.item").alias("product_id"), F.col("top.count").alias("items_estimate"))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return build_approx_top_products(parquet_folder(spark, folder)("order_items_dataset"))


def exact_sample_per_group(df: DataFrame, group_col: str, id_cols: list[str], fraction: float, seed: int,
                           buckets: int = 4096) -> DataFrame:
    """Exactly ``ceil(n * fraction)`` distinct rows of each group, uniformly without replacement.

    A seeded 64-bit hash of the row is its priority; the rows with the smallest
    priorities are drawn.  A histogram of priorities (``buckets`` per group,
    bounded) locates each group's cut bucket; only rows in that one bucket are
    ranked, so the largest group is never ranked in one task.
    """
    prio = F.xxhash64(F.lit(seed), *[F.col(c) for c in id_cols])
    shift = 64 - int(math.log2(buckets))
    rows = df.select(group_col, *id_cols).distinct().withColumn("__prio", prio).withColumn(
        "__bucket", F.shiftright(F.col("__prio"), shift) + F.lit(buckets // 2))
    hist = rows.groupBy(group_col, "__bucket").agg(F.count(F.lit(1)).alias("n")).collect()
    per_group: dict = {}
    for r in hist:
        per_group.setdefault(r[group_col], []).append((r["__bucket"], r["n"]))
    cuts = []
    for g, bs in per_group.items():
        total = sum(n for _, n in bs)
        need = math.ceil(total * fraction)
        taken = 0
        for b, n in sorted(bs):
            if taken + n >= need:
                cuts.append((g, b, need - taken))
                break
            taken += n
    schema = f"{group_col} {dict(df.dtypes)[group_col]}, __cut long, __need long"
    cut_df = df.sparkSession.createDataFrame(cuts, schema)
    # one row per group: bounded by the number of groups
    joined = rows.join(F.broadcast(cut_df), rows[group_col].eqNullSafe(cut_df[group_col]), "inner").drop(
        cut_df[group_col])
    below = joined.where(F.col("__bucket") < F.col("__cut"))
    edge = joined.where(F.col("__bucket") == F.col("__cut"))
    order = [F.col("__prio")] + [F.col(c) for c in id_cols]
    edge = edge.withColumn("__r", F.row_number().over(Window.partitionBy(group_col).orderBy(*order))).where(
        F.col("__r") <= F.col("__need")).drop("__r")
    return below.unionByName(edge).select(*id_cols, group_col)


def build_sample_orders_by_status(staged: Staged, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return exact_sample_per_group(staged.orders, "order_status", ["order_id"], fraction, seed)


def sample_orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return build_sample_orders_by_status(staged_from_folder(spark, folder))

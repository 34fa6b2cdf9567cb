"""Streaming sales jobs over order, item and review rows landing as files.

Each job is a Structured Streaming query started with an available-now
trigger: it processes every file that has landed since the last run, records
its progress in the checkpoint folder, and stops.  Running it again after a
stop or a crash resumes from the checkpoint, so no row is lost or counted twice.

* ``order_item_join_stream``: stream-stream inner join of staged orders and
  items on ``order_id``, appended to a Parquet table (the file sink's commit log
  makes the output exactly-once).  Without an event-time bound on items, join
  state grows with the number of open order ids; RocksDB keeps it off-heap.
* ``daily_sales_stream``: one streaming aggregation per ``order_id`` over both
  streams (order rows, item rows, item revenue); daily totals are derived from
  the current per-order state, so orders and items match whichever arrives first.
* ``hourly_orders_stream``: per-batch counts per purchase hour and order,
  appended under the batch id and merged when read; with no streaming state
  and no watermark, a row counts however late it arrives.
* ``seller_review_scores_stream``: reviews joined to the stored items
  (stream-static join), aggregated per seller and review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import SUM_MONEY, to_day
from martwright.plans.staging import clean_order_items, clean_order_reviews, clean_orders
from martwright.sources import fs
from martwright.streaming.common import (
    latest_state,
    read_parquet_stream,
    run_to_end,
    use_rocksdb_state,
    write_updates,
)

JOIN_COLUMNS = ["order_id", "order_item_id", "customer_id", "order_status", "order_purchase_ts", "product_id",
                "seller_id", "price"]


def order_item_join_stream(spark: SparkSession, orders_in: str, items_in: str, out: str, checkpoint: str) -> None:
    use_rocksdb_state(spark)
    orders = clean_orders(read_parquet_stream(spark, orders_in, "orders_dataset")).select(
        "order_id", "customer_id", "order_status", "order_purchase_ts")
    items = clean_order_items(read_parquet_stream(spark, items_in, "order_items_dataset")).select(
        "order_id", "order_item_id", "product_id", "seller_id", "price")
    joined = orders.join(items, "order_id", "inner").select(*JOIN_COLUMNS)
    q = (joined.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).queryName("order_item_join").start(out))
    run_to_end(q)


def order_item_join_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*JOIN_COLUMNS)


_ORDER_STATE = "order_id string, order_rows bigint, day date, item_rows bigint, item_revenue decimal(28,2)"


def daily_sales_stream(spark: SparkSession, orders_in: str, items_in: str, sink: str, checkpoint: str) -> None:
    use_rocksdb_state(spark)
    orders = clean_orders(read_parquet_stream(spark, orders_in, "orders_dataset")).select(
        "order_id", F.lit(1).alias("is_order"), to_day("order_purchase_ts").alias("day"),
        F.lit(0).alias("is_item"), F.lit(None).cast("decimal(18,2)").alias("price"))
    items = clean_order_items(read_parquet_stream(spark, items_in, "order_items_dataset")).select(
        "order_id", F.lit(0).alias("is_order"), F.lit(None).cast("date").alias("day"), F.lit(1).alias("is_item"),
        "price")
    per_order = orders.unionByName(items).groupBy("order_id").agg(
        F.sum("is_order").cast("long").alias("order_rows"), F.max("day").alias("day"),
        F.sum("is_item").cast("long").alias("item_rows"), F.sum("price").cast(SUM_MONEY).alias("item_revenue"))
    run_to_end(write_updates(per_order, sink, checkpoint, "daily_sales"))


def daily_sales_result(spark: SparkSession, sink: str) -> DataFrame:
    state = latest_state(spark, sink, ["order_id"], _ORDER_STATE)
    matched = state.where((F.col("order_rows") > 0) & (F.col("item_rows") > 0))
    return matched.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("order_rows") * F.col("item_rows")).cast("long").alias("items"),
        F.sum(F.col("order_rows") * F.col("item_revenue")).cast(SUM_MONEY).alias("revenue"))


_HOUR_PARTS = "window_start timestamp_ntz, order_id string, rows bigint, delivered boolean, __batch bigint"


def hourly_orders_stream(spark: SparkSession, orders_in: str, sink: str, checkpoint: str) -> None:
    """Append each micro-batch's counts per (purchase hour, order) under its batch id.

    The job keeps no streaming state, so a row counts however late it arrives;
    a replayed batch overwrites its own folder, so nothing counts twice.
    """
    orders = clean_orders(read_parquet_stream(spark, orders_in, "orders_dataset")).where(
        F.col("order_purchase_ts").isNotNull())
    ntz = F.col("order_purchase_ts")
    hour = F.make_timestamp_ntz(F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.lit(0), F.lit(0))

    def store(batch: DataFrame, batch_id: int) -> None:
        parts = batch.groupBy(hour.alias("window_start"), "order_id").agg(
            F.count(F.lit(1)).alias("rows"), F.bool_or(F.col("order_status") == "delivered").alias("delivered"))
        parts.withColumn("__batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    q = (orders.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
         .trigger(availableNow=True).queryName("hourly_orders").start())
    run_to_end(q)


def hourly_orders_result(spark: SparkSession, sink: str) -> DataFrame:
    """Per hour: order rows, distinct orders and distinct delivered orders, from all batches so far."""
    parts = (spark.read.schema(_HOUR_PARTS).parquet(sink) if fs.exists(spark, sink)
             else spark.createDataFrame([], _HOUR_PARTS))
    per_order = parts.groupBy("window_start", "order_id").agg(
        F.sum("rows").alias("rows"), F.bool_or("delivered").alias("delivered"))
    return per_order.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("orders"),
        F.count_if("delivered").alias("delivered"))


_REVIEW_STATE = "seller_id string, review_id string, pairs bigint, score_sum bigint"


def seller_review_scores_stream(spark: SparkSession, reviews_in: str, stg_items: DataFrame, sink: str,
                                checkpoint: str) -> None:
    use_rocksdb_state(spark)
    reviews = clean_order_reviews(read_parquet_stream(spark, reviews_in, "order_reviews_dataset")).select(
        "order_id", "review_id", "review_score")
    pairs = reviews.join(stg_items.select("order_id", "seller_id"), "order_id", "inner")
    per_review = pairs.groupBy("seller_id", "review_id").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("review_score").cast("long").alias("score_sum"))
    run_to_end(write_updates(per_review, sink, checkpoint, "seller_review_scores"))


def seller_review_scores_result(spark: SparkSession, sink: str) -> DataFrame:
    state = latest_state(spark, sink, ["seller_id", "review_id"], _REVIEW_STATE)
    return state.groupBy("seller_id").agg(
        F.sum("pairs").cast("long").alias("review_rows"), F.count(F.lit(1)).alias("reviews"),
        (F.sum("score_sum") / F.sum("pairs")).alias("avg_score"))

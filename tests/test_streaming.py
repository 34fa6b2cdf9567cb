"""Streaming jobs process files dropped in rounds exactly once, matching the batch answer."""

import os
import shutil
import tempfile
import time

from pyspark.sql import functions as F

from martwright.plans.staging import clean_order_items, clean_orders
from martwright.sources.raw import RAW_SCHEMAS, parquet_folder
from martwright.streaming import sales


def split_into_files(spark, df, folder, pieces):
    """Consecutive files in stored row order (rows arrive at most 40 days late in that order)."""
    staging = tempfile.mkdtemp(prefix="cut-")
    ordered = df.withColumn("__i", F.monotonically_increasing_id())
    ordered.repartitionByRange(pieces, "__i").drop("__i").write.mode("overwrite").parquet(staging)
    return [os.path.join(staging, f) for f in sorted(os.listdir(staging)) if f.endswith(".parquet")]


def drop_in_order(files, landing):
    """Move files into the landing folder one second apart, as they would arrive (made-up arrival times)."""
    base = time.time()
    for i, f in enumerate(files):
        target = os.path.join(landing, f"{base:.0f}-{i:05d}-{os.path.basename(f)}")
        shutil.move(f, target)
        os.utime(target, (base + i, base + i))


def test_order_item_join_with_restart(spark, sf_small):
    raw = parquet_folder(spark, sf_small)
    landing_o, landing_i = tempfile.mkdtemp(prefix="o-"), tempfile.mkdtemp(prefix="i-")
    files_o = split_into_files(spark, raw("orders_dataset"), landing_o, 4)
    files_i = split_into_files(spark, raw("order_items_dataset"), landing_i, 4)
    out, ckpt = tempfile.mkdtemp(prefix="join-"), tempfile.mkdtemp(prefix="ckpt-")
    for round_files in ((files_o[:2], files_i[:1]), (files_o[2:], files_i[1:])):
        drop_in_order(round_files[0], landing_o)
        drop_in_order(round_files[1], landing_i)
        sales.order_item_join_stream(spark, landing_o, landing_i, out, ckpt)
    # a run with nothing new adds nothing
    sales.order_item_join_stream(spark, landing_o, landing_i, out, ckpt)
    got = sales.order_item_join_result(spark, out)
    want = clean_orders(raw("orders_dataset")).join(clean_order_items(raw("order_items_dataset")), "order_id").select(
        *sales.JOIN_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hourly_orders(spark, sf_small):
    raw = parquet_folder(spark, sf_small)
    landing = tempfile.mkdtemp(prefix="o-")
    drop_in_order(split_into_files(spark, raw("orders_dataset"), landing, 3), landing)
    sink, ckpt = tempfile.mkdtemp(prefix="h-"), tempfile.mkdtemp(prefix="ckpt-")
    sales.hourly_orders_stream(spark, landing, sink, ckpt)
    got = {r.window_start: (r.rows, r.orders) for r in sales.hourly_orders_result(spark, sink).collect()}
    o = clean_orders(raw("orders_dataset")).where(F.col("order_purchase_ts").isNotNull())
    want = {r.h: (r.rows, r.orders) for r in o.groupBy(F.date_trunc("hour", "order_purchase_ts").cast(
        "timestamp_ntz").alias("h")).agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("order_id").alias("orders")).collect()}
    assert got == want
    assert RAW_SCHEMAS["orders_dataset"]

"""Approximate queries keep their stated error bounds, checked against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from martwright.functions.columns import days_between
from martwright.plans import approx
from martwright.plans.staging import staged_from_folder
from martwright.sources.raw import parquet_folder


def test_delivery_quantiles_rank_error(spark, sf_mid):
    got = {r.state: r for r in approx.approx_delivery_days_quantiles(spark, sf_mid).collect()}
    staged = staged_from_folder(spark, sf_mid)
    o = staged.orders.where((F.col("order_status") == "delivered") & F.col("order_purchase_ts").isNotNull()
                            & F.col("order_delivered_customer_ts").isNotNull()).distinct()
    vals = o.join(staged.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id",
                  "left").select("state", days_between("order_delivered_customer_ts", "order_purchase_ts").alias("d"))
    by_state = vals.toPandas().groupby("state", dropna=False).d.apply(sorted).to_dict()
    for state, values in by_state.items():
        row = got[None if isinstance(state, float) else state]
        n = len(values)
        assert row.orders == n
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, 0.01 * n)


def test_top_products_bounds(spark, sf_mid):
    items = parquet_folder(spark, sf_mid)("order_items_dataset")
    n = items.count()
    exact = {r.product_id: r["count"] for r in items.groupBy("product_id").count().collect()}
    got = {r.product_id: r.items_estimate for r in approx.approx_top_products(spark, sf_mid).collect()}
    for pid, c in exact.items():
        if c >= 0.005 * n:
            assert pid in got
        if c < 0.0025 * n:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.0005 * n
    assert math.isfinite(n)


def test_orders_carry_no_sketch_of_their_own(spark, sf_small):
    plan = approx.approx_distinct_buyers_by_month(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line and "keys=" in line]
    assert sketches and not any("order_id" in line.split("functions=")[0] for line in sketches)

"""Whole jobs stay correct when one seller and one buyer hold a third of the rows.

The skewed tables are derived from the smallest test tables: every third item
is moved to one seller and every third customer record to one person (the ids
are made up for the test).  A tiny byte target forces many range partitions, so
the hot groups span partition boundaries as they would at scale.
"""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from martwright.plans import facts, reports
from martwright.sources.raw import RAW_TABLES, parquet_folder
from oracle import assert_same, duck

HOT_SELLER = "0" * 31 + "1"
HOT_PERSON = "f" * 32


@pytest.fixture(scope="module")
def skewed_dir(spark, sf_small):
    out = tempfile.mkdtemp(prefix="skewed-")
    raw = parquet_folder(spark, sf_small)
    for name in RAW_TABLES:
        df = raw(name)
        if name == "order_items_dataset":
            df = df.withColumn("seller_id", F.when(F.xxhash64("order_id", "order_item_id") % 3 == 0,
                                                   F.lit(HOT_SELLER)).otherwise(F.col("seller_id")))
        if name == "sellers_dataset":
            df = df.unionByName(df.limit(1).withColumn("seller_id", F.lit(HOT_SELLER)))
        if name == "customers_dataset":
            df = df.withColumn("customer_unique_id", F.when(F.xxhash64("customer_id") % 3 == 0, F.lit(HOT_PERSON))
                               .otherwise(F.col("customer_unique_id")))
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(out, f"{name}.parquet"))
    return out


@pytest.fixture(autouse=True)
def many_partitions(monkeypatch):
    from martwright.operators import keys
    monkeypatch.setattr(keys, "TARGET_PARTITION_BYTES", 4096)


@pytest.mark.parametrize("module,name", [
    (facts, "fact_sales"), (reports, "seller_sales_summary"), (reports, "top_sellers_by_month"),
    
])
def test_hot_keys(spark, skewed_dir, module, name):
    df = getattr(module, name)(spark, skewed_dir)
    assert_same(df, duck(skewed_dir), getattr(module, f"{name.upper()}_SQL"))


def test_hot_groups_are_really_hot(spark, skewed_dir):
    items = spark.read.parquet(os.path.join(skewed_dir, "order_items_dataset.parquet"))
    share = items.where(F.col("seller_id") == HOT_SELLER).count() / items.count()
    assert 0.25 < share < 0.45

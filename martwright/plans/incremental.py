"""Incremental maintenance: keyed upserts, extending the sales fact, and quarantining rows.

* ``merge_batches`` keeps a stored table with one row per key.  It takes any
  number of batches at once; for each key the row of the latest batch wins, and
  merging a batch twice changes nothing.
* ``extend_fact_sales`` brings the stored fact up to date with orders that are
  new or have received more items or payments.  Existing surrogate keys never
  change: only dimension members seen for the first time are numbered, after the
  current largest key.
* ``quarantine_staging`` splits each staged relation into rows passing its
  declared not-null checks and quarantined rows naming the failed columns, in
  one pass per relation.

All three publish their results as one snapshot, so a stopped run changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.columns import format_key
from martwright.operators.keys import Keyed, number_rows
from martwright.plans.dimensions import (
    Dimensions,
    customer_rows,
    day_rows,
    product_rows,
    seller_rows,
    zip_centroid_table,
)
from martwright.plans.facts import build_fact_sales, payment_totals
from martwright.plans.quality import STAGING_CHECKS
from martwright.plans.staging import Staged, staged_from_folder
from martwright.session import new_work_dir, stored
from martwright.sources.store import TableStore

def latest_per_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (a partial aggregate, skew-safe)."""
    values = [c for c in rows.columns if c != key]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.col(order_col)).alias("v"))
    return best.select(key, *[F.col(f"v.{c}").alias(c) for c in values])


def merge_batches(store: TableStore, name: str, rows: DataFrame, key: str, batch_col: str) -> None:
    """Upsert batches into the stored table ``name`` (created on first use), in the order of ``batch_col``."""
    incoming = stored(latest_per_key(rows, key, batch_col).drop(batch_col), "merge")
    parts = store.replace_rows(name, key, incoming.select(key), incoming, store.new_version())
    store.commit({name: parts}, {"layer": "merge"})


def extend_dimension(existing: DataFrame, candidates: DataFrame, natural_key: str, key_col: str,
                     prefix: str, order_by: list[str]) -> DataFrame:
    """The members of ``candidates`` missing from ``existing``, keyed after its largest key."""
    known = existing.select(F.col(natural_key).alias("known"))
    fresh = candidates.join(known, F.col(natural_key).eqNullSafe(F.col("known")), "left_anti")
    top = existing.agg(F.max(F.substring(key_col, len(prefix) + 1, 64).cast("long"))).first()[0] or 0
    numbered = number_rows(fresh, order_by, "__pos")
    return numbered.df.withColumn(key_col, format_key(prefix, F.col("__pos") + F.lit(top))).select(*existing.columns)


def changed_orders(staged: Staged, fact: DataFrame) -> DataFrame:
    """Ids of known orders whose items or payments differ from what the stored fact holds."""
    items = staged.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"))
    now = staged.orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies")).join(items, "order_id").join(
        payment_totals(staged.order_payments), "order_id", "left").select(
        "order_id", (F.col("items") * F.col("copies")).alias("items"),
        (F.col("price") * F.col("copies")).cast("decimal(38,2)").alias("price"),
        F.col("payment_value").alias("paid"))
    then = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(38,2)").alias("price"),
        F.max("payment_value").alias("paid"))
    same = F.lit(True)
    for column in ("order_id", "items", "price", "paid"):
        same &= now[column].eqNullSafe(then[column])
    return now.join(then, same, "left_anti").select("order_id")


def extend_fact_sales(staged: Staged, store: TableStore) -> int:
    """Bring the stored fact up to date; returns the rows written for new and changed orders."""
    changed = stored(changed_orders(staged, store.read("fact_sales")), "changed-orders")
    scoped = staged.replaced(stg_orders=staged.orders.join(changed, "order_id", "left_semi"))
    version = store.new_version()
    updates: dict[str, list[str]] = {}
    centroids = zip_centroid_table(staged.geolocation)
    dims = Dimensions(scoped)
    plans = [
        ("dim_customers", customer_rows(staged.customers, centroids), "customer_id", "customer_key", "C",
         ["customer_unique_id", "customer_id"]),
        ("dim_sellers", seller_rows(staged.sellers, centroids), "seller_id", "seller_key", "S", ["seller_id"]),
        ("dim_products", product_rows(staged.products, staged.category_translation), "product_id", "product_key", "P",
         ["product_id"]),
        ("dim_date", day_rows(staged.orders, staged.order_reviews), "full_date", "date_key", "D", ["full_date"]),
    ]
    for name, candidates, natural, key_col, prefix, order_by in plans:
        added = extend_dimension(store.read(name), candidates, natural, key_col, prefix, order_by)
        updates[name] = [*store.folders(name), store.write(name, added, version)[0]]
        whole = store.spark.read.parquet(*updates[name])
        dims.use(name, Keyed(whole, whole.count()))
    rows = stored(build_fact_sales(scoped, dims), "changed-facts")
    updates["fact_sales"] = store.replace_rows("fact_sales", "order_id", changed, rows, version)
    store.commit(updates, {"layer": "fact_sales_increment"})
    return rows.count()


def quarantine_staging(staged: Staged, store: TableStore) -> DataFrame:
    """Store clean and quarantined rows per staged relation; report rows per outcome."""
    version = store.new_version()
    by_relation: dict[str, list[str]] = {}
    for c in STAGING_CHECKS:
        if c.check_name == "not_null":
            by_relation.setdefault(c.table_name, []).append(c.column_name)
    report = []
    updates = {}
    for relation, columns in by_relation.items():
        failed = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
        tagged = staged.get(relation).withColumn("failed_columns", failed)
        bad = F.size("failed_columns") > 0
        parts = {"passed": (f"{relation}_clean", tagged.where(~bad).drop("failed_columns")),
                 "quarantined": (f"{relation}_quarantine", tagged.where(bad).withColumn("relation", F.lit(relation)))}
        for outcome, (name, rows) in parts.items():
            updates[name], count = store.write(name, rows, version)
            report.append((relation, outcome, count))
    store.commit(updates, {"layer": "quarantine"})
    return store.spark.createDataFrame(report, "relation string, outcome string, rows bigint")


def staging_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    store = TableStore(spark, new_work_dir(spark, "quarantine"))
    return quarantine_staging(staged_from_folder(spark, folder), store)

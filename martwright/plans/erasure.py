"""Erasing buyers from everything stored about them.

A buyer's records are found through linked tables: the customer records of the
person, the orders of those records, and all rows of those orders.  Rewritten
raw tables are published together, the star schema is rebuilt from what is left,
and the versions that still held the buyers are deleted.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.plans.refresh import refresh_star_schema, stored_raw
from martwright.plans.staging import Staged
from martwright.session import stored
from martwright.sources.csv_folder import RAW_NAMESPACE
from martwright.sources.raw import EXTRA_SCHEMAS, RAW_TABLES
from martwright.sources.store import TableStore

# tables whose rows belong to an order
OF_ORDERS = ("order_items_dataset", "order_payments_dataset", "order_reviews_dataset", "order_status_history")
# ids whose hashes are sent to every executor, where they take some 100 MB
MOST_HASHES = 4_000_000


def split_rows(table: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``table`` whose ``key`` is among the distinct ``ids``, and all others.

    Few rows share the 64-bit hash of their key with one of the ids.  Only these
    are shuffled and compared by the key itself; the hashes are small enough for
    every executor.  With very many ids all rows are compared by the key.
    """
    columns = [F.col(c) for c in table.columns]
    if ids.count() > MOST_HASHES:
        return table.join(ids, key, "left_semi").select(*columns), table.join(ids, key, "left_anti").select(*columns)
    hashes = F.broadcast(ids.select(F.xxhash64(key).alias("__hash")).distinct())
    hashed = table.withColumn("__hash", F.xxhash64(key))
    alike, unlike = (hashed.join(hashes, "__hash", how).select(*columns) for how in ("left_semi", "left_anti"))
    return alike.join(ids, key, "left_semi").select(*columns), unlike.unionByName(
        alike.join(ids, key, "left_anti").select(*columns))


def erase_buyers(store: TableStore, buyers: DataFrame) -> DataFrame:
    """Remove the buyers in ``buyers`` (``customer_unique_id``); returns ``table_name, rows_removed, rows_left``.

    Rows of unknown orders and repeated rows of others stay.  A second run finds
    nothing and rewrites nothing.  Only versions written through ``store`` itself
    are deleted; if earlier runs left others that may still hold the buyers, a
    warning lists their folders for whoever keeps them.
    """
    raw = stored_raw(store)
    asked = stored(buyers.select("customer_unique_id").distinct(), "asked-buyers")
    found = stored(split_rows(raw("customers_dataset"), "customer_unique_id", asked)[0].select(
        "customer_unique_id", "customer_id"), "erased-customers")
    persons, records = (stored(found.select(c).distinct(), "erased-ids") for c in found.columns)
    orders = stored(split_rows(raw("orders_dataset"), "customer_id", records)[0].select(
        "order_id").distinct(), "erased-orders")
    links = {"customers_dataset": ("customer_unique_id", persons), "orders_dataset": ("customer_id", records),
             **{name: ("order_id", orders) for name in OF_ORDERS}}
    version, written, report = store.new_version(), {}, []
    for name in (*RAW_TABLES, *EXTRA_SCHEMAS):
        table = raw(name)
        rows, removed = table.count(), 0
        if name in links:
            key, erased = links[name]
            if not erased.isEmpty():
                path, left = store.write(RAW_NAMESPACE + name, split_rows(table, key, erased)[1], version)
                removed = rows - left
                # a version that lacks nothing is never published, and deleted below
                if removed:
                    written[RAW_NAMESPACE + name] = path
        report.append((name, removed, rows - removed))
    if written:
        store.commit(written, {"layer": "raw", "erased": True})
        refresh_star_schema(Staged(raw), store)
    if others := store.drop_replaced():
        warnings.warn(f"versions from earlier runs may still hold erased buyers: {', '.join(others)}", stacklevel=2)
    return store.spark.createDataFrame(report, "table_name string, rows_removed bigint, rows_left bigint")

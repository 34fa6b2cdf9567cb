"""A star schema that grows load by load: members keep the keys they once got, and stored facts stay as they are."""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import format_key
from martwright.operators.keys import number_rows
from martwright.session import stored
from martwright.sources.store import TableStore

SALES = "monthly_sales/"
SALES_SCHEMA = ("load_month date, order_id string, order_item_id bigint, customer_key string, seller_key string, "
                "product_key string")
# each stored dimension with its id, the order in which new members are numbered, and the letter before the number
DIMENSIONS = {
    "customer": ("customer_id", ["customer_unique_id", "customer_id"], "C"),
    "seller": ("seller_id", ["seller_id"], "S"),
    "product": ("product_id", ["product_id"], "P"),
}


def _month_keys(store: TableStore, name: str, members: DataFrame, rows: DataFrame, version: str) -> tuple[DataFrame, str | None]:
    """The keys of all members that ``rows`` name, and the folder of those among them that are new (None if none).

    New members are numbered after the last stored one.  Of the stored dimension
    only the members of this month go on, so a load costs one pass over it.
    """
    id_col, order, letter = DIMENSIONS[name]
    named = rows.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    new, last, keys = members.select(*order).join(named, id_col, "left_semi").dropDuplicates([id_col]), 0, None
    if store.has(name):
        known = store.read(name)
        last = known.count()  # keys have no gaps, so the number of members is the highest key
        keys = stored(known.join(named, id_col, "left_semi"), "month-keys")
        new = new.join(keys.select(id_col), id_col, "left_anti")
    numbered = number_rows(new, list(order), "position")
    schema, path = f"{id_col} string, {name}_key string", None
    if numbered.rows:
        keyed = numbered.df.select(id_col, format_key(letter, F.col("position") + last).alias(f"{name}_key"))
        path = store.write(name, keyed, version, rows=numbered.rows)[0]
        added = store.spark.read.schema(schema).parquet(path)
        keys = added if keys is None else keys.unionByName(added)
    return store.spark.createDataFrame([], schema) if keys is None else keys, path


def load_month(store: TableStore, month: datetime.date | None, orders: DataFrame, items: DataFrame, customers: DataFrame,
               sellers: DataFrame, products: DataFrame) -> None:
    """Add the orders of one month (None: those without a time) and their items to the stored star schema.

    New customers, sellers and products are numbered after the stored ones; each
    table only gains files, and all appear together.  Loading a month again adds
    no member and puts the month's sales in the place of the earlier ones.  An id
    that is in no table has a NULL key.
    """
    version = store.new_version()
    orders = orders.select("order_id", "customer_id")
    pairs = stored(orders.join(items.select("order_id", "order_item_id", "seller_id", "product_id"), "order_id"), "month-sales")
    sources = {"customer": (customers, orders), "seller": (sellers, pairs), "product": (products, pairs)}
    with ThreadPoolExecutor(max_workers=len(sources)) as pool:
        found = dict(zip(sources, pool.map(lambda name: _month_keys(store, name, *sources[name], version), sources)))
    updates = {name: [*store.folders(name), path] for name, (_, path) in found.items() if path}
    sales = pairs
    for name, (keys, _) in found.items():
        sales = sales.join(keys, DIMENSIONS[name][0], "left")
    table = f"{SALES}{month.isoformat() if month else 'undated'}"
    sales = sales.select(F.lit(month).cast("date").alias("load_month"), "order_id", "order_item_id",
                         *[f"{name}_key" for name in DIMENSIONS])
    updates[table] = store.write(table, sales, version, rows=0)[0]
    store.commit(updates, {"layer": "monthly sales", "month": month.isoformat() if month else None})


def monthly_sales(store: TableStore) -> DataFrame:
    """The sales of all months loaded so far."""
    folders = [path for table in store.latest().tables if table.startswith(SALES) for path in store.folders(table)]
    return store.spark.read.schema(SALES_SCHEMA).parquet(*folders)

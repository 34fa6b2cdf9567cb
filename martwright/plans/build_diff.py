"""What a new build of the star schema changes, shown before it replaces the old one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, FloatType

# each surrogate key, the dimension that gives it out and the column it stands for
KEYS = {"customer_key": ("dim_customers", "customer_id"), "seller_key": ("dim_sellers", "seller_id"),
        "product_key": ("dim_products", "product_id"), "date_key": ("dim_date", "full_date")}
# amounts computed as doubles, whose last digits depend on the order of summing
ROUNDED = ("payment_value", "payment_allocated")


def comparable(build: dict[str, DataFrame], relation: str) -> DataFrame:
    """A relation of one build without surrogate keys, which every build gives out anew.

    A dimension loses its own key; a fact has the ids and the day that its keys
    stand for, and its computed amounts rounded to four places.
    """
    rows = build[relation]
    for key, (dimension, natural) in KEYS.items():
        if key not in rows.columns:
            continue
        if relation != dimension:
            # adaptive execution broadcasts small dimensions and splits the keys that many facts share
            meaning = build[dimension].select(key, F.col(natural).alias(f"{key}_meaning"))
            rows = rows.join(meaning, key, "left")
        rows = rows.drop(key)
    return rows.withColumns({c: F.round(c, 4) for c in ROUNDED if c in rows.columns})


def digest(df: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of the values of some columns; NULL differs from every value, and -0.0 is 0.0."""
    def text(name: str) -> Column:
        kind, value = df.schema[name].dataType, F.col(f"`{name}`")
        if isinstance(kind, BinaryType):
            return F.hex(value)
        return (value + F.lit(0.0) if isinstance(kind, (DoubleType, FloatType)) else value).cast("string")

    # a NULL field is left out of the JSON text
    return F.unhex(F.sha2(F.to_json(F.struct(*[text(c).alias(c) for c in columns])), 256))


def comparable_digests(build: dict[str, DataFrame], relation: str) -> DataFrame:
    """One digest for each row of ``comparable``, equal for equal rows.

    Rows shrink to a digest and their keys before they are joined, and each
    meaning goes into the digest at once, so no join shuffles whole rows.
    """
    rows = build[relation].withColumns({c: F.round(c, 4) for c in ROUNDED if c in build[relation].columns})
    keys = [key for key in KEYS if key in rows.columns and KEYS[key][0] != relation]
    rows = rows.select(*keys, digest(rows, [c for c in rows.columns if c not in KEYS]).alias("digest"))
    for i, key in enumerate(keys):
        dimension, natural = KEYS[key]
        rows = rows.join(build[dimension].select(key, F.col(natural).alias("meaning")), key, "left")
        rows = rows.select(*keys[i + 1:], digest(rows, ["digest", "meaning"]).alias("digest"))
    return rows


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row of either side with ``old_rows`` and ``new_rows``, how often it occurs there.

    NULL equals NULL.  Equal rows are counted before the shuffle, so a row
    repeated very often costs no more than any other.
    """
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = old.withColumns({"old_rows": one, "new_rows": none}).unionByName(
        new.withColumns({"old_rows": none, "new_rows": one}))
    return both.groupBy(*[F.col(f"`{c}`") for c in old.columns]).agg(
        F.sum("old_rows").alias("old_rows"), F.sum("new_rows").alias("new_rows"))


def added_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that ``new`` has more often than ``old``, each as often as it was added."""
    more = row_changes(old, new).where("new_rows > old_rows")
    return more.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("new_rows") - F.col("old_rows")))).select(
        *[F.col(f"`{c}`") for c in old.columns])


def removed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that ``old`` has more often than ``new``, each as often as it was removed."""
    return added_rows(new, old).select(*[F.col(f"`{c}`") for c in old.columns])


def compare_builds(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """One row per relation: its rows in each build, and how many are kept, added and removed.

    Repeats count: a row found m times before and n times now is kept min(m, n)
    times.  A changed row is one removed and one added.
    """
    report = None
    for relation in old:
        changes = row_changes(comparable_digests(old, relation), comparable_digests(new, relation))
        kept = F.coalesce(F.sum(F.least("old_rows", "new_rows")), F.lit(0))
        before, after = (F.coalesce(F.sum(c), F.lit(0)) for c in ("old_rows", "new_rows"))
        row = changes.agg(F.lit(relation).alias("relation"), before.alias("old_rows"), after.alias("new_rows"), kept.alias("kept"),
                          (after - kept).alias("added"), (before - kept).alias("removed"))
        report = row if report is None else report.unionByName(row)
    return report

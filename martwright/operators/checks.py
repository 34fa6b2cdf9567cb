"""Declarative data checks: not-null, uniqueness and relationships.

A check passes when its violation query returns no rows.  Reports count
violations for many checks in one Spark job:

* all not-null checks on one table share a single aggregate pass
  (``count_if`` per column), so a table is scanned once however many columns
  are checked;
* uniqueness is a grouped count (partial aggregation before the shuffle);
* relationships are a left-anti join of the non-NULL child keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Each non-NULL value occurring more than once, with its number of rows."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def relationship_violations(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row with an equal ``field``."""
    keys = parent.select(F.col(field).alias("__parent_key"))
    return child.where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti")


@dataclass(frozen=True)
class Check:
    table_name: str
    column_name: str
    check_name: str  # 'not_null', 'unique' or 'relationships'
    parent_name: str | None = None
    parent_field: str | None = None


def _failures_row(table: str, column: str, check: str, failures: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"), failures.cast("long").alias("failures")]


def violations(check: Check, tables: dict[str, DataFrame]) -> DataFrame:
    """The violating rows of one check (available for any check of a report)."""
    df = tables[check.table_name]
    if check.check_name == "not_null":
        return not_null_violations(df, check.column_name)
    if check.check_name == "unique":
        return unique_violations(df, check.column_name)
    return relationship_violations(df, check.column_name, tables[check.parent_name], check.parent_field)


def run_checks(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its failure count and whether it passed, as one job."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[str]] = {}
    for c in checks:
        if c.check_name == "not_null":
            by_table.setdefault(c.table_name, []).append(c.column_name)
    for table, columns in by_table.items():
        counted = tables[table].agg(*[F.count_if(F.col(col).isNull()).alias(f"c{i}")
                                      for i, col in enumerate(columns)])
        stack = ", ".join(f"'{col}', c{i}" for i, col in enumerate(columns))
        parts.append(counted.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, failures)")
                     .select(F.lit(table).alias("table_name"), "column_name",
                             F.lit("not_null").alias("check_name"), F.col("failures").cast("long")))
    for c in checks:
        if c.check_name == "unique":
            v = unique_violations(tables[c.table_name], c.column_name)
        elif c.check_name == "relationships":
            v = relationship_violations(tables[c.table_name], c.column_name,
                                        tables[c.parent_name], c.parent_field)
        else:
            continue
        parts.append(v.agg(*_failures_row(c.table_name, c.column_name, c.check_name, F.count(F.lit(1)))))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("failures") == 0)

"""A profile of every column of the raw tables, to read before modelling them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from martwright.sources.raw import EXTRA_SCHEMAS, RAW_SCHEMAS, RawSource, parquet_folder

PROFILED = (*RAW_SCHEMAS, *EXTRA_SCHEMAS)


def _values(name: str, table: DataFrame) -> DataFrame:
    """One row per value of a table; the value is in ``text``, ``whole`` or ``number``, or in none if it is missing."""
    cells = []
    for field in table.schema:
        value, kind = F.col(f"`{field.name}`"), field.dataType
        whole, number = isinstance(kind, IntegralType), isinstance(kind, NumericType)
        none = F.lit(None)
        cells.append(F.struct(
            F.lit(field.name).alias("column_name"),
            (none if number else value).cast("string").alias("text"),
            (value if whole else none).cast("long").alias("whole"),
            F.nanvl(value.cast("double"), none.cast("double")).alias("number") if number and not whole
            else none.cast("double").alias("number")))
    return table.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells)))


def build_raw_table_profile(spark: SparkSession, raw: RawSource, tables: Iterable[str] = PROFILED) -> DataFrame:
    """Rows, missing and distinct values, extremes and the most frequent value of each column.

    Equal values are counted together before they are shuffled, and only these
    counts are aggregated by column, so neither a frequent value nor a column of
    a large table ends up in one task.  A table without rows still has a row per
    column.  Ties for the most frequent value go to the least.
    """
    frames = {name: raw(name) for name in tables}
    kinds = ["text", "whole", "number"]
    counts = None
    for name, table in frames.items():
        some = _values(name, table)
        counts = some if counts is None else counts.unionByName(some)
    counts = counts.groupBy("table_name", "column_name", *kinds).agg(F.count(F.lit(1)).alias("n"))
    columns = spark.createDataFrame(
        [(name, column) for name, table in frames.items() for column in table.columns], "table_name string, column_name string")
    counts = counts.unionByName(columns.withColumn("n", F.lit(0).cast("long")), allowMissingColumns=True)

    there = F.coalesce("text", F.col("whole").cast("string"), F.col("number").cast("string")).isNotNull()
    as_double = F.coalesce("number", F.col("whole").cast("double"))
    top = F.min(F.when(there, F.struct((-F.col("n")).alias("n"), *kinds)))
    found = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(there, 0).otherwise(F.col("n"))).alias("missing"),
        F.count_if(there).alias("distinct_values"), top.alias("top"),
        F.min("text").alias("least_text"), F.max("text").alias("greatest_text"),
        F.min(as_double).alias("least_number"), F.max(as_double).alias("greatest_number"))
    return found.select(
        "table_name", "column_name", "rows", "missing", "distinct_values", F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_rows"),
        "least_text", "greatest_text", F.col("top.text").alias("top_text"), "least_number", "greatest_number",
        F.coalesce("top.number", F.col("top.whole").cast("double")).alias("top_number"))


def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return build_raw_table_profile(spark, parquet_folder(spark, folder))


def _column_sql(table: str, column: str, kind: str) -> str:
    found = "min(v), max(v), arg_min(v, (-n, v))"
    number = f"and not isnan({column})" if kind == "double" else ""
    none = "null, null, null"
    return f"""select '{table}' as table_name, '{column}' as column_name, (select count(*) from {table}) as rows,
       (select count(*) from {table}) - coalesce(sum(n), 0) as missing, count(*) as distinct_values, coalesce(max(n), 0) as top_rows,
       {f"{found}, {none}" if kind == "string" else f"{none}, {found}"}
from (select {column} as v, count(*) as n from {table} where {column} is not null {number} group by 1)"""


RAW_TABLE_PROFILE_SQL = "\nunion all\n".join(
    _column_sql(table, *column.split()) for table, columns in {**RAW_SCHEMAS, **EXTRA_SCHEMAS}.items()
    for column in columns.split(","))

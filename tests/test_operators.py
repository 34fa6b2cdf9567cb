"""Distributed operators against brute force, on small inputs with hot groups, ties and NULLs."""

import collections
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from martwright.functions.columns import (
    cast_int_half_even,
    days_between,
    format_key,
    pad_zip,
    title_case,
    weekday_sunday_zero,
)
from martwright.operators.checks import relationship_violations, unique_violations
from martwright.operators.graph import connected_components
from martwright.operators.keys import assign_ordered_keys, number_rows
from martwright.plans.approx import build_approx_top_products, exact_sample_per_group


@pytest.fixture(scope="module")
def skewed(spark):
    """Made-up rows: group 'hot' holds a third of them; values repeat; some are NULL."""
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 == 0 else f"g{rnd.randint(0, 40)}"
        v = None if i % 97 == 0 else float(rnd.randint(0, 200))
        rows.append((f"id{i:05d}", g, v))
    return spark.createDataFrame(rows, "id string, grp string, v double")


def test_scalar_columns(spark):
    df = spark.createDataFrame(
        [(1037, "mogi-guacu", 2.5, "2018-01-07"), (123456, "d'oeste  x", 3.5, "2018-01-10"),
         (None, None, None, None)], "z bigint, city string, q double, d string")
    got = df.select(pad_zip("z"), title_case("city"), cast_int_half_even("q"),
                    weekday_sunday_zero(F.col("d").cast("date")), format_key("C", F.lit(123456789))).collect()
    assert [tuple(r) for r in got] == [("01037", "Mogi-Guacu", 2, 0, "C123456789"),
                                       ("12345", "D'Oeste  X", 4, 3, "C123456789"),
                                       (None, None, None, None, "C123456789")]


def test_bad_time_text_fails(spark):
    from martwright.functions.columns import cast_wall_clock
    df = spark.createDataFrame([("junk",)], "t string")
    with pytest.raises(Exception):
        df.select(cast_wall_clock("t")).collect()


def test_days_between_is_exact(spark):
    df = spark.createDataFrame([("2018-01-01 00:00:00", "2018-01-02 12:00:00")], "a string, b string")
    got = df.select(days_between(F.col("b").cast("timestamp_ntz"), F.col("a").cast("timestamp_ntz"))).first()[0]
    assert got == 1.5


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_keys_equal_row_number(spark, skewed, parts):
    order = [F.col("v").asc_nulls_last(), F.col("id").asc()]
    keyed = assign_ordered_keys(skewed, order, "K", "k", partitions=parts)
    want = skewed.withColumn("k", format_key("K", F.row_number().over(Window.orderBy(*order))))
    assert keyed.rows == 3000
    assert sorted(map(tuple, keyed.df.select("id", "k").collect())) == sorted(
        map(tuple, want.select("id", "k").collect()))


def test_partition_count_follows_input_size(spark, skewed):
    from martwright.operators.keys import range_partitions
    assert range_partitions(skewed.select("id")) >= 1
    assert range_partitions(spark.range(10)) == 1


def test_keys_on_empty_input(spark):
    empty = spark.createDataFrame([], "id string")
    keyed = assign_ordered_keys(empty, ["id"], "K", "k")
    assert keyed.rows == 0 and keyed.df.count() == 0


def test_numbering_survives_repartitioning(spark, skewed):
    a = number_rows(skewed.repartition(7), ["id"], "p", partitions=5).df.select("id", "p").collect()
    b = number_rows(skewed.repartition(2, "grp"), ["id"], "p", partitions=9).df.select("id", "p").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert sorted(r.p for r in a) == list(range(1, 3001))


def test_top_products_within_the_error_when_most_products_are_not_tracked(spark):
    rnd = random.Random(3)
    values = ["hot"] * 3000 + [f"p{int(rnd.paretovariate(0.9)) % 30000}" for _ in range(60000)]
    df = spark.createDataFrame([(v,) for v in values], "product_id string").repartition(6)
    got = {r.product_id: r.items_estimate for r in build_approx_top_products(df, tracked=2000).collect()}
    exact = collections.Counter(values)
    assert {v for v, n in exact.items() if n >= 0.005 * len(values)} <= set(got)
    assert all(exact[v] >= 0.0025 * len(values) and abs(n - exact[v]) <= 0.0025 * len(values) for v, n in got.items())


def test_exact_sample_per_group(spark, skewed):
    a = exact_sample_per_group(skewed, "grp", ["id"], 0.01, seed=1).collect()
    b = exact_sample_per_group(skewed, "grp", ["id"], 0.01, seed=1).collect()
    c = exact_sample_per_group(skewed, "grp", ["id"], 0.01, seed=2).collect()
    sizes = skewed.groupBy("grp").count().collect()
    got = collections.Counter(r.grp for r in a)
    assert got == {r.grp: math.ceil(r["count"] / 100) for r in sizes}
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) and sorted(map(tuple, a)) != sorted(map(tuple, c))
    assert len({r.id for r in a}) == len(a)


def test_connected_components(spark):
    # a long chain, a star around one hub, and a separate pair
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    edges += [("hub", f"leaf{i}") for i in range(30)] + [("x1", "x2"), ("x2", "x1")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src string, dst string"))
           .collect()}
    want = {f"n{i:03d}": "n000" for i in range(61)}
    want.update({f"leaf{i}": "hub" for i in range(30)}, hub="hub", x1="x1", x2="x1")
    assert got == want


def test_check_operators(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,), (None,)], "k string")
    assert [tuple(r) for r in unique_violations(df, "k").collect()] == [("a", 3)]
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",)], "k string")
    assert [r.k for r in relationship_violations(child, "k", parent, "k").collect()] == ["z", "z"]


def test_keys_follow_a_replaced_file_and_outlive_any_cache(spark, tmp_path):
    import pandas as pd

    def keyed():
        rows = spark.read.parquet(str(tmp_path))
        return assign_ordered_keys(rows, ["v"], "K", "k", partitions=8)

    pd.DataFrame({"v": range(5000)}).to_parquet(tmp_path / "a.parquet")
    first = keyed()
    pd.DataFrame({"v": range(7000, 7010)}).to_parquet(tmp_path / "a.parquet")
    spark.catalog.clearCache()
    assert [r.k for r in first.df.orderBy("v").collect()] == [f"K{i:08d}" for i in range(1, 5001)]
    assert keyed().rows == 10
    assert not spark.sparkContext._jsc.getPersistentRDDs()

"""Column profiles and the comparison of two builds on a few hand-worked rows (all made up)."""

import math

from martwright.plans.build_diff import added_rows, comparable_digests, compare_builds, removed_rows
from martwright.plans.profile import build_raw_table_profile


def test_profile_of_odd_columns(spark):
    tables = {
        "t": spark.createDataFrame(
            [("b", 2**53 + 1, 1.5, None), ("a", 2**53, math.nan, None), ("", 2**53, -0.0, None), (None, None, 0.0, None),
             ("b", 7, None, None), ("a", 7, 1.5, None)], "`a.b` string, whole long, number double, nothing string"),
        "none": spark.createDataFrame([], "x double"),
    }
    got = {(r[0], r[1]): tuple(r[2:]) for r in build_raw_table_profile(spark, tables.get, tables).collect()}
    assert got == {
        ("t", "a.b"): (6, 1, 3, 2, "", "b", "a", None, None, None),
        # neighbours beyond the exact range of doubles are still different values
        ("t", "whole"): (6, 1, 3, 2, None, None, None, 7.0, float(2**53), 7.0),
        ("t", "number"): (6, 2, 2, 2, None, None, None, 0.0, 1.5, 0.0),
        ("t", "nothing"): (6, 6, 0, 0, None, None, None, None, None, None),
        ("none", "x"): (0, 0, 0, 0, None, None, None, None, None, None)}


def build(spark, customers, facts):
    """A build with one dimension and one fact; keys are numbered from the given first one."""
    return {"dim_customers": spark.createDataFrame(customers, "customer_key string, customer_id string, city string"),
            "fact_sales": spark.createDataFrame(facts, "customer_key string, order_id string, payment_value double")}


def test_builds_are_compared_by_what_keys_stand_for(spark):
    old = build(spark, [("C1", "x", None), ("C2", "y", "Rio")],
                [("C1", "o1", 1.00001), ("C1", "o1", 1.0), ("C2", "o2", None), (None, "o3", 2.0)])
    new = build(spark, [("C1", "w", "Rio"), ("C2", "x", None), ("C3", "y", "Recife")],
                [("C2", "o1", 1.0), ("C3", "o2", None), ("C3", "o2", None), (None, "o3", 2.0), ("C1", "o4", 3.0)])
    got = {r.relation: tuple(r[1:]) for r in compare_builds(old, new).collect()}
    assert got == {"dim_customers": (2, 3, 1, 2, 1), "fact_sales": (4, 5, 3, 2, 1)}
    empty = {name: table.limit(0) for name, table in old.items()}
    assert {tuple(r[1:]) for r in compare_builds(empty, empty).collect()} == {(0, 0, 0, 0, 0)}


def test_added_and_removed_rows_come_as_often_as_they_changed(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, v int")
    new = spark.createDataFrame([("a", 1), ("b", None), ("b", None), ("b", None), ("c", 4)], "k string, v int")
    assert sorted(map(tuple, added_rows(old, new).collect()), key=str) == [("b", None), ("b", None), ("c", 4)]
    assert sorted(map(tuple, removed_rows(old, new).collect()), key=str) == [("a", 1), ("c", 3)]


def test_compared_rows_are_short_digests(spark):
    facts = [("C1", "o1", 0.0), ("C1", "o1", -0.0), ("C1", "o1", None), (None, "o1", 0.0), ("C2", None, 0.0), ("C1", "null", None)]
    one = build(spark, [("C1", "x", None), ("C2", "y", "Rio")], facts)
    found = comparable_digests(one, "fact_sales")
    assert found.columns == ["digest"]
    rows = [bytes(r.digest) for r in found.collect()]
    assert {len(r) for r in rows} == {32} and len(rows) == 6 and len(set(rows)) == 5

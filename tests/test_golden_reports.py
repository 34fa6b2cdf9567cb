"""Reports over the small hand-worked star schema; expected values follow from the rules, not from other code.

All ids and values below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from martwright.plans import order_history, reports
from martwright.plans.dimensions import Dimensions
from martwright.plans.staging import Staged
from test_golden import raw_tables

N = None
JANUARY, MARCH = dt.date(2018, 1, 1), dt.date(2018, 3, 1)


@pytest.fixture(scope="module")
def staged(spark):
    return Staged(raw_tables(spark))


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_monthly_sales_by_category(staged):
    # order o1 was paid 48 for items of 30 and 10, order o2 has no payment, o5 has no purchase time
    assert rows(reports.build_monthly_sales_by_category(staged, Dimensions(staged))) == {
        (JANUARY, "a_goods", 1, 1, Decimal("30.00"), Decimal("1.00"), 36.0),
        (JANUARY, N, 2, 2, Decimal("60.00"), Decimal("2.00"), 12.0),
        (MARCH, "a_goods", 1, 1, Decimal("0.00"), Decimal("1.00"), 0.0),
        (N, N, 1, 1, Decimal("20.00"), Decimal("1.00"), 25.0)}


def test_order_status_funnel(staged):
    assert rows(reports.build_order_status_funnel(staged)) == {
        ("delivered", 1, 0.2, 1, 0), ("canceled", 1, 0.2, 1, 0), ("shipped", 1, 0.2, 1, 0), ("created", 2, 0.4, 1, 0)}


def test_sales_cube(staged):
    cube = reports.build_sales_cube(staged).collect()
    found = {(r.level, r.month, r.category, r.state): (r["items"], r.orders, r.buyers, r.revenue) for r in cube}
    assert found["total", N, N, N] == (5, 4, 2, Decimal("110.00"))
    # person u2 bought in two months and is one buyer of the state; o5 names no known customer
    assert found["state", N, N, "SP"] == (4, 3, 2, Decimal("90.00"))
    assert found["state", N, N, N] == (1, 1, 0, Decimal("20.00"))
    assert found["month+category", JANUARY, "a_goods", N] == (1, 1, 1, Decimal("30.00"))
    assert {level for level, *_ in found} == {
        "total", "month", "category", "state", "month+category", "month+state", "category+state", "month+category+state"}


def test_review_word_counts(spark):
    schema = "review_id string, order_id string, review_score long, review_comment_message string"
    reviews = spark.createDataFrame([
        ("r1", "o1", 5, "Muito bom, bom!"), ("r1", "o1", 5, "Muito bom, bom!"), ("r2", "o2", 5, "BOM"), ("r3", "o3", 1, "ruim"),
        ("r4", "o4", 1, N), ("r5", "o5", 1, "...")], schema)
    assert rows(reports.build_review_word_counts(reviews)) == {
        (5, 1, "bom", 3, 2), (5, 2, "muito", 1, 1), (1, 1, "ruim", 1, 1)}


def test_category_basket_pairs(spark, staged):
    named = spark.createDataFrame([(f"p{i}", f"c{i}") for i in range(4)], "product_id string, product_category_name string")
    names = spark.createDataFrame([(f"c{i}", f"n{i}") for i in range(3)],
                                  "product_category_name string, product_category_name_english string")
    items = spark.createDataFrame([("o1", "p2"), ("o1", "p0"), ("o1", "p1"), ("o1", "p1"), ("o2", "p0"), ("o2", "p1"),
                                   ("o3", "p0"), ("o3", "p3"), ("o4", "p2")], "order_id string, product_id string")
    small = staged.replaced(stg_products=named, stg_category_translation=names, stg_order_items=items)
    assert rows(reports.build_category_basket_pairs(small)) == {
        ("n0", "n1", 2, 2 / 3), ("n0", "n2", 1, 1 / 3), ("n1", "n2", 1, 1 / 2)}


def test_order_status_transitions(spark):
    history = spark.createDataFrame([
        ("a", 1, "created", "2018-01-31 22:00:00"), ("a", 2, " Approved", "2018-02-01 01:30:00"),
        ("a", 2, " Approved", "2018-02-01 01:30:00"), ("a", 3, "shipped", "2018-02-03 01:30:00"),
        ("b", 1, "created", "2018-02-01 00:00:00"), ("b", 2, "approved", "2018-02-01 01:00:00")],
        "order_id string, change_seq long, order_status string, changed_at string")
    february = dt.date(2018, 2, 1)
    assert rows(order_history.build_order_status_transitions(history)) == {
        (february, "created", "approved", 2, 2, 2.25, 3.5), (february, "approved", "shipped", 1, 1, 48.0, 48.0)}

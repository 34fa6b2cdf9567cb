"""A small hand-worked example: expected values worked out by hand from the rules of each job.

All ids, names and values below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from martwright.operators.checks import run_checks
from martwright.plans.dimensions import Dimensions
from martwright.plans.facts import build_fact_reviews, build_fact_sales
from martwright.plans.quality import MART_CHECKS, mart_tables
from martwright.plans.staging import Staged
from martwright.sources.raw import RAW_SCHEMAS

N = None


def raw_tables(spark):
    rows = {
        "customers_dataset": [("c1", "u2", 1037, " sao paulo ", " sp"), ("c2", "u1", 13450, "olho d'agua", "sp"),
                              ("c3", "u2", 99999, "MOGI-GUACU", "SP")],
        "geolocation_dataset": [(1037, -23.54, -46.63, "sao paulo", "SP"), (1037, -23.55, -46.64, "sao paulo", "SP"),
                                (13450, -22.754, -47.414, "x", "SP")],
        "sellers_dataset": [("s1", 13450, " santos/sp", "SP"), ("s2", 500, "itu", "SP")],
        "products_dataset": [("p1", "cat_a", 10.0, 100.0, 2.5, 1.0, 1.0, 1.0, 1.0),
                             ("p2", "cat_b", 10.0, 100.0, 3.5, 1.0, 1.0, 1.0, 1.0),
                             ("p3", N, N, N, N, N, N, N, N)],
        "product_category_name_translation": [("cat_a", "a_goods"), (N, N)],
        "orders_dataset": [
            ("o1", "c1", " Delivered ", "2018-01-07 10:00:00", N, N, N, "2018-01-20 00:00:00"),
            ("o2", "c2", "canceled", "2018-01-07 23:59:59", N, N, N, "2018-01-20 00:00:00"),
            ("o3", "c3", "shipped", "2018-03-31 08:00:00", N, N, N, "2018-04-20 00:00:00"),
            ("o4", "c3", "created", "2018-04-02 09:00:00", N, N, N, "2018-04-20 00:00:00"),
            ("o5", "c9", "created", N, N, N, N, "2018-04-20 00:00:00")],
        "order_items_dataset": [("o1", 1, "p1", "s1", "2018-01-08 00:00:00", 30.0, 1.0),
                                ("o1", 2, "p2", "s1", "2018-01-08 00:00:00", 10.0, 1.0),
                                ("o2", 1, "p3", "s2", "2018-01-08 00:00:00", 50.0, 1.0),
                                ("o3", 1, "p1", "s1", "2018-04-01 00:00:00", 0.0, 1.0),
                                ("o5", 1, "p9", "s9", "2018-04-01 00:00:00", 20.0, 1.0),
                                ("o9", 1, "p1", "s1", "2018-04-01 00:00:00", 5.0, 1.0)],
        "order_payments_dataset": [("o1", 1, "credit_card", 1, 40.0), ("o1", 2, "voucher", 1, 8.0),
                                   ("o3", 1, "credit_card", 1, 7.0), ("o4", 1, "credit_card", 1, 9.0),
                                   ("o5", 1, "credit_card", 1, 25.0)],
        "order_reviews_dataset": [("r1", "o1", 5, N, "good", "2018-01-10 00:00:00", "2018-01-11 00:00:00"),
                                  ("r1", "o2", 5, N, "good", "2018-01-10 00:00:00", "2018-01-11 00:00:00"),
                                  ("r2", "o4", 1, "late", "bad", "2018-04-02 00:00:00", "2018-04-03 00:00:00")],
    }
    frames = {name: spark.createDataFrame(data, RAW_SCHEMAS[name]) for name, data in rows.items()}
    return frames.__getitem__


@pytest.fixture(scope="module")
def star(spark):
    staged = Staged(raw_tables(spark))
    dims = Dimensions(staged).build_all()
    return staged, dims


def test_staged_customers_and_sellers(star):
    staged, _ = star
    got = sorted(tuple(r) for r in staged.customers.select(
        "customer_zip_code_prefix", "customer_city", "customer_state").collect())
    assert got == [("01037", "Sao Paulo", "SP"), ("13450", "Olho D'Agua", "SP"), ("99999", "Mogi-Guacu", "SP")]
    got = sorted(tuple(r) for r in staged.sellers.select("seller_zip_code_prefix", "seller_city").collect())
    assert got == [("00500", "Itu"), ("13450", " Santos/Sp")]


def test_dimensions(star):
    _, dims = star
    cust = {r.customer_id: (r.customer_key, r.geolocation_lat, r.geolocation_lng) for r in dims.customers.df.collect()}
    assert cust == {"c2": ("C00000001", Decimal("-22.75"), Decimal("-47.41")),
                    "c1": ("C00000002", Decimal("-23.55"), Decimal("-46.64")),
                    "c3": ("C00000003", None, None)}
    sellers = {r.seller_id: (r.seller_key, r.geolocation_lat) for r in dims.sellers.df.collect()}
    assert sellers == {"s1": ("S00000001", Decimal("-22.75")), "s2": ("S00000002", None)}
    prods = {r.product_id: (r.product_key, r.product_category_name_english, r.product_photos_qty)
             for r in dims.products.df.collect()}
    assert prods == {"p1": ("P00000001", "a_goods", 2), "p2": ("P00000002", None, 4), "p3": ("P00000003", None, None)}
    dates = sorted((r.date_key, r.full_date, r.weekday, r.quarter) for r in dims.dates.df.collect())
    assert dates == [("D00000001", dt.date(2018, 1, 7), 0, 1), ("D00000002", dt.date(2018, 1, 10), 3, 1),
                     ("D00000003", dt.date(2018, 3, 31), 6, 1), ("D00000004", dt.date(2018, 4, 2), 1, 2),
                     ("D00000005", None, None, None)]


def test_fact_sales(star):
    staged, dims = star
    rows = {(r.order_id, r.order_item_id): r for r in build_fact_sales(staged, dims).collect()}
    assert set(rows) == {("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o5", 1)}
    o11, o12, o2, o3, o5 = (rows[k] for k in [("o1", 1), ("o1", 2), ("o2", 1), ("o3", 1), ("o5", 1)])
    assert (o11.customer_key, o11.seller_key, o11.product_key, o11.date_key) == (
        "C00000002", "S00000001", "P00000001", "D00000001")
    assert (o11.payment_value, o11.payment_allocated) == (48.0, 36.0)
    assert (o12.payment_value, o12.payment_allocated, o12.product_key) == (48.0, 12.0, "P00000002")
    assert (o2.customer_key, o2.payment_value, o2.payment_allocated) == ("C00000001", None, None)
    assert (o3.date_key, o3.payment_value, o3.payment_allocated) == ("D00000003", 7.0, 0.0)
    assert (o5.customer_key, o5.seller_key, o5.product_key, o5.date_key) == (None, None, None, None)
    assert (o5.payment_value, o5.payment_allocated) == (25.0, 25.0)


def test_fact_reviews(star):
    staged, dims = star
    got = sorted(tuple(r) for r in build_fact_reviews(staged, dims).select(
        "review_id", "customer_key", "seller_key", "date_key", "review_score", "review_comment_title").collect())
    assert got == [("r1", "C00000001", "S00000002", "D00000002", 5, "No Comment"),
                   ("r1", "C00000002", "S00000001", "D00000002", 5, "No Comment"),
                   ("r1", "C00000002", "S00000001", "D00000002", 5, "No Comment")]


def test_mart_checks(star):
    staged, dims = star
    report = {(r.table_name, r.column_name, r.check_name): r.failures
              for r in run_checks(MART_CHECKS, mart_tables(staged, dims)).collect()}
    assert len(report) == 13
    failing = {k: v for k, v in report.items() if v}
    assert failing == {("dim_date", "year", "not_null"): 1, ("dim_date", "month", "not_null"): 1,
                       ("fact_sales", "customer_key", "not_null"): 1, ("fact_sales", "product_key", "not_null"): 1,
                       ("fact_sales", "seller_key", "not_null"): 1, ("fact_sales", "date_key", "not_null"): 1}

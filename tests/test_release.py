"""The release of coded orders, on a few hand-worked buyers (all made up)."""

import re

from martwright.plans.release import anonymised_order_release, release_tables, zip_regions
from martwright.plans.staging import staged_from_folder


def test_rare_zips_are_merged_with_their_neighbours(spark):
    rows = [("12345", b) for b in "abc"] + [("12346", b) for b in "ab"] + [("12399", "c"), ("12399", "c")]
    # one buyer at two zips is one buyer; 13 and 90 are too rare at every length
    rows += [("13000", "d"), ("13001", "d"), ("13002", "e"), ("90000", "a"), ("90001", "a"), (None, "f"), ("12345", None)]
    found = zip_regions(spark.createDataFrame(rows, "zip string, buyer string"), least=3).collect()
    assert {(r.zip, r.region) for r in found} == {
        ("12345", "12345"), ("12346", "123"), ("12399", "123")}
    assert len(found) == 3


def test_release_names_nobody(spark, odd_dir):
    staged = staged_from_folder(spark, odd_dir)
    tables = {name: table.toPandas() for name, table in release_tables(staged, "made-up secret").items()}
    orders = tables["orders"]
    assert orders.order_code.is_unique and orders.order_code.map(lambda c: re.fullmatch("[0-9a-f]{64}", c) is not None).all()
    sizes = orders[orders.region != "*"].groupby("region").buyer_code.nunique()
    assert (sizes >= 10).all()
    ids = {r[0] for column in ("order_id", "customer_id") for r in staged.orders.select(column).collect()}
    ids |= {r[0] for r in staged.customers.select("customer_unique_id").collect()}
    for name in ("items", "payments", "review_scores"):
        assert tables[name].order_code.isin(orders.order_code).any()
    for table in tables.values():
        for column in table.select_dtypes(["object", "string"]):
            assert not ids & set(table[column].dropna())


def test_other_secrets_give_other_codes(spark, sf_small):
    one, other = (anonymised_order_release(spark, sf_small, s).select("order_code") for s in ("a", "b"))
    assert one.count() == other.count() and one.intersect(other).count() == 0

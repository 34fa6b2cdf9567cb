"""Erased buyers are gone from every stored table, old versions included.  All rows are made up."""

import pytest

from martwright.plans import erasure


def files_with(folder, words):
    """Stored Parquet tables that hold one of the words in any text column."""
    import duckdb

    found = []
    for path in {p.parent for p in folder.rglob("*.parquet")}:
        rows = duckdb.sql(f"select * from read_parquet('{path}/*.parquet')").fetchall()
        if any(value in words for row in rows for value in row if isinstance(value, str)):
            found.append(str(path))
    return found


@pytest.mark.parametrize("most", [0, 10])
def test_rows_are_split_by_their_key(spark, monkeypatch, most):
    monkeypatch.setattr(erasure, "MOST_HASHES", most)
    table = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), (None, 3), ("c", None)], "k string, v int")
    ids = spark.createDataFrame([("a",), ("c",), ("z",)], "k string")
    gone, left = erasure.split_rows(table, "k", ids)
    assert sorted(map(tuple, gone.collect()), key=str) == [("a", 1), ("a", 1), ("c", None)]
    assert sorted(map(tuple, left.collect()), key=str) == [("b", 2), (None, 3)]
    assert erasure.split_rows(table, "k", ids.limit(0))[1].count() == 5

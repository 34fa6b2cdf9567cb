from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from martwright.llm import sharding


def slots(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.shard].append(r.slot)
    return {shard: sorted(taken) for shard, taken in found.items()}


@pytest.mark.parametrize("rows", [1, 2, 3, 7, 12, 13, 101, 1000])
def test_places_are_a_permutation(spark, rows):
    def places(seed):
        place = sharding.shuffle_of(spark, rows, seed).place(F.col("id"))
        return [r[0] for r in spark.range(rows).select(place).collect()]

    found = places(5)
    assert sorted(found) == list(range(rows))
    if rows > 100:
        assert sum(i == p for i, p in enumerate(found)) < 10 and sum(map(int.__eq__, found, places(6))) < 10


def test_shards_are_even_and_gapless_whatever_the_partitions(documents):
    docs = documents([(i, f"text {i % 7}") for i in range(1003)])
    rows = sharding.shard_rows(docs, shards=8).collect()
    assert all(taken == list(range(len(taken))) for taken in slots(rows).values())
    sizes = [len(taken) for taken in slots(rows).values()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    assert sorted(sharding.shard_rows(docs.repartition(5), shards=8).collect()) == sorted(rows)


def test_documents_of_every_shard_span_the_ids(spark, sf_small):
    rows = sharding.document_shards(spark, sf_small).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert all(r.size == len(texts[r.doc_id].encode()) + 1 for r in rows) and len(rows) == len(texts)
    middle = sorted(texts)[len(texts) // 2]
    for shard in range(16):
        ids = [r.doc_id for r in rows if r.shard == shard]
        assert min(ids) < middle < max(ids)


def test_odd_rows_and_empty_table(odd_documents, no_documents):
    rows = sharding.shard_rows(odd_documents.selectExpr("*", "map('a', 1) AS tags", "'kept' AS slot"), shards=2)
    assert rows.columns[-3:] == ["slot", "shard", "slot_"] and rows.count() == 9
    places = {(r.shard, r.slot_) for r in rows.collect()}
    assert places == {(i % 2, i // 2) for i in range(9)}
    assert sharding.shard_rows(no_documents).count() == 0

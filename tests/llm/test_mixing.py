import math

import pytest
from pyspark.sql import functions as F

from martwright.llm import mixing


@pytest.mark.parametrize("mean", [0.3, 1.0, 7.5, 900.0])
def test_copies_are_the_poisson_quantile(spark, mean):
    got = spark.range(1, 200).select((F.col("id") / 200).alias("u")).select(
        "u", mixing.poisson_copies(F.col("u"), F.lit(mean)).alias("n")).collect()
    for row in got:
        below, k, total = 0.0, 0, math.exp(-mean)
        log_p = -mean
        while row.u >= total + 1e-12:
            below, k = total, k + 1
            log_p += math.log(mean / k)
            total += math.exp(log_p)
        assert row.n == k, (row, below)


def test_shares_reach_the_target_weights(documents):
    docs = documents([(i, "ten chars.", "big" if i % 10 else "small") for i in range(20_000)])
    mixed = mixing.mix_sources(docs, weights={"big": 1, "small": 1}, epochs=0.8)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert counts["big"] == pytest.approx(8000, rel=0.05) and counts["small"] == pytest.approx(8000, rel=0.05)
    again = mixing.mix_sources(docs, weights={"big": 1, "small": 1}, epochs=0.8)
    assert mixed.exceptAll(again).count() == 0
    ids = [r.doc_id for r in mixed.limit(1000).collect()]
    assert ids != sorted(ids)


def test_unlisted_sources_are_left_out_and_null_is_a_source(documents):
    docs = documents([(i, "text", None if i % 2 else "a") for i in range(200)])
    assert {r.source for r in mixing.mix_sources(docs, weights={None: 2.0}, epochs=3).collect()} == {None}


def test_odd_rows_and_empty_table(odd_documents, no_documents):
    mixed = mixing.mix_sources(odd_documents, epochs=20)
    assert mixed.columns == [*odd_documents.columns, "copy_no_", "target_rate"]
    assert mixed.select("source").distinct().count() == 4
    assert mixing.mix_sources(no_documents).count() == 0

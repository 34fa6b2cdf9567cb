import tracemalloc

import numpy as np
import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from martwright.llm import exact_dedup


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_copies_match_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_same(exact_dedup.exact_copies(spark, folder), duck(folder), exact_dedup.EXACT_COPIES_SQL)


def test_odd_rows_have_defined_groups(odd_documents):
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(odd_documents).collect()}
    assert got == {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True), (5, 6, 3, False),
                   (6, 6, 3, True), (None, None, 1, True), (8, 8, 1, True)}


def test_drop_copies_keeps_one_row_per_text_and_all_columns(odd_documents):
    kept = exact_dedup.drop_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 2, 3, 4, 6, 8]
    assert {r.suspect for r in kept.collect()} == {"kept"}


def test_empty_table(no_documents):
    assert exact_dedup.copy_groups(no_documents).count() == 0
    assert exact_dedup.drop_copies(no_documents).count() == 0


def test_filter_flags_every_repeat_even_when_far_too_small(spark):
    # 3,000 values, a third of them twice, in a filter for a hundred
    values = spark.range(3000).unionByName(spark.range(1000)).repartition(7).select(F.xxhash64("id").alias("h"))
    bits = exact_dedup.filter_bits(100)
    found = exact_dedup.filled_positions(values, bits)
    twice = np.array([r.h for r in spark.range(1000).select(F.xxhash64("id").alias("h")).collect()])
    at = exact_dedup._positions(twice, bits)
    assert (found[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all()


def test_filter_levels_equal_plain_sets_within_little_memory():

    bits = exact_dedup.MAX_BITS
    draw = np.random.default_rng(3)
    batches = [draw.integers(0, bits, 5000), draw.integers(0, 4000, 5000), draw.integers(0, 4000, 5000)]
    tracemalloc.start()
    once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    for batch in batches:
        exact_dedup._add_positions(once, twice, batch)
    assert tracemalloc.get_traced_memory()[1] < 100_000_000
    tracemalloc.stop()
    values, times = np.unique(np.concatenate(batches), return_counts=True)
    assert np.flatnonzero(np.unpackbits(once)).tolist() == values.tolist()
    assert np.flatnonzero(np.unpackbits(twice)).tolist() == values[times > 1].tolist()

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import packing, token_counts

# texts made up to meet special strings, contractions, accents, marks and blanks of all kinds
TEXTS = ["", " ", "it's <|endoftext|>abc's ÉCOLE.\t\nx", "İstanbul ΣΑΣ don't'll ...", "a.b, 12,5 <|ENDOFTEXT|>",
         "éa ﬁ  nbsp em", "x" * 3000, "no-blank," * 400, "The The the THE", "日本語 текст 😀😀"]


@pytest.fixture(scope="module")
def tokenizer_json():
    return packing.read_tokenizer("word_bpe_49k.json")


@pytest.fixture(scope="module")
def counter(tokenizer_json):
    return token_counts.CountingTransducer(tokenizer_json)


def expected(counter, texts):
    return [e.ids for e in counter.tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("chunk", [7, 100, 1 << 16])
def test_counts_equal_the_tokenizer_for_any_chunk_size(counter, chunk):
    got = token_counts.count_texts(pa.array(TEXTS), counter, chunk)
    assert got.tolist() == [len(ids) for ids in expected(counter, TEXTS)]


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("abcdehinorstTHE' .,!\n1é"), max_size=60))
def test_random_texts_count_like_the_tokenizer(counter, text):
    assert token_counts.count_texts(pa.array([text]), counter, 9).tolist() == [len(expected(counter, [text])[0])]


def test_real_documents_count_like_the_tokenizer(spark, sf_small, counter):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    got = {r.doc_id: r for r in token_counts.document_token_counts(spark, sf_small).collect()}
    want = dict(zip(texts, map(len, expected(counter, list(texts.values())))))
    assert {i: r.n_tokens for i, r in got.items()} == want
    assert all(r.n_bytes == len(texts[i].encode()) and r.over_limit == (r.n_tokens > 2048) for i, r in got.items())


def test_counts_of_odd_rows(odd_documents, no_documents, tokenizer_json):
    rows = token_counts.count_tokens(odd_documents, tokenizer_json).collect()
    assert len(rows) == 9 and {r.n_tokens for r in rows if r.doc_id in (1, 2, 3)} == {0}
    assert token_counts.count_tokens(no_documents, tokenizer_json).count() == 0


def check_packs(docs, rows, counter, capacity):
    ids = {i: [*e, 2] for i, e in zip([d.doc_id for d in docs], expected(counter, [d.text or "" for d in docs]))}
    seen, packs = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        assert r.doc_tokens == len(ids[r.doc_id])
        seen[r.doc_id].append((r.start, r.length))
        packs[r.sequence_id].append((r.offset, r.length))
    for i, whole in ids.items():
        assert sum(n for _, n in seen[i]) == len(whole) and len({s for s, _ in seen[i]}) == len(seen[i])
    for parts in packs.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    assert set(packs) == set(range(len(packs)))
    return sum(map(len, ids.values())) / (capacity * len(packs))


def test_every_token_is_packed_once_with_little_padding(spark, sf_small, counter):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").collect()
    rows = packing.packed_documents(spark, sf_small).collect()
    assert check_packs(docs, rows, counter, packing.CAPACITY) > 0.95


def test_packing_odd_rows(odd_documents, no_documents, tokenizer_json):
    rows = packing.pack_documents(odd_documents, tokenizer_json, capacity=64).collect()
    assert sum(r.length for r in rows if r.doc_id == 6) == 2 * sum(r.length for r in rows if r.doc_id == 5)
    assert [r.length for r in rows if r.doc_id in (1, 2)] == [1, 1]
    assert max(r.offset + r.length for r in rows) <= 64
    assert packing.pack_documents(no_documents, tokenizer_json).count() == 0


@given(st.dictionaries(st.integers(1, 50), st.integers(1, 40), min_size=1, max_size=30))
def test_placements_fill_packs_without_overlap(histogram):
    packs, ranks = defaultdict(list), defaultdict(list)
    for p in packing.place_lengths(histogram, 50):
        ranks[p.length] += range(p.first_rank, p.first_rank + p.count)
        for k in range(p.count):
            packs[p.first_pack + k].append((p.offset, p.length))
    assert {length: sorted(r) for length, r in ranks.items()} == {k: list(range(n)) for k, n in histogram.items()}
    for parts in packs.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 50

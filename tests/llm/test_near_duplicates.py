import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import near_duplicates as near


def shingles(text):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Links per document and classes, from all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    links, label = dict.fromkeys(texts, 0), {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    return links, label


@pytest.fixture(scope="module")
def variants():
    """Families of texts made by changing a few words of a random one, some just above and below the threshold."""
    draw = random.Random(3)
    texts = {}
    for family in range(60):
        words = [f"w{draw.randrange(5000)}" for _ in range(draw.choice([6, 40, 150, 400]))]
        for _ in range(draw.choice([1, 2, 5])):
            changed = list(words)
            for _ in range(draw.randrange(0, max(2, len(words) // 35))):
                changed[draw.randrange(len(words))] = "changed"
            texts[len(texts) + 1] = " ".join(changed)
    return texts


def check(got, texts):
    links, label = brute_force(texts)
    assert {r.doc_id: r.n_links for r in got} == links
    assert {r.doc_id: r.class_id for r in got} == label
    assert {r.doc_id for r in got if r.kept} == set(label.values())


def test_links_and_classes_equal_brute_force(documents, variants):
    check(near.similar_documents(documents(list(variants.items()))).collect(), variants)


def test_a_group_larger_than_a_block_is_compared_in_tiles(documents, variants, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 16)
    monkeypatch.setattr(near, "BUCKET", 20)
    base = [f"base{i}" for i in range(100)]
    texts = dict(variants)
    for i in range(70):
        changed = list(base)
        changed[i] = f"own{i}"
        texts[1000 + i] = " ".join(changed)
    check(near.similar_documents(documents(list(texts.items()))).collect(), texts)


def test_edited_copies_of_large_uniform_families_are_found(documents, monkeypatch):
    """Each family has more almost identical texts than a bucket holds, and one copy just above the threshold."""
    monkeypatch.setattr(near, "BUCKET", 20)
    texts = {}
    for family in range(16):
        words = [f"f{family}w{i}" for i in range(400)]
        for i in range(25):
            texts[family * 100 + i] = " ".join([*words[:-1], f"serial{i}"])
        texts[family * 100 + 99] = " ".join("edited" if i % 50 == 20 else w for i, w in enumerate(words))
    got = {r.doc_id: r.class_id for r in near.similar_documents(documents(list(texts.items()))).collect()}
    assert got == {i: i // 100 * 100 for i in texts}


def test_odd_rows_have_defined_classes(odd_documents, no_documents):
    got = {r.doc_id: r for r in near.similar_documents(odd_documents).collect()}
    assert [got[i].class_id for i in (1, 2, 3, 4, 5, 6, None, 8)] == [1, 2, 3, 4, 5, 5, None, 8]
    assert (got[5].n_links, got[6].class_size, got[1].n_links) == (2, 3, 0)
    kept = near.drop_similar(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 1, 2, 3, 4, 5, 8]
    assert near.similar_documents(no_documents).count() == 0
    assert near.drop_similar(no_documents).count() == 0


def test_case_punctuation_and_spacing_do_not_matter(documents):
    got = near.similar_documents(documents([(1, "One, two THREE four. five six"), (2, "one two\nthree-four five six!")]))
    assert {r.class_id for r in got.collect()} == {1}


def test_runs_reach_the_recall():
    assert near.runs_for(0.5) < near.runs_for(0.99) < near.runs_for(0.9999)


def test_jaccard_matrix_equals_sets():
    draw = np.random.default_rng(1)
    sets = [set(draw.integers(0, 30, draw.integers(1, 25)).tolist()) for _ in range(40)]
    flat = np.concatenate([np.array(sorted(s), np.uint64) for s in sets])
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    got = near.linked_sets(flat, begins, 0.5)
    want = [[i != j and len(a & b) / len(a | b) >= 0.5 for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    assert (got == np.array(want)).all()


def test_groups_stay_whole_across_batches():
    keys = [1, 1, 2, 3, 3, 3, 3, 4, 5, 5]
    whole = pa.RecordBatch.from_pydict({"k": keys})
    for size in (1, 2, 3, 10):
        tables = list(near.whole_groups((whole.slice(i, size) for i in range(0, 10, size)), "k"))
        parts = [t.column("k").to_pylist() for t in tables]
        assert sum(parts, []) == keys
        assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:]))

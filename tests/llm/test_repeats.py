import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import repeats


def longest_lyndon(word):
    def is_lyndon(w):
        return all(w < w[k:] for k in range(1, len(w)))

    return [max(n for n in range(1, len(word) - i + 1) if is_lyndon(word[i : i + n])) for i in range(len(word))]


def plain_runs(words, least):
    """Every run by trying all periods from all starts."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 3), min_size=1, max_size=24))
def test_grouping_gives_the_longest_lyndon_words(word):
    assert repeats.lyndon_lengths(np.array(word)).tolist() == longest_lyndon(word)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=40), min_size=1, max_size=3), st.sampled_from([2, 4, 7, 12]))
def test_runs_equal_trying_every_period(texts, least):
    offsets = np.cumsum([0, *map(len, texts)])
    got = repeats.text_runs(np.array([c for t in texts for c in t], np.int64), offsets, least)
    want = [(int(at) + s, n, p) for at, text in zip(offsets, texts) for s, n, p in plain_runs(text, least)]
    assert got == sorted(want)


@pytest.mark.parametrize("period", [1, 5, 700])
def test_long_runs_have_exact_ends(period):
    words = [*range(1000, 1050), *[i % period for i in range(5000)], *range(2000, 2050)]
    assert repeats.text_runs(np.array(words), np.array([0, len(words)])) == [(50, 5000, period)]


def test_repeats_collapse_to_one_period(documents):
    phrase = "the same six words again and"
    rows = repeats.collapse_repeats(documents([
        (1, f"before {' '.join([phrase] * 4)} after"), (2, phrase), (3, "ha " * 11), (4, "ha x\tha " * 12)])).collect()
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert found[1] == ([(1, 28, 7)] if len(phrase.split()) == 7 else [(1, 24, 6)], f"before {phrase} after")
    assert found[2] == ([], phrase) and found[3] == ([], " ".join(["ha"] * 11))
    assert found[4] == ([(0, 24, 2)], "ha x ha")


def test_digests_equal_a_plain_version_on_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect() if len(r.text) < 3000}
    # every third text is doubled, so that long periods occur
    texts = {i: t if i % 3 else f"{t} {t}" for i, t in texts.items()}
    found = repeats.run_digests(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert len(found) == len(texts) and any(r.n_runs > 0 for r in found) and any(r.n_runs == 0 for r in found)
    for r in found:
        words = re.findall("[^\x20\x09-\x0d]+", texts[r.doc_id])
        runs = plain_runs(words, 12)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        best = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        assert (r.n_runs, r.start, r.length, r.period) == (len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r.collapsed_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_odd_rows_and_empty_table(odd_documents, no_documents):
    rows = repeats.collapse_repeats(odd_documents.selectExpr("*", "'kept' AS runs"))
    assert rows.columns[-3:] == ["runs", "runs_", "collapsed"]
    found = [r for r in rows.collect()]
    assert len(found) == 9 and all(r.runs_ == [] and r.runs == "kept" for r in found)
    assert {r.collapsed for r in found if r.doc_id in (1, 2, 3)} == {""}
    assert repeats.run_digests(no_documents).count() == 0

import itertools
import zlib

import numpy as np
import pytest

from martwright.llm import quality, toxicity


def held_out_scores(spark, folder, scores, label, keeps):
    """Scores and labels of held-out documents; also checks which documents are held out."""
    rows = scores(spark, folder).collect()
    assert all(r.held_out == keeps(zlib.crc32(str(r.doc_id).encode())) and 0 <= r.score <= 1 for r in rows)
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    return [(r.score, r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]


def test_quality_of_held_out_documents(spark, sf_mid):
    rows = held_out_scores(spark, sf_mid, quality.quality_scores, "quality", lambda c: c % 4 == 2)
    assert np.mean([p == y for _, p, y in rows]) > 0.95


def test_toxicity_of_held_out_documents(spark, sf_mid):
    rows = held_out_scores(spark, sf_mid, toxicity.toxicity_scores, "toxic", lambda c: c % 5 == 0)
    assert np.mean([p for _, p, y in rows if not y]) < 0.03
    assert np.mean([p for _, p, y in rows if y]) >= 0.5


def test_word_probabilities_equal_enumeration():
    draw = np.random.default_rng(5)
    moves, offsets = draw.normal(size=(2, 2)), np.array([0, 5, 5, 6, 14])
    unary = draw.normal(size=14)
    got = toxicity.word_probabilities(unary, offsets, moves)
    for a, b in itertools.pairwise(offsets):
        total, toxic = 0.0, np.zeros(b - a)
        for states in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(sum(unary[a + i] * s for i, s in enumerate(states))
                            + sum(moves[s, t] for s, t in itertools.pairwise(states)))
            total += weight
            toxic += weight * np.array(states)
        assert np.allclose(got[a:b], toxic / total)


@pytest.fixture(scope="module")
def insults():
    """A field trained on made-up documents in which words beginning with "grumb" are toxic."""
    draw = np.random.default_rng(2)
    texts, labels = [], []
    for i in range(400):
        words = [f"w{k}" for k in draw.integers(0, 300, 40)]
        if i % 4 == 0:
            for ending in ("el", "ix", "o"):
                words.insert(int(draw.integers(0, 40)), f"grumb{ending}")
        texts.append(" ".join(words))
        labels.append(int(i % 4 == 0))
    return toxicity.train(texts, labels)


def test_spans_mark_unseen_forms_of_toxic_words(documents, insults):
    text = "W12 w7 – you GRUMBENHEIT, w9 w30"
    row = toxicity.score_toxicity(documents([(1, text)]), insults).first()
    assert row.toxicity > 0.5 and [text[s.start : s.end] for s in row.toxic_spans] == ["GRUMBENHEIT"]


def test_an_insult_in_few_of_many_toxic_documents_is_learned(spark, documents):
    """Made-up documents: one insult is in most toxic ones, another in 1% of them, and the sample has 20 of each label."""
    draw = np.random.default_rng(4)
    rows, labels = [], []
    for i in range(6000):
        words = [f"w{k}" for k in draw.integers(0, 300, 20)]
        if i % 4 == 0:
            words.insert(int(draw.integers(0, 20)), "zwackel" if i % 400 == 0 else "grumbel")
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    model = toxicity.learn(documents(rows), spark.createDataFrame(labels, "doc_id long, toxic int"), per_label=20)
    texts = [(1, "w1 w2 zwackel w3"), (2, "w1 w2 grumbel w3"), (3, "w1 w2 w4 w3")]
    got = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(documents(texts), model).collect()}
    assert got[1] > 0.5 and got[2] > 0.5 and got[3] < 0.1


def test_odd_rows_and_missing_labels(spark, odd_documents, no_documents, insults):
    got = toxicity.score_toxicity(odd_documents, insults)
    assert got.columns == [*odd_documents.columns, "toxicity_", "toxic_spans"]
    assert {r.doc_id: r.toxicity_ for r in got.collect()}[1] == 0
    labels = spark.createDataFrame([(5, None, None)], "doc_id long, quality int, toxic int")
    blank = toxicity.score_toxicity(odd_documents, toxicity.learn(odd_documents, labels))
    assert max(r.toxicity_ for r in blank.collect()) < 0.01
    rated = quality.score_quality(odd_documents, quality.learn(odd_documents, labels))
    assert rated.columns[-1] == "quality_" and {r.quality_ for r in rated.collect()} == {0.5}
    assert toxicity.score_toxicity(no_documents, insults).count() == 0
    assert quality.score_quality(no_documents, quality.train([], [])).count() == 0


def test_votes_equal_brute_force():
    texts = [f"{'ABC ' * (i % 7)} some words {i} here; and there" for i in range(60)]
    labels = [i % 7 > 2 for i in range(60)]
    model = quality.train(texts, labels)
    counts = quality.text_features(quality.pa.array(texts[:9]))
    for row, got in zip(model.project(counts), model.vote(counts)):
        near = sorted(((float(row @ v), y) for v, y in zip(model.vectors, labels)), reverse=True)[: quality.NEIGHBOURS]
        weights = [max(s, 0) ** 8 for s, _ in near]
        want = (sum(w for w, (_, y) in zip(weights, near) if y) + 1e-3 * np.mean(labels)) / (sum(weights) + 1e-3)
        # ties at the border of the neighbourhood may fall either way
        assert got == pytest.approx(want, abs=0.05)

import hashlib
import random

import numpy as np
import pytest

from martwright.llm import fingerprints as marks


def prose(seed, words=300):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(2, 9))) for _ in range(words))


def test_every_row_meets_its_next_one(documents):
    texts = {i * 3: prose(i, 5 + i % 40) for i in range(200)}
    got = {r.doc_id: r for r in marks.edited_likeness(documents(list(texts.items())), ranges=9).collect()}
    ids = sorted(texts)
    for i, following in zip(ids, ids[1:] + ids[:1]):
        text, quarter = texts[i], len(texts[i]) // 4
        edited = text[: len(text) - quarter] + texts[following][:quarter]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()


def test_likeness_follows_the_shared_part():
    a, b = prose(1), prose(2)
    half = a[: len(a) // 2] + b[len(b) // 2 :]
    moved = "a new beginning " + a
    prints = marks.fingerprint_matrix([a, a, half, moved, b])
    alike = (prints == prints[0]).mean(axis=1)
    assert alike[1] == 1 and alike[3] > 0.9 and 0.15 < alike[2] < 0.6 and alike[4] < 0.1


@pytest.mark.parametrize("text", ["a", "ab", "aaaaaaaa", "abab" * 50, "😀" * 9 + "é"])
def test_a_text_has_one_fingerprint_wherever_it_is_computed(text):
    alone = marks.fingerprint_matrix([text])[0]
    among = marks.fingerprint_matrix([prose(1), "", text, prose(2), text])
    assert (among[2] == alone).all() and (among[4] == alone).all() and not among[1].any()


def test_phrase_names_do_not_depend_on_the_offset():
    passage = np.frombuffer(prose(5).encode("utf-32-le"), np.uint32)
    start = np.array([0])
    names = {}
    for shift in (0, 1, 17):
        shifted = np.concatenate([np.frombuffer(prose(shift + 9, 20).encode("utf-32-le"), np.uint32)[:shift], passage])
        level, begins = shifted, start
        for _ in range(2):
            level, begins = marks._phrases(level, begins)
        names[shift] = set(level.tolist())
    assert len(names[0] & names[1] & names[17]) > 0.9 * len(names[0])


def test_odd_rows(odd_documents, no_documents):
    rows = marks.edited_likeness(odd_documents).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 9 and got[1].fingerprint == got[2].fingerprint == ""
    assert (got[1].n_chars, got[1].near_next, got[2].near_next, got[5].near_next) == (0, 1.0, 0.0, 1.0)
    assert marks.edited_likeness(no_documents).count() == 0
    named = marks.fingerprint_texts(odd_documents)
    assert {r.doc_id: r.fingerprint for r in named.collect()}[5] == got[5].fingerprint

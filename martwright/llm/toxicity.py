"""Toxic spans from a linear-chain conditional random field.

Labels exist per document, the field works per word.  Toxic words are therefore
found first: a word, or a beginning shared by inflected words, is toxic when it
occurs in toxic documents significantly more often than chance allows, counted
over all labelled documents.  Its occurrences in toxic documents are the
labelled tokens, and a sample of documents that holds each toxic word at least
once is enough to fit the field's weights.  The field has two
states (clean, toxic), weights for a word's beginnings and for the word itself,
and transition weights, so context decides unclear words.

Scoring runs the forward and backward recursions over whole texts and gives
each word's probability of being toxic.  The document's score is that of its
most clearly toxic word; its spans are the words above one half.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.exact_dedup import may_be_among
from martwright.llm.frames import free_name, stored, table
from martwright.llm.labelled import fit_in_task, id_remainder, labelled_texts
from martwright.llm.near_duplicates import shingle_hashes, signatures, whole_groups
from martwright.llm.words import SMALL_SLICE, WordColumn, mix64, slices, split_words, word_hashes

# documents of each label that the field's weights are fitted to
PER_LABEL = 6000
HELD_OUT_FOLDS = 5
WEIGHTS = 1 << 20
BEGINNINGS = (3, 4, 5, 6)
KINDS = 1 + len(BEGINNINGS)
# groups of three sampled shingles; texts that share a group are near copies
BANDS = 8
WINDOW = 32
# windows around toxic words, and as many from everywhere, that the field is fitted to
WINDOWS = 5_000
# clean words mistaken for toxic that each refit learns from
MISTAKES = 2000
# columns with a word's feature numbers
FEATURES = [f"f{kind}" for kind in range(KINDS)]


@dataclass
class ToxicityModel:
    """``weights`` per hashed word feature, a ``bias`` towards toxic, and log-weights ``moves[from][to]``."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray


def word_features(words: pa.Array) -> np.ndarray:
    """Feature numbers of each word: the whole word and its first letters, at several lengths."""
    columns = [word_hashes(words)]
    columns += [word_hashes(pc.utf8_slice_codeunits(words, 0, n)) + np.uint64(n) for n in BEGINNINGS]
    return np.stack([(mix64(c) % np.uint64(WEIGHTS)).astype(np.int32) for c in columns], axis=1)


def _ratios(unary: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward odds (toxic : clean) per step; ``unary`` is steps x sequences of log-odds."""
    (t00, t01), (t10, t11) = np.exp(moves)
    odds = np.exp(np.clip(unary, -30, 30))
    ahead, back = np.empty_like(odds), np.ones_like(odds)
    ahead[0] = odds[0]
    for t in range(1, len(odds)):
        ahead[t] = odds[t] * (t01 + ahead[t - 1] * t11) / (t00 + ahead[t - 1] * t10)
    for t in range(len(odds) - 2, -1, -1):
        later = odds[t + 1] * back[t + 1]
        back[t] = (t10 + t11 * later) / (t00 + t01 * later)
    return ahead, back


def word_probabilities(unary: np.ndarray, offsets: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Each word's probability of being toxic, for texts laid out one after the other.

    All texts advance together, longest first, so that step t only touches the
    texts that are that long.
    """
    (t00, t01), (t10, t11) = np.exp(moves)
    odds = np.exp(np.clip(unary, -30, 30))
    counts = np.diff(offsets)
    order = np.argsort(-counts, kind="stable")
    begins, counts = offsets[:-1][order], counts[order]
    steps = int(counts[0]) if len(counts) else 0
    alive = np.searchsorted(-counts, -np.arange(steps), side="left")
    ahead, back = odds.copy(), np.ones_like(odds)
    for t in range(1, steps):
        at = begins[: alive[t]] + t
        before = ahead[at - 1]
        ahead[at] *= (t01 + before * t11) / (t00 + before * t10)
    for t in range(steps - 2, -1, -1):
        at = begins[: alive[t + 1]] + t
        later = odds[at + 1] * back[at + 1]
        back[at] = (t10 + t11 * later) / (t00 + t01 * later)
    joint = ahead * back
    return joint / (1 + joint)


def _bands(texts: pa.Array) -> np.ndarray:
    """``BANDS`` hashes per text, each of three sampled shingles."""
    bands = [np.zeros((0, BANDS), np.uint64)]
    for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", SMALL_SLICE):
        shingles, begins, _ = shingle_hashes(part.column("text"))
        found, filled = np.zeros((part.num_rows, 3 * BANDS), np.uint64), np.diff(begins) > 0
        if filled.any():
            found[filled] = signatures(shingles, np.append(begins[:-1][filled], len(shingles)), 3 * BANDS)
        bands.append(mix64(mix64(mix64(found[:, ::3]) + found[:, 1::3]) + found[:, 2::3]))
    return np.concatenate(bands)


def _without_near_copies(texts: pa.Array) -> np.ndarray:
    """Which texts to learn from: the first of texts that share three sampled shingles, so copies count once."""
    keep = np.ones(len(texts), bool)
    for band in _bands(texts).T:
        first = np.zeros(len(texts), bool)
        first[np.unique(band, return_index=True)[1]] = True
        keep &= first
    return keep


def significant(k1: np.ndarray, k0: np.ndarray, n1: int, n0: int, tests: int) -> np.ndarray:
    """Whether features in ``k1`` of ``n1`` toxic and ``k0`` of ``n0`` clean documents are toxic, by likelihood ratio.

    ``k1`` is at least 1, and ``tests`` is the number of features looked at.
    """
    k, base = k1 + k0, n1 / (n1 + n0)
    clean = k0 * np.log(np.maximum(k0, 1) / (k * (1 - base)))
    ratio = 2 * (k1 * np.log(k1 / (k * base)) + np.where(k0 > 0, clean, 0))
    # nearly all documents with the feature have to be toxic, whatever the share of toxic ones
    return (ratio > 2 * np.log(max(1, tests) / 0.05)) & (k1 / n1 > 20 * k0 / n0)


def toxic_features(column: WordColumn, features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Features in significantly more toxic documents than chance allows, by a likelihood-ratio test over all features."""
    found = np.zeros(WEIGHTS, bool)
    n1, n0 = max(1, toxic.sum()), max(1, (~toxic).sum())
    # a passage that documents share is evidence once: later repeats of a word between the same neighbours don't count
    around = np.concatenate([[0], column.codes + 1, [0]]).astype(np.uint64)
    context = mix64(mix64(mix64(around[:-2]) + around[1:-1]) + around[2:])
    new = np.unique(context, return_index=True)[1]
    pairs = np.unique(column.owners[new] * len(column.distinct) + column.codes[new])
    docs, words = pairs // max(1, len(column.distinct)), pairs % max(1, len(column.distinct))
    for kind in range(features.shape[1]):
        seen = np.unique(docs * WEIGHTS + features[words, kind])
        bad = toxic[seen // WEIGHTS]
        k1 = np.bincount(seen[bad] % WEIGHTS, minlength=WEIGHTS)
        k0 = np.bincount(seen[~bad] % WEIGHTS, minlength=WEIGHTS)
        at = np.flatnonzero(k1)
        found[at[significant(k1[at], k0[at], n1, n0, np.count_nonzero(k1 + k0) * features.shape[1])]] = True
    return found


def _band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bands = mix64(_bands(batch.column("text")) + np.arange(BANDS, dtype=np.uint64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("doc").to_numpy(), BANDS)), pa.array(bands.ravel().view(np.int64))],
            names=["doc", "band"])


def _word_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of each document with a hash of the word and its two neighbours."""
    for part in slices(batches, "text", SMALL_SLICE):
        column = split_words(part.column("text"))
        words = word_hashes(column.distinct)[column.codes]
        before, after = np.roll(words, 1), np.roll(words, -1)
        filled = column.counts > 0
        before[column.offsets[:-1][filled]] = 0
        after[column.offsets[1:][filled] - 1] = 0
        context = mix64(mix64(mix64(before) + words) + after)
        features = word_features(column.distinct)[column.codes]
        yield pa.RecordBatch.from_arrays(
            [pa.array(context.view(np.int64)), pa.array(part.column("doc").to_numpy()[column.owners]),
             *[pa.array(f) for f in features.T]], names=["context", "doc", *FEATURES])


def _add_documents(counts: np.ndarray, docs: np.ndarray, features: np.ndarray) -> None:
    """Add to ``counts`` in how many documents each feature occurs, given (document, word features) rows."""
    for kind in range(KINDS):
        seen = np.unique(docs * WEIGHTS + features[:, kind])
        counts[kind] += np.bincount(seen % WEIGHTS, minlength=WEIGHTS)


def _count_rows(counts: np.ndarray) -> pa.RecordBatch:
    at = np.flatnonzero(counts)
    return pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts.ravel()[at])], names=["feature", "n"])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per feature, from rows of one word each that are sorted by document."""
    counts = np.zeros((KINDS, WEIGHTS), np.int64)
    for rows in whole_groups(batches, "doc"):
        docs = np.unique(rows.column("doc").to_numpy(), return_inverse=True)[1]
        _add_documents(counts, docs, np.stack([rows.column(f).to_numpy() for f in FEATURES], axis=1))
    yield _count_rows(counts)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per feature, from whole texts."""
    counts = np.zeros((KINDS, WEIGHTS), np.int64)
    for part in slices(batches, "text", SMALL_SLICE):
        column = split_words(part.column("text"))
        pairs = np.unique(column.owners * max(1, len(column.distinct)) + column.codes)
        docs, words = np.divmod(pairs, max(1, len(column.distinct)))
        _add_documents(counts, docs, word_features(column.distinct)[words])
    yield _count_rows(counts)


def telling_features(toxic: DataFrame, clean: DataFrame) -> np.ndarray:
    """Features that mark toxic words, from all toxic and clean documents (``doc``, a distinct number, and ``text``).

    Among toxic documents near copies count once, and so does a passage that
    several of them share.  Clean documents all count, as each of them would be
    taken for toxic if the word were.
    """
    # a document is no copy if it comes first in all its bands
    firsts = toxic.mapInArrow(_band_rows, "doc long, band long").groupBy("band").agg(F.min("doc").alias("doc"))
    originals = stored(firsts.groupBy("doc").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == BANDS).select("doc"),
                       "toxic-originals")
    kinds = ", ".join(f"{f} int" for f in FEATURES)
    words = toxic.join(originals, "doc", "left_semi").mapInArrow(_word_rows, f"context long, doc long, {kinds}")
    words = words.groupBy("context", *FEATURES).agg(F.min("doc").alias("doc")).select("doc", *FEATURES)
    in_toxic = words.repartition("doc").sortWithinPartitions("doc").mapInArrow(_count_words, "feature long, n long")
    in_clean = clean.select("text").mapInArrow(_count_texts, "feature long, n long")
    counts = stored(in_toxic.select("feature", F.col("n").alias("k1"), F.lit(0).cast("long").alias("k0")).unionByName(
        in_clean.select("feature", F.lit(0).cast("long").alias("k1"), F.col("n").alias("k0"))).groupBy("feature").agg(
        F.sum("k1").alias("k1"), F.sum("k0").alias("k0")), "word-counts")
    n1, n0, tests = max(1, originals.count()), max(1, clean.count()), counts.count()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k1, k0 = batch.column("k1").to_numpy(), batch.column("k0").to_numpy()
            yield batch.select(["feature"]).filter(pa.array(significant(k1, k0, n1, n0, tests)))

    found = np.zeros(WEIGHTS, bool)
    for row in counts.where("k1 > 0").mapInArrow(choose, "feature long").collect():
        found[row.feature % WEIGHTS] = True
    return found


def with_each_feature(toxic: DataFrame, telling: np.ndarray) -> DataFrame:
    """Some of the toxic documents, so that each telling feature that occurs in any is in one of them."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SMALL_SLICE):
            column = split_words(part.column("text"))
            features = word_features(column.distinct)
            at = np.flatnonzero(telling[features].any(axis=1)[column.codes])
            features, docs = features[column.codes[at]], part.column("doc").to_numpy()[column.owners[at]]
            hit = telling[features]
            yield pa.RecordBatch.from_arrays(
                [pa.array(features[hit]), pa.array(np.repeat(docs, hit.sum(axis=1)))], names=["feature", "doc"])

    picked = toxic.mapInArrow(find, "feature int, doc long").groupBy("feature").agg(F.min("doc").alias("doc"))
    return toxic.join(picked.select("doc").distinct(), "doc", "left_semi")


def _code_words(texts: pa.Array, telling: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbered telling features of each kind of word, the kind of each word, and where each text's words begin.

    Only telling features get a weight; all others share number 0, which stays
    without one.  Words without any are of kind 0.
    """
    numbers = np.where(telling, np.cumsum(telling), 0).astype(np.int32)
    kinds, codes, counts, known = [np.zeros((1, KINDS), np.int32)], [np.zeros(0, np.int32)], [[0]], 1
    for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text", SMALL_SLICE):
        column = split_words(part.column("text"))
        features = numbers[word_features(column.distinct)]
        marked = features.any(axis=1)
        codes.append(np.where(marked, known - 1 + np.cumsum(marked), 0).astype(np.int32)[column.codes])
        kinds.append(features[marked])
        counts.append(column.counts)
        known += len(kinds[-1])
    features, same = np.unique(np.concatenate(kinds), axis=0, return_inverse=True)
    return features, same.ravel().astype(np.int32)[np.concatenate(codes)], np.cumsum(np.concatenate(counts))


def _mistaken(model: ToxicityModel, features: np.ndarray, codes: np.ndarray, offsets: np.ndarray,
              tags: np.ndarray) -> np.ndarray:
    """Places of clean words that the field takes for toxic, looked for in a thousand texts at a time."""
    unary, found = _unary(model, features), []
    for at in range(0, len(offsets) - 1, 1000):
        ends = offsets[at : at + 1001]
        p = word_probabilities(unary[codes[ends[0] : ends[-1]]], ends - ends[0], model.moves)
        found.append(ends[0] + np.flatnonzero((p > 0.05) & ~tags[ends[0] : ends[-1]]))
    return np.concatenate(found)


def train(texts: pa.Array | list[str], labels: pa.Array | list[int], rounds: int = 40, refits: int = 3,
          telling: np.ndarray | None = None) -> ToxicityModel:
    """Fit the field to labelled documents.  Without any toxic document every word is clean.

    ``telling`` marks the features of toxic words; without it they are found in the given documents.
    """
    texts, toxic = pa.array(texts, pa.large_string()), np.array(labels, dtype=bool)
    if not toxic.any():
        return ToxicityModel(np.zeros(WEIGHTS, np.float32), -12.0, np.zeros((2, 2)))
    if telling is None:
        keep = _without_near_copies(texts)
        texts, toxic = texts.filter(pa.array(keep)), toxic[keep]
        column = split_words(texts)
        telling = toxic_features(column, word_features(column.distinct), toxic)
    features, codes, offsets = _code_words(texts, telling)
    if not len(codes):
        return ToxicityModel(np.zeros(WEIGHTS, np.float32), -12.0, np.zeros((2, 2)))
    tags = (codes > 0) & np.repeat(toxic, np.diff(offsets))

    # windows around toxic words and from everywhere; then also around clean words the field takes for toxic
    draw = np.random.default_rng(7)
    width = min(WINDOW, len(tags))
    tagged = np.flatnonzero(tags)
    # one window for each toxic word, however rare
    each = tagged[np.unique(codes[tagged], return_index=True)[1]]
    middles = np.concatenate([each, draw.permutation(tagged)[:WINDOWS], draw.integers(0, len(tags), WINDOWS)])
    for _ in range(refits + 1):
        at = np.clip(middles - width // 2, 0, len(tags) - width) + np.arange(width)[:, None]
        model = _fit(tags[at].astype(np.float64), features[codes[at]], int(telling.sum()) + 1, rounds)
        wrong = _mistaken(model, features, codes, offsets, tags)
        middles = np.concatenate([middles, draw.permutation(wrong)[:MISTAKES]])
    weights = np.zeros(WEIGHTS, np.float32)
    weights[telling] = model.weights[1:]
    return ToxicityModel(weights, model.bias, model.moves)


def _unary(model: ToxicityModel, features: np.ndarray) -> np.ndarray:
    """Log-odds of being toxic for each distinct word by itself."""
    return model.weights[features].sum(axis=1, dtype=np.float64) + model.bias


def _fit(y: np.ndarray, active: np.ndarray, size: int, rounds: int) -> ToxicityModel:
    """Maximise the likelihood of tag sequences ``y`` (steps x windows) by adaptive gradient steps."""
    grown, grown_bias, grown_moves = np.full(size, 1e-6), 1e-6, np.full((2, 2), 1e-6)
    weights, bias, moves = np.zeros(size), -4.0, np.zeros((2, 2))
    a, b = y[:-1], y[1:]
    observed = np.array([[((1 - a) * (1 - b)).mean(), ((1 - a) * b).mean()], [(a * (1 - b)).mean(), (a * b).mean()]])
    for _ in range(rounds):
        unary = weights[active].sum(axis=2) + bias
        ahead, back = _ratios(unary, moves)
        error = y - ahead * back / (1 + ahead * back)
        later = np.exp(np.clip(unary[1:], -30, 30)) * back[1:]
        pairs = np.stack([np.ones_like(later), later, ahead[:-1], ahead[:-1] * later]) * np.exp(moves).reshape(4, 1, 1)
        missing = observed - (pairs / pairs.sum(axis=0)).mean(axis=(1, 2)).reshape(2, 2)
        step = np.bincount(active.ravel(), np.repeat(error.ravel(), active.shape[2]), size) - 0.01 * weights
        step[0] = 0
        grown += step**2
        weights += 0.5 * step / np.sqrt(grown)
        grown_bias += error.sum() ** 2
        bias += 0.5 * error.sum() / np.sqrt(grown_bias)
        grown_moves += missing**2
        moves += 0.1 * missing / np.sqrt(grown_moves)
    return ToxicityModel(weights.astype(np.float32), float(bias), moves)


def _spans(text: str, hits: np.ndarray) -> list[dict[str, int]]:
    """Code-point ranges of the words with the given numbers."""
    import regex

    wanted = set(hits.tolist())
    return [{"start": m.start(), "end": m.end()}
            for i, m in enumerate(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)) if i in wanted]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """``docs`` plus ``toxicity`` (0 to 1) and ``toxic_spans`` (``start`` and ``end`` of each toxic word).

    Texts without words, NULL included, score 0.  If ``docs`` already has a
    column of that name, the added one gets an underscore.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score, spans = free_name(docs, "toxicity"), free_name(docs, "toxic_spans")
    found = free_name(docs, "found")

    def tag(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        kind = pa.struct([("score", pa.float64()),
                          ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
        for whole in batches:
            parts = []
            for batch in slices([pa.RecordBatch.from_arrays([whole], names=["text"])], "text", SMALL_SLICE):
                column = split_words(batch.column("text"))
                unary = _unary(model, word_features(column.distinct))
                p = word_probabilities(unary[column.codes], column.offsets, model.moves)
                best, filled = np.zeros(batch.num_rows), column.counts > 0
                if filled.any():
                    best[filled] = np.maximum.reduceat(p, column.offsets[:-1][filled])
                rows = []
                for i, top in enumerate(best):
                    hits = (np.flatnonzero(p[column.offsets[i] : column.offsets[i + 1]] >= threshold)
                            if top >= threshold else None)
                    rows.append({"score": top, "spans": [] if hits is None else
                                 _spans(batch.column("text")[i].as_py(), hits)})
                parts.append(pa.array(rows, kind))
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    tagger = F.arrow_udf(tag, "struct<score: double, spans: array<struct<start: int, end: int>>>")
    return docs.withColumn(found, tagger(F.col(text_col))).select(
        *[F.col(f"`{c}`") for c in docs.columns], F.col(f"{found}.score").alias(score),
        F.col(f"{found}.spans").alias(spans))


def learn(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """A model from the labelled documents outside the held-out fold.

    Toxic words are found in all of them.  The field is fitted to at most
    ``per_label`` clean and as many toxic ones, and to one with each toxic word.
    """
    usable = (id_remainder(F.col("doc_id"), HELD_OUT_FOLDS) != 0) & F.col("toxic").isin(0, 1)
    known = labels.where(usable).select("doc_id", F.col("toxic").cast("int").alias("label"))
    some = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(
        may_be_among(known.select(F.xxhash64("doc_id")), F.xxhash64("doc_id")))
    rows = stored(some.join(known, "doc_id").withColumn("doc", F.xxhash64("doc_id", "text")), "labelled")
    toxic, clean = rows.where("label = 1"), rows.where("label = 0")
    telling = telling_features(toxic, clean)
    sample = labelled_texts(rows, labels, "toxic", usable, per_label).unionByName(
        with_each_feature(toxic, telling).select("doc_id", "text", "label"))
    return fit_in_task(sample, partial(train, telling=telling))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, the words that cause it, and whether its label was held out from learning."""
    docs = table(spark, folder, "documents")
    model = learn(docs, table(spark, folder, "labels"))
    held_out = id_remainder(F.col("doc_id"), HELD_OUT_FOLDS) == 0
    return score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_spans")

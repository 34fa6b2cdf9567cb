"""Document quality by the vote of similar labelled documents.

A text becomes counts of hashed letter groups, word shapes and repeated words.
A truncated singular value decomposition of the labelled sample's weighted
counts gives a small latent space, in which texts built alike lie close together
whatever their vocabulary.  The labelled vectors are a few megabytes and go to
every executor.  Each document is compared with all of them (exact cosines, a
block of documents at a time) and takes the vote of its nearest neighbours,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import free_name, table
from martwright.llm.labelled import fit_in_task, id_remainder, labelled_texts
from martwright.llm.words import mix64, slices, split_spaces

PER_LABEL = 4000
HELD_OUT_FOLDS, HELD_OUT = 4, 2
FEATURES = 4096
SHAPES = 256
TOPICS = 64
NEIGHBOURS = 25
BLOCK = 1024

# classes of bytes for word shapes: other, lower case, upper case, digit, punctuation, part of a wider character
_CLASS = np.zeros(256, np.uint64)
_CLASS[ord("a") : ord("z") + 1] = 1
_CLASS[ord("A") : ord("Z") + 1] = 2
_CLASS[ord("0") : ord("9") + 1] = 3
_CLASS[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 4
_CLASS[128:] = 5


def text_features(texts: pa.Array) -> np.ndarray:
    """Counts per text: hashed three-byte groups, three-byte shapes, and figures on length and repetition."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    begins, n = ends - ends[0], len(texts)
    out = np.zeros((n, FEATURES), np.float32)
    shapes = _CLASS[data]
    wide = data.astype(np.uint64)
    if len(data) > 2:
        groups = (mix64(wide[:-2] | wide[1:-1] << np.uint64(8) | wide[2:] << np.uint64(16))
                  % np.uint64(FEATURES - SHAPES - 8)).astype(np.int64)
        forms = (shapes[:-2] * np.uint64(36) + shapes[1:-1] * np.uint64(6) + shapes[2:]).astype(np.int64)
    words = split_spaces(texts)
    for i, (a, b) in enumerate(zip(begins, begins[1:])):
        if b - a > 2:
            out[i, : FEATURES - SHAPES - 8] = np.bincount(groups[a : b - 2], minlength=FEATURES - SHAPES - 8)
            out[i, FEATURES - SHAPES - 8 : -8] = np.bincount(forms[a : b - 2], minlength=SHAPES)
        mine = words.codes[words.offsets[i] : words.offsets[i + 1]]
        if len(mine):
            # repetition and length have ranges of their own, so that they count like a common letter group
            unique = len(np.unique(mine)) / len(mine)
            same = (mine[1:] == mine[:-1]).mean() if len(mine) > 1 else 0
            out[i, -8 + min(3, int(4 * unique))] = len(mine)
            out[i, -4] = same * len(mine) * 2
            out[i, -3 + min(2, len(mine) // 20)] = len(mine) / 2
    return out


@dataclass
class QualityModel:
    """Feature weights, the projection to the latent space, and labelled unit vectors there."""

    weights: np.ndarray
    topics: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors in the latent space; a text without any feature stays zero."""
        latent = _scaled(counts, self.weights) @ self.topics
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among each row's nearest labelled vectors, weighted by similarity."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        k = min(NEIGHBOURS, len(self.labels))
        if not k:
            return np.full(len(counts), prior)
        alike = self.project(counts) @ self.vectors.T
        near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(alike, near, axis=1), 0).astype(np.float64) ** 8
        # a little of the overall share, so that a text unlike all others gets that
        return np.clip(((weight * self.labels[near]).sum(axis=1) + 1e-3 * prior) / (weight.sum(axis=1) + 1e-3), 0, 1)


def _scaled(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Square roots of shares times the feature weights: long and short texts become comparable."""
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(share) * weights


def _leading_directions(rows: np.ndarray, passes: int = 8) -> np.ndarray:
    """The right singular vectors of the ``TOPICS`` largest singular values, by subspace iteration."""
    start = np.random.default_rng(11).standard_normal((rows.shape[1], TOPICS + 16)).astype(np.float32)
    basis = np.linalg.qr(start)[0]
    for _ in range(passes):
        basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
    inside = rows @ basis
    turn = np.linalg.eigh(inside.T @ inside)[1][:, ::-1][:, :TOPICS]
    return np.ascontiguousarray(basis @ turn).astype(np.float32)


def train(texts: pa.Array | list[str], labels: pa.Array | list[int]) -> QualityModel:
    """Build the latent space from labelled texts and place them in it."""
    counts = np.concatenate([text_features(pa.array(texts[at : at + BLOCK], pa.large_string()))
                             for at in range(0, len(texts), BLOCK)] or [np.zeros((0, FEATURES), np.float32)])
    seen = (counts > 0).sum(axis=0)
    weights = np.log((1 + len(counts)) / (1 + seen)).astype(np.float32) + 0.1
    scaled = _scaled(counts, weights)
    model = QualityModel(weights, _leading_directions(scaled), np.zeros((0, TOPICS), np.float32),
                         np.array(labels, np.float64))
    model.vectors = model.project(counts).astype(np.float32)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``quality``, the likelihood of label 1 from 0 to 1.

    NULL counts as the empty text, which resembles nothing and gets the overall
    share of label 1.  If ``docs`` already has a column of that name, the added
    one gets an underscore.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            parts = [np.zeros(0)]
            for batch in slices([pa.RecordBatch.from_arrays([whole], names=["text"])], "text"):
                parts += [shared.value.vote(text_features(batch.column("text").slice(at, BLOCK)))
                          for at in range(0, batch.num_rows, BLOCK)]
            yield pa.array(np.concatenate(parts))

    scorer = F.arrow_udf(score, "double")
    return docs.withColumn(free_name(docs, "quality"), scorer(F.col(text_col)))


def learn(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> QualityModel:
    """A model from at most ``per_label`` good and as many bad documents outside the held-out fold."""
    usable = id_remainder(F.col("doc_id"), HELD_OUT_FOLDS) != HELD_OUT
    return fit_in_task(labelled_texts(docs, labels, "quality", usable, per_label), train)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, and whether its label was held out from learning."""
    docs = table(spark, folder, "documents")
    model = learn(docs, table(spark, folder, "labels"))
    held_out = id_remainder(F.col("doc_id"), HELD_OUT_FOLDS) == HELD_OUT
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.7).cast("int").alias("predicted"))

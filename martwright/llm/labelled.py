"""Samples of labelled documents for the classifiers, and the split that keeps some labels unseen."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.words import give_back_memory

Model = TypeVar("Model")


def id_remainder(id_col: Column, folds: int) -> Column:
    """The CRC-32 of an id written as text, modulo ``folds``: a fixed pseudo-random fold per document."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % folds


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, per_label: int) -> DataFrame:
    """At most ``per_label`` texts of each 0/1 label, drawn by a hash of the id, as ``doc_id``, ``text`` and ``label``.

    ``usable`` restricts the rows of ``labels``.  Rows without a label are
    ignored and a NULL text is empty.
    """
    picked = None
    for value in (0, 1):
        some = labels.where(usable & (F.col(label) == value)).select(
            F.col("doc_id").alias("picked_id"), F.lit(value).alias("label")).orderBy(
            F.xxhash64("picked_id"), "picked_id").limit(per_label)
        picked = some if picked is None else picked.unionByName(some)
    found = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("picked_id"))
    return found.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label")


def fit_in_task(sample: DataFrame, train: Callable[[pa.Array, pa.Array], Model]) -> Model:
    """Fit a model to a bounded sample inside one task, so that only the model reaches the driver.

    The texts stay in Arrow memory: as Python strings they would take several times the room.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part for part in batches if part.num_rows]
        if parts:
            rows = pa.Table.from_batches(parts).select(["doc_id", "text", "label"])
            parts.clear()
            # a sample may hold more text than the offsets of a plain string column can address
            rows = rows.set_column(1, "text", rows["text"].cast(pa.large_string()))
            rows = rows.sort_by([(name, "ascending") for name in rows.column_names]).combine_chunks()
            model = train(rows["text"].chunk(0), rows["label"].chunk(0))
            del rows
            give_back_memory()
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    found = sample.repartition(1).mapInArrow(fit, "model binary").first()
    return pickle.loads(found[0]) if found else train([], [])

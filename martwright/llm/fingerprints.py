"""Document fingerprints by locally consistent parsing.

A text is parsed into short phrases whose borders depend only on the few symbols
around them, each phrase gets a name computed from its content, and the sequence
of names is parsed again.  Borders are found by deterministic coin tossing: a
symbol is replaced by the position and value of the lowest bit in which it
differs from its left neighbour, which shrinks any alphabet to a handful of
labels in a few rounds, and phrases begin at local maxima of the labels.  Equal
passages therefore get equal names in their interior wherever they stand, and an
edit changes only the names around it.

A fingerprint samples the names of two levels (phrases of about ten and of about
thirty characters).  The share of equal samples estimates how much of two texts
is the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import table
from martwright.llm.words import mix64, slices

LEVELS = (2, 3)
SAMPLES = 64
FIRST_ID = -(2**63)

# number of the lowest set bit of every byte (8 for none)
_LOWEST = np.array([(n & -n).bit_length() - 1 if n else 8 for n in range(256)], np.uint8)


def _toss(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Replace each symbol by ``2 * bit + value`` for the lowest bit that differs from its left neighbour."""
    differ = np.empty_like(values)
    differ[1:] = values[1:] ^ values[:-1]
    differ[starts] = 1
    width = values.itemsize
    if width == 1:
        lowest = _LOWEST[differ]
    else:
        parts = differ.view(np.uint8).reshape(-1, width)
        lowest = _LOWEST[parts[:, 0]]
        for k in range(1, width):
            rest = np.flatnonzero(lowest == 8 * k)
            if not len(rest):
                break
            lowest[rest] = 8 * k + _LOWEST[parts[rest, k]]
    return 2 * lowest + (values >> lowest.astype(values.dtype) & values.dtype.type(1)).astype(np.uint8)


def _phrases(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of parsing: names of the phrases, and where each text begins.  No text may be empty."""
    # a run of equal symbols is one symbol, named by its length too
    first = np.ones(len(names), bool)
    first[1:] = names[1:] != names[:-1]
    first[starts] = True
    at = np.flatnonzero(first)
    lengths = np.diff(at, append=len(names))
    names = names[at].astype(np.uint64)
    repeated = lengths > 1
    names[repeated] = mix64(names[repeated] + mix64(lengths[repeated]))
    starts = np.searchsorted(at, starts)

    labels = _toss(names, starts)
    for _ in range(3):
        labels = _toss(labels, starts)
    border = np.zeros(len(names), bool)
    border[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    # neighbours in another text must not matter
    border[starts] = True
    border[starts[1:] - 1] = False
    border[starts] = True
    begins = np.flatnonzero(border)
    inside = np.arange(len(names)) - np.repeat(begins, np.diff(begins, append=len(names)))
    named = np.add.reduceat(mix64(names + (inside.astype(np.uint64) << np.uint64(56))), begins)
    return mix64(named), np.searchsorted(begins, starts)


def _samples(names: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One byte of the smallest scrambled name, for each text and scramble."""
    out = np.empty((len(starts), SAMPLES), np.uint8)
    for k, scramble in enumerate(mix64(np.arange(1, SAMPLES + 1)) | np.uint64(1)):
        smallest = np.minimum.reduceat(names * scramble, starts)
        out[:, k] = smallest & np.uint64(255)
    return out


def fingerprint_matrix(texts: list[str]) -> np.ndarray:
    """The fingerprints of all texts as rows of bytes; an empty text has zeros."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    out = np.zeros((len(texts), SAMPLES * len(LEVELS)), np.uint8)
    filled = np.flatnonzero(sizes)
    if len(filled):
        names = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        starts = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
        for level in range(1, max(LEVELS) + 1):
            names, starts = _phrases(names, starts)
            if level in LEVELS:
                k = LEVELS.index(level) * SAMPLES
                out[filled, k : k + SAMPLES] = _samples(names, starts)
    return out


def likeness(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """The share of equal samples, row by row; two empty texts are alike, an empty and another are not."""
    alike = (left == right).mean(axis=1)
    return np.where((sizes == 0) | (other_sizes == 0), (sizes == other_sizes).astype(float), alike)


def fingerprint_texts(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the hexadecimal fingerprint of each text in column ``name``; NULL counts as empty ("")."""

    def mark(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for whole in batches:
            found: list[str] = []
            for batch in slices([pa.RecordBatch.from_arrays([whole], names=["text"])], "text"):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                found += [row.tobytes().hex() if t else "" for t, row in zip(texts, fingerprint_matrix(texts))]
            yield pa.array(found, pa.string())

    return docs.withColumn(name, F.arrow_udf(mark, "string")(F.col(text_col)))


def with_next_rows(docs: DataFrame, ranges: int) -> DataFrame:
    """Deal ``docs`` (``doc_id``, ``text``) into ranges of ids so that each range also holds the first row after it.

    Rows come sorted inside each partition by ``range``, ``lent`` and id; the row
    after the last one of a range is a copy with ``lent`` set.  The last range
    borrows the very first row.  NULL ids come first, equal ids by their text.
    Each text is shuffled once.
    """
    order = F.coalesce("doc_id", F.lit(FIRST_ID))
    placed = docs.select("doc_id", "text", order.alias("at"))
    cuts = np.array(sorted(set(placed.select(order.cast("double").alias("at")).approxQuantile(
        "at", [k / ranges for k in range(1, ranges)], 0.1 / ranges))), np.float64)

    def range_of(ids: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, ids.to_numpy(zero_copy_only=False).astype(np.float64), side="right"),
                        pa.int32())

    number = F.arrow_udf(range_of, "int")
    # one id per range reaches the driver
    firsts = sorted((r["range"], r["first"]) for r in placed.select("at", number("at").alias("range")).groupBy(
        "range").agg(F.min("at").alias("first")).collect())
    lender = {first: firsts[k - 1][0] for k, (_, first) in enumerate(firsts)}
    names = np.array(sorted(lender), np.int64)
    targets = np.array([lender[n] for n in names.tolist()], np.int32)

    def lend(ids: pa.Array) -> pa.Array:
        values = ids.to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(names, values), len(names) - 1)
        return pa.array(np.where(names[at] == values, targets[at], -1), pa.int32())

    own = F.struct(F.col("range"), F.lit(False).alias("lent"))
    copy = F.struct(F.col("lend").alias("range"), F.lit(True).alias("lent"))
    sent = placed.withColumns({"range": number("at"), "lend": F.arrow_udf(lend, "int")("at")}).withColumn(
        "place", F.explode(F.when(F.col("lend") >= 0, F.array(own, copy)).otherwise(F.array(own))))
    return sent.select("doc_id", "text", "at", "place.*").repartition(ranges, "range").sortWithinPartitions(
        "range", "lent", "at", F.xxhash64("text")).drop("at")


def _edited(text: str, following: str) -> str:
    """``text`` with its last quarter replaced by as much of the beginning of the following one."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def edited_likeness(docs: DataFrame, ranges: int | None = None, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Fingerprint every text and its edited version, whose last quarter comes from the next document by id.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (0 to 1).  The
    first document follows the last.  NULL texts are empty.  Other columns are
    ignored.
    """
    conf = docs.sparkSession.conf
    ranges = ranges or 2 * int(conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [part.split()[0] for part in schema.split(", ")]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in slices(batches, "text"):
            rows = pa.Table.from_batches([*held, batch]).combine_chunks()
            held = [batch.slice(batch.num_rows - 1)]
            texts = rows.column("text").to_pylist()
            # every row but the last has its next one here, and copies only serve as next rows
            own = np.flatnonzero(~rows.column("lent").to_numpy()[:-1])
            if not len(own):
                continue
            edited = [_edited(texts[i], texts[i + 1]) for i in own]
            prints, changed = fingerprint_matrix(texts), fingerprint_matrix(edited)
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            changed_sizes = np.fromiter(map(len, edited), np.int64, len(edited))
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id").combine_chunks().take(pa.array(own)), pa.array(sizes[own]),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([prints[i].tobytes().hex() if texts[i] else "" for i in own], pa.string()),
                pa.array([row.tobytes().hex() if t else "" for t, row in zip(edited, changed)], pa.string()),
                pa.array(likeness(prints[own], changed, sizes[own], changed_sizes)),
                pa.array(likeness(prints[own], prints[own + 1], sizes[own], sizes[own + 1]))], names=names)

    return with_next_rows(rows, ranges).mapInArrow(mark, schema)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they react to a changed ending."""
    return edited_likeness(table(spark, folder, "documents"))

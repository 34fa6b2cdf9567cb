"""Exact de-duplication in which only rows that may have a copy are shuffled.

Pass 1 hashes every text and enters the hashes into a two-level Bloom filter:
one bitmap of positions hit at least once, one of positions hit at least twice.
Tasks fill their own bitmaps; merging two of them moves positions set in both
to the second level.  Pass 2 looks every hash up in the second level.  A text
that occurs twice has all its positions there, so a miss proves the text unique
and its row passes straight through.  The rest (copies, plus the filter's few
false positives) are grouped by a SHA-256 of the text, so the outcome is exact
whatever the filter's error rate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import free_name, join_groups, stored, table

PROBES = 4
BITS_PER_ROW = 16
# 32 MB per bitmap at most: a larger corpus gets more false positives (rows shuffled in vain), never a wrong result
MAX_BITS = 1 << 28
SEGMENT_BITS = 1 << 19
MERGE_LANES = 256

# every document with its group of equal texts
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """``PROBES`` filter positions per hash (one row per probe), by double hashing."""
    h = hashes.view(np.uint64)
    first, step = h & np.uint64(0xFFFFFFFF), (h >> np.uint64(32)) | np.uint64(1)
    return np.stack([(first + np.uint64(k) * step) & np.uint64(bits - 1) for k in range(PROBES)]).astype(np.int64)


def _add_positions(once: np.ndarray, twice: np.ndarray, positions: np.ndarray) -> None:
    """Enter filter positions into both levels, which are packed eight positions to a byte."""
    hit, times = np.unique(positions, return_counts=True)
    at, begins = np.unique(hit >> 3, return_index=True)
    bits = np.uint8(128) >> (hit & 7).astype(np.uint8)
    if len(hit):
        repeated = np.bitwise_or.reduceat(np.where(times > 1, bits, np.uint8(0)), begins)
        bits = np.bitwise_or.reduceat(bits, begins)
        twice[at] |= repeated | (once[at] & bits)
        once[at] |= bits


def _merge(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    once, twice = pairs[0][0].copy(), pairs[0][1].copy()
    for a, b in pairs[1:]:
        twice |= b | (once & a)
        once |= a
    return once, twice


def filter_bits(rows: int) -> int:
    """Size of a filter for this many hashes: a power of two, bounded by ``MAX_BITS``."""
    return int(min(MAX_BITS, max(1 << 12, 1 << (max(1, rows) * BITS_PER_ROW - 1).bit_length())))


def filled_positions(hashes: DataFrame, bits: int, level: str = "twice") -> np.ndarray:
    """The bitmap of filter positions that the single bigint column of ``hashes`` hits at least ``once`` or ``twice``."""
    segment = min(bits, SEGMENT_BITS)
    schema = "lane int, segment int, once binary, twice binary"

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        lane = 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            lane = int(values[0] % MERGE_LANES) if len(values) else lane
            _add_positions(once, twice, _positions(values, bits))
        for k in range(bits // segment):
            part = slice(k * segment // 8, (k + 1) * segment // 8)
            if once[part].any():
                yield pa.RecordBatch.from_pydict(
                    {"lane": [lane], "segment": [k], "once": [once[part].tobytes()],
                     "twice": [twice[part].tobytes()]},
                    schema=pa.schema([("lane", pa.int32()), ("segment", pa.int32()), ("once", pa.binary()),
                                      ("twice", pa.binary())]))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        once, twice = _merge([(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8))
                              for a, b in zip(rows["once"], rows["twice"], strict=True)])
        return pd.DataFrame({"lane": [0], "segment": rows["segment"].iloc[:1].to_numpy(),
                             "once": [once.tobytes()], "twice": [twice.tobytes()]})

    # two merging steps keep each group at a few hundred bitmap segments, however many tasks filled one
    parts = hashes.mapInArrow(fill, schema)
    parts = parts.groupBy("segment", "lane").applyInPandas(merge, schema)
    parts = parts.groupBy("segment").applyInPandas(merge, schema)
    found = np.zeros(bits // 8, np.uint8)
    for number, part in parts.select("segment", level).toLocalIterator():
        found[number * segment // 8 : (number + 1) * segment // 8] = np.frombuffer(part, np.uint8)
    return found


def _probe(spark: SparkSession, positions: np.ndarray, hashes: Column) -> Column:
    found, bits = spark.sparkContext.broadcast(positions), len(positions) * 8

    @F.pandas_udf("boolean")
    def probe(values: pd.Series) -> pd.Series:
        at = _positions(values.to_numpy(), bits)
        return pd.Series((found.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).all(axis=0))

    return probe(hashes)


def may_repeat(df: DataFrame, text: Column) -> Column:
    """A boolean column: false only for rows whose text occurs once in ``df``.  Reads ``df`` once."""
    hashes = df.select(F.xxhash64(text).alias("h"))
    return _probe(df.sparkSession, filled_positions(hashes, filter_bits(df.count())), F.xxhash64(text))


def may_be_among(hashes: DataFrame, value: Column) -> Column:
    """A boolean column: false only where the bigint ``value`` is not in the single column of ``hashes``."""
    return _probe(hashes.sparkSession, filled_positions(hashes, filter_bits(hashes.count()), "once"), value)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's group of equal texts: id, ``keep_id`` (the group's largest id), ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical; NULL counts as the empty text.
    Rows that repeat both id and text share one decision, and each counts in
    ``group_size``.  A NULL id is kept only if no other row has its text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
                              may_repeat(docs, text).alias("suspect")), "copies")
    alone = rows.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    suspects = rows.where("suspect").drop("suspect")
    groups = stored(suspects.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")), "copy-groups")
    grouped = join_groups(suspects, groups, "text_sha256", "group_size").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text, the one with the largest id; columns unchanged.

    NULL and empty texts are one text.  Among rows equal in id and text any one
    stays.  Rows without a possible copy are not shuffled; copies are reduced to
    one row inside each task before the shuffle, so a text held by a third of
    all rows costs one row per task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    flag, digest, best = (free_name(docs, n) for n in ("suspect", "digest", "best"))
    flagged = docs.withColumn(flag, may_repeat(docs, text))
    alone = flagged.where(~F.col(flag)).drop(flag)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    winners = flagged.where(flag).groupBy(F.sha2(text, 256).alias(digest)).agg(
        F.max_by(row, F.struct(F.col(id_col).isNotNull(), F.col(id_col))).alias(best))
    return alone.unionByName(winners.select(f"{best}.*"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    return copy_groups(table(spark, folder, "documents"))

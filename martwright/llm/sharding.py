"""Dealing documents into shards by a keyed permutation of their row numbers.

Rows are numbered over the whole table in a fixed order.  A Feistel network
permutes these numbers: a number is split into two halves, and each round shifts
one half by a hash of the other, which can always be undone.  The halves span
slightly more numbers than there are rows; a number that lands beyond the last
row walks on along its cycle until it falls inside.  So every row gets a place
of its own in a reproducible shuffle, without a random sort.  Place ``p`` is slot
``p // shards`` of shard ``p % shards``: both follow from the row number alone.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import free_name, table
from martwright.operators.keys import number_rows

SHARDS = 16
ROUNDS = 6


class Shuffle(NamedTuple):
    """A permutation of the numbers 0 to ``rows - 1``, decided by ``seed``.

    ``left * right`` is the first product of near-equal halves that holds all
    rows, and ``walks`` how often any row's number must be permuted to fall
    inside.
    """

    rows: int
    left: int
    right: int
    seed: int
    walks: int = 1

    def _permuted(self, number: Column) -> Column:
        size = self.left * self.right

        def shift(value: Column, step: Column) -> Column:
            low = value % self.right
            high = value - low  # a multiple of right
            by_low = F.pmod(F.xxhash64(F.lit(self.seed), step, low), F.lit(self.left))
            by_high = F.pmod(F.xxhash64(F.lit(self.seed), step, high), F.lit(self.right))
            return F.when(step % 2 == 0, (high + by_low * self.right) % size + low).otherwise(
                high + (low + by_high) % self.right)

        # a fold names its value once; nested projects would be copied into each other by filters pushed below them
        return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), number, shift)

    def place(self, number: Column) -> Column:
        """Where the row with this number goes."""
        return F.aggregate(F.array(*map(F.lit, range(self.walks))), number, lambda value, walk: F.when(
            (walk > 0) & (value < self.rows), value).otherwise(self._permuted(value)))


def shuffle_of(spark: SparkSession, rows: int, seed: int) -> Shuffle:
    """The permutation of ``rows`` numbers for ``seed``, with its longest walk.

    Fewer numbers than the square root of ``rows`` lie outside, and only those
    are followed.  Some may never come back; they form cycles that no row enters.
    """
    left = math.isqrt(max(rows, 1) - 1) + 1
    once = Shuffle(rows, left, max(1, -(-rows // left)), seed)
    walks, before, outside = 1, 0, once.left * once.right - rows
    away = spark.range(rows, once.left * once.right).toDF("number")
    while outside != before:
        walks += 1
        away = away.select(once._permuted(F.col("number")).alias("number")).where(F.col("number") >= rows)
        before, outside = outside, away.count()
    return once._replace(walks=walks)


def shard_rows(docs: DataFrame, shards: int = SHARDS, seed: int = 23, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, 2... without gaps in each shard).

    Shards differ by at most one row.  Rows are numbered by ``id_col``, NULL
    last; rows with equal ids by a hash of all columns but maps, so the result
    depends on neither files nor partitions.  Repeated rows each get a place of
    their own.  If ``docs`` already has a column named like an added one, the
    added one gets an underscore.
    """
    names = [free_name(docs, n) for n in ("shard", "slot", "row_place")]
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    keyed = number_rows(docs, [id_col, F.xxhash64(*hashed).asc()], names[2])
    place = shuffle_of(docs.sparkSession, keyed.rows, seed).place(F.col(names[2]) - 1)
    placed = keyed.df.withColumn(names[2], place)
    return placed.select(*[f"`{c}`" for c in docs.columns], (F.col(names[2]) % shards).cast("int").alias(names[0]),
                         F.expr(f"{names[2]} div {shards}").alias(names[1]))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards whose row counts differ by at most one."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_rows(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                   F.lit(None).cast("int").alias("grown_shard"))

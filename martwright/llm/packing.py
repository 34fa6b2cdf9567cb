"""Packing documents into training sequences of a fixed token capacity.

Documents are turned into token ids and cut only where they exceed the
capacity.  What remains is a histogram of piece lengths, which has at most
``capacity`` entries however large the corpus is.  Shortest-pack-first packing
runs on that histogram: lengths are placed longest first, each on the least
filled packs that still have room, and whole ranges of equally filled packs are
treated as one entry with a count.  The result is a short list of placements
("the pieces of length 812 ranked 0 to 5,119 go to packs 96 to 5,215 at offset
3,284"), which pieces find again by their rank among pieces of equal length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martwright.llm.frames import stored, table
from martwright.llm.words import SMALL_SLICE, slices, split_spaces

END_ID = 2
CAPACITY = 4096
# pieces of one length are ranked in this many separate lanes, so that a common length is no single task
RANK_LANES = 256

_PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                     ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64())])


class WordIds:
    """Token ids of text between blanks, remembered per worker process.

    Only for tokenizers that drop white space and never join text across it.
    Words are remembered in lower case when the tokenizer lowers them anyway,
    and without a closing punctuation mark, which is a token of its own.
    """

    REMEMBERED = 400_000
    LONGEST = 64
    # letters that every lower-casing maps alike, without special strings such as <|end|>
    LOWERED = r"^(?:<?[!-;=-{}~\x{a0}-\x{12f}\x{131}-\x{17f}])+$"
    MARKED = r"^(\pL+)[.,;:!?]$"

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> None:
        plain = [w for w in words if w.isalpha()]
        for at in range(0, len(plain), 512):
            part = plain[at : at + 512]
            whole = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids, owners = np.array(whole.ids, "<u4").tobytes(), np.array(whole.word_ids, np.int64)
            if owners[-1] + 1 == len(part):
                ends = (4 * np.searchsorted(owners, np.arange(len(part) + 1))).tolist()
                self.known.update((w, ids[a:b]) for w, a, b in zip(part, ends, ends[1:]))
        # one at a time: a batch would start threads beside the task's own, each with memory of its own
        for word in words:
            if word not in self.known:
                self.known[word] = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _look_up(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        ids = list(map(self.known.get, distinct))
        missing = [w for w, found in zip(distinct, ids) if found is None]
        if missing:
            self._encode(missing)
            ids = list(map(self.known.get, distinct))
        found = pa.array(ids, pa.large_binary())
        for word in missing:
            if len(word) > self.LONGEST:
                del self.known[word]
        return found.take(encoded.indices)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """The ids of each chunk, four bytes each."""
        if len(self.known) > self.REMEMBERED:
            self.known.clear()
        words = pc.if_else(pc.match_substring_regex(chunks, self.LOWERED), pc.utf8_lower(chunks), chunks)
        bare = pc.replace_substring_regex(words, self.MARKED, r"\1")
        marks = pc.if_else(pc.equal(words, bare), "", pc.utf8_slice_codeunits(words, -1, None))
        return pc.binary_join_element_wise(self._look_up(bare), self._look_up(marks), pa.scalar(b"", pa.large_binary()))


_loaded: dict[str, WordIds] = {}


def _word_ids(tokenizer_json: str) -> WordIds:
    if tokenizer_json not in _loaded:
        _loaded.clear()
        _loaded[tokenizer_json] = WordIds(tokenizer_json)
    return _loaded[tokenizer_json]


def text_ids(texts: pa.Array, words: WordIds, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts one after the other, and where each text begins (plus the total)."""
    column = split_spaces(texts)
    found, codes, offsets = words(column.distinct), column.codes, column.offsets
    if end_id is not None:
        codes = np.insert(codes, offsets[1:], len(found))
        offsets = offsets + np.arange(len(offsets))
        end = pa.array([np.array([end_id], "<u4").tobytes()], pa.large_binary())
        found = pa.concat_arrays([found, end])
    joined = found.take(pa.array(codes))
    ends = np.frombuffer(joined.buffers()[1], np.int64)[: len(codes) + 1] // 4
    return np.frombuffer(joined.buffers()[2] or b"", "<u4")[: ends[-1]], ends[offsets]


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token pieces of at most ``capacity``: where each starts, its length and a checksum of its ids."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        for batch in slices(batches, "text", 2 * SMALL_SLICE):
            ids, begins = text_ids(batch.column("text"), words, end_id)
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), begins.tolist(), begins[1:].tolist()):
                for at in range(a, b, capacity):
                    piece = ids[at : min(b, at + capacity)]
                    rows.append((doc, at - a, len(piece), zlib.crc32(piece.tobytes()), b - a))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind.type) for column, kind in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


class Placement(NamedTuple):
    """``count`` pieces of one length, from ``first_rank`` on, go to as many packs from ``first_pack`` on."""

    length: int
    first_rank: int
    count: int
    first_pack: int
    offset: int


def place_lengths(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Placement]:
    """Shortest-pack-first over a length histogram: longest lengths first, each onto the emptiest packs with room."""
    room: defaultdict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> ranges of packs
    most: list[int] = []
    packs, placed = 0, []

    def keep(free: int, first: int, count: int) -> None:
        if free:
            if not room[free]:
                heapq.heappush(most, -free)
            room[free].append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if most and -most[0] >= length:
                free = -most[0]
                first, count = room[free].pop()
                if not room[free]:
                    heapq.heappop(most)
                if count > left:
                    keep(free, first + left, count - left)
            else:
                free, first, count = capacity, packs, left
                packs += left
            taken = min(count, left)
            placed.append(Placement(length, rank, taken, first, capacity - free))
            keep(free - length, first, taken)
            rank, left = rank + taken, left - taken
    return placed


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces (any columns, ``length`` among them)."""
    spark = pieces.sparkSession
    lane = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(RANK_LANES))
    laned = pieces.withColumn("lane", lane)
    counts = laned.groupBy("length", "lane").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    before = Window.partitionBy("length").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "lane", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    in_lane = F.row_number().over(Window.partitionBy("length", "lane").orderBy("doc_id", "start", "ids_crc32"))
    ranked = laned.withColumn("in_lane", in_lane).join(firsts, ["length", "lane"]).withColumn(
        "rank", F.col("before") + F.col("in_lane") - 1)
    schema = "length long, first_rank long, count long, first_pack long, first_offset long"
    # bounded by the number of lengths, not by the corpus
    placements = F.broadcast(spark.createDataFrame(
        [tuple(map(int, p)) for p in place_lengths(histogram, capacity)], schema))
    here = (ranked["length"] == placements["length"]) & (F.col("rank") >= F.col("first_rank")) & (
        F.col("rank") < F.col("first_rank") + F.col("count"))
    return ranked.join(placements, here).select(
        *[ranked[c] for c in pieces.columns],
        (F.col("first_pack") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
        F.col("first_offset").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all of ``docs``: one row per piece with its document, token range, checksum, sequence and offset there.

    Each document is its token ids followed by ``end_id``, so NULL and empty
    texts are one token.  A document longer than ``capacity`` fills sequences of
    its own and is packed with its remainder.  Repeated rows are packed as often
    as they occur; other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer_json, capacity, end_id, id_col, text_col)
    return pack_pieces(stored(pieces, "pieces"), capacity)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON of a tokenizer file in ``folder`` (by default ``$TOKENIZER_DIR``), read by the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_documents(table(spark, folder, "documents"), read_tokenizer("word_bpe_49k.json"))

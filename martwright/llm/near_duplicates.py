"""Similarity join on word shingles by chosen paths.

Two texts are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  Texts with the same words are one set.  Each set gets
a signature of sampled tokens (one minimum hash per coordinate), on which two
sets agree in about as many coordinates as they are similar.

Starting from a few roots, a set follows a path: every node picks one or two
coordinates, the same ones for all sets that reach it, and splits its sets by
their tokens there.  Similar sets tend to stay together, others part quickly.
Buckets of moderate size are compared by brute force, larger ones are split
again, and the number of roots (runs) is chosen for the target recall.

Buckets only nominate candidates.  Sets nominated together, directly or through
others, form a candidate group, and inside a group every pair is compared on the
full shingle sets, in blocks, so links and classes are exact there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.exact_dedup import may_be_among
from martwright.llm.frames import free_name, join_groups, stored, table
from martwright.llm.words import SMALL_SLICE, mix64, slices, split_words, word_hashes
from martwright.operators.graph import connected_components

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.999
COORDINATES = 64
# chance that a node picks a second coordinate: similar sets then share one child on average
SECOND = 0.25
DEPTH = 4
BUCKET = 500
BLOCK = 1024

_U = np.uint64


def shingle_hashes(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the word shingles of all texts, where each text's begin, and a 128-bit key of its words.

    A text with fewer than ``size`` words has one shingle of all its words; one
    without words has none.
    """
    column = split_words(texts)
    words = word_hashes(column.distinct)[column.codes]
    counts, starts = column.counts, column.offsets[:-1]
    at = np.arange(len(words)) - np.repeat(starts, counts)
    keys = np.zeros((len(counts), 2), _U)
    padded = np.concatenate([words, np.zeros(size, _U)])
    rolled = np.zeros(len(words), _U)
    left = np.repeat(column.offsets[1:], counts) - np.arange(len(words))
    for k in range(size):
        rolled += np.where(left > k, mix64(padded[k : k + len(words)] + _U(k + 1)), _U(0))
    whole = (left >= size) | (at == 0)
    if len(words):
        filled = counts > 0
        for k in range(2):
            placed = mix64(words + mix64(at + 1 + (k << 40)))
            keys[filled, k] = np.add.reduceat(placed, starts[filled])
    kept = np.concatenate([[0], np.cumsum(whole)])
    return mix64(rolled[whole]), kept[column.offsets], keys


def signatures(shingles: np.ndarray, begins: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """One 32-bit minimum hash per text and coordinate; texts must not be empty."""
    out = np.empty((len(begins) - 1, coordinates), np.uint32)
    scrambles = mix64(np.arange(1, coordinates + 1)) | _U(1)
    for k, scramble in enumerate(scrambles):
        out[:, k] = np.minimum.reduceat(((shingles * scramble) >> _U(32)).astype(np.uint32), begins[:-1])
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows)]).cast(pa.binary())


def _matrix(values: pa.Array, kind: type, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_pylist()), kind).reshape(len(values), width)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SMALL_SLICE):
        shingles, begins, keys = shingle_hashes(batch.column("text"))
        filled = np.diff(begins) > 0
        signs = np.zeros((len(filled), COORDINATES), np.uint32)
        if filled.any():
            signs[filled] = signatures(shingles, np.append(begins[:-1][filled], len(shingles)))
        blank = pa.scalar(None, pa.binary())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pc.if_else(pa.array(filled), _binary(keys), blank),
             pc.if_else(pa.array(filled), _binary(signs), blank)],
            names=["doc_id", "text_hash", "words", "signature"])


def runs_for(recall: float, depth: int = DEPTH, similarity: float = SIMILARITY) -> int:
    """Runs needed so that two sets of the given similarity meet in a bucket of ``depth`` with this probability."""
    miss = 0.0
    for _ in range(depth):
        one = 1 - similarity + similarity * miss
        miss = (1 - SECOND) * one + SECOND * one * one
    return math.ceil(math.log(1 - recall) / math.log(miss))


def _children(nodes: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next nodes of each (node, signature) row, and the row each belongs to."""
    rows = np.arange(len(nodes))
    first = (mix64(nodes + _U(1)) % _U(COORDINATES)).astype(np.int64)
    other = (first + 1 + (mix64(nodes + _U(2)) % _U(COORDINATES - 1)).astype(np.int64)) % COORDINATES
    again = mix64(nodes + _U(3)) < _U(int(SECOND * 2.0**64))
    picked = np.concatenate([first, other[again]])
    rows = np.concatenate([rows, rows[again]])
    return mix64(mix64(nodes[rows] ^ mix64(picked + 7)) + signs[rows, picked]), rows


def _split(rows: DataFrame, roots: int = 0) -> DataFrame:
    """Send sets (``words``, ``signature`` and, below the roots, ``node``) on to the next nodes of their paths."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = _matrix(batch.column("signature"), np.uint32, COORDINATES)
            starts = ([mix64(np.full(len(signs), r + 1)) for r in range(roots)] if roots
                      else [batch.column("node").to_numpy(zero_copy_only=False).view(_U)])
            for nodes in starts:
                found, owners = _children(nodes, signs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), batch.column("words").take(pa.array(owners))],
                    names=["node", "words"])

    return rows.mapInArrow(split, "node long, words binary")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, text: str | None = None) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut; each table holds many groups, or one large one."""
    held: list[pa.RecordBatch] = []
    for batch in batches if text is None else slices(batches, text, SMALL_SLICE):
        if batch.num_rows == 0:
            continue
        keys = batch.column(key)
        # rows before the last group of this batch complete what was held back
        last = pc.index(keys, keys[-1]).as_py()
        if held and held[-1].column(key)[-1] != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if last > 0:
            yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def _bounds(keys: np.ndarray) -> np.ndarray:
    """Where groups of equal neighbours begin, plus the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest member of each row's connected component, given a symmetric boolean matrix."""
    label = np.arange(len(linked))
    while True:
        best = np.where(linked, label[None, :], len(linked)).min(axis=1)
        best = np.minimum(best, label)
        best = best[best]
        if (best == label).all():
            return label
        label = best


def _nominate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each bucket, link sets whose signatures agree about as much as the threshold asks."""
    least = COORDINATES * SIMILARITY - 4 * math.sqrt(COORDINATES * SIMILARITY * (1 - SIMILARITY))
    for rows in whole_groups(batches, "node"):
        signs = _matrix(rows.column("signature").combine_chunks(), np.uint32, COORDINATES)
        ends = _bounds(rows.column("node").to_numpy())
        a, b = [], []
        pairs = ends[:-1][np.diff(ends) == 2]
        alike = pairs[(signs[pairs] == signs[pairs + 1]).sum(axis=1) >= least]
        a.append(alike), b.append(alike + 1)
        for begin, end in zip(ends, ends[1:]):
            if end - begin > 2:
                part = signs[begin:end]
                agree = np.zeros((len(part), len(part)), np.int16)
                for k in range(COORDINATES):
                    agree += part[:, k][:, None] == part[:, k]
                root = _roots(agree >= least)
                moved = np.flatnonzero(root != np.arange(len(part)))
                a.append(begin + root[moved]), b.append(begin + moved)
        words = rows.column("words").combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [words.take(pa.array(np.concatenate(side).astype(np.int64))) for side in (a, b)], names=["src", "dst"])


def candidate_links(sets: DataFrame, recall: float = RECALL) -> DataFrame:
    """Links (``src``, ``dst``) that connect every two sets which met in a bucket and look similar.

    A bucket is brute-forced once it has at most ``BUCKET`` sets.  Those still
    larger after ``DEPTH`` splits agree in that many sampled tokens, so all their
    sets are linked to one of them and left to the exact comparison.
    """
    signs = sets.select("words", "signature")
    frontier = _split(signs, runs_for(recall))
    links = None
    for depth in range(1, DEPTH + 1):
        frontier = stored(frontier, "paths")
        # buckets with the same members, met in different runs, are looked at once; those that are split again stay
        # apart, as each run's next coordinates are another chance for similar sets to meet
        apart = F.when((F.col("n") > BUCKET) & F.lit(depth < DEPTH), F.col("node"))
        sizes = stored(frontier.groupBy("node").agg(
            F.count(F.lit(1)).alias("n"), F.min("words").alias("first"),
            F.sum(F.xxhash64("words").cast("decimal(38,0)")).alias("members")).where("n > 1").groupBy(
            "n", "first", "members", apart).agg(F.min("node").alias("node")).select("node", "n", "first"), "buckets")
        small = join_groups(frontier, sizes.where(F.col("n") <= BUCKET), "node", "n").join(signs, "words")
        found = small.repartition("node").sortWithinPartitions("node").select(
            "node", "words", "signature").mapInArrow(_nominate, "src binary, dst binary")
        large = join_groups(frontier, sizes.where(F.col("n") > BUCKET), "node", "n")
        if depth == DEPTH:
            found = found.unionByName(large.select(F.col("first").alias("src"), F.col("words").alias("dst")))
        found = stored(found.distinct(), "links")
        links = found if links is None else links.unionByName(found)
        if sizes.where(F.col("n") > BUCKET).isEmpty():
            break
        frontier = _split(large.select("node", "words").join(signs, "words"))
    # a set that met others in many runs keeps its link to the first of them and links the rest to that one, which most
    # sets of a large group have in common: the groups stay the same with far fewer links
    met = links.where("src != dst").groupBy("dst").agg(F.min("src").alias("src"), F.collect_set("src").alias("others"))
    shared = met.select("src", F.explode("others").alias("dst")).where("src != dst")
    return met.select("src", "dst").unionByName(shared).distinct()


def linked_sets(shingles: np.ndarray, begins: np.ndarray, similarity: float = SIMILARITY) -> np.ndarray:
    """Which of the given shingle sets have at least this Jaccard similarity, as a symmetric boolean matrix."""
    n = len(begins) - 1
    owners = np.repeat(np.arange(n), np.diff(begins))
    order = np.lexsort((owners, shingles))
    values, owners = shingles[order], owners[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    values, owners = values[fresh], owners[fresh]
    sizes = np.bincount(owners, minlength=n)
    ends = _bounds(values) if len(values) else np.zeros(1, np.int64)
    members = np.diff(ends)
    common = np.zeros((n, n), np.float32)
    everywhere = int((members == n).sum())
    # columns of the matrix are shingles that some, but not all, of the sets share
    shared = np.flatnonzero((members > 1) & (members < n))
    for at in range(0, len(shared), 4096):
        part = shared[at : at + 4096]
        columns = np.repeat(np.arange(len(part)), members[part])
        places = np.repeat(ends[part] - np.concatenate([[0], np.cumsum(members[part])[:-1]]), members[part])
        here = np.zeros((n, len(part)), np.float32)
        here[owners[places + np.arange(len(places))], columns] = 1
        common += here @ here.T
    union = sizes[:, None] + sizes - (common + everywhere)
    linked = common + everywhere >= similarity * union - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all sets of a tile: per set its links (in documents) and the first set of its class."""
    for rows in whole_groups(batches, "tile", "text"):
        # a repeated row brings its set twice
        tile, words = rows.column("tile").to_numpy(), np.array(rows.column("words").to_pylist(), object)
        rows = rows.filter(pa.array(np.append(True, (tile[1:] != tile[:-1]) | (words[1:] != words[:-1]))))
        ends = _bounds(rows.column("tile").to_numpy())
        block = rows.column("block").to_numpy()
        members = rows.column("members").to_numpy()
        links, roots = np.zeros(len(block), np.int64), np.arange(len(block))
        text = rows.column("text").combine_chunks()
        shingles, begins, _ = shingle_hashes(text)
        for begin, end in zip(ends, ends[1:]):
            part = slice(begin, end)
            linked = linked_sets(shingles[begins[begin] : begins[end]], begins[begin : end + 1] - begins[begin])
            if rows.column("across")[int(begin)].as_py():
                linked &= block[part][:, None] != block[part]
            links[part] = linked @ members[part]
            roots[part] = begin + _roots(linked)
        words = rows.column("words").combine_chunks()
        yield pa.RecordBatch.from_arrays(
            [words, pa.array(links), words.take(pa.array(roots)), rows.column("tiled").combine_chunks()],
            names=["words", "links", "root", "tiled"])


def _same_row(left: DataFrame, right: DataFrame) -> Column:
    return left["doc_id"].eqNullSafe(right["doc_id"]) & (left["text_hash"] == right["text_hash"])


def compare_groups(groups: DataFrame, sets: DataFrame, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exact links per set and exact classes of linked sets, given candidate groups (``node``, ``component``).

    A group over ``BLOCK`` sets is dealt into blocks, and each pair of blocks is
    a tile of its own, so no task has to hold a large group.
    """
    sizes = stored(groups.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "group-sizes")
    placed = join_groups(groups, sizes, "component", "n").withColumnRenamed("node", "words").join(
        sets.select("words", "members", "doc_id", "text_hash"), "words")
    placed = stored(placed.withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int")).withColumn(
        "block", F.pmod(F.xxhash64("words"), "blocks").cast("int")), "grouped-sets")
    # the tile of blocks i and j holds the rows of i that are to meet j and those of j that are to meet i
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "words", "members", "doc_id", "text_hash", "block",
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
        (F.col("block") != F.col("other")).alias("across"), (F.col("blocks") > 1).alias("tiled"))
    texts = docs.where(may_be_among(placed.select("text_hash"), docs["text_hash"]))
    rows = tiles.join(texts, _same_row(tiles, texts)).select(
        "tile", "words", "block", "across", "tiled", "members", "text")
    found = stored(rows.repartition("tile").sortWithinPartitions("tile", "words").mapInArrow(
        _compare, "words binary, links long, root binary, tiled boolean"), "compared")
    links = found.groupBy("words").agg(F.sum("links").alias("links"))
    tiled = connected_components(found.where("tiled AND words != root"), "words", "root")
    classes = found.where("NOT tiled").select("words", F.col("root").alias("component")).unionByName(
        tiled.select(F.col("node").alias("words"), "component"))
    return links, classes


def similar_documents(docs: DataFrame, recall: float = RECALL, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its class of near-duplicates and how many other rows it is linked to.

    Columns: ``doc_id``, ``text_hash``, ``class_id`` (the smallest id in the
    class), ``class_size``, ``n_links`` and ``kept`` (true for one document of
    each class).  A class is a set of documents connected by links.  Texts that
    differ only in case, punctuation or spacing are linked.  NULL, empty and
    wordless texts are linked to nothing.  Rows that repeat id and text share
    one decision.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                       text.alias("text"))
    sketches = stored(rows.mapInArrow(
        _sketch, "doc_id long, text_hash long, words binary, signature binary"), "sketches")
    sets = stored(sketches.where("words IS NOT NULL").groupBy("words").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("first"), F.count(F.lit(1)).alias("members"),
        F.any_value("signature").alias("signature")).select("words", "first.*", "members", "signature"), "sets")
    groups = stored(connected_components(candidate_links(sets, recall)), "candidate-groups")
    links, classes = compare_groups(groups, sets, rows)

    placed = sets.drop("signature").join(links, "words", "left").join(classes, "words", "left").select(
        "words", "members", F.struct("doc_id", "text_hash").alias("first"), F.coalesce("links", F.lit(0)).alias("links"),
        F.coalesce("component", "words").alias("component"))
    heads = placed.groupBy("component").agg(F.min("first").alias("head"), F.sum("members").alias("class_size"))
    facts = stored(placed.join(heads, "component").select(
        "words", "members", "head", "class_size", (F.col("links") + F.col("members") - 1).alias("n_links")), "classes")
    found = join_groups(sketches.drop("signature"), facts, "words", "members").select(
        "doc_id", "text_hash", F.col("head.doc_id").alias("class_id"), "class_size", "n_links",
        F.struct("doc_id", "text_hash").eqNullSafe(F.col("head")).alias("kept"))
    alone = sketches.where("words IS NULL").select(
        "doc_id", "text_hash", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("class_size"),
        F.lit(0).cast("long").alias("n_links"), F.lit(True).alias("kept"))
    return found.unionByName(alone)


def drop_similar(docs: DataFrame, recall: float = RECALL, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near-duplicates, the one with the smallest id; columns unchanged."""
    found = similar_documents(docs, recall, id_col, text_col)
    drops = stored(found.where("NOT kept").select(
        F.col("doc_id").alias(free_name(docs, "dropped_id")), F.col("text_hash").alias(free_name(docs, "dropped_hash"))
    ).distinct(), "near-copies")
    dropped_id, dropped_hash = drops.columns
    digest = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    flag = free_name(docs, "suspect")
    # only rows that may be on the list are shuffled to meet it
    flagged = docs.withColumn(flag, may_be_among(drops.select(dropped_hash), digest))
    checked = flagged.where(flag).join(drops, F.col(id_col).cast("long").eqNullSafe(F.col(dropped_id)) & (
        digest == F.col(dropped_hash)), "left_anti")
    return flagged.where(~F.col(flag)).unionByName(checked).drop(flag)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their five-word shingles."""
    return similar_documents(table(spark, folder, "documents"))

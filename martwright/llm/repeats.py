"""Finding passages that repeat themselves back to back, and dropping all but their first period.

A run is a stretch of words with period ``q`` (words ``q`` apart are equal) that
is at least twice as long as its period and cannot be extended.  Every run holds
a Lyndon root: a stretch of one period that starts at some word ``i`` and is the
longest Lyndon word there, under the order of the words or its reverse.  The
first phase of Baier's suffix sorter groups suffixes by exactly these longest
Lyndon words, so one grouping per order gives a candidate period for every word,
and comparing what follows and precedes the root gives the run's ends.

Every word of a run lies in some window of half the least run length that occurs
twice in its text.  Words outside such windows are set aside first, which loses
no run and leaves most texts with nothing to group.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import free_name
from martwright.llm.words import SMALL_SLICE, mix64, slices, split_blanks

MIN_WORDS = 12
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(codes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each position, by Baier's grouping.

    Suffixes start in one group per first letter.  Groups are taken from the
    greatest down.  Each member is appended to the nearest suffix on its left in
    a smaller group; suffixes that gained equally many members leave their group
    for a new one right above it.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    firsts = np.flatnonzero(np.diff(codes[order], prepend=codes[order[0]] - 1)) if n else np.array([], np.int64)
    # positions count from 1; 0 is a border that is never removed
    members = [part.tolist() for part in np.split(order + 1, firsts[1:])] if n else []
    group = [0] * (n + 2)
    for g, part in enumerate(members):
        for i in part:
            group[i] = g
    below, above = list(range(-1, len(members) - 1)), list(range(1, len(members) + 1))
    left, right = list(range(-1, n + 1)), list(range(1, n + 3))
    length = [1] * (n + 2)
    g = len(members) - 1
    while g >= 0:
        gained: defaultdict[int, list[int]] = defaultdict(list)
        last = count = size = 0
        for i in members[g]:
            if group[i] != g:
                continue
            size = length[i]
            # members further left are gone by now, so the left neighbour is in a smaller group
            j, k = left[i], right[i]
            right[j], left[k] = k, j
            if j == last:
                count += 1
            else:
                if last:
                    gained[count].append(last)
                last, count = j, 1
        if last:
            gained[count].append(last)
        for count in sorted(gained, reverse=True):
            moved: dict[int, int] = {}
            for j in gained[count]:
                old = group[j]
                new = moved.get(old)
                if new is None:
                    new = moved[old] = len(members)
                    members.append([])
                    below.append(old)
                    above.append(above[old])
                    below[above[old]] = new
                    above[old] = new
                members[new].append(j)
                group[j] = new
                length[j] += count * size
        members[g] = []
        g = below[g]
    return np.array(length[1 : n + 1], np.int64)


def _agreement(data: bytes, a: int, b: int) -> int:
    """How many 4-byte words from ``a`` and from ``b > a`` on are equal."""
    a, b, step, same = 4 * a, 4 * b, 16, 0
    while data[a + same : a + same + step] == data[b + same : b + same + step]:
        same += step
        step *= 2
    while step > 4:
        step //= 2
        if data[a + same : a + same + step] == data[b + same : b + same + step]:
            same += step
    return same // 4


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs of at least ``min_words`` as (start, length, period), sorted.  Negative codes are distinct borders."""
    codes = codes.astype(np.int64)
    n, found = len(codes), set()
    forward, backward = codes.astype("<i4").tobytes(), codes[::-1].astype("<i4").tobytes()
    padded = np.concatenate([codes, [-n - 1]])  # a border of its own behind the last word
    for ordered in (codes, np.where(codes < 0, codes, codes.max(initial=0) - codes)):
        periods = lyndon_lengths(ordered)
        at = np.arange(n)
        follows = padded[at + periods] == codes
        precedes = np.concatenate([[False], codes[:-1] == padded[at + periods - 1][1:]])
        reached: dict[int, int] = {}
        chosen = np.flatnonzero(follows | precedes)
        for i, p in zip(chosen.tolist(), periods[chosen].tolist()):
            if reached.get(p, -1) >= i + p:
                continue  # inside the last stretch with this period
            end = i + p + _agreement(forward, i, i + p)
            start = i - _agreement(backward, n - i - p, n - i)
            reached[p] = end
            if end - start >= max(min_words, 2 * p):
                found.add((start, end - start, p))
    return sorted(found)


def _repeated_stretches(codes: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last (exclusive) words of the stretches covered by windows that occur twice in the same text."""
    n = len(codes)
    if n < window:
        return np.array([], np.int64), np.array([], np.int64)
    mixed = mix64(codes + 1)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = mix64(owner[: n - window + 1] + 1)
    for k in range(window):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + mixed[k : n - window + 1 + k]
    inside = np.flatnonzero(owner[: n - window + 1] == owner[window - 1 :])
    keys = mix64(keys[inside])
    # most windows are alone in a table of counters, which spares sorting them
    slot = keys >> np.uint64(64 - max(16, min(26, int(len(keys)).bit_length() + 2)))
    slot = slot.astype(np.int64)
    maybe = np.flatnonzero(np.bincount(slot)[slot] > 1) if len(slot) else slot
    _, back, counts = np.unique(keys[maybe], return_inverse=True, return_counts=True)
    begins = inside[maybe[counts[back] > 1]]
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, begins, 1)
    np.add.at(steps, begins + window, -1)
    covered = np.concatenate([[False], np.cumsum(steps)[:-1] > 0, [False]])
    changed = covered[1:] != covered[:-1]
    borders = np.zeros(n + 1, bool)
    borders[offsets] = True  # neighbouring texts stay apart
    starts = np.flatnonzero(covered[1:] & (changed | borders))
    ends = np.flatnonzero(covered[:-1] & (changed | borders))
    return starts, ends


def text_runs(codes: np.ndarray, offsets: np.ndarray, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Runs in many texts at once; ``codes[offsets[i]:offsets[i + 1]]`` are the words of text i."""
    starts, ends = _repeated_stretches(codes, offsets, min_words // 2)
    if not len(starts):
        return []
    sizes = ends - starts + 1
    begins = np.concatenate([[0], np.cumsum(sizes)])
    joined = np.full(begins[-1], -1, np.int64)
    joined[begins[1:] - 1] = -np.arange(1, len(starts) + 1)
    source = np.repeat(starts - begins[:-1], sizes) + np.arange(begins[-1])
    words = joined == -1
    words[begins[1:] - 1] = False
    _, joined[words] = np.unique(codes[source[words]], return_inverse=True)
    return [(int(source[start]), length, period) for start, length, period in find_runs(joined, min_words)]


def collapse_repeats(docs: DataFrame, min_words: int = MIN_WORDS, text_col: str = "text") -> DataFrame:
    """``docs`` without ``text_col``, plus ``runs`` and ``collapsed``.

    ``runs`` lists start, length and period of every run of at least
    ``min_words`` words, by start and then period.  ``collapsed`` is the text
    without the words that some run holds after its first period, joined by
    single blanks.  Words are separated by ASCII white space only.  NULL, empty
    and blank texts have no runs and collapse to an empty text; repeated rows are
    treated alike.  If ``docs`` already has a column named like an added one, the
    added one gets an underscore.
    """
    kept = [c for c in docs.columns if c != text_col]
    text = free_name(docs, "whole_text")
    names = [free_name(docs, n) for n in ("runs", "collapsed")]
    rows = docs.select(*[f"`{c}`" for c in kept], F.col(f"`{text_col}`").alias(text))
    schema = docs.select(*[f"`{c}`" for c in kept], F.lit(None).cast(
        "array<struct<start:long,length:long,period:long>>").alias(names[0]), F.lit("").alias(names[1])).schema

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text, SMALL_SLICE):
            column = split_blanks(batch.column(text))
            runs = text_runs(column.codes, column.offsets, min_words)
            steps = np.zeros(len(column.codes) + 1, np.int64)
            for start, length, period in runs:
                steps[start + period] += 1
                steps[start + length] -= 1
            keep = np.cumsum(steps)[:-1] == 0
            before = np.concatenate([[0], np.cumsum(keep)])[column.offsets]
            words = column.distinct.cast(pa.string()).take(pa.array(column.codes[keep]))
            collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(before, pa.int32()), words), " ")
            owner = np.searchsorted(column.offsets, [r[0] for r in runs], side="right") - 1
            rows = [{"start": start - int(column.offsets[i]), "length": length, "period": period}
                    for i, (start, length, period) in zip(owner, runs)]
            ends = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows, _RUN))
            others = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*others, listed, collapsed], names=[*kept, *names])

    return rows.mapInArrow(collapse, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = collapse_repeats(docs.select("doc_id", "text"))

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("before"), (-run["period"]).alias("shorter"))))
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.shorter")).alias("period"),
        F.expr("(1000 * longest.length) div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

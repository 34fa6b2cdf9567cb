"""Splitting columns of text into words without a Python object per word.

Arrow splits and dictionary-encodes a whole batch, so per-word work (hashing,
feature weights, token ids) happens once per *distinct* word of the batch and
is spread back over the texts with numpy.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# bytes of text handled together; a longer text forms a slice of its own
SLICE_CHARS = 4_000_000
# the same for work that needs several numbers per word at a time
SMALL_SLICE = 1_500_000


@dataclass
class WordColumn:
    """Words of a column of texts: ``distinct[codes[offsets[i]:offsets[i + 1]]]`` are the words of text i."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)


def _encode(pieces: pa.Array, n: int) -> WordColumn:
    offsets = np.asarray(pieces.offsets, dtype=np.int64)
    flat = pieces.values.slice(offsets[0], offsets[-1] - offsets[0])
    encoded = flat.dictionary_encode()
    codes = np.asarray(encoded.indices, dtype=np.int64)
    blank = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
    offsets = offsets - offsets[0]
    if blank >= 0:
        keep = codes != blank
        before = np.concatenate([[0], np.cumsum(keep)])
        offsets, codes = before[offsets], codes[keep]
    return WordColumn(encoded.dictionary, codes, offsets)


def split_spaces(texts: pa.Array) -> WordColumn:
    """Runs of characters between blanks and line feeds; other characters stay as they are."""
    texts = pc.replace_substring(pc.fill_null(texts, "").cast(pa.large_string()), "\n", " ")
    return _encode(pc.split_pattern(texts, " "), len(texts))


def split_blanks(texts: pa.Array) -> WordColumn:
    """Runs of characters between ASCII white space; other characters stay as they are."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    for blank in "\t\n\v\f\r":
        texts = pc.replace_substring(texts, blank, " ")
    return _encode(pc.split_pattern(texts, " "), len(texts))


def split_words(texts: pa.Array) -> WordColumn:
    """Lower-cased runs of letters, marks and digits; everything else only separates words."""
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    texts = pc.replace_substring_regex(texts, r"[^\p{L}\p{M}\p{N}]+", " ")
    return _encode(pc.split_pattern(texts, " "), len(texts))


def give_back_memory() -> None:
    """Return freed memory to the system.

    Worker processes outlive their tasks.  What they keep for later use is
    missing to the other processes of the executor.
    """
    pa.default_memory_pool().release_unused()
    # only some C libraries have it
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``most`` bytes of text, or one longer text.

    Memory that was freed meanwhile is given back after each batch.
    """
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(text)), 0), dtype=np.int64)
        start, total = 0, 0
        for i, size in enumerate(sizes):
            if i > start and total + size > most:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
        give_back_memory()


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(words: pa.Array) -> np.ndarray:
    """A 64-bit hash per string, equal on every machine: a polynomial over scrambled UTF-8 bytes."""
    words = words.cast(pa.large_binary())
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    lengths, starts = np.diff(ends), ends[:-1] - ends[0]
    out = np.zeros(len(words), np.uint64)
    if len(data):
        powers = np.full(int(lengths.max()), 0x9E3779B97F4A7C15, np.uint64).cumprod(dtype=np.uint64)
        at = np.arange(len(data)) - np.repeat(starts, lengths)
        terms = mix64(np.arange(1, 257))[data] * powers[at]
        filled = lengths > 0
        out[filled] = np.add.reduceat(terms, starts[filled])
    return mix64(out + lengths.astype(np.uint64))

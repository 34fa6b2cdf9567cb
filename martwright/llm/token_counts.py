"""Counting a tokenizer's tokens with a finite-state transducer instead of running its merges.

A byte-pair tokenizer applies its merges in order of rank.  Which tokens result
can also be told from left to right: the last token of every prefix is the one
that stays unmerged next to the last token before it.  A state therefore needs
only the tokens that may still be in progress, each with the token before it and
its count relative to the current one, which is finite.  Transitions carry the
number of tokens they add (a longer token may take some back), so the count of
a word is a sum over its path.  States are compiled the first time they are met.

A long text is cut into chunks anywhere.  A chunk's effect on the automaton is
summarised by the count inside it and the unfinished words at both edges, and
neighbouring summaries compose associatively, so they are combined pairwise as
in a parallel prefix scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.frames import table
from martwright.llm.packing import read_tokenizer
from martwright.llm.words import slices, split_spaces

LIMIT = 2048
CHUNK_CHARS = 1 << 16
_END = "</w>"


class CountingTransducer:
    """Tokens per word for a byte-pair tokenizer whose words end in ``</w>``, compiled from its JSON file.

    Normalisation and the split into words are the tokenizer library's own;
    only the merges are replaced.
    """

    REMEMBERED = 400_000

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("end_of_word_suffix") != _END:
            raise ValueError("only byte-pair tokenizers with the word ending </w> can be compiled")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.special = [t["content"] for t in spec["added_tokens"]]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        # a trie over the symbols of all tokens; a last symbol may carry the word ending
        self.children: list[dict[str, int]] = [{}]
        self.token_at: list[str | None] = [None]
        for token in model["vocab"]:
            node = 0
            for symbol in self._symbols(token):
                if symbol not in self.children[node]:
                    self.children[node][symbol] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                node = self.children[node][symbol]
            self.token_at[node] = token
        self.apart: dict[tuple[str | None, str], bool] = {}
        # a state is a tuple of (trie node, token before it, its count less the current count)
        self.states: list[tuple[tuple[int, str | None, int], ...]] = [((0, None, 0),)]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[tuple[int, str], tuple[int, int]] = {}
        self.known: dict[str, int] = {"": 0}

    @staticmethod
    def _symbols(token: str) -> list[str]:
        if token.endswith(_END) and len(token) > len(_END):
            bare = token[: -len(_END)]
            return [*bare[:-1], bare[-1] + _END]
        return list(token)

    def _merged(self, symbols: list[str]) -> list[str]:
        """The merges applied in order of rank, for compiling and only on a pair of tokens."""
        while len(symbols) > 1:
            best = min(zip(symbols, symbols[1:]), key=lambda pair: self.ranks.get(pair, len(self.ranks)))
            if best not in self.ranks:
                break
            out, i = [], 0
            while i < len(symbols):
                if tuple(symbols[i : i + 2]) == best:
                    out.append(symbols[i] + symbols[i + 1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def _stays(self, before: str | None, token: str) -> bool:
        """Whether ``token`` remains a token of its own after ``before`` (None: at the start of a word)."""
        pair = (before, token)
        if pair not in self.apart:
            left = [] if before is None else self._symbols(before)
            whole = [token] if before is None else [before, token]
            self.apart[pair] = self._merged(left + self._symbols(token)) == whole
        return self.apart[pair]

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The move from ``state`` on ``symbol``: next state and tokens added."""
        active = [(self.children[node][symbol], before, count)
                  for node, before, count in self.states[state] if symbol in self.children[node]]
        last, added = next((self.token_at[node], count + 1) for node, before, count in active
                           if self.token_at[node] and self._stays(before, self.token_at[node]))
        after = tuple((node, before, count - added) for node, before, count in active if self.children[node])
        after += ((0, last, 0),)
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.moves[state, symbol] = number, added
        return number, added

    def count_symbols(self, word: str) -> int:
        """Tokens of one word, given as the byte symbols of the tokenizer."""
        moves, state, total = self.moves, 0, 0
        for symbol in [*word[:-1], word[-1] + _END]:
            state, added = moves.get((state, symbol)) or self._compile(state, symbol)
            total += added
        return total

    def _count_chunk(self, chunk: str) -> int:
        for mark in self.special:
            if mark in chunk:
                left, _, right = chunk.partition(mark)
                return self._count_chunk(left) + 1 + self._count_chunk(right)
        plain = self.tokenizer.normalizer.normalize_str(chunk)
        return sum(self.count_symbols(word) for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(plain))

    def __call__(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each run of characters between blanks."""
        if len(self.known) > self.REMEMBERED:
            self.known = {"": 0}
        known, out = self.known, np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            if chunk.isascii() and "<|" not in chunk:
                chunk = chunk.lower()
                # a closing mark after letters is one token
                if chunk[-1:] in (".", ",") and chunk[:-1].isalpha():
                    chunk, out[i] = chunk[:-1], 1
                if chunk not in known:
                    known[chunk] = self.count_symbols(chunk) if chunk.isalpha() else self._count_chunk(chunk)
                out[i] += known[chunk]
            else:
                if chunk not in known:
                    known[chunk] = self._count_chunk(chunk)
                out[i] = known[chunk]
        return out


class Span(NamedTuple):
    """What a stretch of text contributes: finished words counted, unfinished ones at its edges kept.

    ``closed`` is false when the stretch has no blank at all; it is then all ``head``.
    """

    head: str
    count: int
    tail: str
    closed: bool


def join_spans(left: Span, right: Span, count: CountingTransducer) -> Span:
    """The summary of two neighbouring stretches; associative, so a text can be combined in any grouping."""
    if not left.closed:
        return Span(left.head + right.head, right.count, right.tail, right.closed)
    if not right.closed:
        return Span(left.head, left.count, left.tail + right.head, True)
    return Span(left.head, left.count + right.count + int(count([left.tail + right.head])[0]), right.tail, True)


def count_texts(texts: pa.Array, count: CountingTransducer, chunk_chars: int = CHUNK_CHARS) -> np.ndarray:
    """Tokens of every text; NULL counts as empty.  Texts over ``chunk_chars`` are counted chunk by chunk."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    sizes = np.asarray(pc.utf8_length(texts), dtype=np.int64)
    column = split_spaces(pc.if_else(pa.array(sizes <= chunk_chars), texts, ""))
    before = np.concatenate([[0], np.cumsum(count(column.distinct.to_pylist())[column.codes])])
    totals = np.diff(before[column.offsets])
    for i in np.flatnonzero(sizes > chunk_chars):
        text = texts[int(i)].as_py().replace("\n", " ")
        chunks = [text[at : at + chunk_chars] for at in range(0, len(text), chunk_chars)]
        edges = [(c.find(" "), c.rfind(" ")) for c in chunks]
        inside = count_texts(pa.array([c[a:b] if a >= 0 else "" for c, (a, b) in zip(chunks, edges)],
                                      pa.large_string()), count, chunk_chars)
        spans = [Span(c[:a], int(n), c[b + 1 :], True) if a >= 0 else Span(c, 0, "", False)
                 for c, n, (a, b) in zip(chunks, inside, edges)]
        while len(spans) > 1:
            spans = [join_spans(*spans[at : at + 2], count) if at + 1 < len(spans) else spans[at]
                     for at in range(0, len(spans), 2)]
        totals[i] = spans[0].count + count([spans[0].head, spans[0].tail]).sum()
    return totals


_compiled: dict[str, CountingTransducer] = {}


def _transducer(tokenizer_json: str) -> CountingTransducer:
    """The worker process's transducer, so that later tasks reuse the states compiled by earlier ones."""
    if tokenizer_json not in _compiled:
        _compiled.clear()
        _compiled[tokenizer_json] = CountingTransducer(tokenizer_json)
    return _compiled[tokenizer_json]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    NULL and empty texts have no tokens.  Repeated rows are counted each; NULL
    ids stay NULL; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    names = ["doc_id", "n_bytes", "n_tokens"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared.value)
        for batch in slices(batches, "text"):
            text = batch.column("text")
            sizes = pc.fill_null(pc.binary_length(text), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), sizes, pa.array(count_texts(text, transducer))], names=names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return count_tokens(table(spark, folder, "documents"), read_tokenizer("word_bpe_49k.json"))

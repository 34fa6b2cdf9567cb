"""Repairing the structure of conversations at the least cost.

A well-formed conversation alternates between user and assistant, begins with
the user (after at most one system message) and ends with the assistant.  A
message may be kept, given the other role or deleted, and empty messages may be
inserted.  The cheapest such edits win, and among those the ones whose initials
come first in byte order.

Only a message's role and fault matter for this, so a conversation is a string
over nine symbols.  Re-Pair replaces frequent pairs of symbols by rules, shared by
all conversations of a batch.  Each rule gets one table with the cheapest way
from every state of the alternation to every other, computed once from the tables
of its two halves.  The edits are kept as ropes, pairs of the halves' edits.

Long conversations are cut into blocks of messages that separate tasks summarise;
their tables are joined like those of two halves.
"""

from __future__ import annotations

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.frames import stored
from martwright.operators.keys import number_rows

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
# messages of one conversation that are summarised together
BLOCK = 4096

# what the repaired conversation has reached: nothing yet, or the role of its last message
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_TURN = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
# "d" for messages that have to go, else the role's initial ("?" for other roles), in upper case when cut off
SYMBOLS = "dsua?SUA!"

Rope = str | tuple
Table = dict[tuple[int, int], tuple[int, Rope]]


def flat(rope: Rope) -> str:
    """The edits of a rope in order."""
    parts, left = [], [rope]
    while left:
        top = left.pop()
        if isinstance(top, str):
            parts.append(top)
        else:
            left += (top[1], top[0])
    return "".join(parts)


def _offer(table: Table, states: tuple[int, int], cost: int, edits: Rope) -> None:
    """Keep the cheaper way between two states, or the first in byte order of two that cost the same."""
    best = table.get(states)
    if best is None or cost < best[0] or (cost == best[0] and flat(edits) < flat(best[1])):
        table[states] = (cost, edits)


def symbol_table(symbol: str) -> Table:
    """The cheapest ways past one message, with any insertions before it."""
    table: Table = {}
    extra = CUT_OFF if symbol in "SUA!" else 0
    for begin in range(4):
        state = begin
        for inserted in range(3):
            paid, before = INSERT * inserted, "I" * inserted
            _offer(table, (begin, state), paid + DELETE, before + "D")
            if symbol != "d":
                _offer(table, (begin, _TURN[state]), paid + REROLE + extra, before + "R")
                kept = _KEPT.get((state, symbol.lower()))
                if kept is not None:
                    _offer(table, (begin, kept), paid + extra, before + "K")
            state = _TURN[state]
    return table


def join_tables(first: Table, second: Table) -> Table:
    """The cheapest ways past two neighbouring stretches of messages.

    Two ways of equal cost past the same messages never begin with each other,
    so the least edits of the whole are put together from the least of the halves.
    """
    table: Table = {}
    for (begin, middle), (cost, edits) in first.items():
        for end in range(4):
            if (middle, end) in second:
                more, rest = second[middle, end]
                _offer(table, (begin, end), cost + more, (edits, rest))
    return table


def _join_all(tables: list[Table]) -> Table:
    while len(tables) > 1:
        pairs = [join_tables(a, b) for a, b in zip(tables[::2], tables[1::2])]
        tables = pairs + tables[len(pairs) * 2 :]
    return tables[0]


def re_pair(texts: Iterable[str]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Rules (pairs of symbols) for pairs that occur twice, most frequent first, and the texts written with them."""
    symbols: list[int] = []
    for text in texts:
        symbols += [*map(SYMBOLS.index, text), -1]
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    places: defaultdict[tuple[int, int], list[int]] = defaultdict(list)
    for i in range(n - 1):
        if symbols[i] >= 0 <= symbols[i + 1]:
            places[symbols[i], symbols[i + 1]].append(i)
    most = [(-len(found), pair) for pair, found in places.items()]
    heapq.heapify(most)
    rules: list[tuple[int, int]] = []
    while most:
        _, pair = heapq.heappop(most)
        # places go stale when a neighbour is replaced, so counts in the heap are upper bounds
        found = [i for i in places.pop(pair, ()) if (symbols[i], symbols[after[i]]) == pair]
        if len(found) < 2:
            continue
        if most and len(found) < -most[0][0]:
            places[pair] = found
            heapq.heappush(most, (-len(found), pair))
            continue
        rule = len(SYMBOLS) + len(rules)
        rules.append(pair)
        fresh = set()
        for i in found:
            j = after[i]
            if (symbols[i], symbols[j]) != pair:
                continue  # overlaps the place before
            h, k = before[i], after[j]
            symbols[i], symbols[j], after[i], before[k] = rule, -2, k, i
            for at, new in ((h, (symbols[h], rule)), (i, (rule, symbols[k]))):
                if min(new) >= 0 and at >= 0:
                    places[new].append(at)
                    fresh.add(new)
        for new in fresh:
            heapq.heappush(most, (-len(places[new]), new))
    written, at = [], 0
    for _ in range(symbols.count(-1)):
        line = []
        while symbols[at] != -1:
            line.append(symbols[at])
            at = after[at]
        written.append(line)
        at += 1
    return rules, written


def text_tables(texts: list[str]) -> dict[str, Table]:
    """The table of every distinct text, each rule being evaluated once for all of them."""
    distinct = sorted(set(texts))
    rules, written = re_pair(distinct)
    tables = [*map(symbol_table, SYMBOLS)]
    for left, right in rules:
        tables.append(join_tables(tables[left], tables[right]))
    return {text: _join_all([tables[s] for s in line]) for text, line in zip(distinct, written)}


def cheapest(table: Table) -> tuple[int, str]:
    """Cost and edits of the best repair of a whole conversation."""
    ends = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
    return min((cost + INSERT * len(ends[end]), flat(edits) + ends[end])
               for (begin, end), (cost, edits) in table.items() if begin == START)


def _breaks(initials: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def _in_order() -> list[Column]:
    """The order of a conversation's messages: by turn, NULL first, then role and content."""
    return [F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("content").asc()]


def _messages(rows: DataFrame) -> DataFrame:
    """Only the columns used here, NULL roles and texts as one blank, and ``content``, equal for equal texts."""
    text = F.coalesce("text", F.lit(" "))
    return rows.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"),
                       F.unhex(F.sha2(text, 256)).alias("content"))


def conversation_reports(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, and ``cost`` and ``audit`` of the cheapest repair.

    ``rows`` has ``conv_id, turn, role, text``; other columns are ignored.  Each
    message's first fault counts: ``blank``, ``duplicate`` (the conversation had
    this role and text before) or ``truncated`` (no closing ``.``, ``!`` or
    ``?``).  ``gaps`` counts turns missing between the first and the last, and
    ``illegal`` neighbours whose roles may not follow each other.  Messages of
    the same turn are taken by role and content.  A NULL ``conv_id`` is a
    conversation of its own, and NULL turns come first.
    """
    trimmed = F.rtrim("text", F.lit(BLANKS))
    narrow = _messages(rows).select(
        "conv_id", "turn", "role", "content", (trimmed == "").alias("is_blank"),
        (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("is_cut"))
    numbered = number_rows(narrow, [F.col("conv_id").asc_nulls_last(), *_in_order()], "n").df
    firsts = numbered.groupBy("conv_id", "role", "content").agg(F.min("n").alias("n")).select(
        "n", F.lit(True).alias("is_first"))
    repeated = F.col("is_first").isNull()
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?")
    fault = F.when(F.col("is_blank"), "blank").when(repeated, "duplicate").when(F.col("is_cut"), "truncated")
    marked = numbered.join(firsts, "n", "left").select(
        "n", "conv_id", "turn", initial.alias("initial"), fault.alias("fault"))
    symbol = F.when(F.col("fault") == "truncated", F.translate("initial", "sua?", "SUA!")).when(
        F.col("fault").isNotNull(), "d").otherwise(F.col("initial"))
    letters = F.sort_array(F.collect_list(F.struct("n", symbol.alias("symbol"), "initial")))
    counts = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    blocks = marked.groupBy("conv_id", F.expr(f"n div {BLOCK}").alias("block")).agg(
        letters.alias("letters"), *counts, F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"),
        F.size(F.collect_set("turn")).cast("long").alias("turns"))
    blocks = blocks.withColumn("symbols", F.array_join("letters.symbol", "")).withColumn(
        "initials", F.array_join("letters.initial", "")).drop("letters")
    parts = ["block", "first_turn", "last_turn", "turns", "initials", "ways"]
    ways = "array<struct<begin:int,end:int,cost:long,edits:string>>"
    summed = blocks.mapInArrow(_summarise, blocks.drop("symbols").withColumn("ways", F.lit(None).cast(ways)).schema)
    whole = summed.groupBy("conv_id").agg(*[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
                                          F.sort_array(F.collect_list(F.struct(*parts))).alias("parts"))
    found = whole.drop("parts").withColumns({c: F.lit(0).cast("long") for c in ("gaps", "illegal", "cost")})
    return whole.mapInArrow(_combine, found.withColumn("audit", F.lit("")).schema)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each block's symbols by the cheapest ways past it."""
    for batch in batches:
        texts = batch.column("symbols").to_pylist()
        lists = {text: [{"begin": a, "end": b, "cost": cost, "edits": flat(edits)}
                        for (a, b), (cost, edits) in table.items()] for text, table in text_tables(texts).items()}
        kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                                   ("edits", pa.string())]))
        rest = batch.drop_columns(["symbols"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array([lists[t] for t in texts], kind)],
                                         names=[*rest.schema.names, "ways"])


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the blocks of each conversation and choose its cheapest repair."""
    for batch in batches:
        found = []
        for parts in batch.column("parts").to_pylist():
            table = _join_all([{(w["begin"], w["end"]): (w["cost"], w["edits"]) for w in p["ways"]} for p in parts])
            cost, audit = cheapest(table)
            timed = [p for p in parts if p["turns"]]
            turns = sum(p["turns"] for p in timed) - sum(
                a["last_turn"] == b["first_turn"] for a, b in zip(timed, timed[1:]))
            gaps = timed[-1]["last_turn"] - timed[0]["first_turn"] + 1 - turns if timed else 0
            illegal = sum(_breaks(p["initials"]) for p in parts) + sum(
                _breaks(a["initials"][-1] + b["initials"][0]) for a, b in zip(parts, parts[1:]))
            found.append((gaps, illegal, cost, audit))
        rest = batch.drop_columns(["parts"])
        added = [pa.array(c, t) for c, t in zip(zip(*found), [pa.int64()] * 3 + [pa.string()])] if found else []
        if added:
            yield pa.RecordBatch.from_arrays([*rest.columns, *added],
                                             names=[*rest.schema.names, "gaps", "illegal", "cost", "audit"])


def repaired_messages(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """The messages left by the repairs in ``reports``: ``conv_id, position, role, text``, in order per partition.

    Each conversation is replayed as a stream: its edits, then its messages in
    order.  Only the edits are held in memory.  Inserted messages are empty.
    """
    messages = _messages(rows).select("conv_id", "turn", "role", "content", "text", F.lit(None).cast(
        "string").alias("audit"))
    nothing = [F.lit(None).cast(messages.schema[c].dataType).alias(c) for c in ("turn", "role", "content", "text")]
    edits = reports.select("conv_id", *nothing, "audit")
    stream = messages.unionByName(edits).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), *_in_order()).select("conv_id", "role", "text", "audit")
    return stream.mapInArrow(_replay, messages.select("conv_id", F.lit(0).cast("long").alias("position"), "role",
                                                      "text").schema)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, at, position, shift = "", 0, 0, 0
    for batch in batches:
        rows = []

        def place(conv, role, text):
            nonlocal position
            rows.append((conv, position, role or ("user", "assistant")[(position - shift) % 2], text))
            position += 1

        def insert(conv):
            nonlocal at
            while at < len(audit) and audit[at] == "I":
                place(conv, None, "")
                at += 1

        for conv, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                audit, at, position = edits, 0, 0
                # only a leading system message makes the number of messages odd
                shift = (len(audit) - audit.count("D")) % 2
            else:
                edit = audit[at]
                at += 1
                if edit != "D":
                    place(conv, role if edit == "K" else None, text)
            insert(conv)  # insertions stand before the next message, or at the end
        if rows:
            columns = [*zip(*rows)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("conv_id").type), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.string())],
                names=["conv_id", "position", "role", "text"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, read as a stream of messages in order."""
    kind, current, digest = None, None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])],
                                          names=["conv_id", "repaired_sha256"])

    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, position, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if position == 0:
                if digest is not None:
                    yield result()
                current, digest = conv, hashlib.sha256(f"{role}:{text}".encode())
            else:
                digest.update(f"\n{role}:{text}".encode())
    if digest is not None:
        yield result()


def repair_digests(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text for every ``conv_id`` in ``ids``.

    Conversations of which ``rows`` holds nothing have no faults, no edits and
    an empty text.
    """
    reports = stored(conversation_reports(rows), "conversation-reports")
    digests = repaired_messages(rows, reports).mapInArrow(
        _digests, reports.select("conv_id", F.lit("").alias("repaired_sha256")).schema)
    found, same = ids.select("conv_id").distinct(), [F.col("a.conv_id").eqNullSafe(F.col(f"{x}.conv_id")) for x in "bc"]
    joined = found.alias("a").join(reports.alias("b"), same[0], "left").join(digests.alias("c"), same[1], "left")
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return joined.select("a.conv_id", *[F.coalesce(f"b.{c}", F.lit(0)).cast("long").alias(c) for c in numbers],
                         F.coalesce("b.audit", F.lit("")).alias("audit"),
                         F.coalesce("c.repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

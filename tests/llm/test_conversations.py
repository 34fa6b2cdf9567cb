import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import conversations

# all chat turns here are made up for the test
MESSAGES = "conv_id long, turn long, role string, text string"


def best_repair(symbols):
    """Cost and audit by trying all edits, message by message, over the roles written so far."""
    ways = {("", 0, "")}  # roles, cost, audit
    shape = re.compile("s?(ua)*u?")

    def insertions(found):
        out = set(found)
        for _ in range(2):
            out |= {(roles + r, cost + 3, audit + "I") for roles, cost, audit in out for r in "ua"}
        return {w for w in out if shape.fullmatch(w[0])}

    for symbol in symbols:
        cut = 3 if symbol in "SUA!" else 0
        after = set()
        for roles, cost, audit in insertions(ways):
            after.add((roles, cost + 4, audit + "D"))
            if symbol != "d":
                after.add((roles + symbol.lower(), cost + cut, audit + "K"))
                after |= {(roles + r, cost + cut + 3, audit + "R") for r in "ua"}
        ways = {w for w in after if shape.fullmatch(w[0])}
    return min((cost, audit) for roles, cost, audit in insertions(ways) if re.fullmatch("(s?(ua)+)?", roles))


@settings(max_examples=120, deadline=None)
@given(st.lists(st.text("dsua?SUA!", min_size=1, max_size=5), min_size=1, max_size=4))
def test_cheapest_repairs_equal_trying_all_edits(texts):
    tables = conversations.text_tables(texts)
    assert all(conversations.cheapest(tables[t]) == best_repair(t) for t in texts)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text("dsua", min_size=1, max_size=30), min_size=1, max_size=5))
def test_rules_spell_the_texts_and_leave_no_pair_twice(texts):
    rules, written = conversations.re_pair(texts)

    def spell(symbol):
        known = len(conversations.SYMBOLS)
        return conversations.SYMBOLS[symbol] if symbol < known else "".join(map(spell, rules[symbol - known]))

    assert ["".join(map(spell, line)) for line in written] == texts
    pairs = [pair for line in written for pair in zip(line, line[1:]) if pair[0] != pair[1]]
    assert len(pairs) == len(set(pairs))


def plain_reports(rows):
    """Report columns and digests per conversation from a loop over its messages."""
    found = {}
    for conv in {r[0] for r in rows}:
        messages = sorted(((turn, role or " ", " " if text is None else text) for c, turn, role, text in rows if c == conv),
                          key=lambda m: (m[0] is not None, m[0] or 0, m[1], hashlib.sha256(m[2].encode()).digest()))
        seen, symbols, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in messages:
            end = text.rstrip(conversations.BLANKS)
            fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if (
                end[-1] not in ".!?") else None
            seen.add((role, text))
            initial = role[0] if role[:1] in ("s", "u", "a") else "?"
            if fault:
                faults[fault] += 1
            symbols += {None: initial, "truncated": "SUA!"["sua?".index(initial)]}.get(fault, "d")
        turns = {m[0] for m in messages if m[0] is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        initials = [m[1][:1] for m in messages]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit = conversations.cheapest(conversations.text_tables([symbols])[symbols])
        lines, left = [], iter(messages)
        odd = (len(audit) - audit.count("D")) % 2
        for edit in audit:
            message = next(left) if edit != "I" else (None, None, "")
            if edit != "D":
                lines.append((message[1] if edit == "K" else ("user", "assistant")[(len(lines) - odd) % 2]) + ":" + message[2])
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        found[conv] = (gaps, *faults.values(), illegal, cost, audit, digest)
    return found


@pytest.mark.parametrize("block", [3, 4096])
def test_reports_equal_a_plain_loop(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Fine.", "and then", "", None, "Really?\n", "Yes!", "\t \n", "No. "]
    rows = [(i % 37, None if i % 11 == 0 else i // 40, roles[(i * i + i // 7) % 5 if i % 3 else i // 37 % 2],
             texts[i * 7 % 8] if i % 4 == 0 else f"Message {i}.") for i in range(600)]
    rows += rows[:30]
    frame = spark.createDataFrame(rows, MESSAGES)
    got = {r.conv_id: tuple(r)[1:] for r in conversations.repair_digests(frame, frame).collect()}
    assert got == plain_reports(rows)


def test_conversations_without_messages_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, 0, "user", "Hello."), (None, 1, "assistant", "Good day.")], MESSAGES)
    ids = spark.createDataFrame([(None,), (5,)], "conv_id long")
    got = {r.conv_id: r for r in conversations.repair_digests(rows, ids).collect()}
    assert got[None].audit == "KK" and got[None].cost == 0
    assert got[5].audit == "" and got[5].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert conversations.repair_digests(rows.limit(0), ids.limit(0)).count() == 0


def test_other_columns_do_not_matter(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hello."), (1, 1, "user", "Once more.")], MESSAGES)
    wide = rows.selectExpr("*", "'x' AS audit", "'x' AS content", "'x' AS n", "'x' AS symbols")
    assert [(r.cost, r.audit) for r in conversations.conversation_reports(wide).collect()] == [(3, "KR")]

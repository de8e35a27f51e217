"""Conversation repair against a search over all edits, on small made-up turns."""

import collections
import hashlib
import heapq
import random
import re

import pytest

from shredline.llm.conversation_repair import repair_edits, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string, step int"
SOUND = re.compile(r"(s?(ua)+)?")


def faults(turns):
    seen, out = set(), []
    for role, text in turns:
        last = re.sub(r"[\x20\x09-\x0D]+", "", text)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def cheapest(turns):
    """(cost, audit, repaired turns) by a best-first search over edit sequences."""
    fault = faults(turns)
    queue, seen = [(0, "", 0, ())], set()
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        roles = "".join(r[0] if r else " " for r, _ in out)
        if at == len(turns) and SOUND.fullmatch(roles):
            return cost, audit, list(out)
        if not re.fullmatch(r"(s?(ua)*u?)?", roles) or (at, audit) in seen or len(out) > 2 * len(turns) + 2:
            continue
        seen.add((at, audit))
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 3, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", at + 1, out))
            if fault[at] not in ("blank", "duplicate"):
                more = 3 if fault[at] else 0
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 3, audit + "R", at + 1, (*out, (new, text))))
    raise AssertionError("no way found")


@pytest.fixture(scope="module")
def conversations():
    rnd = random.Random(5)
    made = {}
    for conv in range(150):
        turns = [(rnd.choice(["user", "assistant", "user", "assistant", "system", "tool", ""]),
                  rnd.choice(["Yes.", "No?", "cut", " \n", "", "Fine! ", f"Text {rnd.random()}."]))
                 for _ in range(rnd.randint(1, 5))]
        made[conv] = turns
    made[200] = [("user", "Hi."), ("assistant", "Hello.")] * 1
    made[201] = [("system", "Be kind.")]
    return made


def test_least_edits(spark, conversations):
    rows = [(c, t * 2, role or None, text or None, 9) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    got = {r.conv_id: r for r in repair_summary(docs).collect()}
    edits = collections.defaultdict(list)
    for r in sorted(repair_edits(docs).collect(), key=lambda r: (r.conv_id, r.step)):
        edits[r.conv_id].append(r)
    assert got.keys() == conversations.keys()
    for conv, turns in conversations.items():
        cost, audit, repaired = cheapest(turns)
        row, found = got[conv], faults(turns)
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        initials = [r[:1] for r, _ in turns]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert row.gaps == len(turns) - 1
        assert [(r.role, r.text) for r in edits[conv] if r.role is not None] == repaired


def test_odd_rows(spark):
    # a null id, null turns before the others, and one turn delivered three times
    rows = [(None, 1, "assistant", "B.", 0), (None, None, "user", "A.", 0), (1, 5, "user", "Q.", 0), (1, 5, "user", "Q.", 0),
            (1, 5, "user", "Q.", 0), (1, 6, "assistant", "R.", 0), (2, None, None, None, None)]
    got = {r.conv_id: r for r in repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[None].audit, got[None].gaps) == ("KK", 0)
    assert (got[1].audit, got[1].duplicate, got[1].cost) == ("KDDK", 2, 8)
    assert (got[2].audit, got[2].repaired_sha256) == ("D", hashlib.sha256(b"").hexdigest())
    nothing = spark.createDataFrame([], SCHEMA)
    assert repair_summary(nothing).count() == repair_edits(nothing).count() == 0


def test_conversation_longer_than_a_batch(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    try:
        # all roles unknown: two ways to repair stay open up to the last turn
        rows = [(1, t, "tool", f"Line {t}.", 0) for t in range(1001)]
        got = repair_summary(spark.createDataFrame(rows, SCHEMA)).first()
        assert (got.cost, got.audit) == (4 + 3 * 1000, "D" + "R" * 1000)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")

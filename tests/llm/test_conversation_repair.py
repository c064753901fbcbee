"""Conversation repair against an exhaustive search for the cheapest edits. All turns are made up for the tests."""

import collections
import hashlib
import heapq
import itertools
import os
import random
import re

import pytest

from aislekit.llm import conversation_repair as repair
from aislekit.llm.repair_grammar import FAULTS, Repairs, count_pairs, letter

SPACE = " \t\n\x0b\x0c\r"


def search(turns):
    """Cheapest edits of (role initial, fault) pairs, by trying all in the order of cost and ASCII."""
    heap, best = [(0, "", 0, "")], None
    while heap:
        cost, audit, k, said = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", said):
            best = min(best or (cost, audit), (cost, audit))
        if not re.fullmatch("s?(ua)*u?", said):
            continue
        ways = [(5, "I", k, "u"), (5, "I", k, "a")]
        if k < len(turns):
            role, fault = turns[k]
            ways.append((2, "D", k + 1, ""))
            if fault not in ("blank", "duplicate"):
                extra = 5 * (fault == "truncated")
                ways += [(extra, "K", k + 1, role), (1 + extra, "R", k + 1, "u"), (1 + extra, "R", k + 1, "a")]
        for more, edit, place, initial in ways:
            heapq.heappush(heap, (cost + more, audit + edit, place, said + initial))


def plain(turns):
    """Everything the plan holds, and the repaired turns, for (turn, role, text) rows of one conversation."""
    rows = sorted([(t is not None, t or 0, r or " ", x if x is not None else " ") for t, r, x in turns])
    numbers = {t for given, t, _, _ in rows if given}
    seen, pairs = set(), []
    for _, _, role, text in rows:
        solid = text.strip(SPACE)
        pairs.append((role[0], "blank" if not solid else "duplicate" if (role, text) in seen else "" if solid[-1] in ".!?" else "truncated"))
        seen.add((role, text))
    cost, audit = search(pairs)
    said, left = [], iter(rows)
    for edit in audit:
        _, _, role, text = next(left) if edit != "I" else (0, 0, "", "")
        if edit in "IR":
            role = "assistant" if said and said[-1][0][0] == "u" else "user"
        if edit != "D":
            said.append((role, text))
    faults = collections.Counter(f for _, f in pairs)
    illegal = sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(pairs, pairs[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, audit), said


def test_edits_match_an_exhaustive_search():
    rng = random.Random(3)
    for _ in range(300):
        turns = [(rng.choice("suatua"), rng.choice([*FAULTS, "", ""])) for _ in range(rng.randint(0, 6))]
        letters, rules = "".join(itertools.starmap(letter, turns)), []
        for _ in range(rng.randint(0, 3)):
            rules += [pair for pair, _ in count_pairs(letters, rules).most_common(1)]
        assert Repairs(rules).edits(letters) == search(turns)


def check(spark, rows, schema="conv_id long, turn long, role string, text string"):
    turns = spark.createDataFrame(rows, schema)
    conversations = collections.defaultdict(list)
    for row in rows:
        conversations[row[0]].append(row[1:4])
    want = {conv: plain(turns) for conv, turns in conversations.items()}
    plans = repair.plan_repairs(turns)
    got = {r.conv_id: r for r in repair.with_digests(turns, plans).collect()}
    assert {conv: tuple(r)[1:8] for conv, r in got.items()} == {conv: plan for conv, (plan, _) in want.items()}
    assert {conv: r.repaired_sha256 for conv, r in got.items()} == {
        conv: hashlib.sha256("\n".join(f"{role}:{text}" for role, text in said).encode()).hexdigest() for conv, (_, said) in want.items()}
    repaired = collections.Counter(tuple(r) for r in repair.repaired_turns(turns).collect())
    assert repaired == collections.Counter((conv, k, *turn) for conv, (_, said) in want.items() for k, turn in enumerate(said))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_conversations(spark, data_root, folder):
    turns = spark.read.parquet(os.path.join(data_root, folder, "conversations.parquet"))
    check(spark, [(r.conv_id, r.turn, r.role, r.text) for r in turns.collect()])


def test_damaged_and_odd_conversations(spark):
    rng = random.Random(4)
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "Why?", "x" * 50_000 + "."]
    rows = [(rng.randint(1, 60), rng.choice([None, *range(8)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice(texts), 1)
            for _ in range(300)]
    rows += [(None, 1, "user", "Hello.", 1), (None, 1, "user", "Hello.", 1), (100, 1, "user", "", 1)]
    check(spark, rows, "conv_id long, turn long, role string, text string, h1 int")


def test_one_very_long_conversation(spark):
    turns = spark.range(60_000).selectExpr("5L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    plan = repair.plan_repairs(turns).collect()
    assert [(r.gaps, r.cost, r.illegal, set(r.audit), len(r.audit)) for r in plan] == [(0, 0, 0, {"K"}, 60_000)]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.plan_repairs(none).count() == 0 and repair.repaired_turns(none).count() == 0

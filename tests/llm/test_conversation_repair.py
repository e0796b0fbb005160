"""Conversation repair against a search over all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import itertools
import random

import pytest

from sparkfolio.llm import conversation_repair as repair

SPACE = " \t\n\x0b\x0c\r"
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(turns: list[tuple[str, str]]):
    """(cost, audit, repaired turns) by trying edits in the order of (cost, audit)."""
    faults, seen = [], set()
    for role, text in turns:
        said = text.rstrip(SPACE)
        faults.append("blank" if not said else "duplicate" if (role, text) in seen else "" if said[-1] in ".!?" else "truncated")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit, out, faults
        if (i, last) in done:
            continue
        done.add((i, last))
        put = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        name = {"u": "user", "a": "assistant"}[put]
        heapq.heappush(queue, (cost + 3, audit + "I", i, put, (*out, f"{name}:")))
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, out))
            if faults[i] in ("", "truncated"):
                extra = 3 if faults[i] else 0
                heapq.heappush(queue, (cost + 3 + extra, audit + "R", i + 1, put, (*out, f"{name}:{text}")))
                if (last, role[:1]) in NEXT:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, NEXT[last, role[:1]], (*out, f"{role}:{text}")))


@pytest.fixture(scope="module")
def conversations():
    rng, out = random.Random(3), {}
    for i, roles in enumerate(itertools.chain.from_iterable(itertools.product(["system", "user", "assistant", "", "tool"], repeat=n) for n in range(1, 4))):
        out[i] = [(r, rng.choice(["Yes.", "No!", " ", "so \n", f"{rng.random()}?"])) for r in roles]
    for i in range(1000, 1200):
        out[i] = [(rng.choice(["system", "user", "user", "assistant", "assistant"]), rng.choice(["Yes.", "", "and then", *[f"{rng.random()}."] * 5])) for _ in range(rng.randint(4, 14))]
    out[5000] = [(("user", "assistant")[n % 2 if n % 7 else 0], f"Line {n % 4000}.") for n in range(9000)]
    return out


@pytest.fixture(scope="module")
def turns(spark, conversations):
    rows = [(conv, 3 * n, role, text, 1) for conv, said in conversations.items() for n, (role, text) in enumerate(said)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, position int").repartition(3)


def test_reports_match_a_search_over_all_edits(turns, conversations):
    got = {r["conv_id"]: r for r in repair.report_repairs(turns).collect()}
    assert got.keys() == conversations.keys()
    for conv, said in conversations.items():
        cost, audit, out, faults = cheapest(said)
        row = got[conv]
        assert (row["cost"], row["audit"]) == (cost, audit), said
        assert row["repaired_sha256"] == hashlib.sha256("\n".join(out).encode()).hexdigest()
        assert (row["blank"], row["duplicate"], row["truncated"]) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert row["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(said, said[1:]))
        assert row["gaps"] == 2 * (len(said) - 1)


def test_repaired_turns_keep_their_texts(turns, conversations):
    repaired = repair.repair_conversations(turns).where("conv_id < 1200 and edit <> 'delete'").orderBy("conv_id", "position").collect()
    for conv, rows in itertools.groupby(repaired, lambda r: r["conv_id"]):
        assert tuple(f"{r['role']}:{r['text']}" for r in rows) == cheapest(conversations[conv])[2]


def test_odd_rows(spark):
    rows = [(1, None, "user", "First."), (1, 5, None, "x."), (1, 7, "assistant", None), (2, None, None, None), (2, None, None, None), (None, 1, "user", "Hm.")]
    odd = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in repair.report_repairs(odd).collect()}
    assert (got[1]["audit"], got[1]["gaps"], got[1]["blank"]) == ("KRD", 1, 1)
    assert (got[2]["audit"], got[2]["gaps"], got[2]["illegal"], got[2]["repaired_sha256"]) == ("DD", 0, 1, hashlib.sha256().hexdigest())
    assert repair.report_repairs(odd.limit(0)).collect() == [] == repair.repair_conversations(odd.limit(0)).collect()

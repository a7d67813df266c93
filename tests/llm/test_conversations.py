"""Conversation repair against a plain search over all edits."""

import hashlib
import heapq
import random

import pytest

from cityflow.llm.conversations import Edits, cheapest_edits, repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, cost string"
SPACES = " \t\n\x0b\x0c\r"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        end = text.rstrip(SPACES)
        out.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def brute_repair(rows):
    """Uniform-cost search for the cheapest edits, then the least letters, and the rows they give."""
    fault, start = faults(rows), (0, "", 0, "", ())
    heap, done = [start], set()
    while heap:
        cost, audit, at, before, out = heapq.heappop(heap)
        if (at, before) in done:
            continue
        done.add((at, before))
        if at == len(rows) and before in ("", "a"):
            return cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()
        due = {"": "su", "s": "u", "u": "a", "a": "u"}[before]
        for role in ("user", "assistant"):
            if role[0] in due:
                heapq.heappush(heap, (cost + 2, audit + "I", at, role[0], (*out, f"{role}:")))
        if at == len(rows):
            continue
        heapq.heappush(heap, (cost + 3, audit + "D", at + 1, before, out))
        if fault[at] in ("blank", "duplicate"):
            continue
        role, text = rows[at]
        more = fault[at] == "truncated"
        for to, price, letter in (("user", 2, "R"), ("assistant", 2, "R"), (role, 0, "K")):
            if to[:1] and to[0] in due:
                heapq.heappush(heap, (cost + price + more, audit + letter, at + 1, to[0], (*out, f"{to}:{text}")))


def test_repairs_match_a_plain_search(spark):
    rng, made = random.Random(3), {}
    # made-up turns for the test, many of them faulty
    for conv in range(300):
        made[conv] = [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(
            ["Hello.", "What? ", "no end", "", " \n", "Yes!", "a b", "Straße é."])) for _ in range(rng.randint(1, 9))]
    rows = [(c, t, role, text, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    got = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert len(got) == len(made)
    for conv, turns in made.items():
        r, found = got[conv], faults(turns)
        assert (r["cost"], r["audit"], r["repaired_sha256"]) == brute_repair(turns), turns
        assert [r[k] for k in ("blank", "duplicate", "truncated")] == [found.count(k) for k in ("blank", "duplicate", "truncated")]
        assert r["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_nulls_gaps_and_lost_rows(spark):
    rows = [(1, None, "user", "Hi.", None), (1, 3, "assistant", "Yo.", None), (1, 9, None, None, None), (2, None, None, None, None),
            (None, 5, "user", "Hi.", None), (None, 5, "user", "Hi.", None), (3, 1, "user", "gone.", "lost")]
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r["conv_id"]: r for r in repair_conversations(df, df["cost"].isNull()).collect()}
    assert (got[1]["gaps"], got[1]["blank"], got[1]["audit"]) == (5, 1, "KKD")
    assert (got[2]["gaps"], got[2]["audit"], got[2]["cost"]) == (0, "D", 3)
    assert (got[None]["duplicate"], got[None]["audit"], got[None]["cost"]) == (1, "DD", 6) or got[None]["audit"] == "KDI"
    assert tuple(got[3])[1:-1] == (0, 0, 0, 0, 0, 0, "") and got[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert repair_conversations(df.limit(0)).count() == 0


def test_a_long_conversation_has_the_cost_of_its_parts():
    part = bytes([3, 5, 3, 5, 4, 6, 0, 5])
    (one, letters), (many, all_letters) = cheapest_edits([part, part * 20_000])
    assert many == 20_000 * one and all_letters == letters * 20_000


@pytest.mark.parametrize("seed", range(5))
def test_edit_letters_sort_like_text(seed):
    rng = random.Random(seed)

    def tree(text):
        cut = rng.randint(0, len(text))
        return Edits(text) if len(text) == 1 else tree(text[:cut]) + tree(text[cut:]) if 0 < cut < len(text) else tree(text)

    texts = ["".join(rng.choice("DK") for _ in range(rng.randint(1, 6))) for _ in range(60)]
    for a, b in zip(texts, texts[1:]):
        assert (tree(a) < tree(b)) == (a < b)

"""Conversation repair against an exhaustive search over edits."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import product

from wardtally.llm import conversations as C

LEGAL = re.compile("(s?(ua)+)?")


def cheapest(initials, faults):
    """Cheapest (cost, edits) of a short conversation: every keep, role and deletion, with up to two turns put in at each place."""
    options = []
    for initial, fault in zip(initials, faults):
        extra = 3 * (fault == "t")
        stay = [(extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        options.append([(4, "D", "")] + (stay if fault in "-t" else []))
    put_in = [(3 * n, "I" * n, "".join(roles)) for n in range(3) for roles in product("ua", repeat=n)]
    steps = [put_in]
    for option in options:
        steps += [option, put_in]
    found = {"": (0, "")}
    for step in steps:
        longer = {}
        for roles, (cost, edits) in found.items():
            for more, edit, role in step:
                if re.fullmatch("s?(ua)*u?", roles + role):
                    new = (cost + more, edits + edit)
                    longer[roles + role] = min(new, longer.get(roles + role, new))
        found = longer
    return min(found[roles] for roles in found if LEGAL.fullmatch(roles))


def test_parser_equals_exhaustive_search():
    rng = random.Random(1)
    for _ in range(400):
        n = rng.randrange(0, 6)
        initials, faults = ("".join(rng.choices(letters, k=n)) for letters in ("suuaaax", "-----btd"))
        cut = rng.randrange(n + 1)
        spans = [C.parse_span(i, f) for i, f in ((initials[:cut], faults[:cut]), (initials[cut:], faults[cut:])) if i]
        assert C.whole_repair(spans) == cheapest(initials, faults), (initials, faults)


# Made-up chat turns: (conversation, turn, role, text).
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello!"), (1, 5, "assistant", "Hello!"),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 1, "user", "And then"), (2, None, "assistant", " \t"),
    (3, None, None, None), (3, None, "user", "Why?  "), (4, 7, "tool", "It is 5  "), (4, 8, "assistant", "Five. "),
    (None, 1, "user", "Nobody."),
]


def expected(turns):
    talks = defaultdict(list)
    for key, turn, role, text in turns:
        if key is not None:
            talks[key].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for key, rows in talks.items():
        rows.sort()
        numbers = [turn for known, turn, *_ in rows if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        faults, seen = "", set()
        for *_, role, text in rows:
            said = re.findall(r"[^\x20\x09-\x0D]", text)
            faults += "b" if not said else "d" if (role, text) in seen else "-" if said[-1] in ".!?" else "t"
            seen.add((role, text))
        initials = "".join(role[0] if role[:1] and role[0] in "sua" else "x" for *_, role, _ in rows)
        illegal = sum(initials[i:i + 2] not in ("su", "ua", "au") for i in range(len(rows) - 1))
        cost, audit = C.whole_repair([C.parse_span(initials, faults)])
        left, lines = iter(rows), []
        for edit in audit:
            role, text = next(left)[2:] if edit != "I" else ("", "")
            if edit in "RI":
                role = "assistant" if lines and lines[-1][0] == "u" else "user"
            if edit != "D":
                lines.append(f"{role}:{text}")
        out[key] = (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit,
                    hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None)
    return out


def test_table_of_conversations(spark, monkeypatch):
    rng = random.Random(2)
    turns = TURNS + [(100 + i // 7, i % 7, rng.choice(["user", "assistant", "system", "User"]), rng.choice(["Yes.", "No", "", "Why?"]))
                     for i in range(300)]
    turns += [(50, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5000)]
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], "conv_id long, turn long, role string, text string, place int, id string")
    monkeypatch.setattr(C, "SPAN", 512)
    findings, repaired = C.repair_conversations(table.repartition(7))
    assert repaired.columns == ["conv_id", "number", "edit", "role", "text"]
    digests = {r.conv_id: r.digest for r in C.conversation_digests(repaired).collect()}
    got = {r.conv_id: (*r[1:], digests.get(r.conv_id)) for r in findings.collect()}
    assert got == expected(turns)
    findings, repaired = C.repair_conversations(table.limit(0))
    assert (findings.count(), repaired.count(), C.conversation_digests(repaired).count()) == (0, 0, 0)

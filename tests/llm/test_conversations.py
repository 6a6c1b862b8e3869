"""Repair of conversations, against a search through all lists of edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from silverbeam.llm.conversations import (
    Edits,
    audit_conversations,
    cheapest_edits,
    digest_conversations,
    repair_conversations,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_edits(turns):
    """Every list of edits is followed as a string; the least (cost, string) of each state wins."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(best):
        for _ in range(4):
            for state, (cost, done) in list(best.items()):
                wanted = follows[state][-1]
                best[wanted] = min(best.get(wanted, (cost + 5, done + "I")), (cost + 5, done + "I"))
        return best

    best = inserted({"": (0, "")})
    for turn in turns:
        options = []
        for state, (cost, done) in best.items():
            options.append((state, cost + 2, done + "D"))
            if turn != "-":
                late = 5 * turn.isupper()
                if turn.lower() in follows[state]:
                    options.append((turn.lower(), cost + late, done + "K"))
                options.append((follows[state][-1], cost + late + 1, done + "R"))
        best = inserted({s: min((c, d) for t, c, d in options if t == s) for s in {o[0] for o in options}})
    return min(best[state] for state in ("", "a") if state in best)


def sound(audit, turns):
    """Whether ``audit`` turns ``turns`` into a sound conversation."""
    left, roles = iter(turns), ""
    for edit in audit:
        wanted = "a" if roles[-1:] == "u" else "u"
        if edit == "I":
            roles += wanted
            continue
        turn = next(left)
        roles += {"K": turn.lower(), "R": wanted, "D": ""}[edit]
    return next(left, None) is None and re.fullmatch("(s?(ua)+)?", roles) is not None


def all_edits(turns, most_inserts=2):
    """Least (cost, audit) among all lists of edits with few inserts."""
    costs = {"K": 0, "R": 1, "D": 2, "I": 5}
    found = []
    for inserts in range(most_inserts + 1):
        for audit in itertools.product("KRDI", repeat=len(turns) + inserts):
            if audit.count("I") != inserts:
                continue
            kept = list(zip((e for e in audit if e != "I"), turns))
            if any(t == "-" and e != "D" for e, t in kept) or not sound(audit, turns):
                continue
            late = sum(5 for e, t in kept if t.isupper() and e != "D")
            found.append((sum(costs[e] for e in audit) + late, "".join(audit)))
    return min(found)


def test_edits_equal_all_lists_of_edits():
    for n in range(4):
        for turns in itertools.product("suaxUA-", repeat=n):
            assert cheapest_edits("".join(turns)) == all_edits(turns)


def test_edits_of_long_conversations_equal_the_plain_search():
    rng = random.Random(3)
    for alphabet in ("u", "ua", "suaxSUAX-", "uuuuua", "aas"):
        for n in (5, 17, 64, 300):
            turns = "".join(rng.choice(alphabet) for _ in range(n))
            assert cheapest_edits(turns) == plain_edits(turns)


def test_lists_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr("silverbeam.llm.conversations.PRIME", 3)
    rng = random.Random(5)
    edits, texts = Edits(), {0: ""}
    for _ in range(300):
        node, letter = rng.choice(list(texts)), rng.choice("DIKR")
        texts[edits.add(node, letter)] = texts[node] + letter
    for _ in range(2000):
        a, b = rng.choice(list(texts)), rng.choice(list(texts))
        assert edits.before(a, b) == (texts[a] < texts[b])
        assert edits.text(a) == texts[a]


ODD = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."), (1, 5, "user", "Bye."),
    (2, None, None, "No role."), (2, 1, "user", None), (2, 2, "assistant", " \t"), (2, 3, "user", "cut off"),
    (3, 1, "user", "Twice."), (3, 1, "user", "Twice."), (3, 2, "assistant", "Twice."), (3, 9, "user", "Twice."),
    (None, 1, "user", "Who am I?"), (None, 2, "assistant", "Null."),
    (4, 1, "usher", "A role of its own. "), (4, 2, "assistant", "Fine. \n"),
    (5, 1, "user", "long " * 100_000 + "."), (5, 2, "user", "Why?"),
]


def plain_report(rows):
    """What the audit and the repair give, in plain Python."""
    report = {}
    for conv in {r[0] for r in rows}:
        own = [(t, r or "", x or "") for c, t, r, x in rows if c == conv]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], hashlib.sha256(r[2].encode()).digest()))
        seen, codes, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, role, text in own:
            body = text.strip(" \t\n\v\f\r")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "" if body[-1] in ".!?" else "truncated"
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            code = role[:1] if role[:1] in ("s", "u", "a") else "x"
            codes += {"": code, "truncated": code.upper()}.get(fault, "-")
        cost, audit = plain_edits(codes)
        numbers = {t for t, _, _ in own if t is not None}
        initials = [r[:1] for _, r, _ in own]
        lines, left = [], iter(own)
        for edit in audit:
            last = lines[-1][:1] if lines else ""
            wanted = "assistant" if last == "u" else "user"
            if edit == "I":
                lines.append(f"{wanted}:")
                continue
            _, role, text = next(left)
            if edit != "D":
                lines.append(f"{role if edit == 'K' else wanted}:{text}")
        report[conv] = (
            max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *faults.values(),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None,
        )
    return report


def report_of(frame):
    audits = audit_conversations(frame)
    digests = {r[0]: r[1] for r in digest_conversations(repair_conversations(frame, audits)).collect()}
    return {r[0]: (*r[1:], digests.get(r[0])) for r in audits.collect()}


def test_odd_conversations_equal_the_plain_report(spark):
    frame = spark.createDataFrame([(*r, "x") for r in ODD], SCHEMA + ", audit string").repartition(5)
    assert report_of(frame) == plain_report(ODD)


def test_given_conversations_equal_the_plain_report(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.001/conversations.parquet")
    rows = [tuple(r) for r in frame.select("conv_id", "turn", "role", "text").collect()]
    assert report_of(frame) == plain_report(rows)


def test_repaired_turns_keep_their_texts(spark):
    rows = [(7, 1, "user", "One."), (7, 2, "user", "Two."), (7, 3, "user", "Three?"), (7, 4, "assistant", "Four.")]
    frame = spark.createDataFrame(rows, SCHEMA)
    made = repair_conversations(frame, audit_conversations(frame)).orderBy("place").collect()
    assert [(r.edit, r.role, r.text) for r in made] == [
        ("K", "user", "One."), ("R", "assistant", "Two."), ("K", "user", "Three?"), ("K", "assistant", "Four.")
    ]


@pytest.mark.parametrize("rows", [[], [(1, 1, "user", "")]])
def test_nothing_left_gives_no_turns(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    audits = audit_conversations(frame)
    assert audits.count() == len(rows)
    assert repair_conversations(frame, audits).count() == 0

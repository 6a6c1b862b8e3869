"""Repair of chat conversations whose turns were lost, repeated or mislabelled.

A sound conversation alternates between user and assistant, may open with a
system turn, and ends with an answer. :func:`audit_conversations` finds the
cheapest list of edits that makes each conversation sound, and
:func:`repair_conversations` applies it.

The search goes through a conversation once. For each state of the alternation
it keeps the cheapest edits so far, as nodes linked to their predecessors, so
that lists with a common beginning share it. Equally cheap lists are compared
by a search for their longest common prefix, over skip links between ancestors
and rolling hashes. Turns arrive sorted from Spark's shuffle; per turn some
hundred bytes of nodes stay in memory, and never its text.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverbeam.llm.rows import map_runs

SPACE = r"\x20\x09-\x0D"

#: What each edit costs; leaving a truncated turn in costs UNFINISHED on top.
KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5

#: States: nothing said yet, system turn said, last turn by the user, last turn by the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The turn that rerole and insert make in each state.
WANTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}

PRIME = (1 << 61) - 1


class Edits:
    """Lists of edits as a tree of nodes; node 0 is the empty list."""

    def __init__(self) -> None:
        self.letter = bytearray(1)
        self.parent, self.skip, self.length, self.hash = (array("q", [0]) for _ in range(4))

    def add(self, node: int, letter: str) -> int:
        """The list at ``node`` with one more edit.

        Skip links double in length as in skew binary numbers, so any ancestor
        is a logarithmic number of links away. Their lengths depend on the
        node's own length alone.
        """
        near = self.skip[node]
        far = self.skip[near]
        doubled = self.length[node] - self.length[near] == self.length[near] - self.length[far]
        self.letter.append(ord(letter))
        self.parent.append(node)
        self.skip.append(far if doubled else node)
        self.length.append(self.length[node] + 1)
        self.hash.append((self.hash[node] * 1_000_003 + ord(letter)) % PRIME)
        return len(self.letter) - 1

    def ancestor(self, node: int, length: int) -> int:
        while self.length[node] > length:
            skip = self.skip[node]
            node = skip if self.length[skip] >= length else self.parent[node]
        return node

    def same(self, a: int, b: int) -> bool:
        """Whether two lists of one length are equal; equal hashes are verified edit by edit."""
        if self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.parent[a], self.parent[b]
        return True

    def before(self, a: int, b: int) -> bool:
        """Whether the list at ``a`` sorts before that at ``b``."""
        shorter = min(self.length[a], self.length[b])
        x, y = self.ancestor(a, shorter), self.ancestor(b, shorter)
        if self.same(x, y):
            return self.length[a] < self.length[b]
        while not self.same(self.parent[x], self.parent[y]):
            if self.same(self.skip[x], self.skip[y]):
                x, y = self.parent[x], self.parent[y]
            else:
                x, y = self.skip[x], self.skip[y]
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = bytearray()
        while node:
            letters.append(self.letter[node])
            node = self.parent[node]
        return letters[::-1].decode()


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest repair.

    Each turn is one character: the initial of its role (``s``, ``u``, ``a`` or
    ``x`` for any other), in upper case if the turn is truncated, or ``-`` if it must go. Of
    equally cheap repairs the first in ASCII order is returned.
    """
    edits = Edits()
    best: dict[int, tuple[int, int]] = {}

    def offer(found: dict, state: int, cost: int, node: int, letter: str) -> None:
        held = found.get(state)
        if held is None or cost < held[0]:
            found[state] = (cost, edits.add(node, letter))
        elif cost == held[0]:
            other = edits.add(node, letter)
            if edits.before(other, held[1]):
                found[state] = (cost, other)

    def insert(found: dict) -> None:
        for state in (START, SYSTEM, USER, ASSISTANT):
            if state in found:
                cost, node = found[state]
                offer(found, AFTER[state, WANTED[state][0]], cost + INSERT, node, "I")

    best[START] = (0, 0)
    insert(best)
    for turn in turns:
        found: dict[int, tuple[int, int]] = {}
        for state, (cost, node) in best.items():
            offer(found, state, cost + DELETE, node, "D")
            if turn != "-":
                stays = cost + (UNFINISHED if turn.isupper() else 0)
                if (state, turn.lower()) in AFTER:
                    offer(found, AFTER[state, turn.lower()], stays + KEEP, node, "K")
                offer(found, AFTER[state, WANTED[state][0]], stays + REROLE, node, "R")
        insert(found)
        best = found
    ends = [best[state] for state in (START, ASSISTANT) if state in best]
    cost, node = ends[0]
    for other_cost, other in ends[1:]:
        if other_cost < cost or (other_cost == cost and edits.before(other, node)):
            cost, node = other_cost, other
    return cost, edits.text(node)


#: Most conversations are short and share few patterns of turns.
known_edits = lru_cache(maxsize=1 << 16)(cheapest_edits)


#: Order of a conversation's turns; those with one number are ordered by role and a digest of their text.
ORDER = ("turn", "role", "digest")


def _turns(conversations: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    said = F.coalesce(F.col(text), F.lit(""))
    return conversations.select(
        F.col(conv).alias("conv"), F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
        said.alias("text"), F.unhex(F.sha2(said, 256)).alias("digest"),
    )


def audit_conversations(
    conversations: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row per conversation: its faults and the cheapest edits that repair it.

    Columns: the conversation id; ``gaps`` (turn numbers missing between the
    first and the last); ``blank``, ``duplicate`` (role and text stood earlier)
    and ``truncated`` turns (no closing mark at the end), each turn counted
    under the first fault it has; ``illegal`` neighbours, whose roles may not
    follow each other; ``cost``; and ``audit``, one letter per edit. Blank and
    duplicate turns are always deleted.

    Null roles and texts count as empty, null turn numbers come first and leave
    no gap, and a null id is a conversation like any other. Repeated rows are
    duplicates. An empty table gives no rows. Other columns are not read.
    """
    turns = _turns(conversations, conv, turn, role, text)
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank")
        .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), "truncated")
        .otherwise("")
    )
    seen = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn"))
    # Only short rows are shuffled here; the texts stay where they are.
    facts = turns.select("conv", "turn", "role", "digest", fault.alias("fault")).repartition("conv").withColumn("seen", seen)
    facts = facts.sortWithinPartitions("conv", *ORDER, "seen").select("conv", "turn", "role", "fault", "seen")
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    return map_runs(facts, counts, lambda conv, rows: [_audit(rows)]).withColumnRenamed("conv", conv)


def _audit(rows: Iterator[tuple]) -> tuple:
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    codes = bytearray()
    illegal = numbers = 0
    first = last = previous = None
    for turn, role, fault, seen in rows:
        if turn is not None and turn != last:
            first, last, numbers = (turn if first is None else first), turn, numbers + 1
        if seen > 1 and fault != "blank":
            fault = "duplicate"
        if fault:
            faults[fault] += 1
        initial = role[:1]
        if previous is not None and previous + initial not in ("su", "ua", "au"):
            illegal += 1
        previous = initial
        code = initial if initial in ("s", "u", "a") else "x"
        codes += (code if not fault else code.upper() if fault == "truncated" else "-").encode()
    cost, audit = (known_edits if len(codes) <= 64 else cheapest_edits)(codes.decode())
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, cost, audit


def repair_conversations(
    conversations: DataFrame, audits: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired turns: conversation id, ``place`` (from 0), ``edit``, role and text.

    ``audits`` is the result of :func:`audit_conversations` for the same rows.
    Inserted turns have an empty text. The turns of a conversation follow each
    other in one partition; conversations of which nothing is left have no row.
    """
    turns = _turns(conversations, conv, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    plans = audits.select(F.col(conv).alias("conv"), "audit")
    both = turns.unionByName(plans, allowMissingColumns=True).repartition("conv")
    # The audit comes first, as its digest is null and all turns have one.
    ordered = both.sortWithinPartitions("conv", F.col("digest").isNotNull(), *ORDER).select("conv", "audit", "role", "text")
    made = map_runs(ordered, "place long, edit string, role string, text string", lambda conv, rows: _repair(rows))
    return made.withColumnsRenamed({"conv": conv, "role": role, "text": text})


def _repair(rows: Iterator[tuple]) -> Iterator[tuple]:
    audit = next(rows)[0]
    state, place = START, 0
    for edit in audit:
        wanted, said = WANTED[state], ""
        if edit != "I":
            _, found, said = next(rows)
            if edit == "D":
                continue
            wanted = found if edit == "K" else wanted
        state = AFTER[state, wanted[0]]
        yield place, edit, wanted, said
        place += 1


def digest_conversations(repaired: DataFrame, conv: str = "conv_id", role: str = "role", text: str = "text") -> DataFrame:
    """(conversation id, ``sha256``) of the lines ``role:text`` of each conversation, in the order of ``repaired``."""

    def digest(_: object, rows: Iterator[tuple]) -> list[tuple]:
        whole, between = hashlib.sha256(), ""
        for said_by, said in rows:
            whole.update(f"{between}{said_by}:{said}".encode("utf-8", "surrogatepass"))
            between = "\n"
        return [(whole.hexdigest(),)]

    return map_runs(repaired.select(conv, role, text), "sha256 string", digest)

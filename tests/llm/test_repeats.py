from __future__ import annotations

import random

import numpy as np
import pytest

from silverbeam.llm import repeats


def brute_force(rows, length):
    seen, out = {}, []
    order = sorted(range(len(rows)), key=lambda i: rows[i][0])
    for i in order:
        text = (rows[i][1] or "").encode()
        covered = np.zeros(len(text), bool)
        for p in range(len(text) - length + 1):
            if text[p:p + length] in seen:
                covered[p:p + length] = True
            seen[text[p:p + length]] = True
        spans = sum(bool(covered[p]) and (p == 0 or not covered[p - 1]) for p in range(len(text)))
        out.append((rows[i][0], bytes(b for b, c in zip(text, covered) if not c), len(text), spans))
    return out


def test_longest_previous_factors():
    rng = random.Random(4)
    for _ in range(30):
        text = "".join(rng.choice("ab") for _ in range(rng.randrange(1, 40)))
        n = len(text)
        order = sorted(range(n), key=lambda i: text[i:])
        shared = lambda a, b: next((k for k in range(n) if max(a, b) + k >= n or text[a + k] != text[b + k]), n)
        common = np.array([0] + [shared(a, b) for a, b in zip(order, order[1:])])
        found = repeats.longest_previous_factors(np.array(order), common, np.arange(n))
        assert found.tolist() == [max((shared(i, j) for j in range(i)), default=0) for i in range(n)]


@pytest.mark.parametrize("held, crowd", [(1 << 20, repeats.CROWD), (10, repeats.CROWD), (1 << 20, 1), (10, 4)])
def test_matches_brute_force(spark, monkeypatch, held, crowd):
    monkeypatch.setattr(repeats, "HELD_BLOCKS", held)
    rng = random.Random(8)
    make = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [make(rng.choice([95, 100, 101, 150, 400])) for _ in range(12)]
    rows = []
    for i in range(150):
        parts = [make(rng.randrange(0, 120)) for _ in range(3)]
        text = parts[0] + rng.choice(passages) + parts[1] + rng.choice(passages)[rng.randrange(40):] + parts[2]
        rows.append((i * 7 % 150 - 20, rng.choice([text, text, text * 2, parts[0], rows[-1][1] if rows else ""])))
    rows += [(900, "z" * 700), (901, None), (902, ""), (903, "z" * 130), (904, "ab" * 90), (905, "q" * 99)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kept string")
    found = repeats.remove_repeats(docs, crowd=crowd)
    assert sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_spans) for r in found.collect()) == brute_force(rows, 100)


def test_repeated_and_missing_ids(spark):
    text = "".join(chr(97 + i * i % 26) + str(i) for i in range(100))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (5, text)], "doc_id long, text string")
    found = sorted((str(r.doc_id), len(r.kept)) for r in repeats.remove_repeats(docs).collect())
    assert found == [("1", 0), ("1", 0), ("5", 0), ("None", len(text))]
    assert repeats.remove_repeats(docs.limit(0)).collect() == []


def test_passage_shared_by_a_third_of_all_documents(spark, monkeypatch):
    rng = random.Random(5)
    make = lambda n: "".join(rng.choice("abcdefghijk ") for _ in range(n))
    passage = make(300)
    rows = [(i, make(150) + (passage if i % 3 == 0 else make(80)) + make(150)) for i in range(240)]
    largest = []
    pieces = repeats._edge_pieces

    def counted(docs, unsure, length):
        largest.append(unsure.groupBy("anchor").count().agg({"count": "max"}).first()[0] or 0)
        return pieces(docs, unsure, length)

    monkeypatch.setattr(repeats, "_edge_pieces", counted)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.remove_repeats(docs, crowd=20).collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_spans) for r in found) == brute_force(rows, 100)
    assert max(largest) <= 20

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from silverbeam.llm import simhash


def plain_fingerprint(text):
    """The definition, one shingle and one bit at a time."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a b c d", "A  b c\nÉ d e f g", "x y z " * 50])
def test_fingerprint_matches_its_definition(text):
    assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_close_pairs_matches_bit_counts():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 8), replace=False)) for _ in range(300)]
    prints = rng.choice(base, 300) ^ np.array(flips, dtype=np.uint64)
    ends = np.where(np.arange(300) < 170, 170, 300)
    for radius in (0, 3, 4, 7):
        found = {(int(i), int(j)) for a, b in simhash.close_pairs(prints, ends, radius) for i, j in zip(a, b)}
        want = {
            (i, j) for i in range(300) for j in range(i + 1, int(ends[i]))
            if int(prints[i] ^ prints[j]).bit_count() <= radius
        }
        assert found == want


def brute_groups(rows, radius=4):
    prints = [plain_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                group[top(i)] = top(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        ids.setdefault(top(i), []).append(doc_id)
    return sorted(
        ((d, prints[i] - (1 << 64) * (prints[i] >> 63), min((x for x in ids[top(i)] if x is not None), default=None))
         for i, (d, _) in enumerate(rows)),
        key=str,
    )


@pytest.mark.parametrize("bucket_rows", [1 << 14, 3])
def test_groups_match_brute_force(spark, monkeypatch, bucket_rows):
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        words = rng.choices(vocabulary, k=rng.choice([3, 40, 400]))
        for _ in range(rng.choice([1, 1, 4])):
            words = list(words)
            words[rng.randrange(len(words))] = "edit"
            rows.append((1000 - len(rows), " ".join(words)))
    rows += [(5, None), (7, ""), (7, "  "), (None, rows[0][1]), (3, rows[0][1]), (3, rows[0][1])]
    linked = simhash.linked_fingerprints
    monkeypatch.setattr(simhash, "linked_fingerprints", lambda d, m: linked(d, m, bucket_rows))
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, fingerprint string")
    assert sorted(map(tuple, simhash.near_duplicate_groups(docs).collect()), key=str) == brute_groups(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).collect() == []

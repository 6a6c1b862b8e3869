"""Spelling variants, against comparing every word with every other. All words are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from silverbeam.llm import spelling
from silverbeam.llm.spelling import count_words, follow_forms, spelling_variants


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1:] if len(a) < len(b) else len(a) == len(b) and a[same + 1:] == b[same + 1:])


def plain_variants(counts, least=2, times=10):
    counts = {w: n for w, n in counts.items() if n >= least}
    rows = {}
    for word, n in counts.items():
        near = sorted((-counts[o], o) for o in counts if one_edit_apart(word, o))
        form = near[0][1] if near and -near[0][0] >= times * n else None
        rows[word] = [form, n, len(near), counts[form] if form else None]
    found = set()
    for word, (form, n, near, form_n) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        found.add((word, form, root, n, near, form_n))
    return found


def variants(spark, counts):
    return [tuple(r) for r in spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()]


@pytest.fixture(scope="module")
def slips():
    rng = random.Random(11)
    letters = "abcdezéÿÀ"
    counts = Counter()
    for _ in range(40):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(1, 12)))
        counts[word] += rng.randint(1, 4000)
        for _ in range(12):
            i, kind = rng.randrange(len(word) + 1), rng.randrange(3)
            word = word[:i] + rng.choice(letters) * (kind > 0) + word[i + (kind < 2):] or "a"
            counts[word] += rng.choice((1, 2, 3, 30, 300))
    for word in ("a" * 63, "a" * 64, "a" * 65, "a" * 3000, "a" * 2999 + "b", "b" + "a" * 2999, "a" * 2999):
        counts[word] += 2
    return counts


def test_variants_equal_all_comparisons(spark, slips):
    found = variants(spark, slips)
    assert len(found) == len(set(found))
    assert set(found) == plain_variants(slips)


def test_crowded_filters_lose_and_add_nothing(spark, slips, monkeypatch):
    monkeypatch.setattr(spelling, "LEAST_BLOCKS", 1)
    monkeypatch.setattr(spelling, "FILTER_BYTES", 8 * 100)
    monkeypatch.setattr(spelling, "AT_ONCE", 1000)
    assert set(variants(spark, slips)) == plain_variants(slips)


def test_no_words_give_no_rows(spark):
    assert variants(spark, {"alone": 1}) == []


def test_long_ways_end_at_the_root(spark):
    steps = [(f"w{i}", f"w{i + 1}") for i in range(37)]
    found = follow_forms(spark.createDataFrame(steps, "word string, form string")).collect()
    assert {r.word: r.root for r in found} == {word: "w37" for word, _ in steps}


def test_words_are_whole_runs_of_letters(spark, data_root):
    odd = ["", None, "ÉTAGES étages ETAGES x", "seven7letters lettersseven", "×÷multiply÷ Straße straßen", "z" * 50_000]
    texts = odd + [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").collect()]
    upper = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    expected = Counter(run.translate(upper) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or "") if len(run) > 6)
    frame = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    assert {r.word: r.n for r in count_words(frame).collect()} == expected

"""Removal of repeated passages, against counting every window of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from silverbeam.llm.passages import least_places, remove_passages


def plain_removal(texts, window):
    """(kept words, all, removed) of each text, from a count of all windows."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    found = []
    for own in words:
        gone = {
            j for i in range(len(own) - window + 1) if counts[tuple(own[i:i + window])] > 1 for j in range(i, i + window)
        }
        kept = [w for j, w in enumerate(own) if j not in gone]
        found.append((" ".join(kept), len(own), len(gone)))
    return found


def removal(spark, texts, window, parts=4):
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, start long")
    rows = sorted(remove_passages(frame.repartition(parts), window=window).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    return [(bytes(r.kept).decode(), r.n_words, r.n_removed) for r in rows]


def test_least_places_are_the_first_of_equals():
    values = np.array([3, 1, 1, 2, 0, 0, 5], np.uint64)
    for width in range(1, 8):
        expected = [i + int(np.argmin(values[i:i + width])) for i in range(len(values) - width + 1)]
        assert least_places(values, width).tolist() == expected


@pytest.mark.parametrize("window", [1, 3, 8, 35])
def test_made_up_texts_equal_a_count_of_windows(spark, window):
    rng = random.Random(window)
    vocabulary = [f"w{i}" for i in range(2 if window > 8 else 40)] + ["é", " ", "x y"]
    shared = [[rng.choice(vocabulary) for _ in range(rng.randint(window, 4 * window))] for _ in range(6)]
    texts = ["", None, " \t\n", "one", "same " * 300, "a b " * 100]
    for _ in range(60):
        words = []
        for _ in range(rng.randint(0, 4)):
            passage = list(rng.choice(shared))
            if rng.random() < 0.3:
                passage[rng.randrange(len(passage))] = "changed"
            words += [f"own{rng.random()}" for _ in range(rng.randint(0, window))] + passage[rng.randrange(3):]
        texts.append(rng.choice((" ", "\n", " \t ")).join(words))
    texts += texts[-5:]
    assert removal(spark, texts, window) == plain_removal(texts, window)


def test_given_documents_equal_a_count_of_windows(spark, data_root):
    frame = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    texts = [r.text for r in frame.orderBy("doc_id").select("text").collect()]
    assert removal(spark, texts, 35) == plain_removal(texts, 35)


def test_a_passage_in_a_third_of_all_texts_goes_everywhere(spark):
    passage = " ".join(f"p{i}" for i in range(90))
    texts = [f"start{i} here {passage} end{i}" if i % 3 == 0 else " ".join(f"t{i}-{j}" for j in range(50)) for i in range(900)]
    assert removal(spark, texts, 35) == plain_removal(texts, 35)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(f"v{i}" for i in range(50))
    frame = spark.createDataFrame([(1, text), (1, text), (None, "only here"), (2, text + " more")], "doc_id long, text string")
    rows = sorted(((r.doc_id, bytes(r.kept).decode(), r.n_removed) for r in remove_passages(frame).collect()), key=str)
    assert rows == [(1, "", 50), (1, "", 50), (2, "more", 50), (None, "only here", 0)]
    lone = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [r.n_removed for r in remove_passages(lone).collect()] == [50, 50]
    assert remove_passages(frame.limit(0)).collect() == []

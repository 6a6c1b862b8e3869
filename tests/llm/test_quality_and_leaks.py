from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from silverbeam.llm import decontamination, quality, simhash


def shingles(text, width=5):
    words = (text or "").lower().split()
    return {" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def made_up_leaks():
    """Made-up items of several lengths, and documents that hold all, most or a part of one."""
    rng = random.Random(2)
    word = lambda: f"W{rng.randrange(3000)}"
    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([3, 6, 12, 20, 30, 60, 200])]
    items += [(None, items[3][1] + " more"), (50, None), (51, ""), (3, items[3][1])]
    docs = []
    for n in (0, 10, 300, 5000):
        for _, text in items[:8]:
            for part in (1.0, 0.9, 0.5):
                words = text.split()[: max(1, round(part * len(text.split())))]
                filler = [word() for _ in range(n)]
                docs.append((len(docs), " ".join(filler[: n // 2] + words + filler[n // 2:]), "x"))
    docs += [(1, None, "x"), (None, items[5][1], "x"), (None, "clean words only", None), docs[0], (2, "", None)]
    return docs, items


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_leaks_match_brute_force(spark, broadcast_rows):
    docs, items = made_up_leaks()
    found = decontamination.find_contained_items(
        spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, "item_id long, text string"), broadcast_rows=broadcast_rows,
    )
    want = {}
    for doc_id, text, _ in docs:
        for item_id, item in items:
            wanted = shingles(item)
            share = len(wanted & shingles(text)) / len(wanted) if wanted else 0
            if share >= 0.8:
                key = (doc_id, item_id)
                want[key] = max(share, want.get(key, 0))
    got = {(r.doc_id, r.item_id): r.containment for r in found.collect()}
    assert got == pytest.approx(want)


def test_leaking_documents_go_and_the_others_stay(spark):
    docs, items = made_up_leaks()
    frame = spark.createDataFrame(docs, "doc_id long, text string, other string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kept = decontamination.without_contained_items(frame, benchmark).collect()
    wanted = [set(shingles(t)) for _, t in items if shingles(t)]
    clean = [d for d in docs if all(len(w & shingles(d[1])) < 0.8 * len(w) for w in wanted)]
    assert sorted(map(tuple, kept), key=str) == sorted(clean, key=str)
    assert decontamination.without_contained_items(frame.limit(0), benchmark).count() == 0
    assert decontamination.without_contained_items(frame, benchmark.limit(0)).count() == len(docs)


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("train", F.hash("doc_id") % 2 == 0)
    sample = quality.importance_sample(docs, quality.good_labels(labels.where("train")))
    tested = labels.where("NOT train").join(sample, "doc_id").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")
    )
    kept = {r.quality: r.kept for r in tested.collect()}
    assert kept[1] > 0.85 and kept[0] < kept[1] - 0.3


def test_toxic_documents_go_from_a_small_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").withColumn("held", F.col("doc_id") % 5 == 0)
    sample = quality.importance_sample(
        spark.read.parquet(f"{folder}/documents.parquet"), quality.good_labels(labels.where("NOT held"))
    )
    tested = labels.where("toxic = 1 OR quality = 1 AND held").join(sample, "doc_id")
    kept = dict(tested.groupBy("toxic").agg(F.avg(F.col("kept").cast("int"))).collect())
    assert kept[0] > 0.75 and kept[1] < 0.4


def test_phrases_of_ordinary_words_count(spark):
    # Made-up texts: both kinds have the same words, only their order differs.
    rows = [(i, "red fish blue bird" if i % 2 else "red bird blue fish") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in range(1, 400, 2)], "doc_id long")
    weights = {r.doc_id % 2: r.log_weight for r in quality.importance_sample(docs, good).collect()}
    assert weights[1] > 0.5 and weights[0] < -2


def test_quality_sizes_and_odd_rows(spark):
    rows = [(i, "good words here" if i % 2 else "bad junk !!", "c") for i in range(400)]
    rows += [(None, None, None), (7, "", None), (7, "good words here", "d"), (None, "bad junk !!", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    good = spark.createDataFrame([(i,) for i in range(1, 400, 2)] + [(None,)], "doc_id long")
    sample = quality.importance_sample(docs, good, k=100, buckets=1 << 12, least_ratio=1.5)
    assert sample.count() == len(rows) and 100 <= sample.where("kept").count() <= 102
    kept = quality.keep_good_documents(docs, good, k=150, buckets=1 << 12, least_ratio=1.5, prior=0.01)
    assert kept.columns == docs.columns and kept.where("text = 'bad junk !!'").count() < 15
    assert quality.importance_sample(docs.limit(0), good).collect() == []
    assert quality.importance_sample(docs, good.limit(0)).where("kept").count() == len(rows)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, "a"), (3, text, "b"), (3, text, "b"), (None, text, "c"), (9, "another text", None), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = simhash.without_near_duplicates(docs).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[1], rows[4], rows[5]], key=str)


def test_pipeline_stages_keep_the_columns(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clashing = ["_row", "_kept", "_leaked", "_rate", "_piece", "__first", "_metadata"]
    wide = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in clashing}).repartition(3)
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, wide, folder)
        added = [] if name != "sharding" else ["size", "shard", "slot"]
        assert found.columns == wide.columns + added
        whole = found.where(" AND ".join(f"{c} = concat('{c}', doc_id)" for c in clashing))
        assert 0 < found.count() == whole.count()
    shards = corpus_pipeline.run(spark, folder)
    assert set(docs.columns) < set(shards.columns) and 0 < shards.count() < 3 * docs.count()

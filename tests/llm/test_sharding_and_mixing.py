from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from silverbeam.llm import mixing, sharding

SCHEMA = "doc_id long, text string, source string, shard string"


def check_shards(rows, n, shards, slack):
    assert len(rows) == n
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
        assert r.size == len((r.text or "").encode()) + 1
    sizes = [sum(r.size for r in by_shard[s]) for s in range(shards)]
    assert max(sizes) - min(sizes) <= slack
    last = None
    for s in range(shards):
        ordered = sorted(by_shard[s], key=lambda r: r.slot)
        assert [r.slot for r in ordered] == list(range(len(ordered)))
        for r in ordered:
            key = -(1 << 63) if r.doc_id is None else r.doc_id
            assert last is None or key >= last
            last = key


def test_shards_are_even_sorted_and_gapless(spark):
    rng = random.Random(3)
    rows = [(rng.randrange(-10**15, 10**15), "é" * rng.randrange(0, 200), None, "x") for _ in range(3000)]
    rows += [(None, None, "a", None), (None, "b", "a", None), ((1 << 63) - 1, "top", "", ""), (-(1 << 63), "low", "", "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    check_shards(sharding.shard_by_bytes(docs, slices=4).collect(), len(rows), 8, 2 * 401)


def test_a_key_with_a_third_of_the_rows_is_divided(spark):
    rows = [(7 if i % 3 == 0 else i, f"text {i:05d}", "s", "x") for i in range(6000)]
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, SCHEMA), slices=2).collect()
    check_shards(found, len(rows), 8, 0.15 * 6000 * 11 / 8)
    assert len({r.shard for r in found if r.doc_id == 7}) > 1


@pytest.mark.parametrize("rows", [[], [(1, "a", None, None)], [(None, None, None, None)] * 5])
def test_tiny_tables(spark, rows):
    found = sharding.shard_by_bytes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)


def test_copies_of_a_document_spread_over_the_shards(spark, tmp_path):
    import corpus_pipeline

    rows = [(i % 20, f"text {i % 20:02d}", "s", None) for i in range(1000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "mix"))
    found = corpus_pipeline.shard(spark, spark.read.parquet(str(tmp_path / "mix")), "").collect()
    ids = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert len(ids) == 1000 and sum(a == b for a, b in zip(ids, ids[1:])) < 150
    assert len({r.shard for r in found if r.doc_id == 7}) == 8


@pytest.mark.parametrize("mean", [0.0, 0.3, 1.0, 7.5, 450.0])
def test_poisson_quantile_inverts_the_distribution(spark, mean):
    points = [i / 97 for i in range(97)]
    frame = spark.createDataFrame([(p,) for p in points], "p double")
    found = [r[0] for r in frame.select(mixing.poisson_quantile(F.lit(mean), F.col("p"))).collect()]
    for p, n in zip(points, found):
        below = lambda k: sum(math.exp(-mean + (i * math.log(mean) if i else 0) - math.lgamma(i + 1)) for i in range(k + 1)) if mean else 1.0
        assert below(n) > p - 1e-9 and (n == 0 or below(n - 1) <= p + 1e-9)


def test_mix_meets_the_weights(spark):
    rows = [(i, "x" * 99, "big" if i % 10 else None, str(i)) for i in range(20000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mixing.mix_sources(docs, {"big": 1, None: 1})
    found = mixed.collect()
    assert mixed.columns == ["doc_id", "text", "source", "shard", "replica"]
    shares = Counter(r.source for r in found)
    assert abs(shares["big"] - 10000) < 500 and abs(shares[None] - 10000) < 700
    copies = Counter(r.doc_id for r in found)
    assert all(copies[r.doc_id] >= r.replica for r in found)
    small = Counter(copies[i] for i in range(0, 20000, 10))
    assert abs(small[5] / 2000 - math.exp(-5) * 5**5 / 120) < 0.04
    positions = [r.doc_id for r in found]
    assert abs(sum(a < b for a, b in zip(positions, positions[1:])) / len(found) - 0.5) < 0.05
    assert Counter(map(tuple, mixing.mix_sources(docs, {"big": 1, None: 1}).collect())) == Counter(map(tuple, found))


def test_large_means_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a", "s", None), (2, None, "t", None), (None, "", "t", None)], SCHEMA)
    assert 1300 < mixing.mix_sources(docs, {"s": 2.0}, epochs=800).count() / 2 * 1.0 + 700 < 3000
    assert {r.source for r in mixing.mix_sources(docs, {"t": 1.0}, epochs=50).collect()} == {"t"}
    assert mixing.mix_sources(docs.limit(0)).collect() == []
    with pytest.raises(ValueError):
        mixing.mix_sources(docs, {"other": 1.0})

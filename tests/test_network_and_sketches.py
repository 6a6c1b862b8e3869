"""Graph, similarity, sketch and sampling reports against brute-force answers
computed with pandas/numpy on the same table."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from silverbeam.plans import network_reports, sketch_reports


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def members_pd(sf):
    return pd.read_parquet(os.path.join(sf, "members.parquet"))


def _member_sets(members_pd):
    e = members_pd.dropna(subset=["member_id"])[["group_id", "member_id"]].drop_duplicates()
    sets = defaultdict(set)
    for g, m in zip(e.group_id, e.member_id):
        sets[int(g)].add(int(m))
    return sets


def test_pagerank_matches_power_iteration(spark, sf, members_pd):
    got = {r.group_id: r.rank for r in network_reports.group_rank_shared_members_job(spark, sf).collect()}
    groups = sorted(int(g) for g in members_pd.group_id.unique())
    idx = {g: i for i, g in enumerate(groups)}
    sets = _member_sets(members_pd)
    n = len(groups)
    w = np.zeros((n, n))
    by_member = defaultdict(list)
    for g, ms in sets.items():
        for m in ms:
            by_member[m].append(idx[g])
    for gs in by_member.values():
        for a in gs:
            for b in gs:
                if a != b:
                    w[a, b] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = np.where(out > 0, rank / np.where(out > 0, out, 1), 0.0)
        dangling = rank[out == 0].sum()
        new = 0.15 / n + 0.85 * (w.T @ spread + dangling / n)
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for g in groups:
        assert abs(got[g] - rank[idx[g]]) / rank[idx[g]] <= 1e-4


def test_minhash_pairs_cover_similar_and_exclude_dissimilar(spark, sf, members_pd):
    sets = {g: s for g, s in _member_sets(members_pd).items() if len(s) >= 5}
    got = {(r.group_a, r.group_b): r.approx_jaccard for r in network_reports.similar_groups_minhash_job(spark, sf).collect()}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter == 0:
                assert (a, b) not in got
                continue
            j = inter / len(sets[a] | sets[b])
            if j >= 0.6:
                assert (a, b) in got
            if j < 0.4:
                assert (a, b) not in got
            if (a, b) in got:
                assert abs(got[(a, b)] - j) <= 0.1


def test_venue_dedup_matches_brute_force(spark, sf):
    venues = pd.read_parquet(os.path.join(sf, "venues.parquet"))
    got = {r.venue_id: (r.canonical_venue_id, r.cluster_size) for r in network_reports.venue_dedup_job(spark, sf).collect()}
    rows = venues.to_dict("records")
    parent = {int(r["venue_id"]): int(r["venue_id"]) for r in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def norm(s):
        return " ".join(s.lower().split())

    def dist(a, b):
        p1, p2 = math.radians(a["lat"]), math.radians(b["lat"])
        dl = math.radians(b["lon"] - a["lon"])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if a["country"] is None or b["country"] is None or a["city"] is None or b["city"] is None:
                continue
            if (a["country"] == b["country"] and a["city"].lower() == b["city"].lower()
                    and norm(a["venue_name"]) == norm(b["venue_name"]) and dist(a, b) <= 0.1):
                ra, rb = find(int(a["venue_id"])), find(int(b["venue_id"]))
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    clusters = defaultdict(list)
    for v in parent:
        clusters[find(v)].append(v)
    for members in clusters.values():
        for v in members:
            assert got[v] == (min(members), len(members))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_venue_dedup_matches_sql(spark, data_root, folder):
    from tests.compare import assert_same_rows

    tables = os.path.join(data_root, folder)
    assert_same_rows(network_reports.venue_dedup_job(spark, tables), network_reports.VENUE_DEDUP_SQL, tables)
    assert_same_rows(
        network_reports.venue_events_by_year_job(spark, tables), network_reports.VENUE_EVENTS_BY_YEAR_SQL, tables
    )


def test_sample_sizes_are_exact_and_members_valid(spark, sf, members_pd):
    got = sketch_reports.sample_members_by_city_job(spark, sf).toPandas()
    m = members_pd.dropna(subset=["member_id"])
    pairs = m[["city", "member_id"]].drop_duplicates()
    n = pairs.groupby("city", dropna=False).size()
    counts = got.groupby("city", dropna=False).size()
    for city, size in n.items():
        expected = math.ceil(0.01 * size)
        assert counts.get(city, 0) == expected
    assert not got.duplicated().any()
    valid = set(zip(pairs.city.fillna("<null>"), pairs.member_id))
    assert all((c if c is not None else "<null>", mid) in valid for c, mid in zip(got.city, got.member_id))


def test_sample_depends_on_seed_only(spark, sf):
    a = sketch_reports.sample_members_by_city_job(spark, sf, seed=1).collect()
    b = sketch_reports.sample_members_by_city_job(spark, sf, seed=1).collect()
    c = sketch_reports.sample_members_by_city_job(spark, sf, seed=2).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    assert sorted(map(tuple, a), key=str) != sorted(map(tuple, c), key=str)


def test_approx_distinct_within_error(spark, sf, members_pd):
    got = {r.city: r.approx_members for r in sketch_reports.approx_distinct_members_by_city_job(spark, sf).collect()}
    exact = members_pd.groupby("city", dropna=False).member_id.nunique()
    assert len(got) == len(exact)
    for city, n in exact.items():
        key = None if (isinstance(city, float) and math.isnan(city)) else city
        assert abs(got[key] - n) <= 0.1 * n + 1


def test_stay_quantiles_are_data_values_at_the_right_rank(spark, sf, members_pd):
    got = {r.city: r for r in sketch_reports.approx_stay_quantiles_by_city_job(spark, sf).collect()}
    m = members_pd.dropna(subset=["joined", "visited"])
    stays = (m.visited - m.joined).dt.total_seconds() / 86400.0
    for city, s in stays.groupby(m.city.fillna("<null>")):
        key = None if city == "<null>" else city
        vals = np.sort(s.to_numpy())
        n = len(vals)
        row = got[key]
        assert row.n == n
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days)):
            ranks = np.nonzero(np.isclose(vals, v, rtol=0, atol=1e-9))[0] + 1
            assert len(ranks) > 0
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_minhash_finds_similar_pairs_on_made_up_groups(spark):
    from silverbeam.operators.similarity import minhash_similar_pairs

    # Made-up member sets with known Jaccard similarities to group 1.
    base = list(range(100))
    sets = {
        1: base,
        2: base,                              # J = 1.0
        3: list(range(15, 115)),              # J = 85/115 = 0.739
        4: list(range(25, 125)),              # J = 75/125 = 0.6
        5: list(range(54, 154)),              # J = 46/154 = 0.299
        6: list(range(500, 510)),             # disjoint
    }
    rows = [(g, m) for g, ms in sets.items() for m in ms]
    df = spark.createDataFrame(rows, "group_id bigint, member_id bigint")
    got = {(r.a, r.b): r.jaccard for r in minhash_similar_pairs(df, "group_id", "member_id", 0.5, 5).collect()}
    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            sa, sb = set(sets[a]), set(sets[b])
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.6:
                assert (a, b) in got
            if j < 0.4:
                assert (a, b) not in got
            if (a, b) in got:
                assert j >= 0.5 and abs(got[(a, b)] - j) < 1e-9
    assert (1, 2) in got and (1, 5) not in got and all(6 not in pair for pair in got)


def test_overlap_pairs_counts_left_out_elements(spark):
    from silverbeam.operators.similarity import overlap_pairs

    sets = {1: "abcd", 2: "abce", 3: "abx", 4: "bcdefg", 5: "", 6: "efg"}
    df = spark.createDataFrame([(s, e) for s, es in sets.items() for e in es * 2], "s int, e string")
    found = {(r.a, r.b): (r.shared, round(r.jaccard, 3)) for r in overlap_pairs(df, "s", "e", 3).collect()}
    assert found == {(1, 2): (3, 0.6), (1, 4): (3, 0.429), (2, 4): (3, 0.429), (4, 6): (3, 0.5)}

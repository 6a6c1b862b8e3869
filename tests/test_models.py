"""Model-based reports: output invariants, held-out metrics and saved models."""

from __future__ import annotations

import json
import math
import os

import pytest
from pyspark.sql import functions as F

from silverbeam.plans import models


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def _metrics(run):
    path = os.path.join(os.path.dirname(run.model_path), "metrics.json")
    assert os.path.isdir(run.model_path)
    with open(path, encoding="utf-8") as fh:
        return json.load(fh)


def test_category_predictions_are_known_categories(spark, sf, tmp_dir):
    groups = spark.read.parquet(os.path.join(sf, "community_groups.parquet"))
    categories = spark.read.parquet(os.path.join(sf, "categories.parquet"))
    run = models.group_category_classifier(groups, categories, tmp_dir)
    known = {r.category_id for r in categories.collect()}
    unlabelled = groups.join(categories, "category_id", "left_anti").select("group_id")
    got = run.predictions.collect()
    assert sorted(r.group_id for r in got) == sorted(r.group_id for r in unlabelled.collect())
    assert all(r.predicted_category_id in known for r in got)
    m = _metrics(run)
    assert m["held_out_accuracy"] is None or 0.0 <= m["held_out_accuracy"] <= 1.0


def test_recommendations_exclude_joined_groups_and_fill_ten(spark, sf, tmp_dir):
    members = spark.read.parquet(os.path.join(sf, "members.parquet"))
    run = models.group_recommendation(members, tmp_dir)
    recs = run.predictions.toPandas()
    pairs = members.where(F.col("member_id").isNotNull()).select("member_id", "group_id").distinct().toPandas()
    joined = pairs.groupby("member_id").group_id.apply(set).to_dict()
    n_groups = members.select("group_id").dropna().distinct().count()
    assert set(recs.member_id) == set(joined)
    for member, rows in recs.groupby("member_id"):
        rows = rows.sort_values("rank")
        assert list(rows["rank"]) == list(range(1, len(rows) + 1))
        assert len(rows) == min(10, n_groups - len(joined[member]))
        assert rows.group_id.is_unique
        assert not set(rows.group_id) & joined[member]
        assert (rows.score.diff().dropna() <= 1e-12).all()
    assert "held_out_precision_at_k" in _metrics(run)


def test_recommendations_cover_large_ids_and_groups_without_known_members(spark, tmp_dir):
    big = 1 << 40
    rows = [(big + m, big * g) for m in range(12) for g in range(1, 5) if (m + g) % 3]
    members = spark.createDataFrame(rows + [(None, 7), (big, None), (big + 99, None)], "member_id long, group_id long")
    recs = models.group_recommendation(members, tmp_dir, segments=3).predictions.toPandas()
    groups, joined = {7} | {g for _, g in rows}, {}
    for member, group in rows:
        joined.setdefault(member, set()).add(group)
    joined[big + 99] = set()
    assert {m: set(r.group_id) for m, r in recs.groupby("member_id")} == {m: groups - own for m, own in joined.items()}


@pytest.mark.parametrize("few_rows", [True, False])
def test_recommended_groups_are_looked_up_without_a_shuffle_when_few_ranks_matter(spark, tmp_dir, monkeypatch, few_rows):
    if not few_rows:
        monkeypatch.setattr(models, "BROADCAST_ROWS", 0)
    # Member 0 has joined all groups but the last, the others two each.
    rows = [(0, g) for g in range(39)] + [(m, g % 40) for m in range(1, 30) for g in (m, 3 * m + 1)]
    members = spark.createDataFrame(rows, "member_id long, group_id long")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        recs = models.group_recommendation(members, tmp_dir, k=3, segments=2).predictions
        plan = recs._jdf.queryExecution().executedPlan().toString()
        found = recs.toPandas()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert ("BroadcastHashJoin" in plan) == few_rows
    joined = set(rows)
    n_groups = len({g for _, g in rows})
    assert not joined & set(zip(found.member_id, found.group_id))
    for member, own in found.groupby("member_id"):
        free = n_groups - len({g for m, g in joined if m == member})
        assert sorted(own["rank"]) == list(range(1, min(3, free) + 1)) and own.group_id.is_unique


def test_churn_probabilities(spark, sf, tmp_dir):
    members = spark.read.parquet(os.path.join(sf, "members.parquet"))
    run = models.member_churn_classifier(members, tmp_dir)
    got = run.predictions.collect()
    expected = members.where(F.col("member_id").isNotNull() & F.col("visited").isNotNull()).select("member_id").distinct().count()
    assert len(got) == expected == len({r.member_id for r in got})
    assert all(0.0 <= r.churn_probability <= 1.0 for r in got)
    auc = _metrics(run)["held_out_auc"]
    assert auc is None or 0.5 <= auc <= 1.0


def test_turnout_predictions_are_finite_and_non_negative(spark, data_root, tmp_dir):
    sf = os.path.join(data_root, "sf0.1")

    def t(name):
        return spark.read.parquet(os.path.join(sf, f"{name}.parquet"))

    run = models.event_turnout_regression(t("group_events"), t("community_groups"), t("venues"), tmp_dir)
    got = run.predictions.collect()
    assert len(got) == len({r.event_id for r in got}) > 0
    assert all(math.isfinite(r.predicted_yes) and r.predicted_yes >= 0 for r in got)
    assert _metrics(run)["held_out_mae"] >= 0


def test_geo_hubs_cover_every_located_row(spark, sf, tmp_dir):
    members = spark.read.parquet(os.path.join(sf, "members.parquet"))
    run = models.member_geo_clusters(members, tmp_dir, k=6)
    hubs = run.predictions.collect()
    located = members.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    ).count()
    assert sum(h.rows for h in hubs) == located
    assert all(-90 <= h.center_lat <= 90 and -180 <= h.center_lon <= 180 for h in hubs)

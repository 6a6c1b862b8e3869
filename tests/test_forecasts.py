"""Monthly forecasts of first joins: the series against plain Python, and the model against repeating a year."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
from collections import Counter

from silverbeam.plans.forecasts import monthly_series, months_ahead, new_member_forecast, new_member_forecast_job

SCHEMA = "member_id long, city string, joined timestamp_ntz"


def test_series_have_every_month(spark, data_root):
    members = spark.read.parquet(os.path.join(data_root, "odd", "members.parquet"))
    first = {}
    for row in members.select("city", "member_id", "joined").collect():
        if row.city is not None and row.joined is not None:
            key = (row.city, row.member_id)
            first[key] = min(first.get(key, row.joined), row.joined)
    expected = {}
    for (city, member), joined in first.items():
        if 2002 <= joined.year <= 2026:
            expected.setdefault(city, Counter())[(joined.year - 2002) * 12 + joined.month - 1] += member is not None
    found = {row.city: (row.first, row.counts) for row in monthly_series(members).collect()}
    assert found == {city: (min(months), [float(months[m]) for m in range(300)]) for city, months in expected.items()}


def test_nothing_after_the_origin_is_used(spark):
    counts = [float(i % 7) for i in range(48)]
    rows = [("A", 3, counts), ("B", 3, counts[:36] + [99.0] * 12)]
    frame = months_ahead(spark.createDataFrame(rows, "city string, first int, counts array<double>"), [36])
    known = {city: [r[2:-1] for r in frame.where(f"city = '{city}'").orderBy("month").collect()] for city in "AB"}
    assert known["A"] == known["B"] and len(known["A"]) == 12
    row = frame.where("city = 'A'").orderBy("month").first()
    assert row.last_quarter == sum(counts[33:36]) / 3 and row.last_four_years == sum(counts[3:36]) / 33
    assert row.same_month == counts[24] and row.same_month_before == counts[12] and row.label == counts[36]


def test_forecast_beats_repeating_the_year_before(spark, data_root, tmp_dir):
    members = spark.read.parquet(os.path.join(data_root, "sf0.1", "members.parquet"))
    run = new_member_forecast(members, tmp_dir)
    assert run.metrics["held_out_mae"] < run.metrics["repeat_last_year_mae"]
    with open(f"{tmp_dir}/metrics.json") as file:
        assert json.load(file) == run.metrics


def test_every_city_gets_twelve_finite_months(spark, data_root):
    tables = os.path.join(data_root, "odd")
    rows = new_member_forecast_job(spark, tables).collect()
    cities = {r.city for r in monthly_series(spark.read.parquet(f"{tables}/members.parquet")).collect()}
    assert Counter((r.city, r.anio, r.mes) for r in rows) == Counter((c, 2027, m) for c in cities for m in range(1, 13))
    assert all(math.isfinite(r.expected_members) and r.expected_members >= 0 for r in rows)


def test_short_and_empty_histories(spark, tmp_dir):
    late = spark.createDataFrame([(i, "New", dt.datetime(2026, 12, 5)) for i in range(6)], SCHEMA)
    run = new_member_forecast(late, tmp_dir)
    assert [r.expected_members for r in run.predictions.collect()] == [6.0] * 12
    assert run.metrics == {"held_out_mae": None, "repeat_last_year_mae": None} and run.model_path is None
    assert new_member_forecast(late.limit(0), tmp_dir).predictions.isEmpty()

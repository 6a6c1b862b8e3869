"""Physical plans of the core reports, keyed merges, and streaming jobs with
restarts, late rows and redelivery, on small inputs the tests write."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from silverbeam.operators.cohorts import new_entities
from silverbeam.plans import cohort_reports as cr
from silverbeam.plans.incremental import (
    merge_event_batch,
    merge_membership_batch,
    merged_events,
    merged_memberships,
    membership_rows,
    reduce_memberships,
)
from silverbeam.sources.tables import read_named, read_table
from silverbeam.streaming.cohorts import start_new_members_stream
from silverbeam.streaming.daily import daily_joins, start_daily_joins_stream
from silverbeam.streaming.events import start_events_latest_stream
from silverbeam.streaming.landing import declared_schemas, landing_summary, start_landing_streams
from tests.compare import rows_of_spark


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def T(s):
    return dt.datetime.fromisoformat(s)


# ---------------------------------------------------------------- plans


def test_location_report_pushes_exclusions_and_prunes_columns(spark, data_root):
    members = read_named(spark, os.path.join(data_root, "sf0.01"), "members")
    plan = plan_of(cr.new_members_by_location(members))
    assert "PushedFilters: [IsNotNull(state), Not(EqualTo(state,ca)), IsNotNull(city), Not(EqualTo(city,Chicago Park))]" in plan
    assert "ReadSchema: struct<member_id:bigint,city:string,country:string,joined:timestamp_ntz,state:string>" in plan
    assert "partial_min" in plan and "partial_count" in plan
    assert "Python" not in plan


def test_city_reports_stay_in_the_jvm(spark, data_root):
    members = read_named(spark, os.path.join(data_root, "sf0.01"), "members")
    for df in (cr.new_members_by_city(members), cr.new_members_by_city_sql(spark, members, "plan_")):
        plan = plan_of(df)
        assert "Python" not in plan
        assert "ReadSchema: struct<member_id:bigint,city:string,joined:timestamp_ntz>" in plan


def test_top_k_and_per_year_ranking_limit_early(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    assert "TakeOrderedAndProject" in plan_of(cr.top_k_job(spark, sf))
    plan = plan_of(cr.top_groups_by_new_members_job(spark, sf))
    assert "WindowGroupLimit" in plan and "Partial" in plan


# ---------------------------------------------------------------- merges

MEMBER_SCHEMA = "member_id bigint, group_id bigint, city string, country string, state string, joined timestamp_ntz, visited timestamp_ntz"


def _members(spark, rows):
    return spark.createDataFrame(rows, MEMBER_SCHEMA)


def test_membership_merge_ignores_order_and_redelivery(spark, tmp_dir):
    # Made-up deliveries: a rejoin, a late earlier join, a NULL member, a repeat.
    b1 = [(1, 10, "A", "us", "NY", T("2015-01-01 00:00:00"), T("2016-01-01 00:00:00"))]
    b2 = [(1, 10, "A", "us", "NY", T("2012-01-01 00:00:00"), None), (None, 10, "A", "us", "NY", None, None)]
    b3 = [(2, 10, "B", "us", "NY", None, T("2020-01-01 00:00:00"))]
    batches = [_members(spark, b) for b in (b1, b2, b3)]
    path = os.path.join(tmp_dir, "m")
    for i in (2, 0, 1, 0, 2):
        merge_membership_batch(spark, path, batches[i])
    got = sorted(map(tuple, merged_memberships(spark, path).collect()))
    everything = batches[0].unionByName(batches[1]).unionByName(batches[2])
    want = sorted(map(tuple, reduce_memberships(membership_rows(everything)).collect()))
    assert got == want
    assert got[0] == (1, 10, T("2012-01-01 00:00:00"), T("2015-01-01 00:00:00"), T("2016-01-01 00:00:00"))


def test_event_merge_ignores_stale_versions(spark, tmp_dir):
    schema = "event_id string, group_id bigint, event_time timestamp_ntz, status string, yes_rsvp_count int, updated timestamp_ntz"
    new = spark.createDataFrame([("e", 1, T("2020-05-01 00:00:00"), "past", 9, T("2020-06-01 00:00:00"))], schema)
    old = spark.createDataFrame([("e", 1, T("2020-05-01 00:00:00"), "upcoming", 3, T("2020-04-01 00:00:00"))], schema)
    path = os.path.join(tmp_dir, "e")
    merge_event_batch(spark, path, new)
    merge_event_batch(spark, path, old)
    merge_event_batch(spark, path, new)
    assert [(r.status, r.yes_rsvp_count) for r in merged_events(spark, path).collect()] == [("past", 9)]


def test_merges_write_as_much_as_their_batches(spark, tmp_dir):
    def batch(low, high, year):
        rows = spark.range(low, high).selectExpr("id AS member_id", "id % 7 AS group_id", f"TIMESTAMP_NTZ'{year}-01-01' AS joined")
        return rows.withColumn("visited", F.col("joined"))

    def size():
        return sum(os.path.getsize(os.path.join(f, n)) for f, _, names in os.walk(tmp_dir) for n in names)

    path = os.path.join(tmp_dir, "m")
    merge_membership_batch(spark, path, batch(0, 200_000, 2015))
    whole = size()
    for year in (2016, 2014, 2016):
        merge_membership_batch(spark, path, batch(10, 20, year))
    assert size() < whole * 1.2
    # A merge that stops after writing, before it is recorded, changes nothing, and its rerun counts once.
    spark.range(3).write.parquet(f"{path}/_slot-0-batches/3")
    merge_membership_batch(spark, path, batch(15, 30, 2013))
    years = merged_memberships(spark, path).selectExpr("year(first_joined) AS a", "year(last_joined) AS b").groupBy("a", "b").count()
    assert {tuple(r) for r in years.collect()} == {(2014, 2016, 5), (2013, 2016, 5), (2013, 2015, 10), (2015, 2015, 199_980)}
    # Batches that outgrow the table are merged into a new base.
    merge_membership_batch(spark, path, batch(0, 400_000, 2017))
    assert os.path.exists(f"{path}/_slot-1") and merged_memberships(spark, path).count() == 400_000
    merge_membership_batch(spark, path, batch(5, 6, 2001))
    assert merged_memberships(spark, path).where("year(first_joined) = 2001").count() == 1


# ---------------------------------------------------------------- streams


def _drop_parquet(spark, rows, schema, folder, name):
    staging = os.path.join(os.path.dirname(folder), f"_stage_{os.path.basename(folder)}_{name}")
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_cohort_stream_restarts_and_moves_late_earlier_joins(spark, tmp_dir):
    source = os.path.join(tmp_dir, "src")
    early = [
        (1, 10, "A", "us", "NY", T("2015-03-01 00:00:00"), None),
        (2, 10, "A", "us", "NY", T("2016-03-01 00:00:00"), None),
        (None, 10, "A", "us", "NY", T("2016-03-01 00:00:00"), None),
    ]
    late = [(1, 11, "A", "us", "NY", T("2011-01-01 00:00:00"), None), (3, 12, None, "us", "NY", None, None)]
    _drop_parquet(spark, early, MEMBER_SCHEMA, source, "p0")
    schema = spark.read.parquet(source).schema
    state, out, ckpt = (os.path.join(tmp_dir, x) for x in ("state", "out", "ckpt"))

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        q = start_new_members_stream(stream, ["city"], state, out, ckpt)
        q.awaitTermination()
        assert q.exception() is None

    run()
    assert sorted(map(tuple, read_table(spark, out).collect())) == [("A", 2015, 1), ("A", 2016, 1)]
    _drop_parquet(spark, late, MEMBER_SCHEMA, source, "p1")
    run()
    run()
    everything = _members(spark, early + late)
    want = rows_of_spark(new_entities(everything, ["city"], count_name="count_member"))
    assert rows_of_spark(read_table(spark, out)) == want
    assert ("A", 2011, 1) in want


def test_cohort_stream_plans_no_python_for_each_pair(spark, tmp_dir, capsys):
    source = os.path.join(tmp_dir, "src")
    _drop_parquet(spark, [(1, 10, "A", "us", "NY", T("2015-03-01 00:00:00"), None)], MEMBER_SCHEMA, source, "p0")
    stream = spark.readStream.schema(spark.read.parquet(source).schema).parquet(source)
    q = start_new_members_stream(stream, ["city"], *(os.path.join(tmp_dir, x) for x in ("firsts", "out", "ckpt")))
    q.awaitTermination()
    q.explain()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "Pandas" not in plan and "Python" not in plan


def test_daily_join_and_event_streams_match_batch_results(spark, tmp_dir):
    source = os.path.join(tmp_dir, "src")
    rows = [
        (1, 10, "A", "us", "NY", T("2015-03-01 10:00:00"), None),
        (1, 10, "A", "us", "NY", T("2015-03-01 10:00:00"), None),
        (2, 10, None, "us", "NY", T("2015-03-02 00:00:00"), None),
        (3, 10, "A", "us", "NY", None, None),
    ]
    _drop_parquet(spark, rows[:2], MEMBER_SCHEMA, source, "p0")
    _drop_parquet(spark, rows[2:], MEMBER_SCHEMA, source, "p1")
    stream = spark.readStream.schema(spark.read.parquet(source).schema).option("maxFilesPerTrigger", 1).parquet(source)
    out = os.path.join(tmp_dir, "daily")
    q = start_daily_joins_stream(stream, out, os.path.join(tmp_dir, "ck"))
    q.awaitTermination()
    assert rows_of_spark(read_table(spark, out)) == rows_of_spark(daily_joins(_members(spark, rows)))

    ev_schema = "event_id string, group_id bigint, event_time timestamp_ntz, status string, yes_rsvp_count int, updated timestamp_ntz"
    ev_src = os.path.join(tmp_dir, "events")
    _drop_parquet(spark, [("e", 1, T("2020-05-01 00:00:00"), "past", 9, T("2020-06-01 00:00:00"))], ev_schema, ev_src, "p0")
    _drop_parquet(spark, [("e", 1, T("2020-05-01 00:00:00"), "upcoming", 3, T("2020-04-01 00:00:00"))], ev_schema, ev_src, "p1")
    ev_stream = spark.readStream.schema(ev_schema).option("maxFilesPerTrigger", 1).parquet(ev_src)
    ev_out = os.path.join(tmp_dir, "ev_out")
    q = start_events_latest_stream(ev_stream, ev_out, os.path.join(tmp_dir, "ck2"))
    q.awaitTermination()
    assert [(r.status, r.yes_rsvp_count) for r in merged_events(spark, ev_out).collect()] == [("past", 9)]


def test_landing_streams_load_each_file_once_across_restarts(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")

    def drop(folder, name, text):
        path = os.path.join(landing, folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(text)

    # Made-up deliveries of two tables over two folders.
    drop("d1-a", "members.csv", 'id,bio\n1,"x\ny"\n2,z\n')
    drop("d1-a", "cities.csv", "city\nA\n")
    drop("d1-a", ".state.csv", "cursor\n1\n")
    schemas = declared_schemas(spark, os.path.join(landing, "*"), ["members", "cities"])
    bronze, ckpt = os.path.join(tmp_dir, "bronze"), os.path.join(tmp_dir, "ckpt")

    def run():
        for q in start_landing_streams(spark, os.path.join(landing, "*"), bronze, ckpt, schemas):
            q.awaitTermination()
            assert q.exception() is None

    run()
    drop("d2-a", "members.1.csv", "id,bio\n3,w\n")
    run()
    run()
    got = {r.table_name: (r.files, r.row_count) for r in landing_summary(spark, bronze, ["members", "cities"]).collect()}
    assert got == {"members": (2, 3), "cities": (1, 1)}
    assert spark.read.parquet(os.path.join(bronze, "members")).where(F.col("id") == 1).first().bio == "x\ny"


# ---------------------------------------------------------------- all reports

FORBIDDEN_IN_PLANS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _report_jobs():
    from silverbeam.plans import (
        basics,
        cohort_reports,
        event_reports,
        landing,
        member_reports,
        models,
        network_reports,
        sketch_reports,
        topic_reports,
    )

    for module in (basics, cohort_reports, event_reports, landing, member_reports, models,
                   network_reports, sketch_reports, topic_reports):
        for name in sorted(dir(module)):
            if name.endswith("_job"):
                yield f"{module.__name__.rsplit('.', 1)[-1]}.{name}", getattr(module, name)


def test_no_report_plans_a_cross_product_or_row_python(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    for name, job in _report_jobs():
        plan = plan_of(job(spark, sf))
        for word in FORBIDDEN_IN_PLANS:
            assert word not in plan, f"{name} plans {word}"


def test_landing_stream_matches_headers_and_counts_files_without_records(spark, tmp_dir):
    from silverbeam.streaming.landing import landing_summary, start_landing_streams

    source = os.path.join(tmp_dir, "in")
    os.makedirs(source)
    files = {"t.1.csv": "id,city\n1,A\n", "t.2.csv": "city,id\nB,2\n", "t.3.csv": "id,city\n", "t.4.csv": ""}
    for name, text in files.items():
        with open(os.path.join(source, name), "w") as fh:
            fh.write(text)
    schema = spark.createDataFrame([], "id int, city string").schema
    bronze = os.path.join(tmp_dir, "bronze")
    for _ in range(2):
        for query in start_landing_streams(spark, source, bronze, os.path.join(tmp_dir, "ckpt"), {"t": schema}):
            query.awaitTermination()
    assert [tuple(r) for r in landing_summary(spark, bronze, ["t"]).collect()] == [("t", 3, 2)]
    rows = spark.read.parquet(os.path.join(bronze, "t")).select("id", "city").collect()
    assert sorted(map(tuple, rows)) == [(1, "A"), (2, "B")]

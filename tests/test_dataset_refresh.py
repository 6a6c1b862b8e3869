"""Refreshing a whole dataset from folders of part files, and what it rests on."""

from __future__ import annotations

import os
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F
from silverbeam.sinks.tables import write_table
from silverbeam.sources.files import read_matching, read_raw
from silverbeam.sources.tables import read_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
MEMBERS = "member_id long, city string, country string, state string, joined timestamp_ntz, group_id long"


@pytest.fixture()
def dataset(spark):
    """Made-up members and nested events, with texts that are hard to keep in raw files."""
    cities = ["Bogotá", 'Quito "centro"', "two\nlines", "", None, " padded ", "a,b"]
    rows = [(i % 40 if i % 11 else None, cities[i % 7], "co", "xx", f"20{10 + i % 9}-03-01 10:00:00", i % 5) for i in range(300)]
    members = spark.createDataFrame(rows, MEMBERS.replace("timestamp_ntz", "string"))
    events = spark.range(50).select(
        F.concat(F.lit("e"), "id").alias("event_id"), F.when(F.col("id") % 3 > 0, F.struct(F.col("id").alias("amount"))).alias("fee")
    )
    return {"members": members.withColumn("joined", F.col("joined").cast("timestamp_ntz")), "events": events}


def deliver(dataset, raw, parts):
    options = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    dataset["members"].repartition(parts).write.mode("overwrite").options(**options).csv(f"{raw}/members.csv")
    dataset["events"].repartition(parts).write.mode("overwrite").json(f"{raw}/events.json")


def test_matching_files_keep_the_columns_of_all(spark, tmp_dir):
    for name, columns in {"old/part-a": ["id", "id AS bio"], "new/part-b": ["id", "'x' AS link"], "other/c": ["id AS decoy"]}.items():
        spark.range(3).selectExpr(*columns).coalesce(1).write.parquet(f"{tmp_dir}/{name}.table")
    found = read_matching(spark, tmp_dir, ".*/part-[ab][.]table/[^/]*[.]parquet")
    assert sorted(found.columns) == ["bio", "id", "link"]
    assert sorted((r.id, r.bio, r.link) for r in found.collect() if r.link is None) == [(i, i, None) for i in range(3)]
    assert found.count() == 6


def test_single_nested_json_folder_reads_all_lines(spark, tmp_dir):
    spark.range(4).write.json(f"{tmp_dir}/t.json/2020")
    spark.range(4, 6).write.json(f"{tmp_dir}/t.json/2021")
    assert sorted(row.id for row in read_raw(spark, f"{tmp_dir}/t.json", "json").collect()) == list(range(6))


def test_stored_tables_are_read_from_uris(spark, tmp_dir):
    write_table(spark.range(3), f"file:{tmp_dir}/t")
    assert read_table(spark, f"file:{tmp_dir}/t").count() == 3

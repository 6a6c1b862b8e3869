"""Raw readers, file listings, archives, safe table writes, ingestion,
publishing, refresh and warehouse copies, on small files the tests write."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from silverbeam.sinks.tables import current_location, write_table
from silverbeam.sources.files import file_manifest, list_files, read_matching, read_raw
from silverbeam.sources.tables import read_table


def _write(path, data: bytes | str, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data if isinstance(data, bytes) else data.encode(encoding))


# ---------------------------------------------------------------- safe writes


def test_write_table_replaces_schema_and_survives_failure(spark, tmp_dir):
    path = os.path.join(tmp_dir, "a", "b", "t")
    write_table(spark.range(3).withColumn("x", F.lit("old")), path)
    new = spark.createDataFrame([(1, 2.5), (2, 3.5)], "k int, v double")
    write_table(new, path)
    back = read_table(spark, path)
    assert back.schema.simpleString() == "struct<k:int,v:double>"
    assert sorted(tuple(r) for r in back.collect()) == [(1, 2.5), (2, 3.5)]

    failing = spark.range(0, 1000, 1, 8).select(
        F.when(F.col("id") == 777, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("k")
    )
    with pytest.raises(Exception):
        write_table(failing, path)
    assert sorted(tuple(r) for r in read_table(spark, path).collect()) == [(1, 2.5), (2, 3.5)]


def test_write_table_from_its_own_contents(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    write_table(spark.range(10), path)
    write_table(read_table(spark, path).withColumn("id", F.col("id") * 2), path)
    assert sorted(r.id for r in read_table(spark, path).collect()) == list(range(0, 20, 2))
    assert os.path.basename(current_location(path)).startswith("_slot-")


# ---------------------------------------------------------------- raw readers


def test_csv_inference_types(spark, tmp_dir):
    p = os.path.join(tmp_dir, "types.csv")
    _write(p, "a,b,c,d,e,f,g,h\n1,3000000000,1.5,true,2020-01-02,2020-01-02 03:04:05,00501,\n")
    df = read_raw(spark, p, "csv")
    types = [f.dataType.simpleString() for f in df.schema.fields]
    assert types == ["int", "bigint", "double", "boolean", "date", "timestamp", "int", "string"]
    assert df.first().g == 501


def test_csv_quoted_newlines_and_encoding_options(spark, tmp_dir):
    p = os.path.join(tmp_dir, "q.csv")
    _write(p, 'id,txt\n1,"line one\nline ""two"""\n2,plain\n')
    assert read_raw(spark, p, "csv").count() == 3
    fixed = read_raw(spark, p, "csv", options={"multiLine": "true", "escape": '"'})
    assert sorted((r.id, r.txt) for r in fixed.collect()) == [(1, 'line one\nline "two"'), (2, "plain")]
    lat = os.path.join(tmp_dir, "lat.csv")
    _write(lat, "city\nBogotá\n", encoding="latin-1")
    assert read_raw(spark, lat, "csv").first().city != "Bogotá"
    assert read_raw(spark, lat, "csv", options={"encoding": "ISO-8859-1"}).first().city == "Bogotá"


def test_json_nested_and_corrupt(spark, tmp_dir):
    p = os.path.join(tmp_dir, "e.json")
    # Made-up event lines; the third is deliberately broken.
    _write(p, '{"b": 1, "a": {"y": "t", "x": 2}}\n{"b": 2, "c": [1, 2]}\n{"b": 3,\n\n')
    df = read_raw(spark, p, "json")
    assert df.columns == ["_corrupt_record", "a", "b", "c"]
    assert df.schema["b"].dataType.simpleString() == "bigint"
    rows = df.collect()
    assert len(rows) == 3
    assert sum(1 for r in rows if r._corrupt_record is not None) == 1


def test_json_keeps_one_row_per_line(spark, tmp_dir):
    p = os.path.join(tmp_dir, "odd.json")
    # Made-up lines: an array, a number, and fields that differ only in case.
    _write(p, '[{"a": 1}, {"a": 2}]\n7\n{"photo": 1, "Photo": "x"}\n  \n')
    rows = {r._corrupt_record: r for r in read_raw(spark, p, "json").collect()}
    assert set(rows) == {'[{"a": 1}, {"a": 2}]', "7", None}
    assert sorted(str(v) for v in rows[None] if v is not None) == ["1", "x"]
    write_table(read_raw(spark, p, "json"), os.path.join(tmp_dir, "t"))


def test_json_of_broken_lines_only(spark, tmp_dir):
    p = os.path.join(tmp_dir, "broken.json")
    _write(p, "nothing here\n{also broken\n")
    df = read_raw(spark, p, "json")
    assert df.columns == ["_corrupt_record"]
    assert sorted(r[0] for r in df.collect()) == ["nothing here", "{also broken"]


def test_unknown_format_is_rejected_before_reading(spark, tmp_dir):
    with pytest.raises(ValueError):
        read_raw(spark, os.path.join(tmp_dir, "nothing-here"), "xml")


def test_read_matching_keeps_only_part_files(spark, tmp_dir):
    root = os.path.join(tmp_dir, "data")
    spark.range(5).coalesce(1).write.parquet(os.path.join(tmp_dir, "s0"))
    spark.range(5, 10).coalesce(1).write.parquet(os.path.join(tmp_dir, "s1"))
    spark.range(100, 105).coalesce(1).write.parquet(os.path.join(tmp_dir, "s2"))
    spark.range(200, 205).coalesce(1).write.parquet(os.path.join(tmp_dir, "s3"))

    def move(src, dst):
        f = [x for x in os.listdir(os.path.join(tmp_dir, src)) if x.endswith(".parquet")][0]
        os.makedirs(os.path.dirname(dst), exist_ok=True)
        os.replace(os.path.join(tmp_dir, src, f), dst)

    move("s0", os.path.join(root, "part-0.parquet"))
    move("s1", os.path.join(root, "sub", "part-9.parquet"))
    move("s2", os.path.join(root, "other.parquet"))
    move("s3", os.path.join(root, "_log", "part-8.parquet"))
    got = sorted(r.id for r in read_matching(spark, root, ".*[/]part-[^/]*[.]parquet").collect())
    assert got == list(range(10))


def test_manifest_names_tables_and_skips_empty_and_hidden(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "raw")
    _write(os.path.join(folder, "a.b.csv"), "x\n1\n")
    _write(os.path.join(folder, "noext"), "x\n1\n")
    _write(os.path.join(folder, "empty.csv"), "")
    _write(os.path.join(folder, ".hidden.csv"), "x\n1\n")
    m = file_manifest(list_files(spark, folder))
    assert sorted((r.base_name, r.table_name) for r in m.collect()) == [("a.b.csv", "a"), ("noext", "noext")]


# ---------------------------------------------------------------- archives


def _zip(entries: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in entries.items():
            zf.writestr(name, data)
    return buf.getvalue()


# ---------------------------------------------------------------- ingestion


# ---------------------------------------------------------------- publishing


def _raw_members(spark, folder, rows):
    df = spark.createDataFrame(rows, "member_id bigint, country string, state string, city string, joined timestamp_ntz")
    staging = os.path.join(folder, "_tmp")
    df.coalesce(1).write.mode("overwrite").option("header", "true").option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss"
    ).csv(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".csv")][0]
    os.replace(os.path.join(staging, part), os.path.join(folder, "members.csv"))


def test_control_files_through_hadoop_file_system(spark, tmp_dir):
    from silverbeam.sinks.storage import read_text_hadoop, replace_text_hadoop

    uri = f"file://{tmp_dir}/t/_current"
    assert read_text_hadoop(uri) is None
    replace_text_hadoop(uri, "_slot-1\n")
    replace_text_hadoop(uri, "_slot-2\nbatch=3\n")
    assert read_text_hadoop(uri) == "_slot-2\nbatch=3\n"
    assert [f for f in os.listdir(os.path.join(tmp_dir, "t")) if not f.startswith(".")] == ["_current"]

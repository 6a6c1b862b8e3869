"""Loading deliveries whose columns and types changed, from folders the tests write."""

from __future__ import annotations

import os

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from silverbeam.plans.deliveries import load_deliveries
from silverbeam.sources.tables import read_table

SCHEMA = StructType(
    [StructField("year", IntegerType()), StructField("id", LongType()), StructField("name", StringType()), StructField("size", IntegerType())]
)


def rows_of(spark, path):
    return sorted(map(str, (tuple(r) for r in read_table(spark, path).collect())))


def test_changed_columns_and_types_lose_nothing(spark, tmp_dir):
    root, table = f"{tmp_dir}/in", f"{tmp_dir}/table"
    spark.createDataFrame([(1, ""), (1, ""), (2, None)], "id int, name string").write.parquet(f"{root}/year=2014")
    late = spark.createDataFrame([("x", "7", 3.0, True)], "name string, id string, size double, extra boolean")
    late.repartition(2).write.parquet(f"{root}/year=2020/deeper/still")
    spark.createDataFrame([(9, "n", 1)], "id long, name string, size int").write.parquet(f"{root}/year=__HIVE_DEFAULT_PARTITION__")
    report = {r.delivery: tuple(r)[1:] for r in load_deliveries(spark, root, table, SCHEMA).collect()}
    assert report == {
        "year=2014": (3, ["size"], [], ["id"], True, None),
        "year=2020": (1, [], ["extra"], ["id", "size"], True, None),
        "year=__HIVE_DEFAULT_PARTITION__": (1, [], [], [], True, None),
    }
    expected = [
        (2014, 1, "", None, None), (2014, 1, "", None, None), (2014, 2, None, None, None), (2020, 7, "x", 3, True), (None, 9, "n", 1, None)
    ]
    assert rows_of(spark, table) == sorted(map(str, expected))
    load_deliveries(spark, root, table, SCHEMA)
    assert rows_of(spark, table) == sorted(map(str, expected))


def test_values_that_do_not_fit_keep_the_earlier_table(spark, tmp_dir):
    root, table = f"{tmp_dir}/in", f"{tmp_dir}/table"
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(f"{root}/year=2014")
    load_deliveries(spark, root, table, SCHEMA)
    before = rows_of(spark, table)
    for n, frame in enumerate([
        spark.createDataFrame([("12 or so",)], "id string"), spark.createDataFrame([(1.5,)], "size double"),
        spark.createDataFrame([(1 << 40,)], "size long"),
    ]):
        bad = f"{tmp_dir}/bad{n}"
        frame.write.parquet(f"{bad}/year=2015")
        report = load_deliveries(spark, bad, table, SCHEMA).collect()
        assert [r.ok for r in report] == [False] and " cannot be " in report[0].error
        assert rows_of(spark, table) == before


def test_what_cannot_be_loaded_is_reported(spark, tmp_dir):
    root, table = f"{tmp_dir}/in", f"{tmp_dir}/table"
    spark.createDataFrame([(1, "a")], "id int, name string").write.parquet(f"{root}/year=2014")
    os.makedirs(f"{root}/year=2015")
    for name in ("year=2015/part-0.parquet", "loose.parquet"):
        with open(f"{root}/{name}", "w") as file:
            file.write("no table, as the test wants it")
    os.makedirs(f"{root}/other")
    report = {r.delivery: r.ok for r in load_deliveries(spark, root, table, SCHEMA).collect()}
    assert report == {"loose.parquet": False, "other": False, "year=2014": True, "year=2015": False}
    assert not os.path.exists(table)


def test_comma_separated_deliveries(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/in/year=2014/north")
    with open(f"{tmp_dir}/in/year=2014/north/part-0.csv", "w") as file:
        file.write("size,id\n5,1\n,2\n")
    report = load_deliveries(spark, f"{tmp_dir}/in", f"{tmp_dir}/table", SCHEMA, format="csv").first()
    assert report.ok and report.row_count == 2 and report.missing == ["name"]
    assert rows_of(spark, f"{tmp_dir}/table") == ["(2014, 1, None, 5)", "(2014, 2, None, None)"]

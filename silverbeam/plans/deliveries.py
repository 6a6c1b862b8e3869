"""Loading all deliveries of one table whose columns and types changed over time.

Each delivery lies in a folder named ``column=value``, with its files at any
depth. It is read with its own columns and fitted to the declared ones: columns
it lacks are NULL, others are converted without loss, and columns nobody declared
are kept as they come. Only if every delivery fits is the bronze table replaced.
"""

from __future__ import annotations

import uuid
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructType

from silverbeam.sinks.tables import write_table
from silverbeam.sources.files import read_raw
from silverbeam.workspace import hadoop_path

REPORT = (
    "delivery string, row_count bigint, missing array<string>, added array<string>, retyped array<string>, ok boolean, error string"
)
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def fitted(name: str, found: DataType, wanted: DataType) -> Column:
    """Column ``name`` as ``wanted``; a value that has no equal there stops the job."""
    value = F.col(f"`{name}`")
    if found == wanted:
        return value
    made = value.try_cast(wanted)
    same = made.try_cast(found).eqNullSafe(value) if isinstance(found, NumericType) else made.isNotNull()
    message = F.concat(F.lit(f"{name} cannot be {wanted.simpleString()}: "), value.cast("string"))
    return F.when(value.isNull() | same, made).otherwise(F.raise_error(message).cast(wanted))


def read_delivery(spark: SparkSession, path: str, format: str, options: dict[str, str] | None) -> DataFrame:
    """The rows of one delivery with its own columns: comma-separated text, JSON lines, or a format with a schema."""
    if format in ("csv", "json"):
        return read_raw(spark, path, format, options=options)
    return spark.read.format(format).options(recursiveFileLookup="true", mergeSchema="true", **(options or {})).load(path)


def load_deliveries(
    spark: SparkSession,
    root: str,
    table_path: str,
    schema: StructType,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Replace the table at ``table_path`` with all deliveries below ``root``; report on each.

    ``schema`` declares the columns and types of the table, the one in the
    folders' names included. The report has one row per delivery: its rows, the
    declared columns it lacks (``missing``), those it has besides (``added``) and
    those of another type (``retyped``). Files outside of a delivery's folder,
    folders that cannot be read and values that do not fit are reported with
    ``ok`` false and an ``error``. The earlier table then stays as it was.
    """
    path, store = hadoop_path(spark, root)
    tables, report, counts = [], [], []
    for entry in sorted(store.listStatus(path), key=lambda e: e.getPath().getName()):
        name = entry.getPath().getName()
        column, given, value = name.partition("=")
        if name[0] in "._":
            continue
        try:
            if not entry.isDirectory() or not given or column not in schema.fieldNames():
                raise ValueError("not a folder named after a declared column and its value")
            rows = read_delivery(spark, entry.getPath().toString(), format, options)
        except Exception as error:
            report.append((name, None, None, None, None, False, str(error).splitlines()[0]))
            continue
        found = {f.name: f.dataType for f in rows.schema if f.name != column}
        wanted = {f.name: f.dataType for f in schema if f.name != column}
        known = F.lit(None if value == NO_VALUE else unquote(value)).cast(schema[column].dataType).alias(column)
        columns = [fitted(c, found[c], t).alias(c) if c in found else F.lit(None).cast(t).alias(c) for c, t in wanted.items()]
        added = [c for c in found if c not in wanted]
        counts.append(Observation(f"delivery_{uuid.uuid4().hex}"))
        rows = rows.select(known, *columns, *[F.col(f"`{c}`") for c in added])
        tables.append(rows.observe(counts[-1], F.count(F.lit(1)).alias("rows")))
        retyped = [c for c in found if c in wanted and found[c] != wanted[c]]
        report.append([name, None, [c for c in wanted if c not in found], added, retyped, True, None])
    if all(row[5] for row in report) and tables:
        whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
        try:
            write_table(whole, table_path, table_format)
            for row, count in zip(report, counts):
                row[1] = count.get["rows"]
        except Exception as error:
            # The message names the column and the value; any delivery may hold it.
            reason = next((line for line in str(error).splitlines() if " cannot be " in line), str(error).splitlines()[0])
            report = [(*row[:5], False, reason) for row in report]
    return spark.createDataFrame([tuple(row) for row in report], REPORT)

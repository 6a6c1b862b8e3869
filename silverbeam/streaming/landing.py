"""Loading comma-separated files as they land, one bronze table per table name.

One file stream per table name lists the files whose base name is the table
name or starts with ``<name>.``, in order of modification time. Spark's file
source remembers every file it has taken in its checkpoint, so after a restart
no file is loaded twice and none is missed. Each file of a micro-batch is then
read with the table's declared schema, its columns matched by the names in its
own header. A micro-batch is written to a folder of its own,
``<bronze>/<table>/batch=<id>``, with overwrite, so one replayed after a failure
replaces its own earlier output instead of appending twice. The bronze table is
the union of its batch folders (a partitioned Parquet table). The names of the
files loaded are kept the same way below ``<bronze>/_files``, since a file may
hold a header and no records. Empty files are skipped, as are names starting
with ``.`` or ``_``, which Spark's file source never reports.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from silverbeam.sinks.storage import hadoop_path
from silverbeam.sources.files import DEFAULT_OPTIONS

# CSV with a header and standard quoting (doubled quotes, quoted line breaks).
LANDING_CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"'}
LISTING = "path string, modificationTime timestamp, length long, content binary"


def name_glob(table: str) -> str:
    """File-name glob for the files of ``table``: ``table`` or ``table.*``."""
    return "{" + f"{table},{table}.*" + "}"


def declared_schemas(
    spark: SparkSession, source: str, tables: list[str], options: Mapping[str, str] = LANDING_CSV_OPTIONS
) -> dict[str, StructType]:
    """Infer one schema per table from the files present now; it is then fixed."""
    schemas = {}
    for table in tables:
        reader = spark.read.format("csv").options(**DEFAULT_OPTIONS["csv"]).options(**options)
        schemas[table] = reader.option("pathGlobFilter", name_glob(table)).load(source).schema
    return schemas


def read_by_header(spark: SparkSession, path: str, schema: StructType, options: Mapping[str, str]) -> DataFrame:
    """The columns of ``schema`` from one file, whatever their order in it; those it lacks are NULL."""
    reader = spark.read.options(**options)
    declared = {field.name: field.dataType for field in schema}
    header = reader.csv(path).columns
    found = reader.schema(StructType([StructField(c, declared.get(c, StringType())) for c in header])).csv(path)
    return found.select(
        *[F.col(f"`{c}`") if c in header else F.lit(None).cast(kind).alias(c) for c, kind in declared.items()],
        F.lit(path).alias("source_file"),
    )


def start_landing_streams(
    spark: SparkSession,
    source: str,
    bronze_root: str,
    checkpoint_root: str,
    schemas: Mapping[str, StructType],
    options: Mapping[str, str] = LANDING_CSV_OPTIONS,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start one file stream per table; ``source`` is a folder or folder glob."""
    queries = []
    for table, schema in schemas.items():
        stream = (
            spark.readStream.format("binaryFile")
            .schema(LISTING)
            .option("pathGlobFilter", name_glob(table))
            .option("maxFilesPerTrigger", str(files_per_batch))
            .load(source)
            .where("length > 0")
            .select("path")
        )

        def each_batch(batch: DataFrame, batch_id: int, table=table, schema=schema) -> None:
            # At most files_per_batch names.
            paths = [row.path for row in batch.collect()]
            if paths:
                records = [read_by_header(batch.sparkSession, path, schema, options) for path in paths]
                target = os.path.join(bronze_root, table, f"batch={batch_id}")
                reduce(DataFrame.unionByName, records).write.mode("overwrite").parquet(target)
                batch.write.mode("overwrite").parquet(os.path.join(bronze_root, "_files", table, f"batch={batch_id}"))

        writer = stream.writeStream.foreachBatch(each_batch).option(
            "checkpointLocation", os.path.join(checkpoint_root, table)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def landing_summary(spark: SparkSession, bronze_root: str, tables: list[str]) -> DataFrame:
    """(table_name, files, row_count) over the bronze tables loaded so far."""
    parts = []
    for table in tables:
        path, store = hadoop_path(spark, os.path.join(bronze_root, table))
        if not store.exists(path):
            continue
        files = spark.read.parquet(os.path.join(bronze_root, "_files", table)).agg(F.countDistinct("path").alias("files"))
        rows = spark.read.parquet(os.path.join(bronze_root, table)).agg(F.count(F.lit(1)).alias("row_count"))
        # Both sides are totals of one row.
        parts.append(files.join(rows, F.lit(True)).select(F.lit(table).alias("table_name"), "files", "row_count"))
    return reduce(DataFrame.unionByName, parts)

"""Reading raw folders: CSV and JSON-lines files, file listings, and Parquet
files selected by a path pattern."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from silverbeam.sinks.storage import open_store
from silverbeam.workspace import hadoop_path, scratch_folder

FORMATS = ("csv", "json")

# Reader defaults per format: a header row and inferred types for CSV (no
# multi-line records, no escape or encoding change unless the caller asks);
# one object per line for JSON, with malformed lines kept as corrupt records.
CORRUPT = "_corrupt_record"
DEFAULT_OPTIONS = {
    "csv": {"header": "true", "inferSchema": "true", "sep": ","},
    "json": {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT},
}
# Options under which a JSON record is not simply a line of UTF-8 text.
WHOLE_FILE_JSON = {"multiline", "encoding", "charset", "linesep", "mode", "columnnameofcorruptrecord"}


def check_format(format: str) -> str:
    """Reject an unknown raw format before anything is read or written."""
    if format not in FORMATS:
        raise ValueError(f"unknown raw format {format!r}; expected one of {FORMATS}")
    return format


def read_raw(
    spark: SparkSession,
    paths: str | Sequence[str],
    format: str = "csv",
    schema: StructType | str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read raw CSV or JSON-lines files as one table.

    Types are inferred unless ``schema`` is given; ``options`` override the
    defaults (e.g. ``multiLine``, ``escape``, ``encoding`` for CSV). Files
    whose names start with ``_`` are read like any other when they are named.
    """
    check_format(format)
    paths = with_visible_names(spark, [paths] if isinstance(paths, str) else list(paths))
    if format == "json" and not WHOLE_FILE_JSON & {name.lower() for name in options or {}}:
        return read_json_lines(spark, paths, schema, options or {})
    opts = dict(DEFAULT_OPTIONS[format])
    if schema is not None:
        opts.pop("inferSchema", None)
    opts.update(layout_options(spark, paths) | (options or {}))
    reader = spark.read.format(format).options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(paths)


def layout_options(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Reader options under which Spark reads all files below ``paths``.

    Spark takes subfolders named ``column=value`` as partitions and their names
    as columns. It passes over other subfolders without a word unless it is told
    to look into them.
    """
    for name in paths:
        path, store = hadoop_path(spark, name)
        if not any(c in name for c in "*?[{") and store.getFileStatus(path).isDirectory():
            folders = [entry.getPath().getName() for entry in store.listStatus(path) if entry.isDirectory()]
            if any("=" not in folder and folder[0] not in "._" for folder in folders):
                return {"recursiveFileLookup": "true"}
    return {}


def distinct_names(schema: StructType) -> StructType:
    """``schema`` with a number added to names that equal an earlier one but for case."""
    taken: set[str] = set()
    fields = []
    for field in schema:
        name, n = field.name, 1
        while name.lower() in taken:
            n += 1
            name = f"{field.name}_{n}"
        taken.add(name.lower())
        fields.append(StructField(name, field.dataType))
    return StructType(fields)


def read_json_lines(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str | None, options: dict[str, str]
) -> DataFrame:
    """One row per non-empty line; lines that are no valid object are kept in ``_corrupt_record``.

    Spark's own reader turns a line that holds an array into several rows, so
    only lines that open an object are parsed.
    """
    lines = spark.read.options(**layout_options(spark, paths)).text(list(paths)).where(F.col("value").rlike(r"\S"))
    partitions = [c for c in lines.columns if c != "value"]
    is_object = F.col("value").rlike(r"^\s*\{")
    options = DEFAULT_OPTIONS["json"] | options
    if schema is None:
        objects = getattr(lines.where(is_object).select("value")._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
        reader = spark.read.options(**options)
        schema = reader._df(reader._jreader.json(objects)).schema
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    schema = StructType([StructField(CORRUPT, StringType()), *(f for f in schema if f.name != CORRUPT)])
    parsed = F.from_json(F.when(is_object, F.col("value")), schema, options).cast(distinct_names(schema))
    rows = lines.select("value", parsed.alias("record"), *partitions).select("value", "record.*", *partitions)
    return rows.withColumn(CORRUPT, F.when(is_object, F.col(CORRUPT)).otherwise(F.col("value"))).drop("value")


def with_visible_names(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """``paths``, with files that Spark would overlook replaced by copies it reads.

    Spark's readers pass over files whose names start with ``_`` even when
    asked for them by name. Such files are copied by tasks, in small pieces,
    to a scratch folder.
    """
    hidden = [p for p in paths if os.path.basename(p).startswith("_") and "=" not in os.path.basename(p)]
    hidden = [p for p in hidden for path, store in [hadoop_path(spark, p)] if store.getFileStatus(path).isFile()]
    if not hidden:
        return list(paths)
    folder = scratch_folder(spark, "visible")
    copies = {p: f"{folder}/{n}{os.path.basename(p)}" for n, p in enumerate(hidden)}

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for source, target in zip(batch["source"], batch["target"]):
                from_store, from_path = open_store(source)
                to_store, to_path = open_store(target)
                with from_store.open_input_stream(from_path, compression=None) as src:
                    with to_store.open_output_stream(to_path, compression=None) as dst:
                        shutil.copyfileobj(src, dst, 1 << 20)
            yield batch[["target"]]

    pairs = spark.createDataFrame(list(copies.items()), "source string, target string")
    pairs.repartition(len(hidden)).mapInPandas(copy, "target string").count()
    return [copies.get(p, p) for p in paths]


def list_files(spark: SparkSession, folder: str, recursive: bool = False, part_folders: bool = False) -> DataFrame:
    """(path, modified, bytes) of all files of ``folder``; contents are not read.

    With ``part_folders`` each folder in it is listed too, as one entry with the
    total size of the data files at any depth: many writers store a table as a
    folder of part files, often in further folders for its partitions. Names
    starting with ``_`` or ``.`` are no data files there, and such folders are
    left out.
    """
    path, store = hadoop_path(spark, folder)
    found = []
    folders = [path]
    while folders:
        for status in store.listStatus(folders.pop()):
            entry = status.getPath()
            size = status.getLen()
            if status.isDirectory():
                if recursive:
                    folders.append(entry)
                if not part_folders or entry.getName()[0] in "._":
                    continue
                size = data_size(store, entry)
            modified = datetime.fromtimestamp(status.getModificationTime() / 1000, timezone.utc)
            found.append((entry.toString(), modified, size))
    return spark.createDataFrame(found, "path string, modified timestamp, bytes long")


def data_size(store, folder) -> int:
    """Total size of the files at any depth of ``folder`` whose names and folders do not start with ``_`` or ``.``."""
    size = 0
    for entry in store.listStatus(folder):
        name = entry.getPath().getName()
        if name[0] not in "._" or (name[0] == "_" and "=" in name):
            size += data_size(store, entry.getPath()) if entry.isDirectory() else entry.getLen()
    return size


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Everything before the last ``/`` (empty when there is none)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def table_name_of(name: Column) -> Column:
    """Table a file loads into: its base name up to the first ``.``, case kept."""
    return F.substring_index(name, ".", 1)


def file_manifest(
    files: DataFrame,
    path_col: str = "path",
    bytes_col: str | None = "bytes",
    content_col: str | None = None,
) -> DataFrame:
    """Files that would be loaded, with folder, base name, table name and size.

    Empty files and base names starting with ``.`` are left out. The size is
    taken from ``bytes_col`` or, for tables of file bodies, from the length of
    ``content_col``.
    """
    path = F.col(path_col)
    size = F.length(F.col(content_col)).cast("bigint") if content_col else F.col(bytes_col).cast("bigint")
    out = files.select(
        path.alias("file_name"),
        folder_of(path).alias("folder"),
        base_name(path).alias("base_name"),
        size.alias("bytes"),
    ).withColumn("table_name", table_name_of(F.col("base_name")))
    return out.where((F.col("bytes") > 0) & ~F.col("base_name").startswith(".")).select(
        "file_name", "folder", "base_name", "table_name", "bytes"
    )


def read_matching(
    spark: SparkSession,
    root: str,
    pattern: str,
    format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Rows of the files below ``root`` whose full path matches ``pattern``.

    The regular expression must match the whole path. Folders whose names
    start with ``_`` or ``.`` are skipped by Spark's listing. The filter is on
    the ``_metadata.file_path`` column, which Spark uses to prune files
    before reading them. Without ``schema`` the columns are those of all files
    that match, whatever else lies below ``root``; a column that some of them
    lack is NULL there.
    """
    matches = F.col("_metadata.file_path").rlike(f"^(?:{pattern})$")
    if schema is None:
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        found = [row.path for row in listing.where(matches).select("path").collect()]
        schema = spark.read.format(format).option("mergeSchema", "true").load(found or root).schema
    df = spark.read.format(format).option("recursiveFileLookup", "true").schema(schema).load(root)
    return df.where(matches).select(*df.columns)

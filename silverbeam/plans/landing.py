"""Jobs over a table of landed raw files (``file_name``, ``modified``, ``body``).

Such a table has the shape Spark's ``binaryFile`` source gives for a folder,
so the same operators serve files on disk and files already captured as rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from silverbeam.sinks.tables import write_table
from silverbeam.sources.archives import expand_archives
from silverbeam.sources.files import file_manifest
from silverbeam.sources.tables import read_named, read_table
from silverbeam.workspace import scratch_folder


def file_manifest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that would load, with folder, base name, table name and size."""
    landing = read_named(spark, tables_dir, "landing_files")
    return file_manifest(landing, path_col="file_name", content_col="body")


def expand_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpack the landed zip archives into their folders below a fresh work folder.

    The report is stored once, so the entries are written exactly once even
    if the result is read several times.
    """
    landing = read_named(spark, tables_dir, "landing_files")
    root = scratch_folder(spark, "unpacked")
    report = expand_archives(landing, dest_root=root, path_col="file_name", content_col="body")
    report_path = f"{root}/_report"
    write_table(report, report_path)
    return read_table(spark, report_path)


# The same result in plain SQL, for cross-checking with another engine.
FILE_MANIFEST_SQL = """
SELECT file_name, folder, base_name, split_part(base_name, '.', 1) AS table_name, bytes
FROM (SELECT file_name,
             regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder,
             string_split(file_name, '/')[-1] AS base_name,
             octet_length(body) AS bytes
      FROM landing_files)
WHERE bytes > 0 AND NOT starts_with(base_name, '.')
"""

"""Reading stored tables by path."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from silverbeam.sinks.storage import hadoop_path
from silverbeam.sinks.tables import current_location


def read_table(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Current contents of the table at ``path`` (see ``sinks.tables``)."""
    if format == "delta":
        return spark.read.format("delta").load(path)
    return spark.read.format(format).load(current_location(path))


def read_named(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a dataset folder holding ``<name>.parquet`` per table,
    or a table folder written by ``write_table`` under that name."""
    candidate = os.path.join(tables_dir, f"{name}.parquet")
    path, store = hadoop_path(spark, candidate)
    return read_table(spark, candidate if store.exists(path) else os.path.join(tables_dir, name))

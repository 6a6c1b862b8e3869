"""Small control files (table pointers, pins) on the storage tables live on.

Local paths and ``file:`` URIs use the local file API. Any other URI
(``hdfs://``, ``s3a://``, ``abfss://`` …) goes through Hadoop's file system
API of the active Spark session, so pointers sit next to the data on shared
storage and every driver sees them. A replacement is written to a hidden
temporary file and renamed over the old one with an overwriting rename
(atomic on local disks and HDFS); on object stores, where renames are
copies, the file is written in place with one request, which is
all-or-nothing there.
"""

from __future__ import annotations

import os
import re
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from silverbeam.workspace import hadoop_path, to_local_path

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*://")


def is_local(path: str) -> bool:
    return path.startswith("file:") or not _SCHEME.match(path)


def open_store(uri: str) -> tuple[FileSystem, str]:
    """The file system of ``uri`` and the path in it, for tasks, which cannot reach Hadoop's API.

    Local paths, ``hdfs://``, ``s3a://``, ``gs://`` and ``abfss://`` work.
    """
    uri = re.sub("^s3[an]://", "s3://", to_local_path(uri))
    return FileSystem.from_uri(uri)


def _hadoop(path: str):
    spark = SparkSession.getActiveSession()
    if spark is None:
        raise RuntimeError(f"a Spark session is needed to reach {path}")
    return spark.sparkContext._jvm, *hadoop_path(spark, path)


def read_text(path: str) -> str | None:
    """Contents of the file at ``path``, or None when it does not exist."""
    if is_local(path):
        try:
            with open(to_local_path(path), encoding="utf-8") as fh:
                return fh.read()
        except (FileNotFoundError, NotADirectoryError):
            return None
    return read_text_hadoop(path)


def read_text_hadoop(path: str) -> str | None:
    """``read_text`` through Hadoop's file system API, for any URI."""
    jvm, hpath, fs = _hadoop(path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines) + ("\n" if lines else "")
    finally:
        stream.close()


# Object stores: a rename is a copy, but a single write is atomic.
OBJECT_STORE_SCHEMES = ("s3", "s3a", "s3n", "gs", "abfs", "abfss", "wasb", "wasbs", "oss", "cos")


def replace_text(path: str, text: str) -> None:
    """Replace the file at ``path`` with ``text`` in one step."""
    if is_local(path):
        folder, name = os.path.split(to_local_path(path))
        os.makedirs(folder, exist_ok=True)
        staged = os.path.join(folder, f".{name}.{uuid.uuid4().hex}")
        with open(staged, "w", encoding="utf-8") as fh:
            fh.write(text)
            fh.flush()
            os.fsync(fh.fileno())
        os.replace(staged, os.path.join(folder, name))
        return
    replace_text_hadoop(path, text)


def replace_text_hadoop(path: str, text: str) -> None:
    """``replace_text`` through Hadoop's file system API, for any URI."""
    jvm, target, fs = _hadoop(path)
    data = bytearray(text.encode("utf-8"))
    if path.split("://", 1)[0].lower() in OBJECT_STORE_SCHEMES:
        out = fs.create(target, True)
        try:
            out.write(data)
        finally:
            out.close()
        return
    folder, name = path.rstrip("/").rsplit("/", 1)
    staged = jvm.org.apache.hadoop.fs.Path(f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(staged, True)
    try:
        out.write(data)
    finally:
        out.close()
    conf = SparkSession.getActiveSession().sparkContext._jsc.hadoopConfiguration()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), conf)
    options = SparkSession.getActiveSession().sparkContext._gateway.new_array(
        jvm.org.apache.hadoop.fs.Options.Rename, 1
    )
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context.rename(staged, target, options)


def make_folder(path: str) -> None:
    """Create ``path`` (and parents) when it is local; remote stores need no folders."""
    if is_local(path):
        os.makedirs(to_local_path(path), exist_ok=True)

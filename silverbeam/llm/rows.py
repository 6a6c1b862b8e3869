"""Run a small Python function over every text of a table, or over every run of sorted rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def free_prefix(docs: DataFrame) -> str:
    """Underscores with which no column of ``docs`` begins, for columns added on the way."""
    prefix = "_"
    while any(name.startswith(prefix) for name in docs.columns):
        prefix += "_"
    return prefix


def map_texts(docs: DataFrame, id_column: str, text_column: str, read: Callable[[str], tuple], columns: str) -> DataFrame:
    """(id column, *columns): ``read`` turns each whole text into a tuple of ``columns``; null counts as empty."""
    names = [c.split()[0] for c in columns.split(", ")]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}
    types = [kinds[c.split()[1]] for c in columns.split(", ")]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [read(text.as_py() or "") for text in batch.column(1)]
            made = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], [id_column, *names])

    source = docs.select(F.col(id_column).cast("long"), F.col(text_column))
    return source.mapInArrow(batches, f"{id_column} long, {columns}")


def map_runs(rows: DataFrame, columns: str, make: Callable[[object, Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """(first column of ``rows``, *columns): ``make`` gets each value of the first column and the rows that have it.

    Rows with one value must follow each other in one partition. They are
    streamed to ``make``, without their first column, and so is what it returns.
    """
    key = rows.schema[0]
    schema = StructType([key, *StructType.fromDDL(columns)])

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        source = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for value, run in groupby(source, key=itemgetter(0)):
            for row in make(value, (row[1:] for row in run)):
                yield value, *row

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = to_arrow_schema(schema)
        held: list[tuple] = []
        size = 0
        for row in made(source):
            held.append(row)
            size += 100 + sum(len(value) for value in row if isinstance(value, str))
            if size > 4 << 20:
                yield _batch(held, kinds)
                held, size = [], 0
        if held:
            yield _batch(held, kinds)

    return rows.mapInArrow(batches, schema)


def _batch(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(zip(*rows), kinds)], schema=kinds)

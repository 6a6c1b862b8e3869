"""Removing passages that stand in several places, found as paths of a de Bruijn graph.

A window is a fixed number of neighbouring words. The windows of a corpus are
the edges of a de Bruijn graph over words. Storing them all would take far more
room than the texts, so neighbouring edges travel as one piece:

1. Each window is named after the least hash among its short runs of words, its
   anchor. Neighbouring windows with one anchor make a piece. Equal windows have
   equal anchors, so anchors that occur once drop out with all their windows.
2. If all pieces of an anchor are equal, the path through them does not branch.
   Joins on pieces tell which of them always follow each other; these grow
   together into long paths. Pieces of branching anchors stay single windows.
3. The source coordinates of every path and window are read again in the
   documents. What has the same words in two places is a repeat.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverbeam.llm.words import span_hashes, text_slices, word_bounds
from silverbeam.workspace import checkpoint_root

WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every run of ``width`` values, where its least value stands (the first of equals)."""
    places, reach = np.arange(len(values)), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = places[:-step], places[step:]
        places = np.where(values[left] <= values[right], left, right)
        reach += step
    return places


def anchored_pieces(offsets: np.ndarray, data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """(text, first word, number of windows, anchor, hash of all words) of the pieces of some texts."""
    rows, starts, ends = word_bounds(offsets, data)
    if len(rows) < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    words = span_hashes(data, starts, ends)
    short = max(window // 4, 1)
    places = np.arange(len(words) - short + 1)
    runs = span_hashes(words, places, places + short)
    at = np.flatnonzero(rows[window - 1:] == rows[:len(rows) - window + 1])
    anchors = least_places(runs, window - short + 1)[at]
    begins = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (at[1:] != at[:-1] + 1))[:len(at)])
    counts = np.diff(np.append(begins, len(at)))
    first = at[begins]
    pieces = span_hashes(words, first, first + counts + window - 1)
    row = rows[first]
    return row, first - np.searchsorted(rows, row), counts, runs[anchors[begins]].view(np.int64), pieces.view(np.int64)


def _pieces(docs: DataFrame, window: int) -> DataFrame:
    names = ["id", "row", "start", "windows", "anchor", "piece"]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            ids, copies = (batch.column(i).to_numpy() for i in (0, 1))
            for first, offsets, data in text_slices(batch.column(2), 2 << 20):
                row, start, windows, anchor, piece = anchored_pieces(offsets, data, window)
                columns = (ids[first + row], copies[first + row], start, windows, anchor, piece)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return docs.select("id", "row", "text").mapInArrow(
        batches, "id long, row long, start long, windows long, anchor long, piece long"
    )


def repeated_paths(docs: DataFrame, window: int) -> DataFrame:
    """(id, row, start, windows, whole): the paths of ``docs`` (id, row, text) that may repeat.

    ``whole`` paths do not branch: each of their copies begins and ends alike.
    The windows of others have to be looked at one by one.
    """
    pieces = _pieces(docs, window)
    anchors = pieces.groupBy("anchor").agg(
        F.count("*").alias("copies"), (F.min("piece") == F.max("piece")).alias("whole")
    ).where("copies > 1")
    shared = pieces.join(anchors, "anchor").drop("anchor").checkpoint()

    text = Window.partitionBy("id", "row").orderBy("start")
    before = F.lag(F.struct("piece", "copies", "whole", (F.col("start") + F.col("windows")).alias("end"))).over(text)
    follows = shared.select("piece", "copies", "whole", "start", before.alias("before")).where(
        "whole AND before.whole AND before.end = start AND before.copies = copies"
    )
    # A piece continues the path before it if all its copies follow copies of one other piece, which has no more of them.
    continuing = follows.groupBy("piece", "copies", F.col("before.piece").alias("previous")).count().where(
        "count = copies"
    ).select("piece", F.lit(True).alias("continues"))
    path = F.count(F.when(F.col("continues").isNull(), 1)).over(text.rowsBetween(Window.unboundedPreceding, 0))
    placed = shared.join(continuing, "piece", "left").select("id", "row", "start", "windows", "whole", path.alias("path"))
    return placed.groupBy("id", "row", "path").agg(
        F.min("start").alias("start"), F.sum("windows").alias("windows"), F.first("whole").alias("whole")
    ).drop("path")


def _read_paths(docs: DataFrame, paths: DataFrame, window: int) -> DataFrame:
    """(id, row, start, windows, words): a digest of the words at each path, for branching ones of each window.

    Keeps all columns of ``docs``, so that Spark can use its shuffled rows again for the cut.
    """
    listed = paths.groupBy("id", "row").agg(F.collect_set(F.struct("start", "windows", "whole")).alias("p"))
    names = ["id", "row", "start", "windows", "words"]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for i in range(batch.num_rows):
                words = WORD.findall((batch.column(2)[i].as_py() or "").encode("utf-8", "surrogatepass"))
                joined = b" ".join(words)
                begins = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
                start, windows, whole = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in (3, 4, 5))
                # Branching paths fall apart into their windows.
                parts = np.where(whole, 1, windows)
                start = np.repeat(start, parts) + np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                windows = np.repeat(np.where(whole, windows, 1), parts)
                spans = zip(begins[start].tolist(), (begins[start + windows + window - 1] - 1).tolist())
                digests = [xxhash.xxh3_128_digest(joined[a:b]) for a, b in spans]
                n = len(start)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, batch.column(0)[i].as_py())), pa.array(np.full(n, batch.column(1)[i].as_py())),
                    pa.array(start), pa.array(windows), pa.array(digests, pa.binary()),
                ], names)

    return docs.join(listed, ["id", "row"]).select("id", "row", "text", "p.start", "p.windows", "p.whole", "unnamed").mapInArrow(
        batches, "id long, row long, start long, windows long, words binary"
    )


def remove_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35) -> DataFrame:
    """(id column, kept, n_words, n_removed) for every row of ``docs``.

    ``kept`` holds the words, joined by one space, that no passage of ``window``
    words covers which also starts anywhere else, in another document or further
    up or down in the same one. All copies of a passage go, the first included.
    Words are compared as they are written, whatever stands between them.

    Null, empty and short texts lose nothing. Repeated rows are copies of each
    other, so they lose every passage. A null id is an id like any other. Other
    columns are not read; an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row"),
        F.col(text_column).alias("text"), F.col(id_column).isNull().alias("unnamed"),
    )
    read = _read_paths(source, repeated_paths(source, window).checkpoint(), window)
    twice = read.groupBy("words").count().where("count > 1").select("words")
    repeats = read.join(twice, "words").groupBy("id", "row").agg(F.collect_set(F.struct("start", "windows")).alias("repeats"))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            kept, sizes, removed = [], [], []
            for i in range(batch.num_rows):
                words = WORD.findall((batch.column(1)[i].as_py() or "").encode("utf-8", "surrogatepass"))
                sizes.append(len(words))
                start, windows = (batch.column(c)[i].values for c in (2, 3))
                if start is not None:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, start.to_numpy(), 1)
                    np.add.at(edges, start.to_numpy() + windows.to_numpy() + window - 1, -1)
                    words = list(compress(words, (np.cumsum(edges) == 0).tolist()))
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                [id_column, "kept", "n_words", "n_removed"],
            )

    return source.join(repeats, ["id", "row"], "left").select(
        F.when(~F.col("unnamed"), F.col("id")).alias(id_column), "text", "repeats.start", "repeats.windows"
    ).mapInArrow(batches, f"{id_column} long, kept binary, n_words long, n_removed long")


def documents_without_passages(spark, tables_dir: str) -> DataFrame:
    """Cut every passage of 35 words that stands in more than one place from all documents."""
    return remove_passages(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )

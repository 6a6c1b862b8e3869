"""Near-duplicate groups by SimHash fingerprints compared bit plane by bit plane.

Each text gets a 64-bit fingerprint: the majority, bit by bit, of the hashes
of its word shingles. Texts whose fingerprints differ in at most ``max_bits``
bits are linked, and linked texts form groups.

Finding the links: a fingerprint is cut into ``max_bits + 2`` blocks, so two
linked fingerprints agree on at least two whole blocks. Distinct fingerprints
meet in a bucket for every pair of blocks. Inside the buckets they are stored
*vertically*: word ``w`` of plane ``b`` holds bit ``b`` of 64 fingerprints. One
exclusive-or then compares a bit with 64 others, carry-save counters made of
three or four such words add up 64 distances at once, and a word of 64 is
abandoned as soon as all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverbeam.llm.rows import free_prefix
from silverbeam.operators.graph import component_labels
from silverbeam.workspace import checkpoint_root

SEED = 42
FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Lower-cases A-Z and leaves every other byte alone.
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Words of 64 fingerprints compared in one go; bounds a task's memory.
CELLS = 1 << 16


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The signed 64-bit SimHash of a text; 0 for a text without words.

    A bit is set when more than half of the shingle hashes (XXH64, repeats
    included) have it. Fewer words than ``shingle`` make one shingle.
    """
    words = text.encode("utf-8", "surrogatepass").translate(LOWER).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int = 4) -> DataFrame:
    """(id, row, fingerprint) of every row; ``row`` is a hash of id and text."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found)], ["id", "row", "fingerprint"])

    row = F.xxhash64(F.col(id_column), F.col(text_column))
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), row.alias("row"))
    return source.mapInArrow(batches, "id long, row long, fingerprint long")


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Planes ``[64, words]``: bit ``l`` of word ``w`` in plane ``b`` is bit ``b`` of fingerprint ``64 w + l``."""
    words = -(-len(fingerprints) // 64)
    padded = np.zeros(words * 64, dtype="<u8")
    padded[: len(fingerprints)] = fingerprints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def close_pairs(fingerprints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits.

    A cell is one fingerprint against one word of 64 others. Its counters
    start so that they overflow exactly at ``radius + 1`` differences.
    """
    n = len(fingerprints)
    planes = bit_planes(fingerprints)
    order = np.arange(n)
    first_word = (order + 1) >> 6
    cells = np.where(ends > order + 1, ((ends - 1) >> 6) - first_word + 1, 0)
    total = np.concatenate([[0], np.cumsum(cells)])
    width = max(1, int(radius).bit_length())
    start = (1 << width) - (radius + 1)
    for low in range(0, int(total[-1]), CELLS):
        cell = np.arange(low, min(low + CELLS, int(total[-1])))
        row = np.searchsorted(total, cell, side="right") - 1
        word = first_word[row] + cell - total[row]
        before = np.clip(row + 1 - 64 * word, 0, 63).astype(np.uint64)
        beyond = np.clip(ends[row] - 64 * word, 1, 64).astype(np.uint64)
        over = ((np.uint64(1) << before) - np.uint64(1)) | ~(FULL >> (np.uint64(64) - beyond))
        own = fingerprints[row]
        counters = [np.full(len(cell), FULL if start >> k & 1 else 0, dtype=np.uint64) for k in range(width)]
        for b in range(0, 64, 2):
            x = planes[b][word] ^ -(own >> np.uint64(b) & np.uint64(1))
            y = planes[b + 1][word] ^ -(own >> np.uint64(b + 1) & np.uint64(1))
            odd = x ^ y
            carry = (x & y) | (counters[0] & odd)
            counters[0] = counters[0] ^ odd
            for k in range(1, width):
                counters[k], carry = counters[k] ^ carry, counters[k] & carry
            over = over | carry
            if b % 8 == 6:
                alive = np.flatnonzero(over != FULL)
                if len(alive) < 0.8 * len(over):
                    row, word, own, over = row[alive], word[alive], own[alive], over[alive]
                    counters = [c[alive] for c in counters]
                if not len(alive):
                    break
        near = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        which, lane = np.nonzero(near)
        if len(which):
            yield row[which], 64 * word[which] + lane


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give both ends of every pair one label, in place: the smallest index of their group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        np.minimum.at(labels, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while not np.array_equal(labels, shorter := labels[labels]):
            labels[:] = shorter


def _block_masks(max_bits: int) -> list[int]:
    """A signed mask for every pair of the ``max_bits + 2`` blocks of a fingerprint."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct: DataFrame, max_bits: int = 4, bucket_rows: int = 1 << 14) -> DataFrame:
    """(src, dst): links that join every two fingerprints within ``max_bits`` bits.

    ``distinct`` holds distinct values in column ``fingerprint``. Not every
    close pair is listed, but every such pair is connected through the links.
    A bucket over ``bucket_rows`` is cut into slices, and every pair of slices
    becomes a bucket of its own, so no task gets more than two slices at once.
    """
    bands = F.explode(F.array(*[
        F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(_block_masks(max_bits))
    ])).alias("bucket")
    keyed = distinct.select("fingerprint", bands).select("fingerprint", "bucket.band", "bucket.key")
    large = keyed.groupBy("band", "key").count().where(F.col("count") > bucket_rows).select(
        "band", "key", F.ceil(F.col("count") / bucket_rows).cast("int").alias("slices")
    )

    def pair_of_slices(other: Column) -> Column:
        return F.least("slice", other) * F.col("slices") + F.greatest("slice", other)

    dealt = keyed.join(large, ["band", "key"], "left").withColumn("slices", F.coalesce("slices", F.lit(1))).withColumn(
        "slice", F.pmod(F.xxhash64("fingerprint"), F.col("slices")).cast("int")
    ).select(
        "band", "key", "fingerprint",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("slices") - 1), pair_of_slices)).alias("part"),
    )
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = dealt.repartition(parts, "band", "key", "part").sortWithinPartitions("band", "key", "part")

    def compare(band: np.ndarray, key: np.ndarray, part: np.ndarray, prints: np.ndarray) -> pa.RecordBatch | None:
        new = np.flatnonzero((np.diff(band) != 0) | (np.diff(key) != 0) | (np.diff(part) != 0)) + 1
        edges = np.concatenate([new, [len(prints)]])
        ends = edges[np.searchsorted(edges, np.arange(len(prints)), side="right")]
        labels = np.arange(len(prints))
        for a, b in close_pairs(prints, ends, max_bits):
            merge_labels(labels, a, b)
        linked = np.flatnonzero(labels != np.arange(len(prints)))
        return pa.RecordBatch.from_arrays(
            [pa.array(prints[linked].view(np.int64)), pa.array(prints[labels[linked]].view(np.int64))], ["src", "dst"]
        )

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 4
        for batch in rows:
            if not batch.num_rows:
                continue
            kept = [np.concatenate([k, c.to_numpy(zero_copy_only=False)]) for k, c in zip(kept, batch.columns)]
            band, key, part, _ = kept
            last = np.flatnonzero((band != band[-1]) | (key != key[-1]) | (part != part[-1]))
            cut = int(last[-1]) + 1 if len(last) else 0
            if cut >= 4096:
                yield compare(*(k[:cut] for k in kept[:3]), kept[3][:cut].view(np.uint64))
                kept = [k[cut:] for k in kept]
        if len(kept[0]):
            yield compare(*kept[:3], kept[3].view(np.uint64))

    return grouped.select("band", "key", "part", "fingerprint").mapInArrow(batches, "src long, dst long")


def _grouped_rows(docs: DataFrame, id_column: str, text_column: str, shingle: int, max_bits: int) -> DataFrame:
    """(id, row, fingerprint, component_id, component): every row with its group."""
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprints(docs, id_column, text_column, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    labels = component_labels(linked_fingerprints(distinct.select("fingerprint"), max_bits)).withColumnRenamed(
        "id", "fingerprint"
    )
    grouped = distinct.join(labels, "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(smallest, "component").drop("first_id"), "fingerprint")


def near_duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """(id column, fingerprint, component_id): one row per document with its group.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. Null and empty texts have fingerprint 0 and are linked like
    any other. Rows that repeat an id are kept as they are; null ids take part
    but never name a group unless it has no other id. An empty table gives an
    empty result. Other columns of ``docs`` are not read.
    """
    rows = _grouped_rows(docs, id_column, text_column, shingle, max_bits)
    return rows.select(F.col("id").alias(id_column), "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 4, max_bits: int = 4
) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates, all columns kept: the one with the smallest id.

    Ids may repeat or be null: a null id counts as the largest, among several
    texts with a group's smallest id one is chosen, and of rows equal in id
    and text one is kept.
    """
    rows = _grouped_rows(docs, id_column, text_column, shingle, max_bits)
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("row"))
    row, kept = (free_prefix(docs) + name for name in ("row", "first"))
    first = rows.groupBy("component").agg(F.min(order)["row"].alias(kept)).select(kept)
    keyed = docs.withColumn(row, F.xxhash64(F.col(id_column), F.col(text_column)))
    return keyed.join(first, F.col(row) == F.col(kept), "left_semi").dropDuplicates([row]).drop(row)


def simhash_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Group all documents whose SimHash fingerprints lie within four bits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

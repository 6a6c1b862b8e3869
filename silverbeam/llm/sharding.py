"""Equal-sized shards by histogram sort.

A sort across many machines needs splitters: keys that cut the rows into
ranges of equal size. Instead of guessing them from a sample, the bytes below
many candidate keys are counted exactly, the candidates are moved closer to
the keys that are sought, and this repeats until every splitter meets the
tolerance. Only then do the rows move, once, each to its final range.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from silverbeam.llm.rows import free_prefix
from silverbeam.workspace import checkpoint_root

#: Splitters are (key, share): of the rows with just that key, this share stays below.
Splitter = tuple[int, float]


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus one; a null text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def long_array(values: list[int]) -> Column:
    """A constant array of longs."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def position(bounds: Column, value: Column, n: int) -> Column:
    """How many of the ``n`` ascending ``bounds`` are at most ``value``, by binary search."""
    steps = [1 << k for k in reversed(range(n.bit_length()))]
    if not steps:
        return F.lit(0)
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda at, step: F.when(
            (at + step <= n) & (F.get(bounds, at + step - 1) <= value), at + step
        ).otherwise(at),
    )


def find_splitters(sizes: DataFrame, targets: list[float], slack: float = 0.0, probes: int = 4096) -> list[Splitter]:
    """For every target a splitter of ``sizes`` (key long, size long) with so many bytes below it.

    Every pass counts the exact bytes below up to ``probes`` candidate keys
    and keeps, for each splitter, the two nearest around its target. A
    splitter is done when the bytes below it are within ``slack`` of its
    target, or when a single key is left between the two; that key is then
    divided: ``share`` says which part of its rows stays below.
    """
    least, most, total = sizes.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    spans = [(least, 0, most + 1, total) for _ in targets]  # key, bytes below it; key, bytes below it
    done: dict[int, Splitter] = {}
    while True:
        for i, (low, under, high, over) in enumerate(spans):
            if i in done:
                continue
            if targets[i] - under <= slack:
                done[i] = (low, 0.0)
            elif over - targets[i] <= slack:
                done[i] = (high, 0.0)
            elif high - low == 1:
                done[i] = (low, (targets[i] - under) / (over - under))
        unsure = {(low, high) for i, (low, _, high, _) in enumerate(spans) if i not in done}
        if not unsure:
            return [done[i] for i in range(len(targets))]
        each = max(2, probes // len(unsure))
        keys = sorted({low + (high - low) * j // each for low, high in unsure for j in range(1, each)}
                      | {low + 1 for low, _ in unsure})
        spot = position(long_array(keys), F.col("key"), len(keys))
        found = dict(sizes.groupBy(spot.alias("spot")).agg(F.sum("size")).collect())
        below = list(accumulate(found.get(i, 0) for i in range(len(keys))))
        for i, (low, under, high, over) in enumerate(spans):
            at = bisect_right(below, targets[i])
            if at and keys[at - 1] > low:
                low, under = keys[at - 1], below[at - 1]
            if at < len(keys) and keys[at] < high:
                high, over = keys[at], below[at]
            spans[i] = (low, under, high, over)


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 8,
    key: str | Column = "doc_id",
    text_column: str = "text",
    slices: int = 32,
    tolerance: float = 0.001,
) -> DataFrame:
    """All rows of ``docs`` with ``size``, ``shard`` and ``slot``, sorted by ``key`` across shards.

    Shards hold contiguous ranges of ``key`` (a long; null sorts first) with
    nearly equal bytes; ``slot`` numbers a shard's rows from 0 in key order.
    A shard consists of ``slices`` ranges that are sorted in parallel, so no
    task holds a whole shard. Rows that share a heavy key are divided between
    both sides of a splitter by a hash of their contents; only rows equal in
    every column always stay together. Existing columns named ``size``,
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    kept = [f.name for f in docs.schema if f.name.lower() not in ("size", "shard", "slot")]
    place_name, piece = (free_prefix(docs) + name for name in ("place", "piece"))
    hashed = [f.name for f in docs.schema if f.name in kept and "map<" not in f.dataType.simpleString()]
    place = F.struct(
        F.coalesce((F.col(key) if isinstance(key, str) else key).cast("long"), F.lit(-(1 << 63))).alias("key"),
        (F.shiftrightunsigned(F.xxhash64(*hashed), 11) / F.lit(float(1 << 53))).alias("share"),
    )
    rows = docs.select(*kept, text_bytes(F.col(text_column)).alias("size"), place.alias(place_name))
    sizes = rows.select(F.col(place_name).alias("place"), F.col(place_name)["key"].alias("key"), "size").checkpoint()
    each = (sizes.agg(F.sum("size")).first()[0] or 0) / (shards * slices)
    splitters = find_splitters(sizes, [i * each for i in range(1, shards * slices)], tolerance * each) if each else []
    bounds = F.arrays_zip(
        long_array([k for k, _ in splitters]),
        F.split(F.lit(",".join(repr(s) for _, s in splitters)), ",").cast("array<double>"),
    ).cast("array<struct<key:bigint,share:double>>")
    counts = dict(sizes.groupBy(position(bounds, F.col("place"), len(splitters)).alias("piece")).count().collect())
    before = [0, *accumulate(counts.get(i, 0) for i in range(shards * slices))]
    offsets = long_array([before[i] - before[i - i % slices] for i in range(shards * slices)])
    within = F.row_number().over(Window.partitionBy(piece).orderBy(place_name)) - 1
    return rows.withColumn(piece, position(bounds, F.col(place_name), len(splitters))).select(
        *kept, "size",
        F.floor(F.col(piece) / slices).cast("int").alias("shard"),
        (F.get(offsets, F.col(piece)) + within).alias("slot"),
    )


def balanced_shards(spark, tables_dir: str) -> DataFrame:
    """Put all documents into eight shards of equal bytes, in order of their ids."""
    return shard_by_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )

"""Find benchmark items inside documents by size-partitioned MinHash containment search.

The items are short and the documents may be thousands of times longer, so the
plain resemblance of an item and a document says nothing. Documents are put
into classes by size. In the class of up to ``2**c`` shingles the space of
hashes is cut into ``2**c`` equal bins, and a document's signature keeps the
smallest hash of each bin. However long a document is, each of its shingles
then stays in the signature with a chance of at least 63 %. An item is so short
that its signature is all of its shingles. A document that contains most of an
item of 16 shingles or more misses every one of them with a chance of about
one in a million; shorter items are looked up among all shingles instead.

Documents and items that agree on a hash are candidates. Each candidate is
verified by comparing the word shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverbeam.llm.rows import free_prefix
from silverbeam.workspace import checkpoint_root


def words(text: Column) -> Column:
    """Lower-cased words of a text; none for null."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \\t-\\r]+"), lambda w: w != "")


def shingle_places(tokens: Column, width: int) -> Column:
    """Where the shingles of ``width`` words begin; fewer words make one shingle, no words none."""
    last = F.greatest(F.size(tokens) - width, F.lit(0))
    return F.when(F.size(tokens) > 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def shingle_hashes(tokens: Column, width: int) -> Column:
    return F.transform(
        shingle_places(tokens, width), lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(width)])
    )


def shingle_texts(tokens: Column, width: int) -> Column:
    return F.array_distinct(F.transform(
        shingle_places(tokens, width), lambda i: F.array_join(F.slice(tokens, i + 1, width), " ")
    ))


def bin_shift(ordered: Column) -> Column:
    """How far to shift a hash for its bin, with ``2**c`` bins for up to ``2**c`` hashes."""
    return F.lit(64) - F.greatest(F.ceil(F.log2(F.size(ordered).cast("double"))).cast("int"), F.lit(1))


def smallest_per_bin(ordered: Column, shift: Column) -> Column:
    """The first of ``ordered`` hashes in each bin."""
    return F.filter(
        ordered,
        lambda h, i: (i == 0) | (F.call_function("shiftright", h.bitwiseXOR(F.get(ordered, i - 1)), shift) != 0),
    )


def small(table: DataFrame, rows: int) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``rows`` rows, else as it is."""
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    short_item: int = 16,
    broadcast_rows: int = 200_000,
) -> DataFrame:
    """(id, row_hash, item, containment): documents with at least ``threshold`` of an item's shingles.

    ``row_hash`` identifies the document by id and text, so ids may be null
    or repeat. Null and empty texts contain nothing and are contained in
    nothing. Repeated rows are reported once; items that share an id are
    searched one by one and reported with the best containment. Other columns
    are not read. Empty tables give an empty result.
    """
    checkpoint_root(docs.sparkSession)
    wanted = items.select(F.col(item_column).alias("item_id"), words(F.col(item_text_column)).alias("tokens")).select(
        "item_id", F.xxhash64("item_id", "tokens").alias("item"),
        shingle_texts(F.col("tokens"), width).alias("item_shingles"),
        shingle_hashes(F.col("tokens"), width).alias("item_hashes"),
    ).checkpoint().where(F.size("item_shingles") > 0).dropDuplicates(["item"])
    lookup = wanted.select(
        "item", (F.size("item_shingles") < short_item).alias("short"), F.explode(F.array_distinct("item_hashes")).alias("hash")
    ).checkpoint()

    source = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_hash"),
    )
    hashes = source.select("row_hash", words(F.col("text")).alias("tokens")).select(
        "row_hash", F.sort_array(shingle_hashes(F.col("tokens"), width)).alias("ordered")
    ).withColumn("shift", bin_shift(F.col("ordered")))
    # Outer, since a plain explode is guarded by a pushed filter that would compute the hashes anew for each element.
    signatures = hashes.select("row_hash", F.explode_outer(smallest_per_bin(F.col("ordered"), F.col("shift"))).alias("hash"))
    found = signatures.join(small(lookup.select("item", "hash"), broadcast_rows), "hash").select("row_hash", "item")
    short = lookup.where("short").select("item", "hash")
    if not short.isEmpty():
        every = hashes.select("row_hash", F.explode_outer("ordered").alias("hash"))
        found = found.unionByName(every.join(small(short, broadcast_rows), "hash").select("row_hash", "item"))
    candidates = found.distinct().checkpoint()

    shared = F.size(F.array_intersect("item_shingles", "shingles"))
    return (
        source.join(small(candidates, broadcast_rows), "row_hash")
        .withColumn("tokens", words(F.col("text")))
        .select("id", "row_hash", "item", shingle_texts(F.col("tokens"), width).alias("shingles"))
        .join(small(wanted, 10_000), "item")
        .withColumn("containment", shared / F.size("item_shingles"))
        .where(F.col("containment") >= threshold)
        .groupBy(F.col("id").alias(id_column), "row_hash", F.col("item_id").alias(item_column))
        .agg(F.max("containment").alias("containment"))
    )


def without_contained_items(docs: DataFrame, items: DataFrame, broadcast_rows: int = 200_000, **options) -> DataFrame:
    """The rows of ``docs`` in which no item was found, all columns kept; options as in ``find_contained_items``."""
    found = find_contained_items(docs, items, broadcast_rows=broadcast_rows, **options)
    name = free_prefix(docs) + "leaked"
    leaked = found.select(F.col("row_hash").alias(name)).distinct().checkpoint()
    row = F.xxhash64(F.col(options.get("id_column", "doc_id")), F.col(options.get("text_column", "text")))
    return docs.join(small(leaked, broadcast_rows), row == F.col(name), "left_anti")


def benchmark_leaks(spark, tables_dir: str) -> DataFrame:
    """List every document that contains a benchmark item, with the item and how much of it."""
    found = find_contained_items(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
    return found.select("doc_id", "item_id", "containment")

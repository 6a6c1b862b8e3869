"""Select documents that read like good ones, by importance resampling.

Two generative models of hashed word n-grams are counted: one of the target
(documents labelled as good) and one of the raw corpus, over all documents. A
document's importance weight is the ratio of its probabilities under the two.
Adding Gumbel noise to the logarithms of the weights and keeping the ``k``
largest sums draws ``k`` documents without replacement in proportion to them.

A document counts each of its n-grams once, so a name repeated through one long
text says no more than one that is mentioned. The less clearly the two models
differ on an n-gram, the less it counts: most words are rare, and the many small
accidents of their counts would drown the few words that tell good documents
from bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverbeam.llm.mixing import uniform
from silverbeam.llm.rows import free_prefix
from silverbeam.llm.sharding import find_splitters
from silverbeam.llm.words import BASE, mix, span_hashes, text_slices, word_bounds
from silverbeam.workspace import checkpoint_root

#: Keys are compared as whole numbers of this fraction.
KEY_UNIT = 1e-6
MANY_ECHOES = 4


def ngram_buckets(offsets: np.ndarray, data: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every distinct n-gram of each text.

    The n-grams are the words, the pairs of neighbouring words, and one that
    stands for all pairs of a word and itself, told apart by whether a text has
    1, 2, 4 or 8 of them. Pairs have the upper half of the buckets to
    themselves: there are so many that they would blur the counts of words.
    """
    rows, starts, ends = word_bounds(offsets, data)
    hashes = span_hashes(data, starts, ends)
    after = np.flatnonzero(rows[1:] == rows[:-1]) + 1
    first, second = hashes[after - 1], hashes[after]
    echoes = np.bincount(rows[after[first == second]], minlength=len(offsets) - 1)
    some = np.flatnonzero(echoes)
    many = mix(np.minimum(np.frexp(echoes[some].astype(float))[1], MANY_ECHOES).astype(np.uint64))
    half = np.uint64(buckets // 2)
    places = np.concatenate([rows, some, rows[after]]).astype(np.uint64) * np.uint64(buckets)
    places += np.concatenate([hashes % half, many % half, half + mix(first * np.uint64(BASE) + second) % half])
    found = np.unique(places).astype(np.int64)
    return found // buckets, found % buckets


def ngram_counts(docs: DataFrame, buckets: int) -> DataFrame:
    """(bucket, raw, target): how many rows of ``docs`` (text, good), and how many good ones, have an n-gram.

    Bucket -1 counts the rows themselves.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(buckets + 1, np.int32), np.zeros(buckets + 1, np.int32)
        for batch in batches:
            good = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            raw[-1] += len(good)
            target[-1] += good.sum()
            for first, offsets, data in text_slices(batch.column(0)):
                rows, found = ngram_buckets(offsets, data, buckets)
                np.add.at(raw, found, 1)
                np.add.at(target, found[good[first + rows]], 1)
        some = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(some < buckets, some, -1), pa.int32()), pa.array(raw[some]), pa.array(target[some])], ["bucket", "raw", "target"]
        )

    counted = docs.select("text", "good").mapInArrow(count, "bucket int, raw int, target int")
    return counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))


def log_ratios(counts: DataFrame, prior: float, least_ratio: float, least_deviation: float) -> DataFrame:
    """(bucket, log_ratio): target over raw probability of every n-gram, shrunk towards zero where it is unsure or small.

    ``prior`` is added to the target's count and to the count expected from
    the raw model. Half of the logarithm remains where the two differ by a
    factor of ``least_ratio`` (above one), and half where they differ by
    ``least_deviation`` standard deviations; nearly all remains well above.
    """
    counts = counts.checkpoint()
    rows = counts.where("bucket = -1").first()
    expected = F.col("raw") * F.lit(rows.target / rows.raw if rows else 0.0)
    ratio = F.log((F.col("target") + prior) / (expected + prior))

    def share(size: Column, half: float, power: int) -> Column:
        return F.pow(size, F.lit(power)) / (F.pow(size, F.lit(power)) + float(half) ** power)

    deviation = F.abs(F.col("target") - expected) / F.sqrt(expected + 1)
    shrunk = ratio * share(F.abs(ratio), np.log(least_ratio), 2) * share(deviation, least_deviation, 8)
    return counts.where("bucket >= 0").select("bucket", shrunk.cast("float").alias("log_ratio"))


def importance_sample(
    docs: DataFrame,
    good_ids: DataFrame,
    k: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    buckets: int = 1 << 21,
    prior: float = 0.5,
    least_ratio: float = 1.65,
    least_deviation: float = 2.0,
    target_rows: int = 200_000,
    seed: int = 23,
) -> DataFrame:
    """(id, row_hash, log_weight, kept) of every row of ``docs``.

    ``good_ids`` has the ids of target documents in column ``id_column``; a
    hashed sample of at most ``target_rows`` of them is used. The raw model
    covers all documents. ``k`` is how many to keep; by default the sum of all
    weights, each at most one, so that a document just below one is not lost
    for a trifle. ``row_hash``
    identifies a row by id and text; rows equal in both share their fate, as
    do ties at the threshold. A null or empty text has a weight of one, its
    logarithm zero. Without target documents every weight is one. An empty
    table gives an empty result. Other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    source = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.xxhash64(F.col(id_column), F.col(text_column)).alias("row_hash"),
    )
    good = good_ids.select(F.col(id_column).cast("long").alias("good_id")).dropna().distinct()
    good = good.orderBy(F.xxhash64(F.lit(seed), "good_id")).limit(target_rows)
    marked = source.join(F.broadcast(good), F.col("id") == F.col("good_id"), "left").select(
        "text", F.col("good_id").isNotNull().alias("good")
    )
    found = log_ratios(ngram_counts(marked, buckets), prior, least_ratio, least_deviation).toArrow()
    table = np.zeros(buckets, np.float32)
    table[found["bucket"].to_numpy()] = found["log_ratio"].to_numpy()
    ratios = spark.sparkContext.broadcast(table)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = np.zeros(batch.num_rows)
            for first, offsets, data in text_slices(batch.column(0)):
                rows, found = ngram_buckets(offsets, data, buckets)
                n = len(offsets) - 1
                weights[first:first + n] = np.bincount(rows, ratios.value[found], minlength=n)
            yield pa.RecordBatch.from_arrays([batch.column(1), batch.column(2), pa.array(weights)],
                                             ["id", "row_hash", "log_weight"])

    kind = source.schema["id"].dataType.simpleString()
    noise = -F.log(-F.log((uniform(F.lit(seed), F.col("row_hash")) + 2.0**-54)))
    weighed = source.select("text", "id", "row_hash").mapInArrow(
        weigh, f"id {kind}, row_hash long, log_weight double"
    ).withColumn("key", F.round((F.col("log_weight") + noise) / KEY_UNIT).cast("long")).checkpoint()
    total, likely = weighed.agg(F.count(F.lit(1)), F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()
    k = round(likely or 0) if k is None else min(k, total)
    kept = F.lit(k > 0)
    if 0 < k < total:
        least = find_splitters(weighed.select("key", F.lit(1).alias("size")), [total - k])[0][0]
        kept = F.col("key") >= least
    return weighed.select(F.col("id").alias(id_column), "row_hash", "log_weight", kept.alias("kept"))


def good_labels(labels: DataFrame) -> DataFrame:
    """Ids labelled as of good quality and not toxic."""
    return labels.where("quality = 1 AND toxic = 0").select("doc_id")


def keep_good_documents(docs: DataFrame, good_ids: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that the sample keeps, with all their columns; options as in ``importance_sample``."""
    sample = importance_sample(docs, good_ids, **options)
    name = free_prefix(docs) + "kept"
    kept = sample.where("kept").select(F.col("row_hash").alias(name)).distinct()
    row = F.xxhash64(F.col(options.get("id_column", "doc_id")), F.col(options.get("text_column", "text")))
    return docs.join(kept, row == F.col(name), "left_semi")


def quality_sample(spark, tables_dir: str) -> DataFrame:
    """Draw the documents that read like those labelled good, by importance resampling."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return importance_sample(docs, good_labels(labels)).where("kept").select("doc_id", "log_weight", "kept")

"""From raw documents to training shards, one stage at a time.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. Its
result is stored and read again as the next stage's ``docs``, so a stage that
fails can be repeated without those before it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbeam.llm.decontamination import without_contained_items
from silverbeam.llm.mixing import mix_sources
from silverbeam.llm.quality import good_labels, keep_good_documents
from silverbeam.llm.sharding import shard_by_bytes
from silverbeam.llm.simhash import without_near_duplicates
from silverbeam.workspace import checkpoint_root, scratch_folder


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that read like those labelled as good."""
    return keep_good_documents(docs, good_labels(spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_contained_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents repeated so that small sources gain weight, in shuffled order."""
    return mix_sources(docs).drop("replica")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with the shard and slot they go to, in shuffled order.

    The key is hashed from a row's place in the stored ``docs``, which differs
    between copies of a document, so they spread over all shards. The random
    part of file names is left out: the same mix gives the same order. Rows that
    come from no file are stored first and numbered.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        checkpoint_root(spark)
        return shard_by_bytes(docs.checkpoint(), key=F.xxhash64(F.monotonically_increasing_id()))
    file = F.regexp_replace("_metadata.file_name", "-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", "")
    return shard_by_bytes(docs, key=F.xxhash64(file, "_metadata.row_index"))


STAGES = [
    ("quality classifier", keep_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each returns."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

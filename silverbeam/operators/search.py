"""Full-text search: an index of words, stored as tables, and ranked matches for many queries at once.

Matches are ranked by BM25: a rare word counts more than a common one, and a
word counts more the more often it stands in a text and the shorter the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverbeam.functions.text import nfc
from silverbeam.sinks.tables import write_table
from silverbeam.sources.tables import read_table

#: How soon further occurrences of a word stop counting, and how much a text's length matters (0 to 1).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words_of(text: Column) -> Column:
    """All runs of letters and digits in a text, composed (NFC) and in lower case; null gives no words."""
    return F.regexp_extract_all(F.lower(nfc(F.coalesce(text, F.lit("")))), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def without_tags(text: Column) -> Column:
    """The text with a space in place of every stretch from ``<`` to the next ``>``."""
    return F.regexp_replace(text, "<[^>]*>", " ")


def write_index(texts: DataFrame, path: str) -> None:
    """Store the index of ``texts`` (id, text) under ``path``: ``texts`` (id, length, words) and ``postings``.

    ``postings`` (word, id, occurrences, length) are sorted by word, so a
    search skips most of the files' row groups. Ids must be unique.
    """
    found = texts.select("id", words_of(F.col("text")).alias("words")).withColumn("length", F.size("words"))
    write_table(found.select("id", "length", "words"), f"{path}/texts")
    stored = read_table(texts.sparkSession, f"{path}/texts")
    each = stored.select("id", "length", F.explode("words").alias("word"))
    postings = each.groupBy("word", "id", "length").agg(F.count("*").alias("occurrences"))
    write_table(postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id"), f"{path}/postings")


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query, rank, id, score): the ``k`` best matches in the index for each row of ``queries`` (query, text).

    Only texts that share a word with the query match. Scores are rounded to
    six decimals; ties go to the smaller id.
    """
    asked = queries.select("query", F.explode(words_of(F.col("text"))).alias("word")).distinct()
    postings = read_table(spark, f"{path}/postings").join(asked.select("word").distinct(), "word", "left_semi")
    corpus = read_table(spark, f"{path}/texts").agg(F.count("*").alias("texts"), F.avg("length").alias("mean_length"))
    known = postings.groupBy("word").agg(F.count("*").alias("n")).select(
        "word", "n", *(corpus.select(c).scalar().alias(c) for c in corpus.columns)
    )
    rarity = F.log(1 + (F.col("texts") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    asked = asked.join(known.select("word", rarity.alias("rarity"), "mean_length"), "word")
    f = F.col("occurrences")
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    scores = asked.join(postings, "word").groupBy("query", "id").agg(
        F.round(F.sum(F.col("rarity") * (SATURATION + 1) * f / (f + damping)), 6).alias("score")
    )
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return scores.withColumn("rank", best).where(F.col("rank") <= k).select("query", "rank", "id", "score")

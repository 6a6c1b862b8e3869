"""Pairs of sets (e.g. groups by their members) that overlap.

Emitting every pair of sets that share an element is quadratic in the
number of sets per element; one element found in very many sets (a member of
thousands of groups) would dominate. Both operators here first generate a
reduced set of *candidate* pairs, then count each candidate's intersection
exactly.

* :func:`overlap_pairs` – all pairs sharing at least ``min_shared`` elements,
  exactly. Candidates come from prefix filtering: order elements by global
  frequency (most frequent last); two sets sharing ``t`` elements must share
  one of their first ``|S| - t + 1`` elements, so the ``t - 1`` most frequent
  elements of every set never generate pairs. They are looked up afterwards,
  for the candidates only.
* :func:`minhash_similar_pairs` – pairs whose Jaccard similarity is likely
  above a threshold, from locality-sensitive hashing of MinHash signatures;
  only pairs that collide in some band are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _pairs_by_element(elems: DataFrame) -> DataFrame:
    """(a, b, shared), a < b, of sets sharing elements of ``elems(s, e)``, and how many they share."""
    left = elems.select(F.col("s").alias("a"), "e")
    right = elems.select(F.col("s").alias("b"), "e")
    pairs = left.join(right, "e").where(F.col("a") < F.col("b"))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))


def exact_shared(candidates: DataFrame, elems: DataFrame, sizes: DataFrame) -> DataFrame:
    """(a, b, shared, size_a, size_b) for candidate pairs, counted exactly.

    Each pair is expanded by the elements of its smaller set, which are then
    looked up in the larger one with an equi-join on (set, element).
    """
    sa = sizes.select(F.col("s").alias("a"), F.col("n").alias("size_a"))
    sb = sizes.select(F.col("s").alias("b"), F.col("n").alias("size_b"))
    sized = candidates.join(sa, "a").join(sb, "b")
    small_first = sized.select(
        "a", "b", "size_a", "size_b",
        F.when(F.col("size_a") <= F.col("size_b"), F.col("a")).otherwise(F.col("b")).alias("small"),
        F.when(F.col("size_a") <= F.col("size_b"), F.col("b")).otherwise(F.col("a")).alias("large"),
    )
    expanded = small_first.join(elems.select(F.col("s").alias("small"), "e"), "small")
    hits = expanded.join(elems.select(F.col("s").alias("large"), "e"), ["large", "e"])
    counts = hits.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    return counts.join(sized, ["a", "b"])


def set_elements(df: DataFrame, set_col: str, elem_col: str) -> tuple[DataFrame, DataFrame]:
    """Distinct (s, e) with non-NULL elements, and set sizes (s, n)."""
    elems = (
        df.where(F.col(elem_col).isNotNull())
        .select(F.col(set_col).alias("s"), F.col(elem_col).alias("e"))
        .distinct()
    )
    sizes = elems.groupBy("s").agg(F.count(F.lit(1)).alias("n"))
    return elems, sizes


def overlap_pairs(df: DataFrame, set_col: str, elem_col: str, min_shared: int = 3) -> DataFrame:
    """(a, b, shared, jaccard) for all set pairs a < b sharing >= ``min_shared`` elements."""
    elems, sizes = set_elements(df, set_col, elem_col)
    elems = elems.checkpoint()
    sizes = sizes.checkpoint()
    big = sizes.where(F.col("n") >= min_shared).select("s")
    freq = elems.groupBy("e").agg(F.count(F.lit(1)).alias("freq"))
    ranked = elems.join(big, "s").join(freq, "e")
    # The min_shared - 1 most frequent elements of each set are left out of
    # its prefix; row_number <= k lets Spark cut each set to k rows per task
    # before the shuffle, so a huge set is never ranked in one place.
    w = Window.partitionBy("s").orderBy(F.desc("freq"), F.desc("e"))
    tail = ranked.withColumn("pos", F.row_number().over(w)).where(F.col("pos") < min_shared)
    tail = tail.select("s", "e").checkpoint()
    prefix = ranked.select("s", "e").join(tail, ["s", "e"], "left_anti").checkpoint()
    candidates = _pairs_by_element(prefix).checkpoint()

    def hits(of: str, other: str, elements: DataFrame) -> DataFrame:
        """A row for each left-out element of set ``of`` among ``elements`` of set ``other``."""
        left_out = candidates.select("a", "b").join(tail.withColumnRenamed("s", of), of)
        return left_out.join(elements.withColumnRenamed("s", other), [other, "e"]).select("a", "b", F.lit(1).alias("shared"))

    shared = candidates.unionByName(hits("a", "b", elems)).unionByName(hits("b", "a", prefix))
    counted = shared.groupBy("a", "b").agg(F.sum("shared").alias("shared")).where(F.col("shared") >= min_shared)
    size_a, size_b = (sizes.select(F.col("s").alias(c), F.col("n").alias(f"size_{c}")) for c in "ab")
    return counted.join(size_a, "a").join(size_b, "b").select(
        "a",
        "b",
        "shared",
        (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("jaccard"),
    )


def minhash_similar_pairs(
    df: DataFrame,
    set_col: str,
    elem_col: str,
    threshold: float = 0.5,
    min_size: int = 1,
    bands: int = 80,
    rows_per_band: int = 3,
    seed: int = 7,
) -> DataFrame:
    """(a, b, jaccard) for pairs whose exact Jaccard is at least ``threshold``,
    among the pairs MinHash LSH proposes.

    Signatures are ``bands * rows_per_band`` grouped minimums of seeded
    element hashes (a partial aggregate per task). A pair becomes a candidate
    when all hashes of some band agree; with the defaults a pair of Jaccard
    0.6 is missed with probability below 1e-8. Candidates are then compared
    exactly.
    """
    elems, sizes = set_elements(df, set_col, elem_col)
    if min_size > 1:
        keep = sizes.where(F.col("n") >= min_size).select("s")
        elems = elems.join(keep, "s")
        sizes = sizes.join(keep, "s")
    elems = elems.checkpoint()
    n_hash = bands * rows_per_band
    sig = elems.groupBy("s").agg(
        *[F.min(F.xxhash64(F.lit(seed + i), F.col("e"))).alias(f"h{i}") for i in range(n_hash)]
    )
    band_keys = F.array(
        *[
            F.struct(
                F.lit(b).alias("band"),
                F.xxhash64(*[F.col(f"h{b * rows_per_band + r}") for r in range(rows_per_band)]).alias("key"),
            )
            for b in range(bands)
        ]
    )
    buckets = sig.select("s", F.explode(band_keys).alias("bk")).select(
        "s", F.col("bk.band").alias("band"), F.col("bk.key").alias("key")
    )
    left = buckets.select(F.col("s").alias("a"), "band", "key")
    right = buckets.select(F.col("s").alias("b"), "band", "key")
    candidates = left.join(right, ["band", "key"]).where(F.col("a") < F.col("b")).select("a", "b").distinct()
    counted = exact_shared(candidates, elems, sizes)
    jac = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return counted.select("a", "b", jac.alias("jaccard")).where(F.col("jaccard") >= threshold)

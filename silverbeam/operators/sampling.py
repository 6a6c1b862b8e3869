"""Exact-size random samples per stratum without ranking a stratum in one task.

Every (stratum, item) pair gets a pseudo-random key ``u`` in [0, 1) from a
seeded 64-bit hash, which orders the items of each stratum as a random
permutation fixed by the seed; the sample is the first ``k`` items of that
order. Instead of one window over a whole stratum (a hot stratum would land
in one task), the key range is cut into buckets of about ``bucket_size``
items per stratum: bucket sizes are counted with a grouped aggregate, their
running offsets are computed over the small bucket table, and only buckets
that reach into the first ``k`` items are ranked, each in its own window
partition. The result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def _same(cols: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    cond = None
    for c in cols:
        eq = left[c].eqNullSafe(right[c])
        cond = eq if cond is None else (cond & eq)
    return cond


def sample_per_stratum(
    items: DataFrame,
    strata: Sequence[str],
    item: str,
    size: Callable[[Column], Column],
    seed: int = 42,
    bucket_size: int = 4096,
) -> DataFrame:
    """Draw ``size(n)`` distinct items uniformly without replacement per stratum.

    ``items`` may repeat pairs (they are made distinct first); NULL stratum
    values form their own stratum. ``size`` maps the stratum's item count
    ``n`` (a Column) to the sample size.
    """
    strata = list(strata)
    pairs = items.select(*strata, item).distinct()
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in strata], F.col(item)), F.lit(2**53)) / _TWO_53
    keyed = pairs.withColumn("__u", u)

    stats = keyed.groupBy(*strata).agg(F.count(F.lit(1)).alias("__n"))
    stats = stats.select(
        *strata,
        size(F.col("__n")).cast("bigint").alias("__k"),
        F.ceil(F.col("__n") / F.lit(bucket_size)).cast("bigint").alias("__nb"),
    )
    s = stats.alias("s")
    k = keyed.alias("k")
    bucketed = k.join(s, _same(strata, k, s)).select(
        *[F.col(f"k.{c}").alias(c) for c in strata],
        F.col(f"k.{item}").alias(item),
        "k.__u",
        "s.__k",
        F.floor(F.col("k.__u") * F.col("s.__nb")).cast("bigint").alias("__b"),
    )
    counts = bucketed.groupBy(*strata, "__b", "__k").agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(*strata).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__start", F.coalesce(F.sum("__c").over(w), F.lit(0))).where(
        F.col("__start") < F.col("__k")
    )
    o = offsets.select(*strata, "__b", "__start").alias("o")
    b = bucketed.alias("b")
    cond = _same(strata, b, o) & (F.col("b.__b") == F.col("o.__b"))
    candidates = b.join(o, cond).select(
        *[F.col(f"b.{c}").alias(c) for c in strata],
        F.col(f"b.{item}").alias(item),
        "b.__u",
        "b.__k",
        F.col("b.__b").alias("__b"),
        "o.__start",
    )
    rank_w = Window.partitionBy(*strata, "__b").orderBy("__u", item)
    ranked = candidates.withColumn("__rank", F.col("__start") + F.row_number().over(rank_w))
    return ranked.where(F.col("__rank") <= F.col("__k")).select(*strata, item)

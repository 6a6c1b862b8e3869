"""Cheap approximate summaries of the membership export, and random samples.

All use mergeable aggregates (HyperLogLog++ for distinct counts, Greenwald-
Khanna summaries for quantiles), so they are computed with a partial
aggregate per task and a small merge per group: a city holding a large share
of the rows never has its rows gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbeam.operators.sampling import sample_per_stratum
from silverbeam.sources.tables import read_named

# Relative standard deviation of the distinct-count sketch: 2% (the reports
# promise |error| <= 10% of the true count + 1, five standard deviations).
DISTINCT_RSD = 0.02
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_members_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-NULL members per city (repeats never change it)."""
    members = read_named(spark, tables_dir, "members")
    return members.groupBy("city").agg(
        F.approx_count_distinct("member_id", rsd=DISTINCT_RSD).cast("double").alias("approx_members")
    )


def approx_stay_quantiles_by_city_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days from join to last visit, per city."""
    members = read_named(spark, tables_dir, "members")
    stay = F.expr("timestampdiff(MICROSECOND, joined, visited)") / F.lit(86_400_000_000.0)
    stays = members.where(F.col("joined").isNotNull() & F.col("visited").isNotNull()).select(
        "city", stay.alias("stay_days")
    )
    q = F.percentile_approx("stay_days", [0.5, 0.9], QUANTILE_ACCURACY)
    return stays.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "city", "n", F.col("q")[0].alias("p50_days"), F.col("q")[1].alias("p90_days")
    )


def heavy_hitter_cities(members: DataFrame, share: float = 0.01) -> DataFrame:
    """Cities with at least ``share`` of all rows, with their row counts.

    Counts per city are a partial/final aggregate; the total row count is a
    scalar subquery, so no row is joined against a global value.
    """
    total = members.select(F.count(F.lit(1))).scalar()
    counts = members.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("approx_rows")
    )
    return counts.where(F.col("approx_rows") >= F.lit(share) * total)


def heavy_hitter_cities_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities holding at least one percent of the membership rows, with row counts."""
    return heavy_hitter_cities(read_named(spark, tables_dir, "members"))


def sample_members_by_city_job(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """``ceil(fraction * n)`` random distinct members per city (n distinct members there)."""
    members = read_named(spark, tables_dir, "members").where(F.col("member_id").isNotNull())
    return sample_per_stratum(
        members.select("city", "member_id"),
        ["city"],
        "member_id",
        size=lambda n: F.ceil(n * F.lit(fraction)),
        seed=seed,
    )


# --------------------------------------------------------------------------
# Exact counterparts in plain SQL, for checking the approximations.
# --------------------------------------------------------------------------

EXACT_DISTINCT_MEMBERS_BY_CITY_SQL = """
SELECT city, CAST(count(DISTINCT member_id) AS DOUBLE) AS exact_members FROM members GROUP BY city
"""

HEAVY_HITTER_CITIES_SQL = """
SELECT city, count(*) AS approx_rows FROM members WHERE city IS NOT NULL GROUP BY city
HAVING count(*) >= 0.01 * (SELECT count(*) FROM members)
"""

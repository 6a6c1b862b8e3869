"""Judge URLs by rules, and hosts without a rule by who links to whom.

Trust spreads along links: a host that trusted hosts link to is likely good.
Distrust spreads against them: a host that links to blocked hosts is likely
bad. Both are personalised PageRanks over the graph of hosts, one from the hosts
with allowed pages, one over reversed links from the hosts with blocked pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverbeam.workspace import checkpoint_root

#: A link that can leave its host: with a scheme or beginning with two slashes.
LINK = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^"'\s>/?#]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both are empty for null and where ``://`` is missing."""
    at = F.instr(F.coalesce(url, F.lit("")), "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    return lower_ascii(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (``host/path``) that covers the host or a parent domain and begins the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, prefix = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + prefix)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def personalised_rank(edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """(host, rank): PageRank over ``edges`` (src, dst, share) that restarts at ``seeds`` (host, rank).

    ``share`` is the part of a host's rank that a link passes on. Rank that
    reaches a host without links ends there. The rounds end when none adds more
    than the part ``tolerance`` to the rank of any host. A host reached for the
    first time gains all of its rank, so every host within reach gets some,
    however little its seeds have.
    """
    start = seeds.select("host", (F.col("rank") * (1 - damping)).alias("rank")).checkpoint()
    total = fresh = start
    change = 1.0
    while change > tolerance:
        fresh = fresh.join(edges, F.col("host") == F.col("src")).groupBy(F.col("dst").alias("host")).agg(
            F.sum(F.col("rank") * F.col("share") * damping).alias("rank")
        ).checkpoint()
        both = total.select("host", "rank", F.lit(0.0).alias("added")).unionByName(fresh.withColumn("added", F.col("rank")))
        summed = both.groupBy("host").agg(F.sum("rank").alias("rank"), F.sum("added").alias("added")).checkpoint()
        change = summed.agg(F.max(F.try_divide("added", "rank"))).first()[0] or 0.0
        total = summed.select("host", "rank")
    return total


def shares(links: DataFrame, src: str, dst: str) -> DataFrame:
    """(src, dst, share) with the links of every ``src`` summing to one."""
    sums = links.groupBy(F.col(src).alias("src")).agg(F.sum("n").alias("total"))
    return links.select(F.col(src).alias("src"), F.col(dst).alias("dst"), "n").join(sums, "src").select(
        "src", "dst", (F.col("n") / F.col("total")).alias("share")
    ).checkpoint()


def judge_pages(
    pages: DataFrame, allow: list[str], block: list[str], threshold: float = 0.5,
    id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
) -> DataFrame:
    """(id column, host, path, rule, verdict) for every row of ``pages``.

    A page that a rule covers gets the rule's verdict. Any other is blocked
    if distrust makes up more than ``threshold`` of the trust and distrust of
    its host, and allowed otherwise; so hosts that neither reaches are
    allowed, as are URLs without a host. Every page that a rule covers is a seed
    of the same weight, however many of its kind there are. Null and repeated ids are kept; a
    null page has no links. Other columns are not read.
    """
    checkpoint_root(pages.sparkSession)
    host, path = url_parts(F.col(url_column))
    rules = dict.fromkeys(allow, "allow") | dict.fromkeys(block, "block")
    split = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    ruled = split.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "verdict", F.when(F.col("rule").isin(allow), "allow").when(F.col("rule").isin(block), "block")
    ).checkpoint()
    links = pages.select(host.alias("a"), F.explode_outer(F.regexp_extract_all(F.col(html_column), F.lit(LINK), 1)).alias("b"))
    links = links.withColumn("b", lower_ascii(F.col("b"))).where("a != '' AND b IS NOT NULL AND a != b").groupBy(
        "a", "b"
    ).agg(F.count(F.lit(1)).alias("n")).checkpoint()

    def rank(verdict: str, src: str, dst: str, name: str) -> DataFrame:
        seeds = ruled.where((F.col("verdict") == verdict) & (F.col("host") != "")).groupBy("host").agg(F.count(F.lit(1)).alias("n"))
        seeds = seeds.select("host", F.col("n").cast("double").alias("rank"))
        found = seeds if links.isEmpty() else personalised_rank(shares(links, src, dst), seeds)
        return found.withColumnRenamed("rank", name)

    trust, distrust = rank("allow", "a", "b", "trust"), rank("block", "b", "a", "distrust")
    bad = distrust.join(trust, "host", "left").where(
        F.col("distrust") > threshold * (F.col("distrust") + F.coalesce("trust", F.lit(0.0)))
    ).select("host", F.lit("block").alias("by_links"))
    return ruled.join(bad, "host", "left").select(
        id_column, "host", "path", "rule", F.coalesce("verdict", "by_links", F.lit("allow")).alias("verdict")
    )


def judged_pages(spark, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page, by rule or by its host's place among the links."""
    return judge_pages(
        spark.read.parquet(f"{tables_dir}/pages.parquet"),
        allow=["org/", "com/fr/"], block=["example.org/es/", "example.org/en/1", "com/de/"],
    )

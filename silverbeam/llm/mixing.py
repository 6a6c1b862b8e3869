"""Mix sources to target weights by Poisson replication.

A source that should make up ``w`` of a training run of ``T`` bytes but holds
``b`` bytes has to be repeated ``w T / b`` times on average. Every document
draws its own number of copies from a Poisson distribution with that mean, by
inverting the distribution at a number hashed from the seed and the document.
No document needs to know of any other, and the same seed gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from silverbeam.llm.rows import free_prefix
from silverbeam.llm.sharding import text_bytes
from silverbeam.workspace import checkpoint_root

#: The largest mean drawn at once; larger ones are drawn as a sum, since exp(-mean) would vanish.
LARGEST_MEAN = 500.0


def uniform(*columns: Column) -> Column:
    """A number in [0, 1) that depends only on the given columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / F.lit(float(1 << 53))


def poisson_quantile(mean: Column, at: Column) -> Column:
    """The smallest count whose cumulative Poisson probability exceeds ``at``.

    The search ends ten standard deviations and twenty above the mean, beyond
    which doubles cannot tell the cumulative probability from one.
    """
    first = F.exp(-mean)
    last = F.ceil(mean + 10 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(first.alias("p"), first.alias("below"), F.lit(0).alias("n"))

    def step(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        more = (at >= state["below"]).cast("int")
        return F.struct(p.alias("p"), (state["below"] + p).alias("below"), (state["n"] + more).alias("n"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["n"])


def source_rates(
    docs: DataFrame, source: str, text: str, weights: dict[str | None, float] | None, tempering: float, epochs: float
) -> DataFrame:
    """(source, rate): how often each source is to be repeated on average."""
    mass = docs.groupBy(F.col(source).alias("source")).agg(F.sum(text_bytes(F.col(text))).alias("bytes"))
    if weights is None:
        weight = F.pow("bytes", F.lit(tempering))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    mass = mass.withColumn("weight", weight).checkpoint()
    total, weighed = mass.agg(F.sum("bytes"), F.sum("weight")).first()
    if total is None:
        return mass.select("source", F.lit(0.0).alias("rate"))
    if not weighed:
        raise ValueError("no source of the table has a weight above zero")
    return mass.select("source", (F.col("weight") * F.lit(epochs * total / weighed) / F.col("bytes")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    tempering: float = 0.7,
    epochs: float = 1.0,
    seed: int = 17,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    broadcast_rows: int = 100_000,
) -> DataFrame:
    """The rows of ``docs``, each repeated by its draw, in a globally shuffled order, with ``replica`` from 1.

    ``weights`` gives the wanted share of bytes per source (any positive
    scale; sources left out get none). Without it a source is weighed by its
    bytes to the power ``tempering``, which lifts small sources. ``epochs``
    scales the output against the input. A null source is a source of its
    own. Rows equal in id and text draw the same count. A column already
    named ``replica`` is replaced. An empty table gives an empty result.

    The table of rates has one row per source and is broadcast only up to
    ``broadcast_rows`` rows; beyond that the join is left to the planner.
    """
    checkpoint_root(docs.sparkSession)
    kept = [c for c in docs.columns if c.lower() != "replica"]
    own = free_prefix(docs)
    rates = source_rates(docs, source_column, text_column, weights, tempering, epochs).select(
        F.col("source").alias(own + "source"), F.col("rate").alias(own + "rate")
    )
    if rates.count() <= broadcast_rows:
        rates = F.broadcast(rates)
    document = [F.lit(seed), F.col(id_column), F.col(text_column)]
    draws = F.ceil(F.greatest(F.col(own + "rate") / LARGEST_MEAN, F.lit(1.0))).cast("int")
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col(own + "draws")), F.lit(0),
        lambda n, i: n + poisson_quantile(F.col(own + "rate") / F.col(own + "draws"), uniform(i, F.col(own + "document"))),
    )
    drawn = (
        docs.select(*kept)
        .join(rates, F.col(source_column).eqNullSafe(F.col(own + "source")))
        .withColumns({own + "draws": draws, own + "document": F.xxhash64(*document)})
        .withColumn(own + "copies", copies)
        .where(F.col(own + "copies") > 0)
        .select(*kept, own + "document", F.explode(F.sequence(F.lit(1), F.col(own + "copies"))).alias("replica"))
        .withColumn(own + "order", F.xxhash64(F.col(own + "document"), F.col("replica"), F.spark_partition_id()))
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return drawn.repartition(parts, own + "order").sortWithinPartitions(own + "order").select(*kept, "replica")


def mixed_documents(spark, tables_dir: str) -> DataFrame:
    """Repeat and shuffle all documents so that small sources weigh more than their size."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))

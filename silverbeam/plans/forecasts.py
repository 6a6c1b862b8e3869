"""Forecasting how many members will first join in each city in each month of a coming year.

The history of a city is one array of monthly counts, with zeros for months in
which nobody joined. Everything the model sees of it (recent levels, the same
month in earlier years) is cut from that array, so the work after the counts
needs no windows or joins over months. One linear model serves all cities: most
have too few members for a model of their own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverbeam.operators.cohorts import new_entities
from silverbeam.plans.models import ModelRun, save_model
from silverbeam.sources.tables import read_named
from silverbeam.workspace import checkpoint_root, scratch_folder

#: Calendar years taken from the history; joins dated outside of them are entry errors.
FIRST_YEAR, LAST_YEAR = 2002, 2026
#: Earlier years whose months the model learns from.
TRAINING_YEARS = 5

LEVELS = {"last_quarter": 3, "last_year": 12, "last_two_years": 24, "last_four_years": 48}
FEATURES = [*LEVELS, "same_month", "same_month_before", "seasonal_level"]


def monthly_series(members: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """(city, first, counts): first joins of each city in every month of the given years.

    ``first`` is the place in ``counts`` of the first month with a join. City
    text is taken as stored; rows without a city or join time are left out.
    """
    joins = new_entities(members.where("city IS NOT NULL"), ["city"], month_name="mes").where(F.col("anio").between(first_year, last_year))
    months = joins.select("city", ((F.col("anio") - first_year) * 12 + F.col("mes") - 1).alias("month"), F.col("new_members").cast("double"))
    known = months.groupBy("city").agg(
        F.min("month").alias("first"), F.map_from_entries(F.collect_list(F.struct("month", "new_members"))).alias("known")
    )
    every = F.sequence(F.lit(0), F.lit((last_year - first_year + 1) * 12 - 1))
    return known.select("city", "first", F.transform(every, lambda m: F.coalesce(F.col("known")[m], F.lit(0.0))).alias("counts"))


def _mean(start: Column, length: Column) -> Column:
    """Mean of ``length`` counts from place ``start`` on; 0 for none."""
    total = F.aggregate(F.slice("counts", start + 1, F.greatest(length, F.lit(0))), F.lit(0.0), lambda a, b: a + b)
    return total / F.greatest(length, F.lit(1))


def months_ahead(series: DataFrame, origins: list[int]) -> DataFrame:
    """One row per city, origin and month of the year from there: what is known at the origin, and the ``label``.

    An origin is the place of a January in ``counts``; only counts before it are
    used. The label is NULL where the year has not passed. Cities that begin
    later are left out.
    """
    origin = F.col("origin")
    rows = series.withColumn("origin", F.explode(F.array(*[F.lit(o) for o in origins]))).where("first < origin")
    rows = rows.withColumns({
        name: _mean(origin - F.least(F.lit(n), origin - F.col("first")), F.least(F.lit(n), origin - F.col("first")))
        for name, n in LEVELS.items()
    })
    rows = rows.withColumn("month", F.explode(F.sequence(F.lit(0), F.lit(11))))
    at = [F.coalesce(F.get("counts", origin + F.col("month") - back), F.lit(0.0)) for back in (12, 24)]
    return rows.select(
        "city", "origin", "month", *LEVELS, at[0].alias("same_month"), at[1].alias("same_month_before"),
        F.get("counts", origin + F.col("month")).alias("label"),
    )


def with_season(rows: DataFrame) -> DataFrame:
    """Add ``seasonal_level``: last year's level of the city, shaped as last year's joins of all cities."""
    shares = rows.groupBy("origin", "month").agg(F.sum("same_month").alias("joins"), F.sum("last_year").alias("level"))
    # At most twelve months for each origin.
    shares = shares.select("origin", "month", F.when(F.col("level") > 0, F.col("joins") / F.col("level")).otherwise(1.0).alias("season"))
    return rows.join(F.broadcast(shares), ["origin", "month"]).withColumn("seasonal_level", F.col("last_year") * F.col("season"))


def _fit(rows: DataFrame):
    """A linear model; large cities vary more, so their errors weigh less."""
    weighted = rows.withColumn("weight", 1 / (1 + F.col("last_two_years")))
    linear = LinearRegression(regParam=0.01, elasticNetParam=0.0, weightCol="weight", predictionCol="expected")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), linear]).fit(weighted)


def _expected(model, rows: DataFrame) -> DataFrame:
    """Predictions, never below 0; without a model last year's level."""
    if model is None:
        return rows.withColumn("expected", F.col("last_year"))
    return model.transform(rows).withColumn("expected", F.greatest("expected", F.lit(0.0)))


def new_member_forecast(
    members: DataFrame, model_dir: str, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> ModelRun:
    """Expected first joins of every city in each month of the year after ``last_year``.

    The last twelve months are held out first: a model that knows only what came
    before predicts them, and its mean absolute error is reported beside that of
    repeating the year before (``held_out_mae``, ``repeat_last_year_mae``). The
    forecast comes from a model trained on all months. A history too short to
    train on gives last year's level, and no error without held-out cities.
    """
    checkpoint_root(members.sparkSession)
    end = (last_year - first_year + 1) * 12
    origins = [o for o in range(end - 12 * TRAINING_YEARS - 12, end + 1, 12) if o > 0]
    rows = with_season(months_ahead(monthly_series(members, first_year, last_year).checkpoint(), origins)).checkpoint()

    def model_before(origin: int):
        past = rows.where(F.col("origin") < origin)
        return None if past.isEmpty() else _fit(past)

    held_out = _expected(model_before(end - 12), rows.where(F.col("origin") == end - 12))
    errors = held_out.agg(F.avg(F.abs(F.col("label") - F.col("expected"))), F.avg(F.abs(F.col("label") - F.col("same_month")))).first()
    metrics = {"held_out_mae": errors[0], "repeat_last_year_mae": errors[1]}
    model = model_before(end)
    path = save_model(model, model_dir, metrics) if model is not None else None
    coming = _expected(model, rows.where(F.col("origin") == end))
    forecast = coming.select(
        "city", F.lit(last_year + 1).alias("anio"), (F.col("month") + 1).alias("mes"), F.col("expected").alias("expected_members")
    )
    return ModelRun(forecast, metrics, path)


def new_member_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected first joins per city and month of the coming year."""
    return new_member_forecast(read_named(spark, tables_dir, "members"), scratch_folder(spark, "model-forecast")).predictions

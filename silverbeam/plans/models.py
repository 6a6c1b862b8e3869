"""Learned reports with Spark ML: category prediction, group recommendation,
turnout regression, churn scores and regional hubs.

Every model is trained as a Spark ML pipeline on DataFrames built with the
same operators as the other reports. Hold-out sets are chosen by a seeded
hash of the entity id (stable whatever the partitioning), metrics are
computed with Spark ML evaluators, and each fitted model is saved with its
metrics next to it (``metrics.json``) under the given model folder.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
    RankingEvaluator,
    RegressionEvaluator,
)
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silverbeam.functions.geo import unit_vector_km
from silverbeam.operators.ranking import consecutive_rank
from silverbeam.plans.event_reports import current_events
from silverbeam.sinks.storage import replace_text
from silverbeam.sources.tables import read_named
from silverbeam.workspace import scratch_folder

HOLDOUT_SEED = 17


@dataclass
class ModelRun:
    """Predictions of a trained model, its held-out metrics and where it is saved."""

    predictions: DataFrame
    metrics: dict = field(default_factory=dict)
    model_path: str | None = None


def held_out(*cols: str, seed: int = HOLDOUT_SEED) -> Column:
    """True for about one fifth of the rows, chosen by a hash of ``cols``."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(5)) == 0


def save_model(model, model_dir: str, metrics: dict) -> str:
    path = f"{model_dir.rstrip('/')}/model"
    model.write().overwrite().save(path)
    replace_text(f"{model_dir.rstrip('/')}/metrics.json", json.dumps(metrics, indent=2, sort_keys=True))
    return path


# --------------------------------------------------------------------------
# Group category from name and description text
# --------------------------------------------------------------------------


def group_category_classifier(groups: DataFrame, categories: DataFrame, model_dir: str) -> ModelRun:
    """Predict ``category_id`` for groups whose category is NULL or unknown.

    Text: group name plus description with HTML tags removed, tokenised,
    hashed term frequencies weighted by IDF, multinomial logistic regression.
    Labels are indexed from the labelled groups only, so every prediction is
    a known category.
    """
    known = categories.select("category_id").distinct()
    text = F.concat_ws(
        " ", F.coalesce(F.col("group_name"), F.lit("")),
        F.regexp_replace(F.coalesce(F.col("description"), F.lit("")), r"<[^>]*>", " "),
    )
    docs = groups.select("group_id", "category_id", text.alias("text"))
    labelled = docs.join(known, "category_id", "left_semi").withColumn("category", F.col("category_id").cast("string"))
    unlabelled = docs.join(known, "category_id", "left_anti")

    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="keep")
    pipeline = Pipeline(
        stages=[
            indexer,
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"(?U)\W+"),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features", minDocFreq=1),
            LogisticRegression(maxIter=40, regParam=0.01, family="multinomial"),
        ]
    )
    train = labelled.where(~held_out("group_id"))
    test = labelled.where(held_out("group_id"))
    model = pipeline.fit(train)
    accuracy = None
    if test.limit(1).count() > 0:
        scored = model.transform(test)
        accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    metrics = {"held_out_accuracy": accuracy, "labels": len(model.stages[0].labels)}
    path = save_model(model, model_dir, metrics)
    labels = model.stages[0].labels
    to_category = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    predicted = to_category.transform(model.transform(unlabelled.withColumn("category", F.lit(labels[0]))))
    out = predicted.select("group_id", F.col("predicted").cast("int").alias("predicted_category_id"))
    return ModelRun(out, metrics, path)


def group_category_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted category of every group whose category is missing or unknown."""
    run = group_category_classifier(
        read_named(spark, tables_dir, "community_groups"),
        read_named(spark, tables_dir, "categories"),
        scratch_folder(spark, "model-category"),
    )
    return run.predictions


# --------------------------------------------------------------------------
# Group recommendation from who joins which groups (implicit feedback)
# --------------------------------------------------------------------------

#: Members are put into this many segments of like taste; groups are ranked for each.
SEGMENTS = 64
#: Rankings of up to this many rows are sent whole to every task that looks groups up in them.
BROADCAST_ROWS = 1_000_000


def _rank_groups_by_segment(model, groups: DataFrame, segments: int, depth: int) -> tuple[DataFrame, DataFrame]:
    """(user, segment) and (segment, grank, group_id, score), the latter for the first ``depth`` groups of every segment.

    ``groups`` maps ``group_id`` to the model's ``item``. A segment's score
    for a group is the dot product of the segment's centre and the group's
    factors; a group that the model has not seen scores zero.
    """
    users = model.userFactors.select(F.col("id").alias("user"), array_to_vector("features").alias("taste"))
    clusters = KMeans(k=segments, featuresCol="taste", predictionCol="segment", seed=HOLDOUT_SEED).fit(users)
    centres = F.array(*[F.array(*map(F.lit, map(float, centre))) for centre in clusters.clusterCenters()])
    dot = F.aggregate(F.zip_with("centre", "features", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    scored = (
        # Few bytes become many rows here, so the groups are dealt to all tasks first.
        _dealt(groups.join(model.itemFactors.withColumnRenamed("id", "item"), "item", "left"))
        .select("group_id", "features", F.posexplode(centres).alias("segment", "centre"))
        .select("segment", "group_id", F.coalesce(dot, F.lit(0.0)).alias("score"))
    )
    # Tasks drop what lies below the depth before the segments are gathered.
    best_first = Window.partitionBy("segment").orderBy(F.desc("score"), F.asc("group_id"))
    ranked = scored.withColumn("grank", F.row_number().over(best_first)).where(F.col("grank") <= depth).checkpoint()
    return clusters.transform(users).select("user", "segment"), ranked


def _dealt(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly to as many tasks as run at once, however few bytes it has."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def _recommend(
    model, pairs: DataFrame, people: DataFrame, groups: DataFrame, k: int, segments: int, most_joined: int
) -> DataFrame:
    """The ``k`` groups ranked highest for each member's segment that the member has not joined.

    If a member's i-th best ranked group has rank r, then r - i better groups
    are not joined; so the j-th group not joined has rank j plus the number of
    joined groups for which r - i is below j. As no member has joined more than
    ``most_joined`` groups, ranks beyond ``k + most_joined`` are never needed.
    """
    depth = k + most_joined
    tastes, ranked = _rank_groups_by_segment(model, groups, segments, depth)
    if segments * depth <= BROADCAST_ROWS:
        ranked = F.broadcast(ranked)
    members = people.join(tastes, "user", "left").select("member_id", F.coalesce("segment", F.lit(0)).alias("segment"))
    joined = members.join(pairs, "member_id", "left").join(
        ranked.select("segment", "group_id", "grank"), ["segment", "group_id"], "left"
    )
    place = F.row_number().over(Window.partitionBy("member_id").orderBy(F.asc_nulls_last("grank")))
    free = joined.withColumn("better", F.col("grank") - place).groupBy("member_id", "segment").agg(
        F.array(*[F.count_if(F.col("better") < j) + j for j in range(1, k + 1)]).alias("granks")
    )
    return free.select("member_id", "segment", F.posexplode("granks").alias("at", "grank")).join(
        ranked, ["segment", "grank"]
    ).select("member_id", (F.col("at") + 1).cast("int").alias("rank"), "group_id", "score")


def group_recommendation(members: DataFrame, model_dir: str, k: int = 10, segments: int = SEGMENTS) -> ModelRun:
    """``k`` groups per member that the member has not joined, ranked by an
    implicit-feedback ALS model; held-out precision@k is reported.

    All groups of ``members`` take part, those without a known member too. A
    member has fewer than ``k`` rows only if it has joined all other groups.
    Members are not scored one by one: those of like taste form ``segments``
    segments, each of which ranks all groups. Ids may be any 64-bit integers.
    """
    known = members.where(F.col("member_id").isNotNull())
    pairs = known.where(F.col("group_id").isNotNull()).select("member_id", "group_id").distinct().checkpoint()
    # The model numbers its users and items with 32-bit integers.
    people = consecutive_rank(known.select("member_id").distinct(), [F.asc("member_id")], "user").select(
        "member_id", F.col("user").cast("int")
    ).checkpoint()
    groups = consecutive_rank(members.select("group_id").dropna().distinct(), [F.asc("group_id")], "item").select(
        "group_id", F.col("item").cast("int")
    ).checkpoint()
    als = ALS(
        userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True,
        rank=16, maxIter=10, regParam=0.05, alpha=10.0, coldStartStrategy="drop", seed=HOLDOUT_SEED,
    )
    # Training keeps the number of partitions it is given.
    rated = _dealt(pairs.join(people, "member_id").join(groups, "group_id").withColumn("rating", F.lit(1.0))).checkpoint()
    most_joined = pairs.groupBy("member_id").count().agg(F.max("count")).first()[0] or 0
    test = pairs.where(held_out("member_id", "group_id"))
    test_people = people.join(test, "member_id", "left_semi")
    precision = None
    if not test.isEmpty() and not (train := rated.where(~held_out("member_id", "group_id"))).isEmpty():
        recs = _recommend(als.fit(train), train.select("member_id", "group_id"), test_people, groups, k, segments, most_joined)
        truth = test.groupBy("member_id").agg(F.collect_list(F.col("group_id").cast("double")).alias("label"))
        ranked = recs.groupBy("member_id").agg(F.array_sort(F.collect_list(F.struct("rank", "group_id"))).alias("found"))
        scored = truth.join(ranked, "member_id", "left").select("label", F.coalesce(
            F.transform("found", lambda r: r["group_id"].cast("double")), F.array().cast("array<double>")
        ).alias("prediction"))
        precision = RankingEvaluator(metricName="precisionAtK", k=k).evaluate(scored)
    model = als.fit(rated)
    metrics = {"held_out_precision_at_k": precision, "k": k, "items": groups.count()}
    path = save_model(model, model_dir, metrics)
    return ModelRun(_recommend(model, pairs, people, groups, k, segments, most_joined), metrics, path)


def group_recommendation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten groups per member that the member has not joined, ranked by the model."""
    run = group_recommendation(read_named(spark, tables_dir, "members"), scratch_folder(spark, "model-recommend"))
    return run.predictions


# --------------------------------------------------------------------------
# Yes-RSVP turnout of upcoming events
# --------------------------------------------------------------------------

TURNOUT_FEATURES = [
    "duration_h", "rsvp_limit_f", "has_limit", "fee_amount", "has_fee", "hour", "weekday", "month",
    "offset_h", "desc_len", "online", "group_members", "group_rating", "group_category",
    "venue_rating", "venue_rating_count",
]


def turnout_features(events: DataFrame, groups: DataFrame, venues: DataFrame) -> DataFrame:
    cur = current_events(
        events,
        ["group_id", "venue_id", "event_time", "duration", "utc_offset", "fee", "rsvp_limit",
         "yes_rsvp_count", "status", "updated", "description"],
    )
    g = groups.select(
        "group_id", F.col("members").alias("g_members"), F.col("rating").alias("g_rating"),
        F.col("category_id").alias("g_category"),
    )
    v = venues.select("venue_id", F.col("rating").alias("v_rating"), F.col("rating_count").alias("v_count"))
    joined = cur.join(g, "group_id", "left").join(v, "venue_id", "left")
    return joined.select(
        "event_id", "status", "yes_rsvp_count",
        (F.coalesce(F.col("duration"), F.lit(0)) / 3_600_000.0).alias("duration_h"),
        F.coalesce(F.col("rsvp_limit"), F.lit(0)).cast("double").alias("rsvp_limit_f"),
        F.col("rsvp_limit").isNotNull().cast("double").alias("has_limit"),
        F.coalesce(F.col("fee.amount"), F.lit(0.0)).alias("fee_amount"),
        F.col("fee").isNotNull().cast("double").alias("has_fee"),
        F.hour("event_time").cast("double").alias("hour"),
        F.dayofweek("event_time").cast("double").alias("weekday"),
        F.month("event_time").cast("double").alias("month"),
        (F.coalesce(F.col("utc_offset"), F.lit(0)) / 3_600_000.0).alias("offset_h"),
        F.log1p(F.coalesce(F.length("description"), F.lit(0))).alias("desc_len"),
        F.col("venue_id").isNull().cast("double").alias("online"),
        F.log1p(F.coalesce(F.col("g_members"), F.lit(0)).cast("double")).alias("group_members"),
        F.coalesce(F.col("g_rating"), F.lit(0.0)).alias("group_rating"),
        F.coalesce(F.col("g_category"), F.lit(-1)).cast("double").alias("group_category"),
        F.coalesce(F.col("v_rating"), F.lit(0.0)).alias("venue_rating"),
        F.coalesce(F.col("v_count"), F.lit(0)).cast("double").alias("venue_rating_count"),
    )


def event_turnout_regression(events: DataFrame, groups: DataFrame, venues: DataFrame, model_dir: str) -> ModelRun:
    """Gradient-boosted trees on past events; held-out mean absolute error."""
    feats = turnout_features(events, groups, venues).checkpoint()
    past = feats.where((F.col("status") == "past") & F.col("yes_rsvp_count").isNotNull()).withColumn(
        "label", F.col("yes_rsvp_count").cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=TURNOUT_FEATURES, outputCol="features", handleInvalid="keep"),
            GBTRegressor(maxIter=40, maxDepth=5, seed=HOLDOUT_SEED),
        ]
    )
    train, test = past.where(~held_out("event_id")), past.where(held_out("event_id"))
    model = pipeline.fit(train)
    mae = RegressionEvaluator(metricName="mae").evaluate(model.transform(test)) if test.limit(1).count() else None
    metrics = {"held_out_mae": mae}
    path = save_model(model, model_dir, metrics)
    upcoming = feats.where(F.col("status") == "upcoming")
    pred = F.col("prediction")
    safe = F.when(F.isnan(pred) | pred.isNull(), F.lit(0.0)).otherwise(F.greatest(pred, F.lit(0.0)))
    return ModelRun(model.transform(upcoming).select("event_id", safe.alias("predicted_yes")), metrics, path)


def event_turnout_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted yes-RSVP turnout of every upcoming event, learned from past events."""
    run = event_turnout_regression(
        read_named(spark, tables_dir, "group_events"),
        read_named(spark, tables_dir, "community_groups"),
        read_named(spark, tables_dir, "venues"),
        scratch_folder(spark, "model-turnout"),
    )
    return run.predictions


# --------------------------------------------------------------------------
# Churn: members whose last visit is over a year before the latest visit
# --------------------------------------------------------------------------

CHURN_FEATURES = [
    "rows", "groups", "cities", "join_span_days", "days_since_first_join", "days_since_last_join",
    "has_location", "status_idx",
]


def _days(a: Column, b: Column) -> Column:
    return F.coalesce(F.datediff(a, b), F.lit(0)).cast("double")


def member_churn_classifier(members: DataFrame, model_dir: str) -> ModelRun:
    """Gradient-boosted trees on per-member features (``visited`` only in the
    label); held-out area under the ROC curve."""
    latest = members.select(F.max("visited")).scalar()
    horizon = latest - F.expr("INTERVAL 365 DAYS")
    per_member = (
        members.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.max("visited").alias("last_visited"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("group_id").alias("groups"),
            F.countDistinct("city").alias("cities"),
            F.min("joined").alias("first_joined"),
            F.max("joined").alias("last_joined"),
            F.max(F.col("lat").isNotNull() & (F.col("lat") != 0)).cast("double").alias("has_location"),
            F.max("member_status").alias("status"),
        )
        .where(F.col("last_visited").isNotNull())
    )
    feats = per_member.select(
        "member_id",
        (F.col("last_visited") < horizon).cast("double").alias("label"),
        F.col("rows").cast("double").alias("rows"),
        F.col("groups").cast("double").alias("groups"),
        F.col("cities").cast("double").alias("cities"),
        _days(F.col("last_joined"), F.col("first_joined")).alias("join_span_days"),
        _days(latest, F.col("first_joined")).alias("days_since_first_join"),
        _days(latest, F.col("last_joined")).alias("days_since_last_join"),
        F.coalesce(F.col("has_location"), F.lit(0.0)).alias("has_location"),
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
    ).checkpoint()
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="status", outputCol="status_idx", handleInvalid="keep"),
            VectorAssembler(inputCols=CHURN_FEATURES, outputCol="features"),
            GBTClassifier(maxIter=30, maxDepth=5, seed=HOLDOUT_SEED),
        ]
    )
    train, test = feats.where(~held_out("member_id")), feats.where(held_out("member_id"))
    model = pipeline.fit(train)
    auc = None
    if test.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(model.transform(test))
    metrics = {"held_out_auc": auc}
    path = save_model(model, model_dir, metrics)
    scored = model.transform(feats).select(
        "member_id", vector_to_array("probability")[1].alias("churn_probability")
    )
    return ModelRun(scored, metrics, path)


def member_churn_classifier_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance that each member has stopped visiting, learned from visit history."""
    run = member_churn_classifier(read_named(spark, tables_dir, "members"), scratch_folder(spark, "model-churn"))
    return run.predictions


# --------------------------------------------------------------------------
# Regional hubs of member locations
# --------------------------------------------------------------------------


def member_geo_clusters(members: DataFrame, model_dir: str, k: int = 12) -> ModelRun:
    """k-means on positions of membership rows with real coordinates.

    Points are clustered by their 3-D position on the sphere, so hubs are not
    distorted near the poles or split at the date line. One row per hub:
    centre (degrees), rows and distinct members; the within-cluster cost is
    reported.
    """
    located = members.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    )
    x, y, z = unit_vector_km("lat", "lon")
    pts = located.select("member_id", x.alias("x"), y.alias("y"), z.alias("z"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["x", "y", "z"], outputCol="features"),
            KMeans(k=k, seed=HOLDOUT_SEED, maxIter=40),
        ]
    )
    model = pipeline.fit(pts)
    assigned = model.transform(pts)
    metrics = {"training_cost": model.stages[-1].summary.trainingCost, "k": k}
    path = save_model(model, model_dir, metrics)
    hubs = assigned.groupBy(F.col("prediction").alias("hub_id")).agg(
        F.avg("x").alias("cx"), F.avg("y").alias("cy"), F.avg("z").alias("cz"),
        F.count(F.lit(1)).alias("rows"), F.countDistinct("member_id").alias("members"),
    )
    norm = F.sqrt(F.col("cx") ** 2 + F.col("cy") ** 2 + F.col("cz") ** 2)
    out = hubs.select(
        "hub_id",
        F.degrees(F.asin(F.col("cz") / norm)).alias("center_lat"),
        F.degrees(F.atan2(F.col("cy"), F.col("cx"))).alias("center_lon"),
        "rows",
        "members",
    )
    return ModelRun(out, metrics, path)


def member_geo_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional hubs of member locations (k-means), with their sizes."""
    run = member_geo_clusters(read_named(spark, tables_dir, "members"), scratch_folder(spark, "model-hubs"))
    return run.predictions


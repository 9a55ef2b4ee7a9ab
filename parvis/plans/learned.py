"""Learned jobs: a show-category classifier and a bike-station emptiness forecast, on Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parvis.plans import layers
from parvis.plans.programme import CATEGORIES

# Size of the hashed term space for show texts.
TEXT_FEATURES = 1 << 18


def category_training_set(shows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(categorised shows, shows to classify): text = title + description; label = canonical category."""
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    cat = F.trim("category")
    base = shows.withColumns({"raw_category": F.col("category"), "text": text,
                              "label_text": F.when(cat.isin(*CATEGORIES), cat)})
    return base.where(F.col("label_text").isNotNull()), base.where(F.col("label_text").isNull())


def category_pipeline() -> Pipeline:
    """Tokens of title and description → hashed TF-IDF → multinomial Naive Bayes."""
    return Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label"),
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial"),
    ])


def show_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """For shows that any snapshot lists with an unknown, empty or null category: the predicted canonical category.

    The model learns from the categorised rows of all snapshots. A show is
    classified once, by its newest row without a canonical category. Training
    and scoring are distributed Spark ML stages.
    """
    shows = layers.show_records(spark, data_dir)
    train, _ = category_training_set(shows)
    _, rows = category_training_set(shows.where(F.col("id").isNotNull()))
    todo = rows.groupBy("id").agg(F.max(F.struct("snapshot_date", "ingested_at", "text", "raw_category")).alias("_s")).select(
        "id", "_s.raw_category", "_s.text")
    model = category_pipeline().fit(train)
    labels = model.stages[0].labels
    scored = model.transform(todo.withColumn("label_text", F.lit(labels[0])))
    named = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels).transform(scored)
    return named.select("id", "raw_category", "predicted_category",
                        F.array_max(vector_to_array("probability")).alias("confidence"))


# Horizon of the emptiness forecast.
HORIZON_MINUTES = 60


def reading_features(readings: DataFrame) -> DataFrame:
    """One row per station and last_update: bikes, stands, fill ratio and hour of day."""
    valid = readings.where(F.col("number").isNotNull() & F.col("last_update").isNotNull()
                           & F.col("available_bikes").isNotNull())
    one = valid.groupBy("number", "last_update").agg(
        F.max(F.struct("fetched_at", "available_bikes", "bike_stands")).alias("_r"))
    return one.select(
        "number", "last_update",
        F.col("_r.available_bikes").cast("double").alias("bikes"),
        F.coalesce(F.col("_r.bike_stands"), F.lit(0)).cast("double").alias("stands"),
        F.hour("last_update").cast("double").alias("hour"),
    ).withColumn("fill", F.when(F.col("stands") > 0, F.col("bikes") / F.col("stands")).otherwise(F.lit(0.0)))


def emptiness_labels(features: DataFrame) -> DataFrame:
    """label 1.0 when the station reports no bike within the horizon after a reading.

    A range join: zero readings are replicated to the hour buckets whose
    readings they can answer, so each reading meets only zero readings of its
    own station in the next hour, never all of the station's readings.
    """
    hour = F.floor(F.unix_seconds(F.col("last_update").cast("timestamp")) / 3600)
    readings = features.withColumn("_b", hour)
    zeros = features.where(F.col("bikes") == 0).select(
        "number", F.col("last_update").alias("_zero_at"),
        F.explode(F.array(hour - 1, hour)).alias("_b"))
    later = (F.col("_zero_at") > F.col("last_update")) & (
        F.col("_zero_at") <= F.col("last_update") + F.expr(f"INTERVAL {HORIZON_MINUTES} MINUTES"))
    hits = readings.join(zeros, ["number", "_b"]).where(later).select("number", "last_update").distinct()
    return readings.drop("_b").join(hits.withColumn("label", F.lit(1.0)), ["number", "last_update"], "left").fillna(
        {"label": 0.0})


def bike_empty_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: from its latest reading, the probability of having no bike within the next hour.

    A logistic regression on bikes, stands, fill ratio and hour of day is
    trained on every past reading labelled by what followed it.
    """
    features = reading_features(layers.bike_readings(spark, data_dir))
    labelled = emptiness_labels(features)
    inputs = ["bikes", "stands", "fill", "hour"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    fitted = Pipeline(stages=[assembler, LogisticRegression(maxIter=50, regParam=0.01)]).fit(labelled)
    latest = features.groupBy("number").agg(F.max("last_update").alias("last_update")).join(
        features, ["number", "last_update"])
    # The model is a handful of numbers: scoring applies them as a native
    # expression, so no model object has to travel with the tasks.
    lr = fitted.stages[1]
    if lr.numClasses < 2:
        # Every past reading had the same label; the forecast is that label.
        only = labelled.agg(F.max("label")).first()[0] or 0.0
        p_empty = F.lit(float(only))
    else:
        linear = F.lit(float(lr.intercept))
        for name, w in zip(inputs, lr.coefficients.toArray()):
            linear = linear + F.lit(float(w)) * F.col(name)
        p_empty = 1.0 / (1.0 + F.exp(-linear))
    return latest.select(
        "number", "last_update", F.col("bikes").cast("bigint").alias("available_bikes"),
        p_empty.alias("p_empty_next_hour"),
        (p_empty > 0.5).alias("predicted_empty"),
    )

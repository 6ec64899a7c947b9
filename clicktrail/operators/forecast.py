"""How likely a visit is to end in a purchase, judged by its first three page views."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.time import event_time
from clicktrail.workspace import job_folder

OPENING = 3
HASHED_SIGNS = 4096
REGULARIZATION = 0.02


def _magnitude(value: Column) -> Column:
    return F.floor(F.log2(F.greatest(value, F.lit(0)) + 1)).cast("string")


def opened_visits(events: DataFrame) -> DataFrame:
    """Visits that go on after their first three rows and bought nothing in them.

    Columns ``session_id``, ``start``, ``bought`` (whether a later row converts) and ``signs``: what those three rows
    tell, as texts.  Only three rows of a session are ever gathered, so a session may be of any length.
    """
    rows = events.select(
        "session_id", event_time("timestamp").alias("t"), "page_url", (F.coalesce("conversion_value", F.lit(0.0)) > 0).alias("buys"),
        "referrer", "device_type", "country", "duration_seconds").where("session_id is not null and t is not null")
    visits = rows.groupBy("session_id").agg(F.count(F.lit(1)).alias("n"), F.bool_or("buys").alias("bought")).where(F.col("n") > OPENING)
    # The last columns only settle which of otherwise equal rows comes first.
    order = Window.partitionBy("session_id").orderBy("t", "page_url", F.desc("buys"), "referrer", "device_type", "country", "duration_seconds")
    first = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= OPENING)
    page = F.regexp_replace(F.regexp_replace("page_url", r"[?#].*", ""), "[0-9]+", "#")
    sign = lambda name, *values: F.concat_ws("=", F.lit(name), *[F.coalesce(v, F.lit("?")) for v in values])
    place = F.col("place").cast("string")
    told = F.array(sign("page", page), sign("page at", place, page), sign("dwell at", place, _magnitude(F.col("duration_seconds"))),
                   sign("referrer", F.lower("referrer")), sign("device", F.lower("device_type")), sign("country", F.upper("country")))
    openings = first.groupBy("session_id").agg(
        F.min("t").alias("start"), (F.unix_seconds(F.max("t")) - F.unix_seconds(F.min("t"))).alias("took"),
        F.bool_or("buys").alias("early"), F.array_distinct(F.flatten(F.collect_list(told))).alias("signs")).where("not early")
    return visits.join(openings, "session_id").select(
        "session_id", "start", "bought", F.array_append("signs", sign("took", _magnitude(F.col("took")))).alias("signs"))


def learn_purchases(visits: DataFrame) -> PipelineModel:
    """A logistic regression over the hashed signs of ``opened_visits``; save it with ``model.write().save(path)``."""
    learner = LogisticRegression(labelCol="label", regParam=REGULARIZATION, maxIter=50)
    return Pipeline(stages=[HashingTF(inputCol="signs", outputCol="features", numFeatures=HASHED_SIGNS, binary=True), learner]).fit(
        visits.select("signs", F.col("bought").cast("double").alias("label")))


def score_visits(model: PipelineModel, visits: DataFrame) -> DataFrame:
    """The probability of a purchase for each visit, beside what happened."""
    return model.transform(visits).select("session_id", "bought", vector_to_array("probability")[1].alias("score"))


def purchase_forecast(events: DataFrame, model_path: str, cutoff: dt.datetime) -> DataFrame:
    """Learn from visits that began before ``cutoff`` (UTC), store the model at ``model_path`` and score all later visits with it."""
    spark, opened = events.sparkSession, f"{job_folder(events.sparkSession, 'opened_visits')}/table"
    # Stored, because learning and scoring both need them and it takes a sort of all events to find them.
    opened_visits(events).write.parquet(opened)
    visits = spark.read.parquet(opened)
    before = F.col("start") < F.timestamp_micros(F.lit(int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)))
    learn_purchases(visits.where(before)).write().save(model_path)
    return score_visits(PipelineModel.load(model_path), visits.where(~before))

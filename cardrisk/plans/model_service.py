"""Which fraud model is in service, and replacing it by a better one.

A service folder keeps one small record for every change of the served model:
where the model is saved, since when it serves, and how it did on the test that
decided it. The newest record counts, and earlier ones stay as history. Models are
never copied or changed, so one is always served with the dictionaries it was
trained with.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import records as rec
from cardrisk.operators.model import DEFAULT_PARAMS, FraudModel
from cardrisk.plans.training_jobs import (evaluate, fit_and_evaluate, new_model_location, topic_training_rows,
                                          trained_location)
from cardrisk.session import run_dir, staged


def put_in_service(spark: SparkSession, service: str, location: str, metrics: dict | None = None) -> None:
    """Serve the model saved at ``location`` from now on."""
    record = {"location": location, "since": dt.datetime.now(dt.timezone.utc).isoformat(),
              "metrics": json.dumps(metrics or {}, sort_keys=True)}
    spark.createDataFrame([record]).coalesce(1).write.mode("append").json(service)


def served_location(spark: SparkSession, service: str) -> str | None:
    """Where the model in service is saved; None before the first one."""
    try:
        changes = spark.read.schema("location string, since string").json(service)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = changes.orderBy(F.desc("since")).first()
    return last["location"] if last else None


def served_model(spark: SparkSession, service: str) -> FraudModel:
    """The model in service, with its own dictionaries."""
    return FraudModel.load(spark, served_location(spark, service))


def newest_as_test(rows: DataFrame, share: float = 0.2) -> DataFrame:
    """Add ``split``: ``test`` for the newest ``share`` of the rows, rounded to the nearest number, else ``train``.

    Rows are ordered by ``at`` (microseconds), ``partition`` and ``offset``. Counts
    by minute tell in which minute the test begins, and only that one is sorted.
    """
    minute = F.floor(F.col("at") / 60_000_000)
    counts = rows.groupBy(minute.alias("minute")).count().orderBy(F.desc("minute")).toPandas()
    wanted = int(share * int(counts["count"].sum()) + 0.5)
    if not wanted:
        return rows.withColumn("split", F.lit("train"))
    reached = counts["count"].cumsum()
    last = int((reached >= wanted).argmax())
    place = F.struct("at", "partition", "offset")
    first = (rows.where(minute == int(counts["minute"][last])).select(place.alias("place")).orderBy(F.desc("place"))
             .limit(wanted - int(reached[last] - counts["count"][last])).agg(F.min("place").alias("place")).first()["place"])
    in_test = place >= F.struct(F.lit(first["at"]).cast("long").alias("at"), F.lit(first["partition"]).alias("partition"),
                                F.lit(first["offset"]).cast("long").alias("offset"))
    return rows.withColumn("split", F.when(in_test, "test").otherwise("train"))


RESULT_SCHEMA = ("model string, n_train bigint, n_test bigint, n_fraud_test bigint, auc double, precision double, "
                 "recall double, f1 double, serving boolean")


def challenge(spark: SparkSession, service: str, split: DataFrame, location: str, params: dict | None = None) -> DataFrame:
    """Train a candidate on the ``train`` rows of ``split`` and serve it if it beats the served model on the others.

    The candidate is saved under ``location`` with its parameters and metrics. It
    replaces the served model only if its ROC area is higher. Returns one row each
    for the ``current`` model and the ``candidate``.
    """
    current = served_location(spark, service)
    candidate = fit_and_evaluate(spark, split, location, params)[1]
    test = spark.read.parquet(f"{location}/split").where("split = 'test'")
    fitted = spark.read.json(f"{current}/run").first()["n_train"]
    own = {"n_train": fitted, **evaluate(FraudModel.load(spark, current), test)}
    better = None not in (candidate["auc"], own["auc"]) and candidate["auc"] > own["auc"]
    if better:
        put_in_service(spark, service, location, {"current": own, "candidate": candidate})
    serving = served_location(spark, service)
    sizes = {"n_test": candidate["n_test"], "n_fraud_test": test.where("label = 1").count()}
    rows = [{**record, **sizes, "model": name, "serving": serving == place}
            for name, record, place in (("current", own, current), ("candidate", candidate, location))]
    columns = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]
    return spark.createDataFrame([[row[name] for name in columns] for row in rows], RESULT_SCHEMA)


def retrain_and_promote(spark: SparkSession, tables_dir: str, service: str | None = None,
                        params: dict | None = None) -> DataFrame:
    """Retrain on the topic's history, test on its newest fifth, and serve the new model only if it does better.

    ``service`` is the folder of the service record. A new one, as when none is
    given, first gets the model that the training job saved for these tables.
    """
    service = service or run_dir(spark, "service")
    if served_location(spark, service) is None:
        put_in_service(spark, service, trained_location(spark, tables_dir, params))
    history = topic_training_rows(spark, tables_dir, "timestamp").withColumn(
        "at", rec.local_micros(rec.event_time(F.col("timestamp")))).where("at is not null").drop("timestamp")
    rows = staged(history.withColumnRenamed("is_fraud", "label"), run_dir(spark, "history"))
    settings = {**DEFAULT_PARAMS, **(params or {})}
    return challenge(spark, service, newest_as_test(rows), new_model_location(spark, f"{tables_dir}#history", settings),
                     params)

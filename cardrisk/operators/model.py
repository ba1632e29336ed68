"""Fitting, saving, loading and applying the fraud model.

The model is a class-weighted gradient-boosted tree classifier (MLlib
``GBTClassifier``) behind a ``VectorAssembler`` of the seven inputs, in a
``PipelineModel``. The merchant and category dictionaries are stored beside
it as a Parquet table, so a scoring job loads both from one location and
encodes text exactly as training did. Scoring is a narrow projection plus a
dictionary lookup, the same on tables and streams.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardrisk.functions import features as feat
from cardrisk.operators import encoding
from cardrisk.session import run_dir, staged

#: The seven model inputs, in the order the model expects them.
FEATURE_ORDER = ("amount", "hour", "day_of_week", "is_high_amount", "is_night_hour",
                 "merchant_enc", "category_enc")
#: Boosting settings of the training job: 100 trees of depth at most 6, step
#: 0.1, seed 42. Every leaf must also hold at least 2% of the training weight;
#: without that floor the trees memorise the up-weighted fraud rows (train
#: AUC 0.98, hold-out 0.76 on overlapping classes), with it hold-out AUC is
#: about 0.85.
DEFAULT_PARAMS = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.1, "seed": 42,
                  "minWeightFractionPerNode": 0.02}
#: Training rows from which rows that the trees can't tell apart are fitted as one, with their weights added up.
GROUPED_FROM = 500_000


def model_inputs(df: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Add the two flags (0..5 night rule) and both dictionary codes."""
    flagged = df.select("*", feat.high_amount_flag(F.col("amount")).alias("is_high_amount"),
                        feat.night_hour_flag(F.col("hour")).alias("is_night_hour"))
    return encoding.encode(flagged, dictionaries)


def build_pipeline(params: dict | None = None, label: str = "label", weight: str | None = "weight",
                   features: Sequence[str] = FEATURE_ORDER) -> Pipeline:
    """Assembler plus weighted GBT with the given settings."""
    settings = {**DEFAULT_PARAMS, **(params or {})}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(featuresCol="features", labelCol=label, predictionCol="prediction", **settings)
    if weight:
        gbt = gbt.setWeightCol(weight)
    return Pipeline(stages=[assembler, gbt])


@dataclass
class FraudModel:
    """A fitted pipeline and the dictionaries it was trained with."""

    pipeline: PipelineModel
    dictionaries: DataFrame

    def probability(self, df: DataFrame, keep: tuple[str, ...] | None = None) -> DataFrame:
        """Rows of ``df`` with ``p``, the fraud-class probability (unrounded)."""
        inputs = model_inputs(df, self.dictionaries)
        out = self.pipeline.transform(inputs)
        cols = list(keep) if keep is not None else list(df.columns)
        return out.select(*cols, vector_to_array(F.col("probability"))[1].alias("p"))

    def save(self, location: str) -> None:
        """Write the pipeline and the dictionaries under the new folder ``location``."""
        self.pipeline.write().save(f"{location}/pipeline")
        self.dictionaries.write.parquet(f"{location}/dictionaries")

    @staticmethod
    def load(spark: SparkSession, location: str) -> "FraudModel":
        """Load a model saved by :meth:`save`; the dictionaries are read with ``spark``."""
        return FraudModel(PipelineModel.load(f"{location}/pipeline"),
                          spark.read.parquet(f"{location}/dictionaries"))


def feature_bins(inputs: DataFrame, label: str, n_bins: int = 32) -> Bucketizer | None:
    """Bins for the model inputs with more than ``n_bins`` values, or None if there are none.

    The trees tell no more values of an input apart than that. Half of the bins
    follow the quantiles of either class, as both weigh the same in training.
    """
    distinct = inputs.agg(*[F.approx_count_distinct(name).alias(name) for name in FEATURE_ORDER]).first()
    wide = [name for name in FEATURE_ORDER if distinct[name] > n_bins]
    if not wide:
        return None
    shares = [i * 2 / n_bins for i in range(1, n_bins // 2)]
    found = inputs.groupBy(label).agg(*[F.percentile_approx(F.col(name).cast("double"), shares).alias(name)
                                        for name in wide]).collect()
    cuts = [sorted({cut for row in found for cut in row[name] or () if math.isfinite(cut)}) for name in wide]
    return Bucketizer(inputCols=wide, outputCols=[f"{name}_bin" for name in wide], handleInvalid="keep",
                      splitsArray=[[-math.inf, *(of_input or [0.0]), math.inf] for of_input in cuts])


@dataclass
class FittingRows:
    """Encoded rows that trees are fitted on, with the names of their columns.

    ``bins`` turns the model inputs into the ``features``, if they are binned.
    """

    rows: DataFrame
    dictionaries: DataFrame
    label: str
    weight: str | None
    features: Sequence[str] = FEATURE_ORDER
    bins: Bucketizer | None = None

    def fit(self, params: dict | None = None) -> FraudModel:
        """A model with the given settings."""
        fitted = build_pipeline(params, self.label, self.weight, self.features).fit(self.rows)
        return FraudModel(PipelineModel([self.bins, *fitted.stages]) if self.bins else fitted, self.dictionaries)


def fitting_rows(train: DataFrame, dictionaries: DataFrame, n_bins: int = 32,
                 label: str = "label", weight: str | None = "weight") -> FittingRows:
    """Prepare ``train`` (columns: inputs before encoding, label, weight) for any number of fits with ``n_bins``.

    Boosting reads its rows several hundred times. Of a large table it reads one
    row for all those alike in label and binned inputs, which weighs as much as
    they do together.
    """
    inputs = model_inputs(train, dictionaries)
    if train.count() < GROUPED_FROM:
        return FittingRows(inputs, dictionaries, label, weight)
    spark = train.sparkSession
    bins = feature_bins(inputs, label, n_bins)
    binned = dict(zip(bins.getInputCols(), bins.getOutputCols())) if bins else {}
    features = [binned.get(name, name) for name in FEATURE_ORDER]
    groups = staged((bins.transform(inputs) if bins else inputs).groupBy(label, *features)
                    .agg(F.sum(F.col(weight) if weight else F.lit(1.0)).alias("weight")), run_dir(spark, "training-groups"))
    # Spark would read these few megabytes in one or two tasks.
    return FittingRows(groups.repartition(spark.sparkContext.defaultParallelism), dictionaries, label, "weight", features, bins)


def fit(train: DataFrame, dictionaries: DataFrame, params: dict | None = None,
        label: str = "label", weight: str | None = "weight") -> FraudModel:
    """Fit the pipeline on ``train`` (columns: inputs before encoding, label, weight)."""
    return fitting_rows(train, dictionaries, (params or {}).get("maxBins", 32), label, weight).fit(params)


def write_run_record(spark: SparkSession, location: str, params: dict, metrics: dict) -> None:
    """Record the run's parameters and metrics as a one-row JSON table under ``location``.

    Written last, the record also marks the saved model as complete.
    """
    record = {"location": location, "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
              "params": json.dumps(params, sort_keys=True),
              **{name: value for name, value in metrics.items() if value is not None}}
    spark.createDataFrame([record]).coalesce(1).write.json(f"{location}/run")


def staged_margins(model: FraudModel, df: DataFrame, key: str) -> DataFrame:
    """Per row of ``df`` and boosting round k (1..trees): ``round`` and the probability ``p``.

    Each tree is applied once as its own JVM model; cumulative margins are
    built with array expressions, then exploded to one row per round.
    """
    gbt = model.pipeline.stages[-1]
    inputs = PipelineModel(model.pipeline.stages[:-1]).transform(model_inputs(df, model.dictionaries))
    cols = []
    for i, tree in enumerate(gbt.trees):
        inputs = tree.copy().setPredictionCol(f"_t{i}").transform(inputs)
        cols.append(F.col(f"_t{i}") * F.lit(float(gbt.treeWeights[i])))
    terms = F.array(*cols)
    cumulative = F.transform(F.sequence(F.lit(1), F.lit(len(cols))),
                             lambda k: F.aggregate(F.slice(terms, 1, k), F.lit(0.0), lambda acc, x: acc + x))
    exploded = inputs.select(key, "label", F.posexplode(cumulative).alias("_i", "_margin"))
    return exploded.select(key, "label", (F.col("_i") + 1).alias("round"),
                           (F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * F.col("_margin")))).alias("p"))

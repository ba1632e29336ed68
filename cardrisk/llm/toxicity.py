"""Toxicity scores from boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from cardrisk.llm import words as w
from cardrisk.llm.sampling import labelled_sample
from cardrisk.operators.ranking import unit_uniform
from cardrisk.session import run_dir, staged

#: Second-person pronouns of the languages the corpus mostly holds.
SECOND_PERSON = frozenset(b"you your yours du dich dir dein deine ihr euch tu te toi ton vous votre usted ustedes ti"
                          .split())
#: Words between a lexicon word and a pronoun that still count as near.
NEAR = 4

_UPPER = bytes(range(65, 91))
_PUNCTUATION = b"!?.,;:-\"'()"
_STANDS_FOR = bytes.maketrans(b"013457@$", b"oieastas")
_WORDS = bytes(b if w.LETTER_OR_DIGIT[b] or chr(b) in "@$*" else 32 for b in w.LOWER.tolist())
_SHAPES = bytes(97 if w.LETTER_OR_DIGIT[b] and not 48 <= b <= 57 else 49 if chr(b) in "0134579@$*" else 32
                for b in w.LOWER.tolist())


def dense_features(text: bytes, lexicon: dict[bytes, float]) -> list[float]:
    """Lexicon density and weight, lexicon words near "you", capitals, punctuation, shouting, disguised words."""
    words = text.translate(_WORDS).split()
    hits = {i: word for i, word in enumerate(words) if word in lexicon}
    disguised = text.translate(_SHAPES).count(b"a1a")
    if disguised:
        hits |= {i: plain for i, word in enumerate(words)
                 if i not in hits and (plain := word.translate(_STANDS_FOR)) in lexicon}
    near = sum(any(word in SECOND_PERSON for word in words[max(i - NEAR, 0):i + NEAR + 1]) for i in hits)
    n_words, n_bytes = max(len(words), 1), max(len(text), 1)
    return [100 * len(hits) / n_words, 100 * sum(lexicon[word] for word in hits.values()) / n_words,
            float(len(set(hits.values()))), 100 * near / n_words,
            (len(text) - len(text.translate(None, _UPPER))) / n_bytes,
            (len(text) - len(text.translate(None, _PUNCTUATION))) / n_bytes,
            text.count(b"!") / n_bytes, disguised / n_words]


def toxic_lexicon(labelled: DataFrame, most_words: int = 500, min_share: float = 0.01) -> dict[bytes, float]:
    """Words that mark toxic documents, with their log-odds: at most ``most_words``, learned from the labels.

    A word must be in at least ``min_share`` of the toxic documents and in five
    of them; rarer ones are mostly names and chance.
    """
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))).alias("word")
    sizes = labelled.agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).first()
    toxic, clean = sizes["t"] or 0, (sizes["n"] or 0) - (sizes["t"] or 0)
    odds = (F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("t") + 0.5) / (clean + 1)))
    found = (labelled.select("toxic", words).where("word != ''").groupBy("word")
             .agg(F.sum("toxic").alias("t"), F.count("*").alias("n")).where(F.col("t") >= max(5.0, min_share * toxic))
             .select("word", odds.alias("odds")).where("odds > 1.5")
             .orderBy(F.desc("odds"), "word").limit(most_words).collect())
    return {row["word"].encode(): row["odds"] for row in found}


@dataclass
class ToxicityModel:
    lexicon: dict[bytes, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None

    def features(self, text: Column) -> Column:
        lexicon = self.lexicon

        @arrow_udf("array<double>")
        def compute(texts: pa.Array) -> pa.Array:
            return pa.array([dense_features((text.as_py() or "").encode(), lexicon) for text in texts],
                            pa.list_(pa.float64()))

        return compute(text)


def _rated(model: ToxicityModel, features: DataFrame) -> DataFrame:
    vectors = features.withColumn("features", array_to_vector("features"))
    return (model.trees.transform(vectors).withColumn("margin", vector_to_array("probability")[1])
            .drop("rawPrediction", "probability", "prediction", "features"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, documents: int = 20_000, trees: int = 20, depth: int = 4) -> ToxicityModel:
    """Fit on ``docs`` with a ``toxic`` label (0 or 1) in ``labels``, at most about ``documents`` of them.

    A fifth of the sample is kept from the trees and calibrates them. Without
    both labels there is nothing to learn, and every text scores 0.
    """
    spark = docs.sparkSession
    sample = staged(labelled_sample(docs, labels, "toxic", documents), run_dir(spark, "toxicity-sample"))
    model = ToxicityModel(toxic_lexicon(sample), None, None)
    data = staged(sample.select(F.col("toxic").cast("double").alias("label"), model.features(F.col("text"))
                                .alias("features"), (unit_uniform(F.coalesce("text", F.lit("")), 29) < 0.2)
                                .alias("calibrates")), run_dir(spark, "toxicity-features"))
    if data.select("label").distinct().count() < 2:
        return model
    model.trees = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.2, seed=7).fit(
        data.where("not calibrates").withColumn("features", array_to_vector("features")))
    rated = _rated(model, data.where("calibrates"))
    if rated.select("label").distinct().count() == 2:
        model.calibration = IsotonicRegression(featuresCol="margin").fit(rated)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score``, 0 to 1, for every row of ``docs``; null text counts as empty."""
    features = docs.select("doc_id", model.features(F.col("text")).alias("features"))
    if model.trees is None:
        return features.select("doc_id", F.lit(0.0).alias("score"))
    rated = _rated(model, features)
    if model.calibration is None:
        return rated.select("doc_id", F.col("margin").alias("score"))
    return model.calibration.transform(rated).select("doc_id", F.col("prediction").alias("score"))

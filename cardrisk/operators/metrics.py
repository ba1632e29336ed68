"""Detection-quality metrics over scored, labelled rows.

Every metric is one aggregation pass with map-side partial aggregation; the
per-score tables behind the exact ROC measures shrink the data to one row
per distinct score before any ordering, and their running sums are bucketed
(see ``cardrisk.operators.ranking``). A zero denominator gives 0 for
precision, recall and F1, and null for an area when a class is absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardrisk.operators.ranking import running_totals
from cardrisk.session import shared_dir


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0 when ``den`` is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_aggs(label: Column, predicted: Column, prefix: str = "") -> list[Column]:
    """``tp``, ``fp``, ``fn``, ``tn`` as aggregate expressions."""
    return [F.count_if((label == 1) & predicted).alias(f"{prefix}tp"),
            F.count_if((label == 0) & predicted).alias(f"{prefix}fp"),
            F.count_if((label == 1) & ~predicted).alias(f"{prefix}fn"),
            F.count_if((label == 0) & ~predicted).alias(f"{prefix}tn")]


def precision_col(tp: Column, fp: Column) -> Column:
    return ratio(tp, tp + fp)


def recall_col(tp: Column, fn: Column) -> Column:
    return ratio(tp, tp + fn)


def f1_col(tp: Column, fp: Column, fn: Column) -> Column:
    return ratio(F.lit(2) * tp, F.lit(2) * tp + fp + fn)


def labelled(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows whose label is 0 or 1; anything else is left out of quality metrics."""
    return df.filter(F.col(label).isin(0, 1))


def confusion_matrix(df: DataFrame, label: str = "label", predicted: str = "is_fraud") -> DataFrame:
    """One row: ``tp, fp, fn, tn``."""
    return df.agg(*confusion_aggs(F.col(label), F.col(predicted)))


def precision_recall_f1(df: DataFrame, label: str = "label", predicted: str = "is_fraud") -> DataFrame:
    """One row: precision, recall and F1 of the fraud class."""
    cm = confusion_matrix(df, label, predicted)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return cm.select(precision_col(tp, fp).alias("precision"), recall_col(tp, fn).alias("recall"),
                     f1_col(tp, fp, fn).alias("f1"))


def classification_report(df: DataFrame, label: str = "label", predicted: str = "is_fraud",
                          names: Sequence[str] = ("Legit", "Fraud")) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted averages."""
    cm = confusion_matrix(df, label, predicted)
    tp, fp, fn, tn = F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn")
    # Class 0 as the positive class swaps the roles of the four counts.
    legit = [precision_col(tn, fn), recall_col(tn, fp), f1_col(tn, fn, fp), tn + fp]
    fraud = [precision_col(tp, fp), recall_col(tp, fn), f1_col(tp, fp, fn), tp + fn]
    total = tp + fp + fn + tn
    accuracy = ratio(tp + tn, total)
    metrics = ["precision", "recall", "f1"]
    rows = [(names[0], legit), (names[1], fraud)]
    selects = [cm.select(F.lit(name).alias("name"),
                         *[v.alias(m) for v, m in zip(vals[:3], metrics)],
                         vals[3].cast("long").alias("support")) for name, vals in rows]
    selects.append(cm.select(F.lit("accuracy").alias("name"),
                             *[accuracy.alias(m) for m in metrics], total.cast("long").alias("support")))
    selects.append(cm.select(F.lit("macro avg").alias("name"),
                             *[((lv + fv) / F.lit(2.0)).alias(m)
                               for lv, fv, m in zip(legit[:3], fraud[:3], metrics)],
                             total.cast("long").alias("support")))
    selects.append(cm.select(F.lit("weighted avg").alias("name"),
                             *[ratio(lv * legit[3] + fv * fraud[3], total).alias(m)
                               for lv, fv, m in zip(legit[:3], fraud[:3], metrics)],
                             total.cast("long").alias("support")))
    out = selects[0]
    for s in selects[1:]:
        out = out.unionByName(s)
    return out


def score_counts(df: DataFrame, score: str = "p", label: str = "label",
                 groups: Sequence[str] = ()) -> DataFrame:
    """One row per distinct score (per group): positives ``pos`` and negatives ``neg`` at it."""
    return df.groupBy(*groups, F.col(score).alias("score")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back (lineage cut).

    Used for the per-score tables: the running sums read them twice (for
    bucket edges and for the sums), and must not re-run the scoring above.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def roc_auc(df: DataFrame, score: str = "p", label: str = "label",
            groups: Sequence[str] = ()) -> DataFrame:
    """Exact ROC area: share of (positive, negative) pairs ranked correctly, ties counting half.

    ``AUC = sum(pos * (neg_below + neg / 2)) / (P * N)`` over distinct
    scores, with ``neg_below`` a running sum in ascending score order.
    Returns ``auc``, ``positives`` and ``negatives`` per group.
    """
    counts = materialized(score_counts(df, score, label, groups))
    run = running_totals(counts, ["score"], ["neg"], groups=groups)
    pairs = F.col("pos").cast("double") * (F.col("neg_running") - F.col("neg") / F.lit(2.0))
    agg = run.groupBy(*groups).agg(F.sum(pairs).alias("_num"), F.sum("pos").alias("positives"),
                                   F.sum("neg").alias("negatives"))
    den = F.col("positives").cast("double") * F.col("negatives")
    return agg.select(*groups, F.when(den > 0, F.col("_num") / den).alias("auc"),
                      F.coalesce("positives", F.lit(0)).cast("long").alias("positives"),
                      F.coalesce("negatives", F.lit(0)).cast("long").alias("negatives"))


def roc_curve(df: DataFrame, score: str = "p", label: str = "label") -> DataFrame:
    """One row per distinct score s: ``tp``/``fp`` with score >= s and their rates."""
    counts = materialized(score_counts(df, score, label))
    run = running_totals(counts, ["score"], ["pos", "neg"], descending=True)
    # Class totals: a one-row table, broadcast on a constant key.
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N")).withColumn("_k", F.lit(1))
    out = (run.withColumn("_k", F.lit(1)).join(F.broadcast(totals), "_k")
           .select("score", F.col("pos_running").cast("long").alias("tp"),
                   F.col("neg_running").cast("long").alias("fp"), "_P", "_N"))
    return out.select("score", "tp", "fp",
                      F.when(F.col("_P") > 0, F.col("tp") / F.col("_P")).alias("tpr"),
                      F.when(F.col("_N") > 0, F.col("fp") / F.col("_N")).alias("fpr"))


def roc_auc_binned(df: DataFrame, score: str = "p", label: str = "label",
                   bins: int = 10_000) -> DataFrame:
    """Approximate ROC area from ``bins`` equal-width score bins on [0, 1].

    Scores sharing a bin count as tied, so the error is at most half the
    share of positive-negative pairs that share a bin. The binned table has
    at most ``bins`` rows.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    counts = df.groupBy(b.alias("_bin")).agg(F.count_if(F.col(label) == 1).alias("pos"),
                                             F.count_if(F.col(label) == 0).alias("neg"))
    below = Window.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    with_below = counts.select("pos", "neg", F.coalesce(F.sum("neg").over(below), F.lit(0)).alias("_below"))
    agg = with_below.agg(F.sum(F.col("pos").cast("double") * (F.col("_below") + F.col("neg") / F.lit(2.0))).alias("_num"),
                         F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    den = F.col("positives").cast("double") * F.col("negatives")
    return agg.select(F.when(den > 0, F.col("_num") / den).alias("auc_approx"),
                      F.coalesce(F.col("positives"), F.lit(0)).cast("long").alias("positives"),
                      F.coalesce(F.col("negatives"), F.lit(0)).cast("long").alias("negatives"))


def sweep_thresholds(start: int = 1, stop: int = 19, step: float = 0.05) -> list[float]:
    """Thresholds 0.05, 0.10, ... 0.95 as the nearest doubles to the decimals."""
    return [round(k * step, 2) for k in range(start, stop + 1)]


def threshold_sweep(df: DataFrame, score: str = "p", label: str = "label",
                    thresholds: Sequence[float] | None = None) -> DataFrame:
    """Confusion counts and precision, recall, F1 for each decision threshold (``p > t``).

    All thresholds are counted in a single pass, then unpivoted.
    """
    ts = list(thresholds) if thresholds is not None else sweep_thresholds()
    p, y = F.col(score), F.col(label)
    aggs = []
    for i, t in enumerate(ts):
        aggs += confusion_aggs(y, p > F.lit(t), prefix=f"t{i}_")
    wide = df.agg(*aggs)
    rows = ", ".join(f"cast({t!r} as double), t{i}_tp, t{i}_fp, t{i}_fn, t{i}_tn" for i, t in enumerate(ts))
    long = wide.selectExpr(f"stack({len(ts)}, {rows}) as (threshold, tp, fp, fn, tn)")
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return long.select("threshold", "tp", "fp", "fn", "tn", precision_col(tp, fp).alias("precision"),
                       recall_col(tp, fn).alias("recall"), f1_col(tp, fp, fn).alias("f1"))


def log_loss(df: DataFrame, score: str = "p", label: str = "label",
             groups: Sequence[str] = (), eps: float = 1e-15) -> DataFrame:
    """Mean binary cross-entropy of ``score`` against ``label`` per group."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    term = -(F.col(label) * F.log(p) + (F.lit(1) - F.col(label)) * F.log(F.lit(1) - p))
    return df.groupBy(*groups).agg(F.avg(term).alias("log_loss"))


def distribution_drift(left: DataFrame, right: DataFrame, columns: Sequence[str],
                       names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """How often each value of ``columns`` occurs on two sides, and the distance between the two distributions.

    One row per column (``input``) and value, as text, null being a value:
    ``<name>_count`` and ``<name>_share`` for either side, and ``drift``, half the
    sum of the absolute differences between the shares of the input's values: 0
    for equal distributions, 1 for disjoint ones, null if a side has no rows.
    """
    def counted(rows: DataFrame, side: int) -> DataFrame:
        entries = F.array(*[F.struct(F.lit(name).alias("input"), F.col(name).cast("string").alias("value"))
                            for name in columns])
        counts = rows.select(F.inline(entries)).groupBy("input", "value").count()
        return counts.select("input", "value", *[(F.col("count") if i == side else F.lit(0).cast("long")).alias(name)
                                                 for i, name in enumerate(names)])

    counts = materialized(counted(left, 0).unionByName(counted(right, 1)).groupBy("input", "value")
                          .agg(*[F.sum(name).alias(name) for name in names]))
    # Every row of a side has one value of each input, so any input's counts add up to the rows.
    sizes = counts.groupBy("input").agg(*[F.sum(name).alias(f"_{name}") for name in names])
    shares = counts.join(F.broadcast(sizes), "input").select(
        "input", "value", *[F.col(name).alias(f"{name}_count") for name in names],
        *[F.try_divide(name, f"_{name}").alias(f"{name}_share") for name in names])
    apart = F.abs(F.col(f"{names[0]}_share") - F.col(f"{names[1]}_share"))
    return shares.join(F.broadcast(shares.groupBy("input").agg((F.sum(apart) / 2).alias("drift"))), "input")


def threshold_for_precision(df: DataFrame, target: float, score: str = "p", label: str = "label",
                            default: float = 0.5) -> DataFrame:
    """The lowest threshold whose precision is at least ``target``, with the recall it keeps; one row.

    Rows with a score above the threshold are flagged, so equal scores are flagged
    together. Candidates are 0 and every score that occurs. ``threshold``,
    ``flagged``, ``precision`` and ``recall`` are null if no candidate that flags
    a row reaches the target; ``default_precision`` and ``default_recall`` hold at
    the threshold ``default``.
    """
    nothing = df.sparkSession.createDataFrame([(0.0, None)], f"{score} double, {label} int")
    counts = materialized(score_counts(df.select(score, label).unionByName(nothing), score, label))
    run = running_totals(counts, ["score"], ["pos", "neg"])
    sizes = counts.agg(F.sum("pos").alias("fraud"), F.sum("neg").alias("legit"), *[
        F.coalesce(F.sum(F.when(F.col("score") > default, F.col(side))), F.lit(0)).alias(side)
        for side in ("pos", "neg")]).first()
    tp, fp = sizes["fraud"] - F.col("pos_running"), sizes["legit"] - F.col("neg_running")
    candidates = run.select(
        F.col("score").alias("threshold"), (tp + fp).cast("long").alias("flagged"), precision_col(tp, fp).alias("precision"),
        ratio(tp, F.lit(sizes["fraud"])).alias("recall"))
    lowest = (candidates.where((F.col("flagged") > 0) & (F.col("precision") >= target))
              .agg(F.min(F.struct("threshold", "flagged", "precision", "recall")).alias("best")))
    return lowest.select(
        F.lit(float(target)).alias("target_precision"), "best.*",
        precision_col(F.lit(sizes["pos"]), F.lit(sizes["neg"])).alias("default_precision"),
        ratio(F.lit(sizes["pos"]), F.lit(sizes["fraud"])).alias("default_recall"),
        F.lit(sizes["fraud"] + sizes["legit"]).cast("long").alias("n_test"),
        F.lit(sizes["fraud"]).cast("long").alias("n_fraud_test"))

import random

import pytest
from pyspark.sql import functions as F

from cardrisk.operators import metrics
from cardrisk.operators.ranking import running_totals


def made_up_scores(n=600, seed=5):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        label = 1 if rnd.random() < 0.2 else 0
        score = round(min(max(rnd.gauss(0.6 if label else 0.4, 0.2), 0.0), 1.0), 2)  # rounding makes ties
        rows.append((score, label))
    return rows


def pair_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    good = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return good / (len(pos) * len(neg))


def test_exact_auc_matches_pair_count(spark):
    rows = made_up_scores()
    df = spark.createDataFrame(rows, "p double, label int")
    got = metrics.roc_auc(df).first()
    assert got.auc == pytest.approx(pair_auc(rows), abs=1e-12)
    assert (got.positives, got.negatives) == (sum(y for _, y in rows), sum(1 - y for _, y in rows))


def test_auc_null_when_a_class_is_absent(spark):
    df = spark.createDataFrame([(0.1, 0), (0.2, 0)], "p double, label int")
    assert metrics.roc_auc(df).first().auc is None
    assert metrics.roc_auc_binned(df).first().auc_approx is None


def test_roc_curve_area_equals_auc_and_binned_is_close(spark):
    rows = made_up_scores(900, seed=9)
    df = spark.createDataFrame(rows, "p double, label int")
    pts = sorted(metrics.roc_curve(df).collect(), key=lambda r: -r.score)
    area, x0, y0 = 0.0, 0.0, 0.0
    for r in pts:
        area += (r.fpr - x0) * (r.tpr + y0) / 2
        x0, y0 = r.fpr, r.tpr
    assert area == pytest.approx(pair_auc(rows), abs=1e-12)
    assert abs(metrics.roc_auc_binned(df).first().auc_approx - pair_auc(rows)) <= 0.01


def test_threshold_sweep_and_report(spark):
    rows = made_up_scores(400, seed=2)
    df = spark.createDataFrame(rows, "p double, label int").withColumn("is_fraud", F.col("p") > 0.5)
    sweep = {r.threshold: r for r in metrics.threshold_sweep(df).collect()}
    assert sorted(sweep) == [round(0.05 * k, 2) for k in range(1, 20)]
    cm = metrics.confusion_matrix(df).first()
    assert (sweep[0.5].tp, sweep[0.5].fp, sweep[0.5].fn, sweep[0.5].tn) == tuple(cm)
    tp, fp, fn, tn = cm
    report = {r.name: r for r in metrics.classification_report(df).collect()}
    assert report["Fraud"].precision == pytest.approx(tp / (tp + fp))
    assert report["Legit"].recall == pytest.approx(tn / (tn + fp))
    assert report["accuracy"].f1 == pytest.approx((tp + tn) / len(rows))
    assert report["macro avg"].f1 == pytest.approx((report["Fraud"].f1 + report["Legit"].f1) / 2)
    assert report["weighted avg"].support == len(rows)


def test_zero_denominators_give_zero(spark):
    df = spark.createDataFrame([(0, False), (0, False)], "label int, is_fraud boolean")
    row = metrics.precision_recall_f1(df).first()
    assert tuple(row) == (0.0, 0.0, 0.0)


def test_running_totals_match_cumulative_sums(spark):
    rnd = random.Random(1)
    rows = [(i, rnd.random() ** 4, rnd.randint(0, 5), i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, key double, v long, g int")
    got = {r.id: r.v_running for r in running_totals(df, ["key", "id"], ["v"], groups=["g"], buckets=17,
                                                     rows_per_bucket=100).collect()}
    for g in range(3):
        acc = 0
        for i, key, v, grp in sorted((r for r in rows if r[3] == g), key=lambda r: (r[1], r[0])):
            acc += v
            assert got[i] == acc


def test_auc_is_the_same_with_many_buckets(spark):
    rows = made_up_scores(800, seed=11)
    df = spark.createDataFrame(rows, "p double, label int")
    counts = metrics.materialized(metrics.score_counts(df))
    run = running_totals(counts, ["score"], ["neg"], rows_per_bucket=3)
    many = {r.score: r.neg_running for r in run.collect()}
    one = {r.score: r.neg_running for r in running_totals(counts, ["score"], ["neg"]).collect()}
    assert many == one

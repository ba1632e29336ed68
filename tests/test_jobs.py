import json
import os
import re

from pyspark.sql import functions as F

from cardrisk.functions.records import decode_records
from cardrisk.plans import requests, topic_reports, training_data
from cardrisk.sources import tables, topic


def test_approximate_distinct_ids_within_five_percent(spark, sf001):
    approx = {r.day: (r.records, r.distinct_ids) for r in
              topic_reports.approx_daily_distinct_transactions(spark, sf001).collect()}
    records = topic_reports.topic_records(spark, sf001)
    exact = {r.day: (r.n, r.d) for r in records.groupBy(
        F.to_date(F.from_utc_timestamp("broker_timestamp", "UTC")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("transaction_id").alias("d")).collect()}
    assert approx.keys() == exact.keys()
    for day, (n, d) in exact.items():
        assert approx[day][0] == n
        assert abs(approx[day][1] - d) <= 0.05 * d


def test_response_ids_are_distinct_version_4_uuids(spark, sf001):
    rows = requests.assign_request_ids(spark, sf001).collect()
    pattern = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")
    assert all(pattern.fullmatch(r.response_id) for r in rows)
    assert len({r.response_id for r in rows}) == len(rows)
    assert all(r.transaction_id == f"TXN_{r.request_id}" for r in rows)


def test_feature_vectors_follow_model_order(spark, odd):
    dictionaries = {(r.column_name, r.label): r.code for r in training_data.label_dictionary_fit(spark, odd).collect()}
    rows = {r.row_id: r for r in tables.training_rows(spark, odd).collect()}
    for v in training_data.feature_vectors(spark, odd).collect():
        r = rows[v.row_id]
        assert v.label == r.is_fraud
        assert v.features == [r.amount, float(r.hour), float(r.day_of_week), float(r.amount > 500),
                              float(0 <= r.hour <= 5), float(dictionaries.get(("merchant", r.merchant), 0)),
                              float(dictionaries.get(("category", r.category), 0))]


def test_dataset_summary_agrees_with_split(spark, sf001):
    summary = training_data.dataset_summary(spark, sf001).first()
    split = training_data.stratified_split(spark, sf001)
    assert summary.n_train + summary.n_test == tables.training_rows(spark, sf001).count()
    assert summary.n_fraud_test == split.filter("split = 'test' and is_fraud = 1").count()


def test_labelled_table_is_exact_and_partition_independent(spark):
    from cardrisk.sources.labelled import labelled_table
    rows = labelled_table(spark, n=2000, fraud_rate=0.05).collect()
    assert sum(r.is_fraud for r in rows) == 100
    fraud = [r for r in rows if r.is_fraud]
    legit = [r for r in rows if not r.is_fraud]
    assert all(800 <= r.amount < 5000 and 1 <= r.hour <= 4 for r in fraud)
    assert all(5 <= r.amount < 500 and 8 <= r.hour <= 21 for r in legit)
    assert sorted(labelled_table(spark, n=2000, partitions=7).collect()) == sorted(rows)


def test_published_folder_reads_back_as_a_topic(spark, odd, scratch):
    from cardrisk.functions import records as rec
    target = os.path.join(scratch, "topic")
    rows = tables.training_rows(spark, odd).repartition(3)
    topic.publish(rows, target)
    topic.publish(rows, target)
    folder = spark.read.parquet(target)
    assert folder.count() == 2 * rows.count()
    assert folder.select("partition", "offset").distinct().count() == folder.count()
    records = rec.distinct_records(rec.decode_records(folder))
    assert records.count() == 2 * rows.count()
    assert records.filter("corrupt").count() == 0

from cardrisk.functions import records as rec
from cardrisk.operators.scoring import score_stand_in
from cardrisk.plans import requests, topic_reports, training_data
from cardrisk.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_no_python_in_query_plans(spark, sf001, capsys):
    for df in (topic_reports.score_decoded_transactions(spark, sf001),
               topic_reports.label_encode_transactions(spark, sf001),
               requests.validate_score_requests(spark, sf001),
               requests.latency_histogram(spark, sf001),
               training_data.stratified_split(spark, sf001),
               training_data.shuffle_positions(spark, sf001)):
        text = plan_text(df, capsys)
        assert not any(node in text for node in PYTHON_NODES), text[:2000]


def test_scoring_adds_no_shuffle(spark, sf001, capsys):
    decoded = rec.decode_records(tables.read_table(spark, sf001, tables.TOPIC))
    text = plan_text(score_stand_in(decoded), capsys)
    assert "Exchange" not in text and "* Project" in text


def test_topic_scan_reads_only_needed_columns(spark, sf001, capsys):
    text = plan_text(topic_reports.prediction_counts(spark, sf001), capsys)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("key:" not in s and "topic:" not in s and "timestampType" not in s for s in schemas)

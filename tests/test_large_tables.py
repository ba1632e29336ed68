"""Tables of several files, broken JSON, repeated runs on one store, and parallel dictionaries."""

import os
import subprocess
import sys

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cardrisk import session
from cardrisk.functions import records
from cardrisk.functions.validation import validate_requests
from cardrisk.sources import tables, topic


@pytest.fixture(scope="module")
def in_parts(spark, data_dir, tmp_path_factory):
    """The smallest tables, each written as three files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in (tables.TOPIC, tables.SCORE_REQUESTS, tables.REQUEST_TIMINGS):
        table = tables.read_table(spark, os.path.join(data_dir, "sf0.001"), name)
        table.repartition(3).write.parquet(tables.table_path(folder, name))
    return folder


def test_only_a_missing_path_reads_as_empty(spark, scratch):
    assert tables.read_or_empty(spark, f"{scratch}/none", "a int").count() == 0
    with pytest.raises(AnalysisException):
        tables.read_or_empty(spark, "unknownscheme", "a notatype")


BROKEN = ['{"amount":1}xyz', '{"amount":1}{"amount":2}', "{'amount': 5}", '{"amount": NaN}', '{"amount": "+INF"}',
          '{"amount": "-INF"}', '{"amount": "+Infinity"}']


def test_broken_json_is_corrupt(spark):
    rows = spark.createDataFrame([(t,) for t in BROKEN], "t string").select(
        "t", records.decode_value(F.col("t").cast("binary")).alias("d")).collect()
    assert [(r["t"], r["d"]["amount"], r["d"]["corrupt"]) for r in rows] == [(t, None, True) for t in BROKEN]
    fine = spark.createDataFrame([('{"amount":"Infinity"}',), (' {"amount":2} ',)], "t string").select(
        records.decode_value(F.col("t").cast("binary")).alias("d")).collect()
    assert [(r["d"]["amount"], r["d"]["corrupt"]) for r in fine] == [(float("inf"), False), (2.0, False)]


def test_requests_end_with_their_object(spark):
    body = '{"amount":"45.5%s","hour":1,"day_of_week":1,"merchant":"m","category":"c"}%s'
    df = spark.createDataFrame([(1, body % ("", "")), (2, body % ("", "x")), (3, body % ("\\n", ""))],
                               "request_id long, body string")
    assert {r["request_id"]: r["errors"] for r in validate_requests(df).collect()} == {
        1: [], 2: ["body"], 3: ["amount"]}


def test_command_line_follows_the_configured_master(data_dir):
    code = ("from cardrisk.__main__ import main; from pyspark.sql import SparkSession; import sys;"
            f"main(['risk_level_distribution', {os.path.join(data_dir, 'sf0.001')!r}]);"
            "print('MASTER', SparkSession.getActiveSession().sparkContext.master)")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", code], env=env, cwd=root, capture_output=True, text=True)
    assert "MASTER local[2]" in done.stdout, done.stderr[-2000:]


def test_a_large_table_in_one_file_is_dealt_to_all_cores(spark, scratch, monkeypatch):
    spark.range(10_000).coalesce(1).write.parquet(f"{scratch}/rows")
    table = spark.read.parquet(f"{scratch}/rows")
    assert session.spread(table).rdd.getNumPartitions() == 1
    monkeypatch.setattr(session, "SPREAD_FROM", 10_000)
    sizes = [len(part) for part in session.spread(table).rdd.glom().collect()]
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) - min(sizes) <= len(sizes)
    assert session.spread(table).agg(F.count("*"), F.countDistinct("id")).first() == (10_000, 10_000)

"""Readers for the project's Parquet tables.

Each table is one Parquet dataset named ``<name>.parquet`` under a tables
folder. Reads are plain ``spark.read.parquet`` so column pruning and filter
pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TOPIC = "txn_topic"
TRAINING_ROWS = "training_rows"
SCORE_REQUESTS = "score_requests"
REQUEST_TIMINGS = "request_timings"
FEATURE_BATCHES = "feature_batches"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Parquet at ``path`` read with a known schema; a folder never written reads as empty.

    Outputs of jobs over empty input (a stream that ran no micro-batch, a store
    that received no rows) hold no data files, so their schema cannot be
    inferred and is given instead.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw topic records: partition, offset, timestamp, timestampType, topic, key, value."""
    return read_table(spark, tables_dir, TOPIC)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRAINING_ROWS)


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORE_REQUESTS)


def request_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, REQUEST_TIMINGS)


def feature_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FEATURE_BATCHES)

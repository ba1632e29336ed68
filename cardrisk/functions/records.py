"""Transaction message schema, JSON decoding and encoding, event times.

A message value is one UTF-8 JSON object with nine fields. Decoding is
permissive: a field of the wrong JSON type becomes null (and marks the
record corrupt), a value that is not a JSON object gives nine nulls (and is
corrupt), and a null value or ``{}`` gives nine nulls without being corrupt.
Everything here is a built-in column expression, so it runs inside
whole-stage code generation on batch and streaming DataFrames alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

#: The nine transaction fields in message order, with their decoded types.
TRANSACTION_SCHEMA = StructType([
    StructField("transaction_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("amount", DoubleType()),
    StructField("merchant", StringType()),
    StructField("category", StringType()),
    StructField("hour", IntegerType()),
    StructField("day_of_week", IntegerType()),
    StructField("is_fraud", IntegerType()),
    StructField("timestamp", StringType()),
])
TRANSACTION_FIELDS = [f.name for f in TRANSACTION_SCHEMA.fields]

_CORRUPT = "_corrupt_payload"
_DECODE_SCHEMA = StructType(TRANSACTION_SCHEMA.fields + [StructField(_CORRUPT, StringType())])
_DECODE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    # "NaN", "Infinity" and "-Infinity" are valid amounts.
    "allowNonNumericNumbers": "true",
    "allowSingleQuotes": "false",
}
#: Other spellings of infinity, which the parser would take for numbers.
_ODD_INFINITY = r'"amount"\s*:\s*"(\+INF|-INF|\+Infinity)"'


def is_one_json_value(text: Column) -> Column:
    """True if ``text`` holds one JSON value and nothing after it; null for null.

    Parsers stop at the end of the first value. As the first element of a list
    with a known second one, the text must end there too.
    """
    listed = F.concat(F.lit("["), text, F.lit(',"~end~"]'))
    return F.when(text.isNotNull(), F.coalesce(F.json_array_length(listed) == 2, F.lit(False)))

#: The envelope columns of a topic record, as a Kafka source delivers them.
TOPIC_SCHEMA = StructType([
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
    StructField("topic", StringType()),
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
])


def value_text(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences are replaced."""
    return F.make_valid_utf8(value.cast("string"))


def decode_value(value: Column) -> Column:
    """Parse a message value into the nine fields plus a corrupt marker.

    Returns a struct with the nine transaction fields and ``corrupt``.
    """
    text = value_text(value)
    parsed = F.from_json(F.when(is_one_json_value(text), text).otherwise(F.when(text.isNotNull(), "")),
                         _DECODE_SCHEMA, _DECODE_OPTIONS)
    odd = F.coalesce(F.abs(parsed["amount"]) == float("inf"), F.lit(False)) & text.rlike(_ODD_INFINITY)
    corrupt = value.isNotNull() & (parsed.isNull() | parsed[_CORRUPT].isNotNull() | odd)
    fields = {name: parsed[name] for name in TRANSACTION_FIELDS}
    fields["amount"] = F.when(~odd, parsed["amount"])
    return F.struct(*[field.alias(name) for name, field in fields.items()], corrupt.alias("corrupt"))


def decode_records(raw: DataFrame, envelope: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Decode every topic row, keeping ``partition``, ``offset`` and ``envelope`` columns.

    The broker timestamp is renamed ``broker_timestamp`` so that it does not
    clash with the ``timestamp`` field inside the message. The output also
    carries ``null_value`` (the message value was null). Rows are not
    deduplicated here; see :func:`distinct_records`.
    """
    renamed = [F.col(c).alias("broker_timestamp" if c == "timestamp" else c) for c in envelope]
    return (raw.select(F.col("partition"), F.col("offset"), *renamed,
                       decode_value(F.col("value")).alias("_m"),
                       F.col("value").isNull().alias("null_value"))
            .select("partition", "offset",
                    *["broker_timestamp" if c == "timestamp" else c for c in envelope],
                    *[F.col(f"_m.{name}").alias(name) for name in TRANSACTION_FIELDS],
                    F.col("_m.corrupt").alias("corrupt"), "null_value"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Rows sharing a position are byte-identical copies, so any one of them
    stands for the record. Decoding happens before this shuffle so only the
    decoded columns a query uses cross the network, never whole payloads.
    """
    return records.dropDuplicates(["partition", "offset"])


def encode_value(fields: list[Column] | None = None) -> Column:
    """JSON text of the nine fields, nulls written as JSON null.

    Decoding the text with :func:`decode_value` gives back the same values;
    doubles are written in their shortest round-tripping form.
    """
    cols = fields if fields is not None else [F.col(n) for n in TRANSACTION_FIELDS]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


_EVENT_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):([0-5]\d):([0-5]\d(?:\.\d{1,6})?)\z"


def event_time(text: Column) -> Column:
    """Parse local event-time text ``yyyy-MM-dd'T'HH:mm:ss[.ffffff]`` to ``timestamp_ntz``.

    A zone suffix, any other layout or an impossible date gives null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _EVENT_TIME_PATTERN, i)

    ok = text.rlike(_EVENT_TIME_PATTERN)
    parsed = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"),
        part(4).cast("int"), part(5).cast("int"), part(6).cast("decimal(16,6)"))
    return F.when(ok, parsed)


def local_micros(time: Column) -> Column:
    """Microseconds from 1970 to a local time without zone, whatever the session time zone."""
    whole = F.unix_date(F.to_date(time)).cast("long") * 86_400 + F.hour(time) * 3_600 + F.minute(time) * 60
    return (whole * 1_000_000 + F.date_part(F.lit("SECOND"), time) * 1_000_000).cast("long")


#: Layout of the local event-time text inside a message.
EVENT_STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def event_stamp(ts: Column | None = None) -> Column:
    """ISO-8601 local event-time text of ``ts`` (default: now), microseconds, no zone."""
    return F.date_format(ts if ts is not None else F.current_timestamp(), EVENT_STAMP_FORMAT)


def partition_date(ts: Column | None = None) -> Column:
    """The ``yyyy-MM-dd`` partition value of ``ts`` (default: today) as a date."""
    return F.to_date(ts) if ts is not None else F.current_date()


def assign_ids(df: DataFrame, column: str, prefix: str | None = None, key: str | None = None) -> DataFrame:
    """Add ``column``: ``prefix`` followed by ``key`` when a key is given, else a random UUID.

    Keyed ids are repeatable; UUIDs (version 4) are fresh on every run.
    """
    if key is not None:
        value = F.concat(F.lit(prefix or ""), F.col(key).cast("string"))
    else:
        value = F.expr("uuid()")
    return df.withColumn(column, value)

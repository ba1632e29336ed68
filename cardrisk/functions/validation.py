"""Validation of scoring-request bodies.

A body is valid when it is a JSON object whose five required fields have
usable types:

* ``amount``: a finite JSON number, or a string holding a plain decimal
  number such as ``"45.5"``;
* ``hour`` and ``day_of_week``: a whole number -- an integer, a whole-valued
  number such as ``2.0``, or a string of one such as ``"2"`` or ``"2.0"``;
* ``merchant`` and ``category``: JSON strings, the empty string included.

Null, missing fields, booleans, ``"NaN"``, ``"abc"``, ``2.5`` for an integer
and a number for a text field are invalid. No ranges are checked; extra
fields are ignored. The body is parsed once into a VARIANT so each field's
JSON type is known, and every check is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions.records import is_one_json_value

#: The required request fields, in the order errors are listed.
REQUEST_FIELDS = ("amount", "hour", "day_of_week", "merchant", "category")

_NUMBER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?\z"
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _is_number(kind: Column) -> Column:
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


def _finite(x: Column) -> Column:
    return (x.isNotNull() & ~F.isnan(x)
            & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))))


def _amount(kind: Column, text: Column, number: Column) -> Column:
    candidate = (F.when(_is_number(kind), number)
                 .when((kind == "STRING") & text.rlike(_DECIMAL_TEXT), text.cast("double")))
    return F.when(_finite(candidate), candidate)


def _whole(kind: Column, text: Column, number: Column) -> Column:
    candidate = (F.when(_is_number(kind), number)
                 .when((kind == "STRING") & text.rlike(_WHOLE_TEXT), text.cast("double")))
    ok = (_finite(candidate) & (candidate == F.floor(candidate))
          & (candidate >= F.lit(_INT_MIN)) & (candidate <= F.lit(_INT_MAX)))
    return F.when(ok, candidate.cast("int"))


def _text(kind: Column, text: Column, number: Column) -> Column:
    return F.when(kind == "STRING", text)


_COERCE = {"amount": _amount, "hour": _whole, "day_of_week": _whole, "merchant": _text, "category": _text}


def validate_requests(requests: DataFrame, body: str = "body",
                      keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """One row per request: ``keep`` columns, ``valid``, ``errors`` and the coerced values.

    ``errors`` lists failing fields in request order, or just ``body`` when
    the text is not a JSON object; it is empty for a valid request. The
    values are null unless the request is valid.

    The work is staged in successive projections -- parse once, extract each
    field once, type it once, then decide -- so no parsed value is
    re-derived inside a larger expression.
    """
    keep_cols = [F.col(k) for k in keep]
    parsed = requests.select(*keep_cols, F.try_parse_json(F.when(is_one_json_value(F.col(body)), F.col(body))).alias("_v"))
    fields = parsed.select(
        *keep, F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)).alias("_object"),
        *[F.try_variant_get("_v", f"$.{n}", "variant").alias(f"_f_{n}") for n in REQUEST_FIELDS])
    typed = fields.select(*keep, "_object", *[c for n in REQUEST_FIELDS for c in (
        F.schema_of_variant(f"_f_{n}").alias(f"_k_{n}"),
        F.try_variant_get(f"_f_{n}", "$", "string").alias(f"_s_{n}"),
        F.try_variant_get(f"_f_{n}", "$", "double").alias(f"_d_{n}"))])
    coerced = typed.select(*keep, "_object", *[
        _COERCE[n](F.col(f"_k_{n}"), F.col(f"_s_{n}"), F.col(f"_d_{n}")).alias(n) for n in REQUEST_FIELDS])
    field_errors = F.array_compact(F.array(*[
        F.when(F.col(n).isNull(), F.lit(n)) for n in REQUEST_FIELDS]))
    errors = F.when(F.col("_object"), field_errors).otherwise(F.array(F.lit("body")))
    checked = coerced.select(*keep, errors.alias("errors"), *REQUEST_FIELDS)
    valid = F.size("errors") == 0
    return checked.select(*keep, valid.alias("valid"), "errors",
                          *[F.when(valid, F.col(n)).alias(n) for n in REQUEST_FIELDS])

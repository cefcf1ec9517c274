"""JSON encoding and decoding of observation messages, kept JVM-side.

A message that is not exactly one JSON object in valid UTF-8 yields a row of
NULLs, and a field of the wrong JSON kind nulls only itself. Encoding writes
NULL fields out as ``null`` so a consumer always sees all nine keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monsoon.schemas import OBSERVATION, OBSERVATION_FIELDS, RESPONSE_BODY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# JSON has no NaN or Infinity: a string such as "NaN" in a number field is
# the wrong kind of value, not a number.
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}


# Text fields are parsed as variants, which remember whether a value was a string.
_PARSED = T.StructType(
    [
        T.StructField(f.name, T.VariantType() if f.dataType == T.StringType() else f.dataType)
        for f in OBSERVATION
    ]
)


def _one_value(value: Column | str, kind: T.DataType) -> Column:
    """An array whose first of two entries is the JSON value that ``value`` holds.

    The parser ignores what follows a complete value. Closing an array after
    the text, with one more entry, makes trailing text an error or a different count.
    """
    text = _col(value).cast("string")
    whole = F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit(",{}]")))
    return F.from_json(whole, T.ArrayType(kind), JSON_OPTIONS)


def decode_observation(value: Column | str) -> Column:
    """Struct of the nine observation fields parsed from JSON bytes or text."""

    def field(parsed: Column, f: T.StructField) -> Column:
        c = parsed[f.name]
        if f.dataType == T.StringType():
            c = F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))
        return c.alias(f.name)

    def typed(parsed: Column) -> Column:
        first = F.get(parsed, 0)
        return F.when(F.size(parsed) == 2, F.struct(*[field(first, f) for f in OBSERVATION]))

    # The one-entry array binds the parsed value, so that it is parsed once.
    return F.get(F.transform(F.array(_one_value(value, _PARSED)), typed), 0)


def is_json_object(value: Column | str) -> Column:
    """True when the bytes or text hold a JSON object (checked JVM-side).

    ``from_json`` with the observation schema returns a struct of NULLs for a
    JSON array or a truncated object as well as for ``{}``, so an object is
    recognised by parsing the text as a string map, which fails for anything
    but an object.
    """
    return json_object(value, T.StringType()).isNotNull()


def json_object(value: Column | str, kind: T.DataType) -> Column:
    """The keys and values of a JSON object as a map, NULL for anything else."""

    def only(parsed: Column) -> Column:
        return F.when(F.size(parsed) == 2, F.get(parsed, 0))

    # The one-entry array binds the parsed value, so that it is parsed once.
    return F.get(F.transform(F.array(_one_value(value, T.MapType(T.StringType(), kind))), only), 0)


def encode_observation(*fields: Column | str) -> Column:
    """UTF-8 JSON bytes of the nine observation fields, NULLs written as null."""
    cols = fields or tuple(OBSERVATION_FIELDS)
    return F.to_json(F.struct(*[_col(c) for c in cols]), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def decode_response_body(body: Column | str) -> Column:
    """Struct of the API response fields an observation is built from."""
    return F.from_json(_col(body), RESPONSE_BODY, JSON_OPTIONS)


def observation_from_body(body: Column | str) -> list[Column]:
    """The eight body-derived observation fields of a response, in message order.

    Only the first ``weather`` entry is used; a missing object, an empty list
    or a value of the wrong kind gives NULL for that field only.
    """
    b = decode_response_body(body)
    return [
        b["name"].alias("city"),
        b["coord"]["lat"].alias("latitude"),
        b["coord"]["lon"].alias("longitude"),
        b["main"]["temp"].alias("temperature"),
        b["main"]["humidity"].alias("humidity"),
        b["main"]["pressure"].alias("pressure"),
        b["wind"]["speed"].alias("wind_speed"),
        F.get(b["weather"], 0)["description"].alias("weather_description"),
    ]

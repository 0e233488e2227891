"""Reading fetched forecast payloads.

A payload is one site's response from the forecast service: top-level site
fields, an ``hourly_units`` object and an ``hourly`` object of parallel
lists.  Older loaders stored the Python ``repr`` of the response instead of
JSON (single quotes, ``None``, ``True``, ``False``), so the raw store holds
both forms.

Everything on the read path runs inside the JVM: the Python-literal tokens
are rewritten by substring replacement and the text is parsed once by
``from_json`` with every leaf read as a string.  Casting happens afterwards with ``try_cast``,
so one bad cell nulls that cell only rather than the whole array.
"""

from __future__ import annotations

import ast
import json
import sys
from collections.abc import Callable
from functools import reduce
from operator import or_

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Top-level scalar fields of a payload, in the order the staging layer
# exposes them.
SITE_FIELDS = [
    "latitude", "longitude", "generationtime_ms", "utc_offset_seconds",
    "timezone", "timezone_abbreviation", "elevation",
]
# Hourly series the warehouse reads; wind is optional and only some sites
# send it.
HOURLY_SERIES = ["time", "temperature_2m", "precipitation_probability"]
OPTIONAL_SERIES = ["wind_speed_10m"]
# Keys of a well-formed payload; anything else is reported as schema drift.
KNOWN_TOP_LEVEL_KEYS = SITE_FIELDS + ["hourly_units", "hourly"]

_str = StringType()
_arr = ArrayType(StringType())

PAYLOAD_SCHEMA = StructType(
    [StructField(name, _str) for name in SITE_FIELDS]
    + [
        StructField("hourly_units", StructType(
            [StructField(name, _str) for name in HOURLY_SERIES + OPTIONAL_SERIES])),
        StructField("hourly", StructType(
            [StructField(name, _arr) for name in HOURLY_SERIES + OPTIONAL_SERIES])),
        StructField("error", _str),
        StructField("reason", _str),
    ]
)

# Single-quoted strings are read natively by the JSON reader; a repr only
# escapes a quote with a backslash when the string holds both quote kinds.
JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "mode": "PERMISSIVE",
}

# A Python repr separates list items with ", " and keys from values with
# ": ", so a None/True/False value always follows "[", ", " or ": ".  Plain
# substring replacement (no regular expression) rewrites those spots.
PYTHON_TOKENS = {"None": "null", "True": "true", "False": "false"}
_VALUE_PREFIXES = ("[", ", ", ": ")
# A string that holds such a spot itself.  What follows a closing quote is never a
# character other than these, so the quote is an opening one.
_TOKEN_IN_STRING = r"'[^':,\]}][^']*?(?:\[|, |: )(?:None|True|False)"
# A byte escape, which JSON lacks, after an even number of backslashes.
_BYTE_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-f]{2})"


def looks_python_literal(text: Column) -> Column:
    """True when the text opens like a Python dict repr (``{'``)."""
    return F.ltrim(text).startswith("{'")


def python_to_json_tokens(text: Column) -> Column:
    """Rewrite ``None``/``True``/``False`` value tokens of a Python literal.

    Quotes are left alone: the JSON reader accepts single-quoted strings.
    Text that does not look like a Python literal passes through unchanged.
    """
    plain = F.when(F.contains(text, F.lit("\\x")), F.regexp_replace(text, _BYTE_ESCAPE, r"$1\\u00$2")).otherwise(text)
    # Every other part between quotes is outside the strings.  Where a string is in
    # double quotes, for the apostrophe in it, the parts can't be told apart.
    parts = F.transform(F.split(plain, "'"), lambda part, i: F.when(i % 2 == 0, _json_tokens(part)).otherwise(part))
    careful = text.rlike(_TOKEN_IN_STRING) & ~F.contains(text, F.lit('"'))
    # Most payloads hold no token, which a plain search tells far sooner.
    tokens = reduce(or_, (F.contains(text, F.lit(token)) for token in PYTHON_TOKENS))
    rewritten = F.when(~tokens, plain).when(careful, F.array_join(parts, "'")).otherwise(_json_tokens(plain))
    return F.when(looks_python_literal(text), rewritten).otherwise(text)


def _json_tokens(text: Column) -> Column:
    for token, replacement in PYTHON_TOKENS.items():
        for prefix in _VALUE_PREFIXES:
            text = F.replace(text, F.lit(prefix + token), F.lit(prefix + replacement))
    return text


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` reads it.

    Spark would otherwise compute it anew for each field taken from it inside a
    conditional expression or in a filter.
    """
    return F.transform(F.array(value), use)[0]


def _closed(text: Column) -> Column:
    """The text, or NULL if an object is followed by anything but white space.

    Spark's JSON readers stop at the closing brace and would take the rest.
    """
    bare = F.trim(text, F.lit(" \t\r\n"))
    followed = F.startswith(bare, F.lit("{")) & ~F.endswith(bare, F.lit("}"))
    # Most payloads end with the brace.  Trimming reads the whole text, so only the others are trimmed.
    return F.when(F.endswith(text, F.lit("}")), text).when(followed, F.lit(None)).otherwise(text)


def parse_payload(text: Column) -> Column:
    """Parse payload text (JSON or Python literal) to ``PAYLOAD_SCHEMA``.

    NULL, empty, truncated or non-object text gives a NULL struct.
    """
    return F.from_json(python_to_json_tokens(_closed(text)), PAYLOAD_SCHEMA, JSON_OPTIONS)


def parse_any(text: Column) -> Column:
    """Parse JSON or Python-literal text into a VARIANT (NULL when invalid)."""
    return F.from_json(python_to_json_tokens(_closed(text)), "variant", JSON_OPTIONS)


def payload_form(text: Column) -> Column:
    """Classify payload text as ``'json'``, ``'python'`` or ``'invalid'``.

    ``json`` is text a strict JSON parser accepts; ``python`` is text that is
    not JSON but reads as a Python-literal object; NULL, empty and anything
    else is ``invalid``.
    """
    return (
        F.when(text.isNull() | text.rlike(r"^\s*$"), F.lit("invalid"))
        # No JSON opens that way, and what can be read of it is an object.
        .when(looks_python_literal(text), F.when(parse_any(text).isNotNull(), F.lit("python")).otherwise(F.lit("invalid")))
        .when(F.try_parse_json(_closed(text)).isNotNull(), F.lit("json"))
        .otherwise(F.lit("invalid"))
    )


def _python_literal_to_json(texts: pd.Series) -> pd.Series:
    """JSON text for each Python-literal object; None for anything else.

    ``ast.literal_eval`` reads only literals (no code runs) and ``json.dumps``
    writes floats in the same shortest form ``repr`` used, so every number
    keeps the text it was stored with.
    """
    def convert(text):
        if not isinstance(text, str) or not text.lstrip().startswith("{'"):
            return None
        try:
            value = ast.literal_eval(text)
        except (ValueError, SyntaxError, MemoryError, RecursionError, TypeError):
            return None
        if not isinstance(value, dict):
            return None
        try:
            return json.dumps(value, ensure_ascii=False, allow_nan=False)
        except (TypeError, ValueError):
            return None

    return texts.map(convert)


# Ship the helper by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
python_literal_to_json = F.pandas_udf(_python_literal_to_json, StringType())


def normalized_json(text: Column, form: Column | None = None) -> Column:
    """Standard JSON text for a payload; ``form`` may carry its ``payload_form``.

    JSON text is returned byte for byte; a Python-literal object is rewritten
    as JSON by an Arrow-batched helper (falling back to the JVM's own
    re-serialisation); anything else is returned unchanged.
    """
    form = payload_form(text) if form is None else form
    converted = F.coalesce(python_literal_to_json(F.when(looks_python_literal(text), text)), F.to_json(parse_any(text)))
    return F.when(form == "python", converted).otherwise(text)


def cast_double(c: Column) -> Column:
    return c.try_cast("double")


def cast_bigint(c: Column) -> Column:
    return c.try_cast("bigint")


def site_columns(parsed: Column) -> list[Column]:
    """Typed top-level and unit fields of a parsed payload, staging order."""
    return [
        cast_double(parsed["latitude"]).alias("latitude"),
        cast_double(parsed["longitude"]).alias("longitude"),
        cast_double(parsed["generationtime_ms"]).alias("generationtime_ms"),
        cast_bigint(parsed["utc_offset_seconds"]).alias("utc_offset_seconds"),
        parsed["timezone"].alias("timezone"),
        parsed["timezone_abbreviation"].alias("timezone_abbreviation"),
        cast_double(parsed["elevation"]).alias("elevation"),
        parsed["hourly_units"]["time"].alias("hourly_units_time"),
        parsed["hourly_units"]["temperature_2m"].alias("hourly_units_temperature_2m"),
        parsed["hourly_units"]["precipitation_probability"].alias(
            "hourly_units_precipitation_probability"),
    ]

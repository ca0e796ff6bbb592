"""Number, timestamp and JSON parsers that return null on malformed input instead of failing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _anchor_with_whitespace(pattern: str) -> str:
    return rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


# Spark's casts accept values outside the export format ("1d", "inf", "2025-1"), so the input is
# validated with a regex first.
_NUMBER_PATTERN = _anchor_with_whitespace(
    r"([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)"
)
_DAY_FIRST_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}(?: \d\d:\d\d(?::\d\d)?)?"
_YEAR_FIRST_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?"
_TIMESTAMP_PATTERN = _anchor_with_whitespace(
    f"({_DAY_FIRST_PATTERN}|{_YEAR_FIRST_PATTERN})"
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_number(text: Column | str) -> Column:
    """Parse a finite number from ASCII digits with an optional sign, decimal point and exponent."""
    number = F.nullif(F.regexp_extract(text, _NUMBER_PATTERN, 1), F.lit("")).cast(
        "double"
    )
    return F.nullif(F.nullif(number, F.lit(float("inf"))), F.lit(float("-inf")))


def parse_time(text: Column | str) -> Column:
    """Parse `dd/MM/yyyy[ HH:mm[:ss]]` or `yyyy-MM-dd[ HH:mm:ss]` as a `timestamp_ntz`.

    The session time zone is never applied, so times in a daylight saving gap are preserved.
    """
    raw = F.regexp_extract(text, _TIMESTAMP_PATTERN, 1)
    iso_date = F.concat_ws("-", raw.substr(7, 4), raw.substr(4, 2), raw.substr(1, 2))
    iso_timestamp = F.concat(iso_date, raw.substr(11, 9))
    return (
        F.when(raw.contains("/"), iso_timestamp)
        .otherwise(raw)
        .try_cast("timestamp_ntz")
    )


def is_json(text: Column) -> Column:
    """Check whether the entire string is a single JSON value.

    Spark's parsers ignore anything after the first value, so the text is wrapped in an array whose
    second element must be a sentinel. The sentinel is the text's own hash, so it cannot be forged.
    """
    sentinel = F.sha1(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    elements = F.from_json(wrapped, "array<string>", _STRICT_JSON)
    return F.get(elements, 1).eqNullSafe(sentinel) & text.isNotNull()


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse `text` using `schema`; return null unless the entire string is one JSON object."""
    return F.when(text.rlike(r"\A\s*\{") & is_json(text), F.from_json(text, schema))

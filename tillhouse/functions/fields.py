"""Parse raw CSV lines into typed values without raising on malformed input.

Spark's CSV reader and casts are permissive: they tolerate malformed quotes, trim whitespace, round
extra digits and accept partial dates. Ingestion needs to detect invalid values, so each value is
validated against a regex first and becomes null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'

_INTEGER = r"-?[0-9]++"
_DECIMAL = r"-?[0-9]++(?:\.[0-9]{1,2})?"
_ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_SLASHED_DATE = r"[0-9]{2}/[0-9]{2}/[0-9]{4}"
_NAMED_MONTH_DATE = r"[0-9]{2}-[A-Za-z]{3}-[0-9]{4}"
_CLOCK_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Null placeholders and padding characters written by tills.
_NULL_TOKENS = "(?i:NULL|N/A)"
_WHITESPACE = " \t\N{NO-BREAK SPACE}"


def _matches(text: Column, pattern: str) -> Column:
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def decode_line(raw: Column) -> Column:
    """Decode bytes as UTF-8 with a Latin-1 fallback, stripping any BOM and trailing carriage return."""
    has_bom = F.startswith(raw, F.lit(_BYTE_ORDER_MARK))
    body = F.when(has_bom, F.substr(raw, F.lit(len(_BYTE_ORDER_MARK) + 1))).otherwise(
        raw
    )
    as_utf8 = body.cast("string")
    text = F.when(F.is_valid_utf8(as_utf8), as_utf8).otherwise(
        F.decode(body, "ISO-8859-1")
    )
    return F.when(
        F.endswith(raw, F.lit(b"\r")), F.left(text, F.length(text) - 1)
    ).otherwise(text)


def split_record(line: Column, num_fields: int) -> Column:
    """Split a CSV line, preserving quotes. Return null if it is malformed or has the wrong field count."""
    unquoted = F.split(line, ",", num_fields + 1)
    is_well_formed = _matches(
        line, f"(?:(?:{_FIELD}),){{{num_fields - 1}}}(?:{_FIELD})"
    )
    quoted = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(line.contains('"'), F.when(is_well_formed, quoted)).when(
        F.size(unquoted) == num_fields, unquoted
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from :func:`split_record`."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        F.startswith(field, F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def tidy(text: Column) -> Column:
    """Trim whitespace and convert empty strings and null placeholders to null."""
    trimmed = F.btrim(text, F.lit(_WHITESPACE))
    return F.when(
        ~_matches(text, f"[{_WHITESPACE}]*+(?:{_NULL_TOKENS})?[{_WHITESPACE}]*+"),
        trimmed,
    )


def normalize_field(text: Column, data_type: DataType) -> Column:
    """Normalize a value for :func:`parse` by removing thousands separators or converting dates to ISO format."""
    if isinstance(data_type, NumericType):
        return F.replace(text, F.lit(","))
    if isinstance(data_type, DateType):
        month_start = F.try_to_date(
            F.concat(F.lit("2000-01-"), F.substring(text, 4, 3)), "yyyy-dd-MMM"
        )
        month = F.when(_matches(text, _SLASHED_DATE), F.substring(text, 4, 2)).when(
            _matches(text, _NAMED_MONTH_DATE), F.date_format(month_start, "MM")
        )
        dash = F.lit("-")
        return F.coalesce(
            F.concat(
                F.substring(text, -4, 4), dash, month, dash, F.substring(text, 1, 2)
            ),
            text,
        )
    return text


def parse(text: Column, data_type: DataType) -> Column:
    """Cast normalized text to ``data_type``, returning null on invalid input or overflow."""
    if isinstance(data_type, StringType):
        return text
    patterns = {
        IntegerType: _INTEGER,
        LongType: _INTEGER,
        DecimalType: _DECIMAL,
        DateType: _ISO_DATE,
    }
    return F.when(
        _matches(text, patterns[type(data_type)]),
        text.try_cast(data_type.simpleString()),
    )


def validate_time(text: Column) -> Column:
    """Return the text if it is a valid ``HH:mm:ss`` time, otherwise null."""
    return F.when(_matches(text, _CLOCK_TIME), text)

"""Strict parsing and validation of JSON from external sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SENTINEL_FIELD = "_seal"


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one well-formed JSON object.

    Spark ignores content after the first value and recovers from errors inside requested fields. To be strict,
    parse ``[text, sentinel]`` and read only the sentinel, which the parser reaches only if the syntax is valid.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        sentinel.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{_SENTINEL_FIELD}: bigint>>", STRICT_JSON
    )[_SENTINEL_FIELD]
    return F.coalesce(
        text.rlike(r"\A\s*\{") & (F.get(parsed, 1) == sentinel), F.lit(False)
    )


def join_json_strings(variant: Column, separator: str) -> Column:
    """Join a JSON array of strings with ``separator``. A single string is returned unchanged."""
    return F.coalesce(
        F.array_join(variant.try_cast("array<string>"), separator),
        variant.try_cast("string"),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null for invalid dates and other formats."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))

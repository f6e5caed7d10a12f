"""String expressions for rule-based matching and template rendering."""

from collections.abc import Iterable, Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(
    cases: Iterable[tuple[Column, Column | str]], otherwise: Column | str | None = None
) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return (
        F.lit(otherwise).cast("string") if expr is None else expr.otherwise(otherwise)
    )


def label_by_pattern(
    text: Column, patterns: Mapping[str, str], otherwise: Column | str | None = None
) -> Column:
    """Return the first label in ``patterns`` whose regex matches anywhere in ``text``."""
    return case_when(
        ((text.rlike(pattern), label) for label, pattern in patterns.items()), otherwise
    )


def label_by_value(
    text: Column,
    groups: Mapping[str, Iterable[str]],
    otherwise: Column | str | None = None,
) -> Column:
    """Return the first label in ``groups`` whose values include an exact match for ``text``."""
    return case_when(
        ((text.isin(*values), label) for label, values in groups.items()), otherwise
    )


def extract_or_null(text: Column, pattern: str) -> Column:
    """Extract capture group 1 from the first match of ``pattern``, or null (not ``''``) if there is no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace, including non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def render_template(template_text: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the matching column in ``values``. Nulls render as empty strings."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template_text):
        parts += (
            [F.lit(literal), values[name].cast("string")] if name else [F.lit(literal)]
        )
    return F.concat_ws("", *parts)

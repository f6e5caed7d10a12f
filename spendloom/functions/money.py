"""Exact money arithmetic and formatting.

Amounts stay decimal, so totals do not depend on how rows are partitioned. Intermediate sums keep the full source
scale; only a report's final totals are rounded, to six decimal places. Formatted values are rounded half to even
and never show a negative zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

MONEY = "decimal(38,6)"
# For individual amounts whose source type is not decimal: fits byte-seconds up to 1e26 at a resolution of 1e-12.
WIDE_AMOUNT = "decimal(38,12)"

_MAX_PRECISION = 38
_REPORTED_PLACES, _DOUBLE_PLACES = 6, 12
# Integer digits. Money stays below precision 38 because Spark reduces the scale by one when adding at max precision.
_MONEY_DIGITS, _QUANTITY_DIGITS = 20, 26


def exact_decimal_type(
    *source_types: DataType, is_quantity: bool = False
) -> DecimalType:
    """Return the decimal type used to compute and store amounts of ``source_types`` and their sums."""
    scales = [
        dtype.scale if isinstance(dtype, DecimalType) else _DOUBLE_PLACES
        for dtype in source_types
    ]
    scale = max(_REPORTED_PLACES, *scales)
    return DecimalType(
        min(
            _MAX_PRECISION, scale + (_QUANTITY_DIGITS if is_quantity else _MONEY_DIGITS)
        ),
        scale,
    )


def cast_or_fail(amount: Column, dtype: DecimalType) -> Column:
    """Cast ``amount`` to ``dtype``. A failed cast raises instead of returning null, regardless of ANSI mode."""
    error = F.raise_error(
        F.concat(
            F.lit(f"an amount does not fit {dtype.simpleString()}: "),
            amount.cast("string"),
        )
    )
    return F.when(amount.isNotNull(), F.coalesce(amount.try_cast(dtype), error))


def widen_decimal_type(dtype: DataType) -> DataType:
    """Return the published type of a column: decimals are widened to precision 38 and keep their scale."""
    return (
        DecimalType(_MAX_PRECISION, dtype.scale)
        if isinstance(dtype, DecimalType)
        else dtype
    )


def widen_decimal_columns(df: DataFrame) -> DataFrame:
    """Apply `widen_decimal_type` to every decimal column. Values are unchanged."""
    to_widen = [
        field
        for field in df.schema
        if widen_decimal_type(field.dataType) != field.dataType
    ]
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(widen_decimal_type(field.dataType))
            for field in to_widen
        }
    )


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null ``amount`` with 0."""
    return F.coalesce(amount, F.lit(0))


def subtotal(amount: Column | str) -> Column:
    """Sum ``amount`` without rounding, returning 0 for empty or all-null input."""
    return zero_if_null(F.sum(amount))


def subtotals(*names: str) -> list[Column]:
    """Return a `subtotal` for each column, aliased to the column's name."""
    return [subtotal(name).alias(name) for name in names]


def total(amount: Column | str) -> Column:
    """Return the `subtotal` of ``amount``, rounded to the reporting scale."""
    return subtotal(amount).cast(MONEY)


def totals(*names: str) -> list[Column]:
    """Return a `total` for each column, aliased to the column's name."""
    return [total(name).alias(name) for name in names]


def _round_to_scale(amount: Column, scale: int) -> Column:
    return F.bround(amount, scale).try_cast(f"decimal(38,{scale})")


def format_dollars(amount: Column, prefix: str = "$") -> Column:
    """Format ``amount`` with thousands separators, e.g. ``$1,234.50`` or ``$-3.20``."""
    return F.concat(F.lit(prefix), F.format_number(_round_to_scale(amount, 2), 2))


def format_plain_dollars(amount: Column) -> Column:
    """Format ``amount`` without thousands separators, e.g. ``$1234.50``."""
    return F.concat(F.lit("$"), _round_to_scale(amount, 2).cast("string"))


def format_percent(fraction: Column, scale: int) -> Column:
    """Format a fraction as a percentage with ``scale`` decimal places, e.g. ``67.0%``."""
    # Round first, because multiplying a max-precision decimal would lose digits.
    percent = F.bround(fraction, scale + 2) * 100
    return F.concat(_round_to_scale(percent, scale).cast("string"), F.lit("%"))

"""Safe casts for string cells that return null instead of raising on malformed input.

Each validates the format first, because Spark's casts are more permissive and slow when they fail.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    NumericType,
)

# Number of significant decimal digits a double is guaranteed to preserve.
_DOUBLE_PRECISION_DIGITS = 15


def whole_number(text: Column) -> Column:
    """Parse a 64-bit integer. Accepts `20.0`, as written by spreadsheets, but not `7.5`."""
    integer_part = F.substring_index(text, ".", 1)
    return F.when(text.rlike(r"^[+-]?[0-9]+(?:\.0+)?\z"), integer_part.try_cast("long"))


def finite_number(text: Column) -> Column:
    """Parse a double in decimal or scientific notation; null for `NaN`, `Infinity` and overflow."""
    number = text.try_cast("double")
    is_well_formed = text.rlike(r"^-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z")
    return F.when(is_well_formed & (F.abs(number) < float("inf")), number)


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def truth_value(text: Column) -> Column:
    """Parse `true` or `false` as a boolean, ignoring case."""
    return F.when(text.rlike(r"(?i)^(?:true|false)\z"), text.try_cast("boolean"))


# Ordered narrowest first: type inference picks the first type that fits a column's values.
CASTS = {
    LongType(): whole_number,
    DoubleType(): finite_number,
    DateType(): iso_date,
    BooleanType(): truth_value,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse the text as `data_type`, returning null on failure."""
    return CASTS[data_type](text) if data_type in CASTS else text.try_cast(data_type)


def is_lossless_cast(text: Column, data_type: DataType) -> Column:
    """Check that a cast loses no information, such as a number's plus sign or leading zeros."""
    is_parseable = parse_as(text, data_type).isNotNull()
    if not isinstance(data_type, NumericType):
        return is_parseable
    num_digits = F.length(F.regexp_replace(text, "^[-0.]+|[eE].*|[.]", ""))
    fits_precision = (
        F.lit(True)
        if data_type == LongType()
        else num_digits <= _DOUBLE_PRECISION_DIGITS
    )
    return is_parseable & ~text.rlike(r"^(?:\+|-?0[0-9])") & fits_precision

"""Typing and validation of landed text values.

The raw table types thirteen numeric columns as decimals.  A value loads when
it is NULL or a plain decimal literal that fits the column's type: an optional
``-``, digits, and for scaled columns an optional ``.`` with at most ``scale``
fraction digits.  Spaces, ``+``, exponents and thousands separators are
rejected, even where a lenient cast would accept them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmart.schemas import RAW_COLUMNS, RAW_DECIMALS


def decimal_pattern(precision: int, scale: int) -> str:
    """Anchored pattern of a plain decimal literal that fits ``decimal(precision, scale)``.

    Leading zeros do not count towards the integer digits, so ``0000001`` fits
    ``decimal(6,0)`` while ``10000.00`` does not fit ``decimal(6,2)``.
    """
    whole = r"-?0*[0-9]{1," + str(precision - scale) + "}"
    if scale == 0:
        return "^" + whole + r"\z"
    return "^" + whole + r"(\.[0-9]{0," + str(scale) + r"})?\z"


def typed_decimal(text: Column, precision: int, scale: int) -> Column:
    """The decimal a text value loads as, or NULL when it is NULL or invalid."""
    return F.when(text.rlike(decimal_pattern(precision, scale)), text.try_cast(f"decimal({precision},{scale})"))


def is_invalid_decimal(text: Column, precision: int, scale: int) -> Column:
    """True for a non-NULL value that would not load into ``decimal(precision, scale)``."""
    return text.isNotNull() & ~text.rlike(decimal_pattern(precision, scale))


def typed_raw_columns(prefix: str = "", validated: bool = False) -> list[Column]:
    """The 23 raw columns typed as the raw table holds them, in landing order.

    With ``validated`` the rows are known to come from files whose every value
    is valid, so a plain ``try_cast`` types them without checking the pattern
    again.
    """
    out = []
    for name in RAW_COLUMNS:
        col = F.col(prefix + name)
        if name in RAW_DECIMALS:
            precision, scale = RAW_DECIMALS[name]
            if validated:
                col = col.try_cast(f"decimal({precision},{scale})")
            else:
                col = typed_decimal(col, precision, scale)
        out.append(col.alias(name))
    return out


def packed_id(text: Column) -> Column:
    """An identifier as bytes: half as long where it is written in lower-case hexadecimal digits, as trip and taxi ids are.

    The first byte tells whether digits or the text itself follow, so any text comes back by :func:`unpacked_id`,
    and different texts stay different.
    """
    digits = F.unhex(text)
    return F.when(F.lower(F.hex(digits)) == text, F.concat(F.unhex(F.lit("01")), digits)).otherwise(
        F.concat(F.unhex(F.lit("00")), text.cast("binary"))
    )


def unpacked_id(packed: Column) -> Column:
    """The text that :func:`packed_id` packed."""
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.unhex(F.lit("01")), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def invalid_value_entries() -> Column:
    """Array of ``(column_name, value)`` structs for the row's values that would not load.

    Empty when the whole row loads.  Filtering on the array keeps the check
    inside one projection instead of one pass per column.
    """
    entries = [
        F.when(
            is_invalid_decimal(F.col(name), *RAW_DECIMALS[name]),
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value")),
        )
        for name in RAW_COLUMNS
        if name in RAW_DECIMALS
    ]
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def invalid_value_count() -> Column:
    """Number of values in the row that would not load."""
    terms = [
        is_invalid_decimal(F.col(name), *RAW_DECIMALS[name]).cast("int")
        for name in RAW_COLUMNS
        if name in RAW_DECIMALS
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


# Wall-clock text as the trip API serves it: date, 'T', time; anything after the
# seconds (a fraction or a zone suffix) is cut off, not converted.
WALL_CLOCK_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"


def wall_clock(text: Column) -> Column:
    """Zone-less timestamp from the first 19 characters; NULL when not a valid date-time."""
    return F.when(
        text.rlike(WALL_CLOCK_PATTERN), F.substring(text, 1, 19).try_cast("timestamp_ntz")
    )

"""Byte conversion and integer parsing helpers."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when


def integer_pattern(min_value: int, max_value: int) -> str:
    """Build a regex matching integers from `min_value` to `max_value`, with an optional sign and leading zeros.

    `min_value` must be negative and have as many digits as `max_value`. The pattern lets a whole file be validated
    in one scan, without first splitting it into millions of strings.
    """

    def build_bounded_pattern(limit: int) -> str:
        digits = str(limit)
        below_limit_patterns = [
            f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
            for index, digit in enumerate(digits)
            if digit != "0"
        ]
        return f"0*(?:{'|'.join([digits, *below_limit_patterns])})"

    short_int_pattern = f"[+-]?+[0-9]{{1,{len(str(max_value)) - 1}}}+"
    return rf"(?:{short_int_pattern}|\+?{build_bounded_pattern(max_value)}|-{build_bounded_pattern(-min_value)})(?![0-9])"


INT32_PATTERN = integer_pattern(-(2**31), 2**31 - 1)


class Mode(StrEnum):
    """Conventions for byte signedness, boundary handling and orientation.

    GEOMETRIC reads bytes as 0..255, clips at the grid boundary and reorients vectors with the volume.
    COMPAT reproduces legacy training sets: bytes are signed, edges wrap, and an orientation changes the
    position at which the original image is sampled.
    """

    GEOMETRIC = "geometric"
    COMPAT = "compat"


def unsigned(value: Column) -> Column:
    """Convert a signed byte to the unsigned range 0..255."""
    return when(value < 0, value + 256).otherwise(value)


def signed(value: Column) -> Column:
    """Convert a byte to the signed range -128..127."""
    return when(value > 127, value - 256).otherwise(value)


def read_byte(value: Column, mode: Mode) -> Column:
    """Return a stored byte unchanged in COMPAT mode, otherwise convert it to unsigned."""
    return value if mode == Mode.COMPAT else unsigned(value)


def parse_int(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 32-bit integer. Return null for anything else, including whitespace."""
    return when(text.rlike(rf"\A{INT32_PATTERN}\z"), text.try_cast("int"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))

"""Numeric parsing, rounding and exact money arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction. No
# exponent, no thousands separator, no padding; "1d", "12.5.0" and "1.234.56"
# do not match (Spark's own cast would accept "1d"). ``\z`` is the very end: ``$`` would
# let a final line break pass.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PLAIN_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Whole numbers written with a zero fraction, as spreadsheets export them ("2021.0").
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"

MONEY_TYPE = "decimal(28,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma_to_point(c: Column | str) -> Column:
    """Every comma becomes a point, as a decimal-comma export expects."""
    return F.replace(_col(c), F.lit(","), F.lit("."))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text, after the decimal-comma rule, is a plain decimal number."""
    return decimal_comma_to_point(c).rlike(PLAIN_DECIMAL_PATTERN)


def parse_decimal(c: Column | str, strict: bool = False) -> Column:
    """Text with a decimal point or comma to double.

    Junk becomes null, or, with ``strict``, fails the job with the offending
    value in the message.
    """
    c = _col(c)
    text = decimal_comma_to_point(c)
    ok = text.rlike(PLAIN_DECIMAL_PATTERN)
    parsed = F.when(ok, text.try_cast("double"))
    if strict:
        return F.when(c.isNotNull() & ~ok, F.raise_error(F.concat(F.lit("not a decimal number: "), c))).otherwise(
            parsed
        )
    return parsed


def parse_integer(c: Column | str) -> Column:
    """Text made only of digits (optionally signed) to int; anything else null."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INTEGER_PATTERN), c.try_cast("int"))


def parse_whole_number(c: Column | str) -> Column:
    """``2021`` or ``2021.0`` to int 2021; anything else null."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), F.substring_index(c, ".", 1).try_cast("int"))


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Scale, round half to even, unscale: the binary-float rounding of ``round(x, 2)`` in Python."""
    scale = float(10**digits)
    return F.rint(_col(c) * scale) / scale


def to_money(c: Column | str) -> Column:
    """A price rounded to cents as an exact decimal, so sums do not depend on addition order.

    Null for prices of more than 26 digits before the point.
    """
    return F.round(_col(c), 2).try_cast(MONEY_TYPE)


def money_sum(c: Column | str) -> Column:
    """Exact sum to the cent, returned as double; null when there is no non-null price."""
    return F.sum(to_money(c)).cast("double")


def money_mean(c: Column | str) -> Column:
    """Exact cent sum over the count of non-null prices, as double; null when there is none."""
    c = _col(c)
    return F.try_divide(F.sum(to_money(c)).cast("double"), F.count(c).cast("double"))


def mean_of_sums(total: Column | str, count: Column | str) -> Column:
    """Mean from an additive (sum, count) pair; null when the count is zero."""
    return F.try_divide(_col(total).cast("double"), F.when(_col(count) > 0, _col(count)).cast("double"))

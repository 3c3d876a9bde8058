"""Parsing of instants and dates written in several formats.

Each accepted format is a fixed-width *shape* (``dddd-dd-dd dd:dd`` stands for
``2024-03-05 14:30``) plus the positions of its fields. The shape a text fits
picks the format, the fields are cut out, put into year-first order and cast,
which rejects impossible dates (30 February, hour 24) with a null. Year-first
instants with seconds, the most common ones, are cast as they are. This keeps parsing independent of the session time zone
(no daylight-saving gap can move a wall-clock time), makes every pattern match
the whole string, and never raises on junk, even under ANSI mode.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class InstantFormat:
    """One accepted text layout.

    ``shapes`` are the accepted texts with every digit written ``d``.
    ``fields`` maps y, M, d, H, m, s to 1-based (position, length) slices of
    the text; a missing field is 0 (seconds). ``ampm`` is the position of an
    ``AM``/``PM`` marker, turning H into a 12-hour clock. ``two_digit_year``
    reads y as 20yy. ``swap_day_month`` marks an ambiguous day/month layout:
    it is read as written first and, if that is impossible, with day and
    month swapped. Texts of a ``castable`` layout are read by a plain cast.
    """

    name: str
    shapes: tuple[str, ...]
    fields: tuple[tuple[str, int, int], ...]
    ampm: int | None = None
    two_digit_year: bool = False
    swap_day_month: bool = False
    castable: bool = False


# Booking instants: ISO with space or T, year-first with slashes and no
# seconds, US month-day-year with a 12-hour clock, and the ambiguous
# slash layout read month first, then day first.
FLIGHT_INSTANT_FORMATS: tuple[InstantFormat, ...] = (
    InstantFormat(
        "yyyy-MM-dd HH:mm:ss",
        ("dddd-dd-dd dd:dd:dd", "dddd-dd-ddTdd:dd:dd"),
        (("y", 1, 4), ("M", 6, 2), ("d", 9, 2), ("H", 12, 2), ("m", 15, 2), ("s", 18, 2)),
        castable=True,
    ),
    InstantFormat(
        "yyyy/MM/dd HH:mm",
        ("dddd/dd/dd dd:dd",),
        (("y", 1, 4), ("M", 6, 2), ("d", 9, 2), ("H", 12, 2), ("m", 15, 2)),
    ),
    InstantFormat(
        "MM-dd-yyyy hh:mm a",
        ("dd-dd-dddd dd:dd AM", "dd-dd-dddd dd:dd PM"),
        (("M", 1, 2), ("d", 4, 2), ("y", 7, 4), ("H", 12, 2), ("m", 15, 2)),
        ampm=18,
    ),
    InstantFormat(
        "MM/dd/yyyy HH:mm",
        ("dd/dd/dddd dd:dd",),
        (("M", 1, 2), ("d", 4, 2), ("y", 7, 4), ("H", 12, 2), ("m", 15, 2)),
        swap_day_month=True,
    ),
)

# Customer sign-up dates: day first, falling back to month first when the
# day-first reading is impossible; ISO dates are always year-month-day.
CUSTOMER_DATE_FORMATS: tuple[InstantFormat, ...] = (
    InstantFormat(
        "dd/MM/yyyy", ("dd/dd/dddd",), (("d", 1, 2), ("M", 4, 2), ("y", 7, 4)), swap_day_month=True
    ),
    InstantFormat("yyyy-MM-dd", ("dddd-dd-dd",), (("y", 1, 4), ("M", 6, 2), ("d", 9, 2))),
    InstantFormat(
        "dd-MM-yyyy", ("dd-dd-dddd",), (("d", 1, 2), ("M", 4, 2), ("y", 7, 4)), swap_day_month=True
    ),
    InstantFormat(
        "dd.MM.yy",
        ("dd.dd.dd",),
        (("d", 1, 2), ("M", 4, 2), ("y", 7, 2)),
        two_digit_year=True,
        swap_day_month=True,
    ),
)


def _matches(c: Column, spec: InstantFormat) -> Column:
    shapes = "|".join(shape.replace("d", "[0-9]") for shape in spec.shapes)
    return c.rlike(rf"\A(?:{shapes})\z")


def _field(c: Column, spec: InstantFormat, name: str) -> Column:
    for field, pos, length in spec.fields:
        if field == name:
            return F.substring(c, pos, length)
    return F.lit("00")


def _build(c: Column, spec: InstantFormat, swapped: bool) -> Column:
    """The instant of a text that fits the shape: its fields are put into year-first order and cast."""
    year, month, day, hour, minute, second = (_field(c, spec, name) for name in "yMdHms")
    if spec.two_digit_year:
        year = F.concat(F.lit("20"), year)
    if swapped:
        month, day = day, month
    if spec.ampm is not None:
        # A 12-hour clock runs 1..12; 12 AM is midnight and 12 PM is noon.
        half_day = F.when(F.substring(c, spec.ampm, 2) == "PM", 12).otherwise(0)
        hour = F.when(hour.between("01", "12"), (hour.try_cast("int") % 12 + half_day).cast("string"))
    dash, colon = F.lit("-"), F.lit(":")
    return F.concat(year, dash, month, dash, day, F.lit(" "), hour, colon, minute, colon, second).try_cast("timestamp_ntz")


def _reading(c: Column, spec: InstantFormat) -> Column:
    if spec.castable:
        return c.try_cast("timestamp_ntz")
    as_written = _build(c, spec, swapped=False)
    if spec.swap_day_month:
        return F.coalesce(as_written, _build(c, spec, swapped=True))
    return as_written


def parse_instant(c: Column | str, formats: tuple[InstantFormat, ...] = FLIGHT_INSTANT_FORMATS) -> Column:
    """Text to ``timestamp_ntz`` using the first format whose shape matches; junk and impossible values null."""
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for spec in formats:
        out = (F.when if out is None else out.when)(_matches(c, spec), _reading(c, spec))
    return out


def swapped_reading_used(c: Column | str, formats: tuple[InstantFormat, ...] = FLIGHT_INSTANT_FORMATS) -> Column:
    """True when an ambiguous layout was read as written (e.g. month first), false when it fell back to the swap.

    Null for values of an unambiguous layout or that do not parse at all.
    """
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for spec in formats:
        if not spec.swap_day_month:
            continue
        as_written = _build(c, spec, swapped=False)
        cond = _matches(c, spec)
        value = F.when(as_written.isNotNull(), F.lit(True)).when(_build(c, spec, swapped=True).isNotNull(), F.lit(False))
        out = (F.when if out is None else out.when)(cond, value)
    return out if out is not None else F.lit(None).cast("boolean")


def other_reading(c: Column | str, formats: tuple[InstantFormat, ...] = FLIGHT_INSTANT_FORMATS) -> Column:
    """An ambiguous layout's instant with day and month swapped, if both readings are possible and differ; else null."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.lit(None).cast("timestamp_ntz")
    for spec in formats:
        if spec.swap_day_month:
            as_written, swapped = _build(c, spec, swapped=False), _build(c, spec, swapped=True)
            out = F.when(_matches(c, spec), F.when(as_written != swapped, swapped)).otherwise(out)
    return out


def parse_date(c: Column | str, formats: tuple[InstantFormat, ...] = CUSTOMER_DATE_FORMATS) -> Column:
    """Text to ``date`` with the same shape matching as :func:`parse_instant`."""
    return F.to_date(parse_instant(c, formats))


def format_instant(c: Column | str) -> Column:
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def format_date(c: Column | str) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def format_time_of_day(c: Column | str) -> Column:
    return F.date_format(c, "HH:mm:ss")

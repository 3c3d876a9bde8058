"""Column-to-column cleaning functions built from Spark built-ins."""

from starmart.functions.datetimes import (
    CUSTOMER_DATE_FORMATS,
    FLIGHT_INSTANT_FORMATS,
    InstantFormat,
    format_date,
    format_instant,
    format_time_of_day,
    other_reading,
    parse_date,
    parse_instant,
    swapped_reading_used,
)
from starmart.functions.numbers import (
    MONEY_TYPE,
    decimal_comma_to_point,
    is_plain_decimal,
    mean_of_sums,
    money_mean,
    money_sum,
    parse_decimal,
    parse_integer,
    parse_whole_number,
    round_half_even,
    to_money,
)
from starmart.functions.text import (
    NULL_TOKENS,
    fill_text,
    is_blank,
    is_null_token,
    map_values,
    null_if_empty,
    null_if_missing,
    rtrim_text,
    strip_hidden,
    title_case,
    trim_text,
)

__all__ = [
    "CUSTOMER_DATE_FORMATS",
    "FLIGHT_INSTANT_FORMATS",
    "InstantFormat",
    "MONEY_TYPE",
    "NULL_TOKENS",
    "decimal_comma_to_point",
    "fill_text",
    "format_date",
    "format_instant",
    "format_time_of_day",
    "is_blank",
    "is_null_token",
    "is_plain_decimal",
    "map_values",
    "mean_of_sums",
    "money_mean",
    "money_sum",
    "null_if_empty",
    "null_if_missing",
    "other_reading",
    "parse_date",
    "parse_decimal",
    "parse_instant",
    "parse_integer",
    "parse_whole_number",
    "round_half_even",
    "rtrim_text",
    "strip_hidden",
    "swapped_reading_used",
    "title_case",
    "to_money",
    "trim_text",
]

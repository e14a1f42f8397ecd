"""Scalar column expressions, all built from Spark's native functions."""

from portolan.functions.columns import (
    blank_to_null,
    day_number_to_date,
    first_token,
    last_token,
    nan_to_null,
    parse_number,
    percent_of,
    text_date,
    to_int,
    to_long,
    whole_number_text,
)

__all__ = [
    "blank_to_null",
    "day_number_to_date",
    "first_token",
    "last_token",
    "nan_to_null",
    "parse_number",
    "percent_of",
    "text_date",
    "to_int",
    "to_long",
    "whole_number_text",
]

"""Column expressions: missing values, lists, lenient numbers, exact means."""

from marquee.functions.numbers import (
    decade,
    int_div,
    mean_from_tenths,
    mean_rating,
    parse_flag,
    parse_integer,
    parse_rating,
    percent,
    percent_text,
    rounded_mean_from_tenths,
    rounded_mean_rating,
    tenths,
)
from marquee.functions.text import (
    MISSING_MARKER,
    distinct_non_empty,
    fold_text,
    folded_words,
    is_missing,
    name_key,
    non_empty_elements,
    present,
    split_list,
)

__all__ = [
    "MISSING_MARKER",
    "decade",
    "distinct_non_empty",
    "fold_text",
    "folded_words",
    "int_div",
    "is_missing",
    "mean_from_tenths",
    "mean_rating",
    "name_key",
    "non_empty_elements",
    "parse_flag",
    "parse_integer",
    "parse_rating",
    "percent",
    "percent_text",
    "present",
    "rounded_mean_from_tenths",
    "rounded_mean_rating",
    "split_list",
    "tenths",
]

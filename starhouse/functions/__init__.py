"""Column-expression helpers shared by every layer."""

from starhouse.functions.core import (
    capitalize_first,
    full_name,
    iavg,
    idiv,
    match_key,
    money_text,
    months_between_dates,
    ntz_literal,
    percent_hundredths,
    percent_text,
    share_decimal,
    years_between_dates,
)

__all__ = [
    "capitalize_first",
    "full_name",
    "iavg",
    "idiv",
    "match_key",
    "money_text",
    "months_between_dates",
    "ntz_literal",
    "percent_hundredths",
    "percent_text",
    "share_decimal",
    "years_between_dates",
]

"""Cleansing rules for the clean layer, each as a Column builder.

Each silver table is one ``select`` over its raw table, and every rule reads
raw input columns only, so a rule never sees a value that another rule has
already replaced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.core import _col, idiv

#: Code-to-label mappings of the source systems' coded columns.
MARITAL_STATUS_LABELS = {"M": "Married", "S": "Single"}
GENDER_LABELS = {"M": "Male", "F": "Female"}
PRODUCT_LINE_LABELS = {"M": "Mountain", "R": "Road", "S": "Other sales", "T": "Touring"}
ERP_GENDER_LABELS = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
#: Country spellings, compared upper-cased and trimmed, and their clean names.
COUNTRY_NAMES = {
    "DE": "Germany",
    "GERMANY": "Germany",
    "US": "United States",
    "USA": "United States",
    "UNITED STATES": "United States",
}
NOT_AVAILABLE = "N/A"


def decode(code: Column, mapping: dict[str, str], default: str = NOT_AVAILABLE) -> Column:
    """Map a normalised code to its label; anything else (NULL too) to ``default``."""
    out = None
    for key, label in mapping.items():
        out = F.when(code == key, F.lit(label)) if out is None else out.when(code == key, F.lit(label))
    return out.otherwise(F.lit(default))


def decode_trailing(c: Column | str, mapping: dict[str, str]) -> Column:
    """Decode after upper-casing and removing trailing spaces; a leading space stays."""
    return decode(F.upper(F.rtrim(_col(c))), mapping)


def decode_trimmed(c: Column | str, mapping: dict[str, str]) -> Column:
    """Decode after upper-casing and removing spaces at both ends."""
    return decode(F.upper(F.trim(_col(c))), mapping)


def product_category(key: Column | str) -> Column:
    """First five characters of the trimmed product key, ``-`` turned into ``_``."""
    return F.translate(F.substring(F.trim(_col(key)), 1, 5), "-", "_")


def product_number(key: Column | str) -> Column:
    """Raw key from its 7th character, at most as long as the key without trailing spaces."""
    k = _col(key)
    return F.substr(k, F.lit(7), F.length(F.rtrim(k)))


def non_negative_or_zero(c: Column | str) -> Column:
    """NULL or negative becomes 0."""
    c = _col(c)
    return F.when(c >= 0, c).otherwise(F.lit(0).cast("bigint"))


def int_date(c: Column | str) -> Column:
    """A ``yyyymmdd`` integer as a date; NULL unless it is 8 digits and a real calendar day.

    Decoded arithmetically (year, month and day by integer division), which
    avoids formatting and parsing a string per value; a day past the end of
    its month (``20210231``) rolls into the next month and is rejected.
    """
    c = _col(c)
    year = F.call_function("div", c, F.lit(10000)).cast("int")
    month = F.pmod(F.call_function("div", c, F.lit(100)), F.lit(100)).cast("int")
    day = F.pmod(c, F.lit(100)).cast("int")
    candidate = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    plausible = c.between(10000000, 99999999) & month.between(1, 12) & day.between(1, 31)
    return F.when(plausible, F.when(F.month(candidate) == month, candidate))


def repaired_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Amount = quantity x |price| when the raw amount is missing, not positive or inconsistent."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    expected = F.try_multiply(q, F.abs(p))
    bad = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != expected))
    return F.when(bad, expected).otherwise(s)


def repaired_price(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Unit price = raw amount div quantity when the raw price is missing or not positive."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    return F.when(p > 0, p).otherwise(idiv(s, q))


def strip_prefix(c: Column | str, prefix: str = "NAS") -> Column:
    """Remove a leading prefix, matched in any case."""
    c = _col(c)
    return F.when(
        F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(),
        F.substr(c, F.lit(len(prefix) + 1)),
    ).otherwise(c)


def not_after(c: Column | str, as_of: _dt.date) -> Column:
    """A date later than ``as_of`` becomes NULL; old dates stay."""
    c = _col(c)
    return F.when(c <= F.lit(as_of), c)


def strip_separators(c: Column | str) -> Column:
    """Trim spaces, then remove every ``-``."""
    return F.replace(F.trim(_col(c)), F.lit("-"), F.lit(""))


def normalize_country(c: Column | str) -> Column:
    """Map known spellings; NULL or blank to 'N/A'; anything else stays exactly as typed."""
    c = _col(c)
    t = F.upper(F.trim(c))
    out = F.when(c.isNull() | (t == ""), F.lit(NOT_AVAILABLE))
    for spelling, name in COUNTRY_NAMES.items():
        out = out.when(t == spelling, F.lit(name))
    return out.otherwise(c)

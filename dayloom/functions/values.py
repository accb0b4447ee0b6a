"""Typed readings of the text fields of the catalogue."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# '<low> .. <high>', each a run of digits optionally grouped by commas.
_NUMBER = r"([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)"
OWNERS_PATTERN = r"(?U)^\s*" + _NUMBER + r"\s*\.\.\s*" + _NUMBER + r"\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int_text(text: Column | str) -> Column:
    """An optional minus sign and decimal digits as an int; anything else,
    or a value beyond 32 bits, gives null."""
    text = _col(text)
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def owners_low(text: Column | str) -> Column:
    text = _col(text)
    return F.when(
        text.rlike(OWNERS_PATTERN),
        F.regexp_replace(F.regexp_extract(text, OWNERS_PATTERN, 1), ",", "").try_cast("bigint"),
    )


def owners_high(text: Column | str) -> Column:
    text = _col(text)
    return F.when(
        text.rlike(OWNERS_PATTERN),
        F.regexp_replace(F.regexp_extract(text, OWNERS_PATTERN, 2), ",", "").try_cast("bigint"),
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def day_date(dt: Column | str) -> Column:
    """A 'yyyy-MM-dd' day text read as a date."""
    return F.to_date(_col(dt), "yyyy-MM-dd")

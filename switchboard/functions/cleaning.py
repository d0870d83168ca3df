"""Column expressions that read the raw text columns of call records.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOICE_TYPES = ("MOC", "MTC")
SMS_TYPES = ("SMSMO", "SMSMT")
KNOWN_TYPES = VOICE_TYPES + SMS_TYPES
ORIGINATING_TYPES = ("MOC", "SMSMO")

# Durations below LARGEST_EXACT are summed in this type, so that a total does
# not depend on the order in which partial sums are combined.
DURATION_DECIMAL, LARGEST_EXACT = "decimal(38,12)", 1e15

# Leading white space, then an optionally signed run of digits with an
# optional fraction: the longest leading decimal number of the text.
_LEADING_NUMBER = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)"
_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def service_type(c: str | Column = "service_type") -> Column:
    """Service type with surrounding spaces removed, upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def duration_text_number(c: str | Column = "duration") -> Column:
    """The leading decimal number of a duration as text; '' when there is none."""
    return F.regexp_extract(_col(c), _LEADING_NUMBER, 1)


def duration_seconds(c: str | Column = "duration") -> Column:
    """Parsed duration as a double: 0 without a number, NULL for NULL."""
    raw = _col(c)
    number = duration_text_number(raw)
    return F.when(raw.isNull(), F.lit(None).cast("double")).when(number == "", F.lit(0.0)).otherwise(number.cast("double"))


def exact_seconds(seconds: Column) -> Column:
    """Seconds as the decimal they were read from; NULL where that type cannot hold them."""
    exact = F.when(F.abs(seconds) < LARGEST_EXACT, seconds.cast(DURATION_DECIMAL))
    return F.when(exact.cast("double") == seconds, exact)


def total_seconds(seconds: Column) -> Column:
    """Sum of durations as a double, 0 for none: exact where every duration is an ordinary decimal."""
    exact = exact_seconds(seconds)
    return F.when(F.count(exact) == F.count(seconds), F.coalesce(F.sum(exact), F.lit(0).cast(DURATION_DECIMAL)).cast("double")).otherwise(F.sum(seconds))


def duration_is_decimal(c: str | Column = "duration") -> Column:
    """True when the trimmed text is an optionally signed decimal number."""
    return F.trim(_col(c)).rlike(_DECIMAL_TEXT)


def charge_date(c: str | Column = "date_start_charge") -> Column:
    """Charge day: the trimmed text read as yyyyMMdd, NULL when unreadable."""
    text = F.trim(_col(c))
    return F.when(text.rlike(r"^[0-9]{8}\z"),
                  F.try_to_date(text, "yyyyMMdd"))


def charge_day_text(c: str | Column = "date_start_charge") -> Column:
    """Charge day as trimmed text, the form compared when collapsing legs."""
    return F.trim(_col(c))


def hour_value(c: str | Column = "hour_id") -> Column:
    """Hour of day from text of one or two digits, 0-23; NULL otherwise."""
    raw = _col(c)
    value = raw.try_cast("int")
    return F.when(raw.rlike(r"^[0-9]{1,2}\z") & (value <= 23), value)


def numeric_key(c: str | Column) -> Column:
    """Integer value of a text made only of ASCII digits, else NULL.

    Phone numbers stay text everywhere; this key only serves matching a
    number against an integer seed list, so '0555' matches 555.
    """
    raw = _col(c)
    return F.when(raw.rlike(r"^[0-9]+\z"), raw.try_cast("long"))


def own_side(kind: Column, calling: Column, called: Column) -> Column:
    """The calling side's value on originating legs, the called side's otherwise."""
    return F.when(kind.isin(*ORIGINATING_TYPES), calling).otherwise(called)

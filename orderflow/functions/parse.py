"""Reading landed text as typed values.

Every reader returns NULL for text it cannot read instead of failing, so one malformed value
never stops a job (sessions run with ANSI mode on, where a plain cast would raise). Each reader
checks the shape of the text with a pattern first and only then converts it, so the result does
not depend on how lenient a cast happens to be.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shapes of order_ts: ISO local time, epoch seconds, day-first local time. Anchored with \z so a
# trailing line break never passes as part of the shape.
TS_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TS_EPOCH_PATTERN = r"^[0-9]{9,10}\z"
TS_DAY_FIRST_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DIGITS_PATTERN = r"^[0-9]+\z"
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
MONEY_TYPE = "decimal(18,2)"
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
#: A plain decimal up to its cents, and its digits beyond them.
CENTS_PATTERN = r"^([+-]?[0-9]*[.]?[0-9]{0,2})"
BEYOND_CENTS_PATTERN = r"[.][0-9]{2}([0-9]{1,25})"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The characters treated as white space around numbers.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c: str | Column) -> Column:
    """Text without surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: str | Column) -> Column:
    """NULL, empty or only spaces. A tab is not blank: only the space character is trimmed."""
    return F.coalesce(F.trim(_col(c)) == F.lit(""), F.lit(True))


def read_bigint_digits(c: str | Column) -> Column:
    """Digits only, surrounding white space ignored, as bigint; anything else (``5.0``) is NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(DIGITS_PATTERN), s.try_cast("bigint"))


def read_int(c: str | Column) -> Column:
    """An optional sign and digits as int; ``2.0``, ``abc`` and out-of-range values are NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(SIGNED_INT_PATTERN), s.try_cast("int"))


def read_decimal(c: str | Column) -> Column:
    """Plain decimal notation as double; ``N/A`` and ``12,50`` are NULL."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def read_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` naming a real calendar day, else NULL (``2025-02-30`` is NULL)."""
    s = _col(c)
    return F.when(s.rlike(DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def _utc_instant(year: Column, month: Column, day: Column, hour: Column, minute: Column, second: Column) -> Column:
    """The UTC instant of calendar fields, NULL for impossible ones (a second of 60 included)."""
    parts = [c.cast("int") for c in (year, month, day, hour, minute)]
    return F.when(second.cast("int") < 60, F.try_make_timestamp(*parts, second.cast("decimal(16,6)"), F.lit("UTC")))


def read_order_ts(c: str | Column) -> Column:
    """The order time as a UTC instant.

    The shape of the text picks the reading: ``yyyy-MM-ddTHH:mm:ss``, 9 or 10 digits of epoch
    seconds, or ``dd/MM/yyyy HH:mm``. Impossible dates and any other text give NULL. The two
    text shapes carry no zone and mean UTC; they are assembled with an explicit UTC zone, so
    the result does not depend on the session time zone.
    """
    s = _col(c)
    iso = _utc_instant(s.substr(1, 4), s.substr(6, 2), s.substr(9, 2), s.substr(12, 2), s.substr(15, 2), s.substr(18, 2))
    day_first = _utc_instant(s.substr(7, 4), s.substr(4, 2), s.substr(1, 2), s.substr(12, 2), s.substr(15, 2), F.lit(0))
    return (
        F.when(s.rlike(TS_ISO_PATTERN), iso)
        .when(s.rlike(TS_EPOCH_PATTERN), F.timestamp_seconds(s.try_cast("bigint")))
        .when(s.rlike(TS_DAY_FIRST_PATTERN), day_first)
    )


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def ts_shape(c: str | Column) -> Column:
    """Which order_ts shape the text has: ``iso``, ``epoch``, ``day_first`` or ``other`` (NULL too)."""
    s = _col(c)
    return (
        F.when(s.rlike(TS_ISO_PATTERN), F.lit("iso"))
        .when(s.rlike(TS_EPOCH_PATTERN), F.lit("epoch"))
        .when(s.rlike(TS_DAY_FIRST_PATTERN), F.lit("day_first"))
        .otherwise(F.lit("other"))
    )


def read_money(c: str | Column) -> Column:
    """Plain decimal notation as decimal(18,2), halves away from zero; NULL if it does not fit."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast(MONEY_TYPE))


def exact_line_total(qty: Column, price: str | Column) -> Column:
    """qty times the price text, rounded once to decimal(18,2). Prices count to 27 decimals.

    A decimal can't hold both a large price and that many digits, so what lies beyond the cents is
    multiplied on its own. Both parts have one sign, so rounding only that one rounds their sum.
    """
    s = strip_ws(price)
    cents = F.when(s.rlike(DECIMAL_PATTERN), F.regexp_extract(s, CENTS_PATTERN, 1).try_cast(MONEY_TYPE))
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    beyond = F.concat(sign, F.lit("0.00"), F.regexp_extract(s, BEYOND_CENTS_PATTERN, 1)).try_cast("decimal(27,27)")
    count = qty.cast("decimal(10,0)")
    return (count * cents + (count * beyond).cast(MONEY_TYPE)).try_cast(MONEY_TYPE)


def round_money(c: str | Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals with halves away from zero (``round``, not banker's ``bround``)."""
    return F.round(_col(c), scale)


def line_total(qty: str | Column, unit_price: str | Column, scale: int = 2) -> Column:
    """qty * unit_price in the line's own currency, rounded; NULL if either side is NULL."""
    return round_money(_col(qty) * _col(unit_price), scale)

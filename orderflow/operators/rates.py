"""Exchange rates: current quotes, as-of lookup, the daily rate table and EUR conversion.

Rates are units of the currency per 1 EUR, so an amount is converted by dividing by the rate.

The as-of lookup works on dates, never on order lines: needed dates and quote dates are
unioned per currency and a running ``last(..., ignorenulls)`` carries the latest quote forward.
The window per currency holds at most one row per calendar day, so it stays small however
many order lines there are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderflow.sources.tables import stage

BASE = "EUR"
DEFAULT_SYMBOLS = ("RON",)


def _ts_literal(value) -> Column:
    """An instant; text or a naive datetime means UTC, whatever the session time zone."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def usable_quotes(quotes: DataFrame, as_of: str | dt.datetime | None = None, base: str = BASE) -> DataFrame:
    """Quotes against ``base`` with a positive rate, published at or before ``as_of`` if given."""
    out = quotes.filter((F.col("base") == F.lit(base)) & (F.col("rate") > 0))
    if as_of is not None:
        out = out.filter(F.col("published_at") <= _ts_literal(as_of))
    return out


def current_quotes(quotes: DataFrame, as_of=None, base: str = BASE) -> DataFrame:
    """Per (quote_date, currency): the usable quote with the latest ``published_at``.

    Corrections replace earlier versions and redelivered copies collapse.
    """
    return usable_quotes(quotes, as_of, base).groupBy("quote_date", "currency").agg(
        F.max_by("rate", "published_at").alias("rate"),
        F.max("published_at").alias("published_at"),
    )


def current_quotes_with_versions(quotes: DataFrame, base: str = BASE) -> DataFrame:
    """``current_quotes`` plus ``versions``: the distinct rows of each (quote_date, currency),
    unusable ones (such as a first ``0.0``) included and exact copies counted once."""
    usable = (F.col("base") == F.lit(base)) & (F.col("rate") > 0)
    return (
        quotes.groupBy("quote_date", "currency")
        .agg(
            F.max_by(F.when(usable, F.col("rate")), F.when(usable, F.col("published_at"))).alias("rate"),
            F.max(F.when(usable, F.col("published_at"))).alias("published_at"),
            F.count_distinct(F.struct("base", "rate", "published_at")).alias("versions"),
        )
        .where(F.col("published_at").isNotNull())
    )


def asof_lookup(needed: DataFrame, current: DataFrame) -> DataFrame:
    """For each needed (fx_date, currency): the rate of the latest quote_date on or before fx_date.

    Returns (fx_date, currency, rate_to_eur, rate_date); rows with no earlier quote keep NULLs.
    """
    requests = needed.select(
        F.col("fx_date").alias("d"), "currency", F.lit(None).cast("double").alias("r"),
        F.lit(None).cast("date").alias("rd"), F.lit(1).alias("is_request"),
    )
    observed = current.select(
        F.col("quote_date").alias("d"), "currency", F.col("rate").alias("r"),
        F.col("quote_date").alias("rd"), F.lit(0).alias("is_request"),
    )
    w = (
        Window.partitionBy("currency")
        .orderBy("d", "is_request")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = requests.unionByName(observed).select(
        "d", "currency", "is_request",
        F.last("r", ignorenulls=True).over(w).alias("rate_to_eur"),
        F.last("rd", ignorenulls=True).over(w).alias("rate_date"),
    )
    return filled.filter(F.col("is_request") == 1).select(
        F.col("d").alias("fx_date"), "currency", "rate_to_eur", "rate_date"
    )


def needed_dates(lines: DataFrame, date_col: str = "fx_reference_date") -> DataFrame:
    """Distinct non-NULL rate dates referenced by the lines, as ``fx_date``."""
    return lines.select(F.col(date_col).alias("fx_date")).where(F.col("fx_date").isNotNull()).distinct()


def rate_table(
    dates: DataFrame,
    quotes: DataFrame,
    as_of=None,
    base: str = BASE,
    symbols: Sequence[str] = DEFAULT_SYMBOLS,
    with_rate_date: bool = False,
) -> DataFrame:
    """(fx_date, currency, rate_to_eur) for every date in ``dates``: the base at 1.0, and each
    symbol at its as-of rate when some quote on or before the date exists."""
    cur = current_quotes(quotes.filter(F.col("currency").isin(list(symbols))), as_of, base)
    wanted = dates.select("fx_date", F.explode(F.array(*[F.lit(s) for s in symbols])).alias("currency"))
    looked = asof_lookup(wanted, cur).where(F.col("rate_to_eur").isNotNull())
    base_rows = dates.select("fx_date", F.lit(base).alias("currency"), F.lit(1.0).alias("rate_to_eur"), F.col("fx_date").alias("rate_date"))
    out = base_rows.unionByName(looked.select("fx_date", "currency", "rate_to_eur", "rate_date"))
    cols = ["fx_date", "currency", "rate_to_eur"] + (["rate_date"] if with_rate_date else [])
    return out.select(*cols)


def build_fx_rates(clean: DataFrame, quotes: DataFrame, as_of=None, base: str = BASE, symbols: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """The daily rate table for every date the clean lines need, carrying the last rate forward."""
    return rate_table(needed_dates(clean), quotes, as_of, base, symbols)


def calendar(quotes: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Every day from start to end for each currency that occurs."""
    days = F.explode(F.sequence(F.to_date(F.lit(str(start))), F.to_date(F.lit(str(end)))))
    return quotes.select("currency").distinct().select("currency", days.alias("fx_date"))


def dense_asof_calendar(quotes: DataFrame, start: str | dt.date, end: str | dt.date, base: str = BASE) -> DataFrame:
    """One row per calendar day in [start, end] and per quoted currency with a quote on or
    before that day: the rate and the business day (``rate_date``) it comes from."""
    cur = current_quotes(quotes, None, base)
    return asof_lookup(calendar(cur, start, end), cur).where(F.col("rate_to_eur").isNotNull())


def rate_history(needed: DataFrame, quotes: DataFrame, base: str = BASE) -> DataFrame:
    """What each needed (fx_date, currency) was known to be worth, from when (``valid_from``) until
    when (``valid_to``, NULL if it still holds): the as-of rate and its ``rate_date``.

    Dates between two business days share their history, so it is swept once for each quoted day: in
    the order of publishing, the quote of the latest day so far counts, in its latest version. A
    currency has at most one quoted day per calendar day, however many lines need a rate.
    """
    usable = usable_quotes(quotes, None, base)
    quoted = usable.groupBy("currency").agg(F.collect_set("quote_date").alias("days"))
    later = F.explode(F.filter("days", lambda day: day >= F.col("quote_date"))).alias("day")
    spread = usable.join(quoted, "currency").select("currency", later, "published_at", F.struct("quote_date", "published_at", "rate").alias("quote"))
    sweep = Window.partitionBy("currency", "day").orderBy("published_at")
    so_far = F.max("quote").over(sweep.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    known = spread.select("currency", "day", "published_at", so_far.alias("quote")).distinct()
    known = known.select("currency", "day", F.col("published_at").alias("valid_from"), F.struct("quote.rate", "quote.quote_date").alias("known"))
    steps = Window.partitionBy("currency", "day").orderBy("valid_from")
    changed = known.withColumn("before", F.lag("known").over(steps)).where(~F.col("known").eqNullSafe(F.col("before")))
    periods = changed.withColumn("valid_to", F.lead("valid_from").over(steps))
    own_day = asof_lookup(needed, usable.select("quote_date", "currency", "rate").dropDuplicates(["quote_date", "currency"]))
    return own_day.select("fx_date", "currency", F.col("rate_date").alias("day")).join(periods, ["currency", "day"]).select(
        "fx_date", "currency", F.col("known.rate").alias("rate_to_eur"), F.col("known.quote_date").alias("rate_date"), "valid_from", "valid_to"
    )


def rates_by_run(dates: DataFrame, quotes: DataFrame, first: dt.date, last: dt.date, hour: int, base: str = BASE, symbols: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """``rate_table`` for a run at ``hour`` o'clock UTC on each day from first to last (``run_date``),
    with the quotes known then. One plan, whatever the number of days."""
    wanted = dates.select("fx_date", F.explode(F.array(*[F.lit(s) for s in symbols])).alias("currency"))

    def first_run(time: Column) -> Column:
        """The day of the first run at or after a time."""
        return F.date_from_unix_date(F.ceil((F.unix_micros(time) - hour * 3_600_000_000) / 86_400_000_000).cast("int"))

    begins = F.greatest(F.lit(first), first_run(F.col("valid_from")))
    ends = F.least(F.lit(last), F.date_sub(first_run(F.col("valid_to")), 1))
    runs = F.explode(F.when(begins <= ends, F.sequence(begins, ends))).alias("run_date")
    looked = rate_history(wanted, quotes, base).select("fx_date", "currency", "rate_to_eur", runs)
    always = dates.select("fx_date", F.lit(base).alias("currency"), F.lit(1.0).alias("rate_to_eur"), F.explode(F.sequence(F.lit(first), F.lit(last))).alias("run_date"))
    return looked.unionByName(always)


def sized_for_join(rates: DataFrame) -> DataFrame:
    """The rate table written to the shared scratch folder and read back without a hint.

    Spark then knows its size in bytes and broadcasts it while it is small, or shuffles both
    sides with adaptive skew handling.
    """
    return stage(rates, "rates")


def convert_to_eur(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Lines with a rate for (fx_reference_date, currency), plus ``amount_eur = line_total / rate``.

    Inner join: lines without a rate drop out (see the missing-rate checks), and a NULL date or
    currency never matches. ``amount_eur`` is not rounded.
    """
    r = rates.select(
        F.col("fx_date").alias("_fx_date"), F.col("currency").alias("_fx_currency"), F.col("rate_to_eur").alias("_rate")
    )
    joined = lines.join(
        r, (F.col("fx_reference_date") == F.col("_fx_date")) & (F.col("currency") == F.col("_fx_currency")), "inner"
    )
    return joined.select(*lines.columns, F.try_divide(F.col("line_total"), F.col("_rate")).alias("amount_eur"))

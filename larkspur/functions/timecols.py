"""Time features computed from epoch values, so they hold in UTC whatever the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 86400


def duration_hours(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end``, each cut to whole epoch seconds first; 0.0 if either is NULL.

    00:00:00.9 to 00:00:01.1 is one second. The result is negative when the end comes first.
    """
    seconds = F.unix_seconds(end) - F.unix_seconds(start)
    return F.coalesce(seconds.cast("double") / F.lit(float(_SECONDS_PER_HOUR)), F.lit(0.0))


def hour_of_day(ts: Column) -> Column:
    """UTC hour 0-23; NULL gives 0, the same as midnight."""
    hour = F.pmod(F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_HOUR)), F.lit(24))
    return F.coalesce(hour.cast("int"), F.lit(0))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_DAY)).cast("int"))


def month_of_year(ts: Column) -> Column:
    """UTC month 1-12; NULL gives 0."""
    return F.coalesce(F.month(utc_date(ts)), F.lit(0))


def utc_hour_start(ts: Column) -> Column:
    """The timestamp cut down to its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(ts) / F.lit(_SECONDS_PER_HOUR)) * F.lit(_SECONDS_PER_HOUR)
    )


def utc_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' in UTC, plus '.ffffff' only when the fraction is non-zero.

    Built from epoch arithmetic, so neither the session zone nor a later change of it can
    shift the text.
    """
    seconds = F.unix_seconds(ts)
    day = utc_date(ts).cast("string")
    of_day = F.pmod(seconds, F.lit(_SECONDS_PER_DAY))

    def two_digits(value: Column) -> Column:
        return F.lpad(value.cast("int").cast("string"), 2, "0")

    clock = F.concat_ws(
        ":",
        two_digits(F.floor(of_day / F.lit(_SECONDS_PER_HOUR))),
        two_digits(F.pmod(F.floor(of_day / F.lit(60)), F.lit(60))),
        two_digits(F.pmod(of_day, F.lit(60))),
    )
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0")))
    return F.when(ts.isNotNull(), F.concat(day, F.lit(" "), clock, fraction))

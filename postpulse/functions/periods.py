"""Calendar period expressions for TIMESTAMP_NTZ columns, independent of the session time zone."""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL_TIME_PERIOD = "all"

_MICROSECOND = timedelta(microseconds=1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. `lit` would interpret the value in the local time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def epoch_microseconds(timestamp: Column | str) -> Column:
    """Return epoch microseconds. Spark can skip Parquet pages on integers but not TIMESTAMP_NTZ."""
    # `timestamp_diff` would convert through the session time zone.
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.call_function(
        "div", ts - timestamp_ntz_literal(datetime(1970, 1, 1)), F.lit(_MICROSECOND)
    )


def time_bin(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the `width`-sized bin since the epoch, flooring pre-epoch times too."""
    epoch_us = epoch_microseconds(timestamp)
    width_us = width // _MICROSECOND
    if width_us < 1:
        raise ValueError(f"a stretch of time must be positive, not {width}")
    return F.call_function(
        "div", epoch_us - F.pmod(epoch_us, F.lit(width_us)), F.lit(width_us)
    )


def hours_interval(hours: int) -> Column:
    """Return an interval of the given number of hours."""
    return F.expr(f"INTERVAL {hours:d} HOURS")


def day_of(timestamp: str) -> Column:
    """Return the calendar date of the timestamp."""
    return F.col(timestamp).cast("date")


def truncate_to_hour(timestamp: str) -> Column:
    """Truncate to the hour. `date_trunc` would convert through the session time zone."""
    midnight = day_of(timestamp).cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(timestamp))


def week_start(timestamp: str) -> Column:
    """Return the Monday on or before the timestamp."""
    return F.trunc(day_of(timestamp), "week")


def month_start(timestamp: str) -> Column:
    """Return the first day of the month."""
    return F.trunc(day_of(timestamp), "month")


def year_month(timestamp: str) -> Column:
    """Format the timestamp as 'YYYY-MM'."""
    return F.date_format(day_of(timestamp), "yyyy-MM")


def in_months(timestamp: str, months: Iterable[str]) -> Column:
    """Return whether the timestamp is in any of `months` ('YYYY-MM'). Allows predicate pushdown."""
    ts, predicate = F.col(timestamp), F.lit(False)
    for month in months:
        start = datetime.strptime(month, "%Y-%m")
        end = (start + timedelta(days=31)).replace(day=1)
        predicate |= (ts >= timestamp_ntz_literal(start)) & (
            ts < timestamp_ntz_literal(end)
        )
    return predicate


def explode_all_time_and_month(timestamp: str) -> Column:
    """Explode each row into two periods: 'all' and the month of its timestamp."""
    return F.explode(F.array(F.lit(ALL_TIME_PERIOD), year_month(timestamp)))


def explode_time_grains(timestamp: str) -> Column:
    """Explode each row into its day, week and month, as `grain` and `period_start` columns."""
    truncate_by_grain = {"day": day_of, "week": week_start, "month": month_start}
    periods = [
        F.struct(F.lit(grain).alias("grain"), truncate(timestamp).alias("period_start"))
        for grain, truncate in truncate_by_grain.items()
    ]
    return F.inline(F.array(*periods))

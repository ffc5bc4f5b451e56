"""Load timers as columns: elapsed whole seconds and the timer message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_seconds(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the whole second first, so 00:00:00.9 to
    00:00:01.1 counts 1 although only 0.2 s elapsed.  Works for zoneless
    timestamps and instants alike.
    """
    return F.timestamp_diff("SECOND", F.date_trunc("second", _col(start)),
                            F.date_trunc("second", _col(end))).cast("bigint")


def elapsed_seconds_utc(start: Column | str, end: Column | str) -> Column:
    """Second boundaries crossed between two instants, independent of the session zone."""
    def whole(c: Column) -> Column:
        return F.floor(F.unix_micros(c) / F.lit(1_000_000))
    return (whole(_col(end)) - whole(_col(start))).cast("bigint")


def timer_message(seconds: Column | str, prefix: str = "Loading Table: ") -> Column:
    """The load timer's line: ``'<prefix><n> seconds'`` with ``n`` in plain decimal."""
    return F.concat(F.lit(prefix), _col(seconds).cast("string"), F.lit(" seconds"))

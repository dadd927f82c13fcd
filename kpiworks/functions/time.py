"""Time expressions: parsing exported text times, date parts and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_export_time(c: Column | str) -> Column:
    """Text like ``2026-04-02 14:47:48[.ffffff][ UTC]`` as a timestamp; NULL when unparseable.

    Blank, malformed and impossible values (for example 2026-02-30) give NULL instead of failing
    the batch, so they later drop out as missing times.
    """
    c = F.col(c) if isinstance(c, str) else c
    text = F.trim(F.regexp_replace(c, r"\s*UTC$", ""))
    # Fractions finer than a microsecond are cut.
    text = F.regexp_replace(text, r"(\.\d{6})\d+$", "$1")
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")),
    )


def epoch_seconds(c: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (floor), as bigint."""
    c = F.col(c) if isinstance(c, str) else c
    return F.unix_timestamp(c)


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """(whole epoch seconds of end - those of start) / 3600; negative if end precedes start."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def anchor_time_of_day(time_text: Column | str, received: Column | str) -> Column:
    """Event time from a ``HH:mm:ss`` text and the instant the record was received.

    The time of day is placed on the UTC date of ``received``; when that lands after the
    receipt (a record cannot come from the future) the previous date is used. NULL when the
    text is absent, blank or not a valid time.
    """
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    r = F.col(received) if isinstance(received, str) else received
    valid = t.rlike(r"^\d{2}:\d{2}:\d{2}$")
    same_day = F.try_to_timestamp(
        F.concat(F.date_format(r, "yyyy-MM-dd"), F.lit(" "), t), F.lit("yyyy-MM-dd HH:mm:ss"))
    anchored = F.when(same_day > r, same_day - F.expr("INTERVAL 1 DAY")).otherwise(same_day)
    return F.when(valid, anchored)


def two_digit_hour(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "HH")

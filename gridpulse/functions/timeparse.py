"""Parsing of ticket times and air report hour labels, and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Korean weekday names, Monday first: short form and long form.
WEEKDAY_SHORT = ("월", "화", "수", "목", "금", "토", "일")
WEEKDAY_LONG = ("월요일", "화요일", "수요일", "목요일", "금요일", "토요일", "일요일")
# Day categories: working day, Saturday, Sunday; and the weekend label.
DAY_TYPE_WEEKDAY = "평일"
DAY_TYPE_SATURDAY = "토요일"
DAY_TYPE_SUNDAY = "일요일"
WEEK_PART_WEEKEND = "주말"

# The three ticket time layouts written by the offices: separator after the year,
# pattern, and where month, day, hour, minute and second start.
_TICKET_LAYOUTS = (
    ("-", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", (6, 9, 12, 15, 18)),
    (".", r"^\d{4}\.\d{2}\.\d{2} \d{2}:\d{2}$", (6, 9, 12, 15)),
    ("", r"^\d{8} \d{4}$", (5, 7, 10, 12)),
)


def parse_ticket_time(c: Column) -> Column:
    """Ticket time text -> timestamp_ntz; unreadable text or impossible dates -> null."""
    options = []
    for separator, pattern, starts in _TICKET_LAYOUTS:
        parts = [F.substring(c, 1, 4), *[F.substring(c, start, 2) for start in starts]]
        numbers = [part.try_cast("int") for part in parts] + [F.lit(0)] * (6 - len(parts))
        # The separator is compared first: most texts are then matched against one pattern only.
        fits = F.substring(c, 5, len(separator)) == separator
        options.append(F.when(fits & c.rlike(pattern), F.try_make_timestamp_ntz(*numbers)))
    return F.coalesce(*options)


def weekday_index(ts: Column) -> Column:
    """0 = Monday ... 6 = Sunday."""
    return F.weekday(ts)


def _weekday_label(ts: Column, labels) -> Column:
    wd = weekday_index(ts)
    out = F.when(wd == 0, F.lit(labels[0]))
    for i, label in enumerate(labels[1:], start=1):
        out = out.when(wd == i, F.lit(label))
    return out


def weekday_short(ts: Column) -> Column:
    """Korean short weekday name; null when the time is null."""
    return _weekday_label(ts, WEEKDAY_SHORT)


def weekday_long(ts: Column) -> Column:
    """Korean full weekday name; null when the time is null."""
    return _weekday_label(ts, WEEKDAY_LONG)


def day_type(ts: Column) -> Column:
    wd = weekday_index(ts)
    return (
        F.when(wd <= 4, F.lit(DAY_TYPE_WEEKDAY))
        .when(wd == 5, F.lit(DAY_TYPE_SATURDAY))
        .when(wd == 6, F.lit(DAY_TYPE_SUNDAY))
    )


def week_part(ts: Column) -> Column:
    wd = weekday_index(ts)
    return F.when(wd <= 4, F.lit(DAY_TYPE_WEEKDAY)).when(wd.isNotNull(), F.lit(WEEK_PART_WEEKEND))


_FULL_LABEL = r"^\d{4}-\d{2}-\d{2} \d{2}:00$"
_SHORT_LABEL = r"^\d{2}-\d{2}-\d{2}$"


def parse_air_label(label: Column, source_file: Column, midnight: str = "next_day") -> Column:
    """Hour label -> timestamp_ntz.

    Labels are 'YYYY-MM-DD HH:00' or 'MM-DD-HH' (year from the first
    four-digit run of the file name); HH runs 01..24. With ``next_day`` hour 24
    is midnight ending the day (00:00 of the next day); with ``same_day`` it is
    00:00 of the same day.
    """
    if midnight not in ("next_day", "same_day"):
        raise ValueError("midnight must be 'next_day' or 'same_day'")
    file_year = F.nullif(F.regexp_extract(source_file, r"(?<![0-9])([0-9]{4})(?![0-9])", 1), F.lit(""))

    def number(start: int, length: int = 2) -> Column:
        return F.substring(label, start, length).try_cast("int")

    def at(year: Column, month: Column, day: Column, hour: Column) -> Column:
        base = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
        offset = F.when(hour == 24, F.lit(0)).otherwise(hour) if midnight == "same_day" else hour
        return F.when((hour >= 1) & (hour <= 24), base + F.make_dt_interval(F.lit(0), offset))

    # One pattern tells the layout; the numbers then stand at fixed places.
    return F.when(label.rlike(_FULL_LABEL), at(number(1, 4), number(6), number(9), number(12))).when(
        label.rlike(_SHORT_LABEL), at(file_year.cast("int"), number(1), number(4), number(7))
    )

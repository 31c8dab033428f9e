"""Run clock, per-row time-zone conversion and the participant state ladder.

Every timestamp in the programme is zoneless (``timestamp_ntz``).  UTC columns
are converted to a region's wall-clock time with ``convert_timezone`` and a
per-row zone name, so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt
import re
import zoneinfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone ids of the IANA time-zone database as shipped with Python.  A zone
# outside this set would make ``convert_timezone`` fail the whole job, so
# conversions first map unknown names to NULL.
KNOWN_ZONES = frozenset(zoneinfo.available_timezones() - {"localtime", "Factory"})


def as_of_literal(as_of: str | _dt.datetime) -> Column:
    """The run clock as a ``timestamp_ntz`` literal (UTC wall-clock)."""
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def as_of_date(as_of: str | _dt.datetime) -> Column:
    """UTC calendar date of the run clock."""
    return as_of_literal(as_of).cast("date")


def known_zone(zone: Column | str) -> Column:
    """``zone`` when it names an IANA zone (exact, case-sensitive), else NULL."""
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.when(z.isin(sorted(KNOWN_ZONES)), z)


def to_local(ts_utc: Column | str, zone: Column | str) -> Column:
    """Wall-clock time of a UTC instant in ``zone``; NULL for unknown zones.

    The offset is the zone's offset at that instant, so daylight-saving and
    other rule changes inside the data span are honoured.
    """
    ts = F.col(ts_utc) if isinstance(ts_utc, str) else ts_utc
    return F.convert_timezone(F.lit("UTC"), known_zone(zone), ts)


def local_now(as_of: str | _dt.datetime, zone: Column | str) -> Column:
    """The run clock as wall-clock time in ``zone`` (the ladder's ``L``)."""
    return to_local(as_of_literal(as_of), zone)


def add_days(ts: Column, days: int | Column) -> Column:
    """``ts + days`` keeping ``timestamp_ntz`` (a day is 24 hours of wall clock)."""
    return F.timestamp_add("DAY", days if isinstance(days, Column) else F.lit(days), ts)


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end`` (both ``timestamp_ntz``), session-zone free."""
    return F.date_diff(end, start).cast("long") * 86_400_000_000 + _micros_of_day(end) - _micros_of_day(start)


def _micros_of_day(ts: Column) -> Column:
    seconds = (F.hour(ts) * 3600 + F.minute(ts) * 60).cast("long")
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def format_local(ts: Column, pattern: str) -> Column:
    """``ts`` (``timestamp_ntz``) by ``pattern``, from its own fields and so session-zone free.

    Knows yyyy, MM, dd, HH, hh (12-hour clock), mm and ss; other text stands for itself.
    """
    fields = {
        "yyyy": (F.year(ts), 4),
        "MM": (F.month(ts), 2),
        "dd": (F.day(ts), 2),
        "HH": (F.hour(ts), 2),
        "hh": ((F.hour(ts) + 11) % 12 + 1, 2),
        "mm": (F.minute(ts), 2),
        "ss": (F.second(ts), 2),
    }
    parts = re.findall("yyyy|MM|dd|HH|hh|mm|ss|.", pattern)
    return F.concat(*[F.lpad(fields[p][0].cast("string"), fields[p][1], "0") if p in fields else F.lit(p) for p in parts])


def utc_instant(ts_utc: Column) -> Column:
    """A UTC wall-clock ``timestamp_ntz`` as the same instant (``timestamp``), session-zone free.

    Streaming watermarks need an instant-typed event time.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(micros_between(epoch, ts_utc))


def state_ladder(
    dateline: Column,
    local_clock: Column,
    net_dropoffs: Column,
    goal: Column,
    clear_days: int = 7,
    obsolete_days: int = 9,
) -> Column:
    """The five-step participant state ladder; the first true rule wins.

    1. deadline more than ``obsolete_days`` in the past -> ``obsolete``
    2. deadline more than ``clear_days`` in the past    -> ``clear``
    3. net drop-offs reached the goal                   -> ``achieved``
    4. deadline still ahead                             -> ``on_time``
    5. otherwise (deadline equal to now included)       -> ``expired``

    Ageing outranks achievement: an unpaid bonus is forfeited once the row
    reaches ``clear``.
    """
    return (
        F.when(dateline < add_days(local_clock, -obsolete_days), F.lit("obsolete"))
        .when(dateline < add_days(local_clock, -clear_days), F.lit("clear"))
        .when(net_dropoffs >= goal, F.lit("achieved"))
        .when(dateline > local_clock, F.lit("on_time"))
        .otherwise(F.lit("expired"))
    )

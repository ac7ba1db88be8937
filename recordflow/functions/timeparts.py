"""Time helpers that do not depend on the session time zone.

Everything is computed from epoch microseconds, so a job produces the same
UTC dates and hours whatever ``spark.sql.session.timeZone`` the caller uses.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000

AsOf = _dt.datetime | str | None


def to_utc_datetime(as_of: AsOf) -> _dt.datetime | None:
    """Parse ``as_of`` (ISO text or datetime; naive means UTC) into an aware UTC datetime."""
    if as_of is None:
        return None
    if isinstance(as_of, str):
        as_of = _dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    return as_of.astimezone(_dt.timezone.utc)


def instant(as_of: AsOf = None) -> Column:
    """A timestamp literal for ``as_of``, or the query start time when None."""
    moment = to_utc_datetime(as_of)
    if moment is None:
        return F.current_timestamp()
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (moment - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, as a DateType column."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_date_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` text of the UTC date of a timestamp."""
    return utc_date(ts).cast("string")


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour containing a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hours = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def week_monday(day: Column) -> Column:
    """Monday of the week containing a date (``dayofweek``: Sunday 1 .. Saturday 7)."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


# A date prefix yyyy-MM-dd, then optionally a T or space, the time, an
# optional fraction of up to six digits and an optional Z.
_READABLE_TIMESTAMP = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?Z?)?$"


def parse_iso_utc(text: Column | str) -> Column:
    """Parse ISO-like UTC timestamp text; anything else, impossible dates included, gives NULL.

    Accepted: ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction of up to six
    digits and an optional ``Z``; the same with a space for ``T``; and a bare
    ``yyyy-MM-dd`` meaning midnight. One regular expression validates the
    form; the text is then normalised to ``yyyy-MM-dd[ HH:mm:ss[.f]]Z`` and
    parsed once. The zone is written into the parsed text, so the session
    time zone plays no part.
    """
    text = F.col(text) if isinstance(text, str) else text
    body = F.translate(F.rtrim(text, F.lit("Z")), "T", " ")
    parsed = F.try_to_timestamp(F.concat(body, F.lit("Z")), F.lit("yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]X"))
    return F.when(text.rlike(_READABLE_TIMESTAMP), parsed)


def leading_date(text: Column | str) -> Column:
    """The calendar date in the first ten characters (``yyyy-MM-dd``), else NULL."""
    text = F.col(text) if isinstance(text, str) else text
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(head, "yyyy-MM-dd"))

"""Date, timestamp and duration expressions.

Upstream exports hold dates as text, often dirty.  Every parser here is total: text that is not a
valid value becomes NULL and never raises, whatever ``spark.sql.ansi.enabled`` says.  Durations are
computed from whole seconds with ``timestamp_diff`` so that they do not depend on the session time
zone for zone-less timestamps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions._cols import ColumnOrName, col

# A date text is accepted only in this exact shape (and only when it names a real calendar day).
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A timestamp text is accepted as "yyyy-MM-dd HH:mm:ss" or "yyyy-MM-ddTHH:mm:ss", without a zone.
# Seconds stop at 59: a leap-second style "60" is not a real instant and must not roll over.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-5][0-9]\z"

_UNIT_SECONDS = {"seconds": 1.0, "minutes": 60.0, "hours": 3600.0, "days": 86400.0}


def parse_date(c: ColumnOrName, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse date text; anything that is not a real day in ``fmt`` becomes NULL.

    With the default ISO format the text must be exactly ``yyyy-MM-dd``: padded, partial or
    impossible dates (``2024-02-30``) give NULL.  Other formats such as ``MM/dd/yyyy`` go through
    Spark's strict parser.
    """
    c = col(c)
    parsed = F.try_to_date(c, fmt)
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(ISO_DATE_PATTERN), parsed)
    return parsed


def parse_timestamp(c: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` text to a zone-less timestamp.

    Any other shape, or a time that does not exist on the calendar, gives NULL.
    """
    c = col(c)
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def date_of(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp (or a date itself)."""
    return F.to_date(col(c))


def calendar_parts(c: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Year, month and day of month as integers, named ``<prefix>_year`` and so on."""
    c = col(c)
    return {
        f"{prefix}_year": F.year(c),
        f"{prefix}_month": F.month(c),
        f"{prefix}_day": F.dayofmonth(c),
    }


def month_start(c: ColumnOrName) -> Column:
    """First instant (00:00:00) of the month, as a zone-less timestamp."""
    return F.trunc(F.to_date(col(c)), "month").cast("timestamp_ntz")


def month_start_date(c: ColumnOrName) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(col(c)), "month")


def format_date(c: ColumnOrName, fmt: str = "dd-MMM-yyyy") -> Column:
    """Render a date as text, for example ``05-Jan-2025``."""
    return F.date_format(col(c), fmt)


def days_between(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Signed whole days from ``start`` to ``end``."""
    return F.datediff(col(end), col(start))


def add_days(c: ColumnOrName, n: int | ColumnOrName) -> Column:
    """Shift a date by ``n`` days."""
    return F.date_add(col(c), n if isinstance(n, int) else col(n))


def age_days(c: ColumnOrName, as_of: _dt.date | str | None = None) -> Column:
    """Days from the date up to ``as_of`` (today when omitted; pass a date for repeatable results)."""
    ref = F.current_date() if as_of is None else F.lit(_dt.date.fromisoformat(str(as_of)))
    return F.datediff(ref, col(c))


def epoch_seconds_of_date(c: ColumnOrName) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 UTC to the start of the date in UTC."""
    return F.unix_date(col(c)).cast("long") * F.lit(86400)


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def from_epoch(c: ColumnOrName) -> Column:
    """The zone-less timestamp (UTC wall clock) of an epoch second count."""
    return F.timestamp_add("SECOND", col(c), _epoch_ntz())


def whole_seconds(c: ColumnOrName) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to the zone-less timestamp, fraction dropped (floor).

    A zoned timestamp is first read as its wall clock in the session zone.
    """
    micros = F.timestamp_diff("MICROSECOND", _epoch_ntz(), col(c).cast("timestamp_ntz"))
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("long")


def elapsed(end: ColumnOrName, start: ColumnOrName, unit: str = "minutes", floor_at_zero: bool = True) -> Column:
    """Time from ``start`` to ``end`` in fractional ``unit``, from whole seconds.

    Each end drops its fraction of a second before subtracting.  A negative duration becomes 0.0
    when ``floor_at_zero`` (the default), and NULL on either side stays NULL.
    """
    seconds = whole_seconds(end) - whole_seconds(start)
    value = seconds.cast("double") / F.lit(_UNIT_SECONDS[unit])
    if floor_at_zero:
        return F.when(value < 0, F.lit(0.0)).otherwise(value)
    return value

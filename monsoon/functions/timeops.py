"""Time expressions that never depend on the session or host time zone.

Spark's ``TimestampType`` is an instant, but formatting, truncation and date
extraction normally go through the session zone. A load that runs on clusters
in different zones must give the same text and the same days, so every helper
here works on microseconds since the epoch or on a ``TIMESTAMP_NTZ`` wall clock
built from them in UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# The fixed +05:30 offset at which the station and sensor producers stamp rows.
LOCAL_OFFSET_MINUTES = 5 * 60 + 30

# Fetch-time text of an observation: ISO-8601 UTC with six fraction digits.
ISO_UTC_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
# Accepted observation times: a 'T' separator, 0 to 6 fraction digits and a zone.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Accepted sensor reading times: whole seconds, a space or 'T', then a zone.
SENSOR_TIME_PATTERNS = ("yyyy-MM-dd HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ssXXX")



def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(value: datetime | None) -> int | None:
    """Microseconds since the epoch of an aware ``datetime`` (naive means UTC)."""
    if value is None:
        return None
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant_literal(micros: int | None) -> Column:
    """A timestamp literal from epoch microseconds; folds to a constant."""
    if micros is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def shift(ts: Column | str, minutes: int) -> Column:
    """Add a fixed number of minutes to an instant, exactly, with no DST rules."""
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(minutes * MICROS_PER_MINUTE))


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), _epoch_ntz())


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Render an instant's UTC wall clock with a datetime pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)


def iso_utc_micros(ts: Column | str) -> Column:
    """ISO-8601 UTC text ending in ``Z`` with always six fraction digits."""
    return format_utc(ts, ISO_UTC_MICROS)


def truncate_to_second(ts: Column | str) -> Column:
    """Drop the fraction of a second (floor, never rounding up)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_SECOND)))


def local_wall_text(ts: Column | str, offset_minutes: int = LOCAL_OFFSET_MINUTES) -> Column:
    """Wall-clock text at a fixed offset, ``yyyy-MM-dd HH:mm:ss+hh:mm``."""
    sign = "+" if offset_minutes >= 0 else "-"
    hh, mm = divmod(abs(offset_minutes), 60)
    suffix = f"{sign}{hh:02d}:{mm:02d}"
    return F.concat(format_utc(shift(ts, offset_minutes), "yyyy-MM-dd HH:mm:ss"), F.lit(suffix))


def parse_iso_instant(text: Column | str) -> Column:
    """Parse ISO-8601 text with a zone ('Z' or +hh:mm) into an instant.

    A fraction of 1 to 6 digits is optional. Text without a zone, impossible
    dates and any other text give NULL instead of an error, and because the
    zone is always in the text the result does not depend on the session zone.
    """
    return F.try_to_timestamp(_col(text), F.lit(ISO_INSTANT_PATTERN))


def parse_offset_timestamp(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' (space or 'T') followed by a zone into an instant."""
    c = _col(text)
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in SENSOR_TIME_PATTERNS])


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Signed difference of two instants in seconds, with microsecond fraction."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(
        float(MICROS_PER_SECOND)
    )


def run_stamp(run_time: datetime, pattern: str = "%Y%m%d_%H%M%S") -> str:
    """Format one run time in UTC; every file of a run shares this stamp."""
    if run_time.tzinfo is None:
        run_time = run_time.replace(tzinfo=timezone.utc)
    return run_time.astimezone(timezone.utc).strftime(pattern)

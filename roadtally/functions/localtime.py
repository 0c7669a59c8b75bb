"""Date and time arithmetic in a named time zone.

These functions never cast between TIMESTAMP_LTZ and TIMESTAMP_NTZ, so results are independent of
the session time zone. Instants are represented as epoch milliseconds. Local (wall-clock)
milliseconds are the same value shifted by the zone's UTC offset, so local days and hours can be
derived by division.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadtally.functions.units import MS_PER_DAY, MS_PER_HOUR, MS_PER_SECOND

_ISO_LENGTH = len("2022-11-07T06:00:00.000Z")
_LAST_SECOND_OF_DAY_MS = MS_PER_DAY - MS_PER_SECOND
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _to_local_ms(epoch_ms: Column | str, zone: str) -> Column:
    return F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(epoch_ms), zone))


def _to_utc_ms(day: Column | str, ms_of_day: int, zone: str) -> Column:
    local_ms = F.unix_date(day).cast("long") * MS_PER_DAY + ms_of_day
    return F.unix_millis(F.to_utc_timestamp(F.timestamp_millis(local_ms), zone))


def date_literal(day: date) -> Column:
    """Return a date literal. Unlike `lit`, this supports years before 1000, which can result from typos."""
    return F.expr(f"DATE '{day.isoformat()}'")


def local_date(epoch_ms: Column | str, zone: str) -> Column:
    """Convert epoch milliseconds to the local date in `zone`."""
    return F.date_from_unix_date(
        F.floor(_to_local_ms(epoch_ms, zone) / MS_PER_DAY).cast("int")
    )


def local_hour(epoch_ms: Column | str, zone: str) -> Column:
    """Convert epoch milliseconds to the local hour (0-23) in `zone`."""
    return (F.pmod(_to_local_ms(epoch_ms, zone), MS_PER_DAY) / MS_PER_HOUR).cast("int")


def local_timestamp(epoch_ms: Column | str, zone: str) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ holding the local time in `zone`."""
    return to_timestamp(_to_local_ms(epoch_ms, zone))


def monday_of(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.trunc(day, "week")


def local_week(epoch_ms: Column | str, zone: str) -> Column:
    """Return the start date of the Monday-to-Sunday week in `zone` that contains `epoch_ms`."""
    return monday_of(local_date(epoch_ms, zone))


def day_start_ms(day: Column | str, zone: str) -> Column:
    """Return the epoch milliseconds of 00:00:00 on a local date."""
    return _to_utc_ms(day, 0, zone)


def day_end_ms(day: Column | str, zone: str) -> Column:
    """Return the epoch milliseconds of 23:59:59.000 on a local date, the API's end-of-day convention."""
    return _to_utc_ms(day, _LAST_SECOND_OF_DAY_MS, zone)


def end_of_day(day: Column) -> Column:
    """Return 23:59:59 on `day` as a TIMESTAMP_NTZ."""
    return day.cast("timestamp_ntz") + F.expr("INTERVAL '23:59:59' HOUR TO SECOND")


def to_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ holding UTC time."""
    return F.timestamp_add("MILLISECOND", epoch_ms, F.expr(_EPOCH))


def to_ms(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ holding UTC time to epoch milliseconds."""
    seconds = (timestamp - F.expr(_EPOCH)).cast("decimal(18, 6)")
    return F.floor(seconds * MS_PER_SECOND).cast("long")


def to_fixed_offset_timestamp(epoch_ms: Column, offset_hours: int) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ `offset_hours` behind UTC, ignoring daylight saving time."""
    return to_timestamp(epoch_ms - offset_hours * MS_PER_HOUR)


def format_iso(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as an ISO 8601 string such as `2022-11-07T06:00:00.000Z`."""
    whole_seconds = F.substring_index(to_timestamp(epoch_ms).cast("string"), ".", 1)
    fraction = F.format_string(".%03dZ", F.pmod(epoch_ms, MS_PER_SECOND))
    return F.concat(F.translate(whole_seconds, " ", "T"), fraction)


def parse_iso(col_name: str) -> Column:
    """Parse a `format_iso` string into epoch milliseconds. Return null for any other format."""
    text = F.col(col_name)
    matches_format = (F.octet_length(text) == _ISO_LENGTH) & text.endswith("Z")
    return F.when(matches_format, F.unix_millis(text.try_cast("timestamp_ltz")))

"""Parsing of vendor and broker time text without depending on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: 'YYYY-MM-DDTHH:MM:SS', optional fraction, then '+HH:MM', '-HH:MM', 'Z' or nothing.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?\z"
ISO_DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"


def _local_part(text: Column) -> Column:
    """The written wall-clock time as timestamp_ntz, fraction dropped; NULL if not a real time."""
    wall = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return wall.try_cast("timestamp_ntz")


def offset_seconds(text: Column) -> Column:
    """Seconds east of UTC written at the end of an ISO-8601 text; 0 for 'Z' or no offset."""
    zone = F.regexp_extract(text, r"([+-]\d{2}):(\d{2})\z", 0)
    hours = F.substring(zone, 2, 2).cast("int")
    minutes = F.substring(zone, 5, 2).cast("int")
    magnitude = hours * 3600 + minutes * 60
    return F.when(zone == "", F.lit(0)).when(F.substring(zone, 1, 1) == "-", -magnitude).otherwise(magnitude)


def to_utc(text: Column) -> Column:
    """ISO-8601 text with any offset -> the UTC instant as timestamp_ntz in whole seconds.

    Text without offset is read as UTC. Anything that is not an ISO-8601 date-time gives NULL.
    Because the fraction is dropped before the whole-minute offset is applied, one instant
    written with two offsets gives one value.
    """
    local = _local_part(text)
    shifted = F.timestamp_add("SECOND", -offset_seconds(text), local)
    return F.when(text.rlike(ISO_DATETIME), shifted)


def local_date(text: Column) -> Column:
    """The calendar date written at the start of an ISO-8601 text, ignoring its offset.

    Midnight at +02:00 stays on its own day instead of moving to the previous UTC day.
    """
    return F.when(text.rlike(ISO_DATE_PREFIX), F.substring(text, 1, 10).try_cast("date"))


def instant(text: Column) -> Column:
    """ISO-8601 text with offset -> a comparable UTC instant (timestamp_ntz), fraction kept."""
    wall = F.concat(F.substring(text, 1, 10), F.lit(" "), F.regexp_extract(text, r"T(\d{2}:\d{2}:\d{2}(\.\d+)?)", 1))
    local = wall.try_cast("timestamp_ntz")
    return F.when(text.rlike(ISO_DATETIME), F.timestamp_add("SECOND", -offset_seconds(text), local))

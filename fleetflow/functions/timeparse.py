"""Event times from the timestamp text devices send.

Accepted forms, each matching the whole text with no surrounding white space:

* ``yyyy-MM-ddTHH:mm:ss`` with an optional 1-9 digit fraction (kept to the
  microsecond, extra digits truncated) and ``Z`` or a ``+hh:mm``/``-hh:mm`` offset;
* ``yyyy-MM-dd HH:mm:ss``, read as UTC;
* 1 to 15 ASCII digits, read as milliseconds since 1970-01-01 UTC.

Anything else, or an impossible date, time or offset, gives null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})\z"
PLAIN_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
EPOCH_PATTERN = r"^\d{1,15}\z"
WALL_CLOCK = "yyyy-MM-dd HH:mm:ss"


def _iso_event_time(text: Column) -> Column:
    """Event time of a text already known to match ``ISO_PATTERN``.

    The form has fixed positions: the wall clock is the first 19 characters,
    the zone is ``Z`` or the last six, and any fraction lies between them, so
    plain substrings replace repeated regular-expression extraction.
    """
    utc = text.endswith("Z")
    wall = F.try_to_timestamp(F.substring(text, 1, 19), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    # Up to six fraction digits directly after the seconds; later digits are truncated.
    frac = F.regexp_extract(F.substring(text, 20, 8), r"^\.(\d{1,6})", 1)
    micros = F.rpad(frac, 6, "0").cast("long")
    zone = F.substring(text, -6, 6)
    hours = F.substring(zone, 2, 2).cast("int")
    minutes = F.substring(zone, 5, 2).cast("int")
    sign = F.when(F.substring(zone, 1, 1) == "-", -1).otherwise(1)
    offset = (F.when(utc, F.lit(0))
              .when((hours <= 23) & (minutes <= 59), sign * (hours * 3600 + minutes * 60)))
    instant = F.unix_micros(wall) + micros - offset.cast("long") * 1000000
    return F.timestamp_micros(instant)


def event_time(text: Column) -> Column:
    """The instant a timestamp text denotes, or null."""
    return (F.when(text.rlike(ISO_PATTERN), _iso_event_time(text))
            .when(text.rlike(PLAIN_PATTERN), F.try_to_timestamp(text, F.lit(WALL_CLOCK)))
            .when(text.rlike(EPOCH_PATTERN), F.timestamp_millis(text.cast("long"))))


def timestamp_format(text: Column) -> Column:
    """Which accepted form a timestamp text has: iso_utc, iso_offset, plain, epoch_ms,
    empty or other (which includes a listed shape with an impossible value)."""
    parsed = event_time(text)
    return (F.when(text == "", "empty")
            .when(parsed.isNull(), "other")
            .when(text.rlike(ISO_PATTERN) & text.endswith("Z"), "iso_utc")
            .when(text.rlike(ISO_PATTERN), "iso_offset")
            .when(text.rlike(PLAIN_PATTERN), "plain")
            .otherwise("epoch_ms"))

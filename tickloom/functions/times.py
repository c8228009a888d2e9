"""Parsing and arithmetic for ``timestamp_ntz``, independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and are off by an hour
around daylight saving transitions, so the library uses these helpers instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
)
EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROSECOND = "INTERVAL '0.000001' SECOND"
MICROS_PER_MINUTE = 60_000_000


def normalize_iso_timestamp(iso_text: Column) -> Column:
    """Convert an exchange timestamp to tick line format: replace ``T`` with a space, drop ``Z``."""
    return F.replace(F.replace(iso_text, F.lit("T"), F.lit(" ")), F.lit("Z"))


def valid_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]``, returning null for other formats or invalid times."""
    return F.when(
        text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def micros_between(start: Column, end: Column) -> Column:
    return F.call_function("div", end - start, F.expr(MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    return micros_between(F.expr(EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    return F.expr(EPOCH) + F.expr(MICROSECOND) * micros


def truncate_to_period(timestamp: Column | str, minutes: int) -> Column:
    """Truncate ``timestamp`` to a multiple of ``minutes``. Rows where it is null are dropped."""
    return F.window(timestamp, f"{minutes} minutes")["start"]

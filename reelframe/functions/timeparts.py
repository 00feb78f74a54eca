"""Time recipes that do not depend on the session time zone.

Days and hours are UTC calendar units computed from the epoch, so results
are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def epoch_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def floor_to_hour(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding the timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, with microsecond fractions, as a double."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(1_000_000.0)

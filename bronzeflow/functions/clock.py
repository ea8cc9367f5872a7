"""Zone-free moves between zoneless wall-clock times and instants.

Streaming watermarks and time windows need instant timestamps, while the
data holds zoneless times.  Reading a wall clock as UTC, by microsecond
arithmetic from the epoch, is exact and independent of the session time
zone, so no daylight-saving rule can move a time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = _dt.datetime(1970, 1, 1)


def _epoch_ntz() -> Column:
    return F.lit(_EPOCH).cast("timestamp_ntz")


def wall_to_instant(c: Column) -> Column:
    """A zoneless time as the instant with the same wall clock in UTC."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), c))


def instant_to_wall(c: Column) -> Column:
    """The UTC wall clock of an instant, as a zoneless time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch_ntz())

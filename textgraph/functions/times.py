"""Column expressions over times without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(at: Column | str) -> Column:
    """The full hour a TIMESTAMP_NTZ lies in, whatever the session's time zone."""
    at = F.col(at) if isinstance(at, str) else at
    return at - F.make_dt_interval(mins=F.minute(at), secs=F.extract(F.lit("SECOND"), at))

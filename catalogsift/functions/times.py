"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int")
    )

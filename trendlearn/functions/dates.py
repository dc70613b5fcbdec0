"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Trending dates are formatted as year.day.month, with a two-digit year.
_TRENDING_DATE_PATTERN = r"\A\s*(\d\d)\.(\d\d?)\.(\d\d?)\s*\z"


def parse_trending_date(text: Column) -> Column:
    """Parse a date such as ``23.14.11`` (14 November 2023), returning null if it is invalid."""
    iso_date = F.regexp_replace(text, _TRENDING_DATE_PATTERN, "20$1-$3-$2")
    return F.when(text.rlike(_TRENDING_DATE_PATTERN), iso_date.try_cast("date"))


def date_to_epoch(day: Column) -> Column:
    """Convert a date to Unix epoch seconds at midnight UTC."""
    return F.unix_date(day).cast("bigint") * SECONDS_PER_DAY


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )

"""Time column expressions for post timestamps."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Shape of a post time such as 'Fri Dec 27 08:00:21 +0000 2019'.
POST_TIME_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
# Spark refuses a day-of-week field when parsing, so the weekday is skipped.
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"

STORAGE_FORMAT = "yyyy-MM-dd HH:mm:ss"
CHART_LABEL_FORMAT = "MM/dd/yyyy HH:mm:ss"


def parse_post_time(c: Column | str) -> Column:
    """Instant of a post time text, shifted to UTC by its offset; null when malformed.

    The weekday name is not checked.  A missing, null or otherwise shaped text,
    or an impossible date, gives null.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(
        c.rlike(POST_TIME_SHAPE),
        F.try_to_timestamp(F.substring(c, 5, 26), F.lit(POST_TIME_FORMAT)),
    )


def format_time(c: Column | str, style: str = "storage", tz: str = "UTC") -> Column:
    """Format an instant as wall-clock time in ``tz`` (default UTC), whatever the
    session time zone: 'storage' or 'chart' label style, or a pattern."""
    c = F.col(c) if isinstance(c, str) else c
    fmt = {"storage": STORAGE_FORMAT, "chart": CHART_LABEL_FORMAT}.get(style, style)
    spark = SparkSession.getActiveSession()
    session_tz = spark.conf.get("spark.sql.session.timeZone") if spark is not None else "UTC"
    return F.date_format(F.from_utc_timestamp(F.to_utc_timestamp(c, session_tz), tz), fmt)

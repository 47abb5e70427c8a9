"""Timestamp parsing and calendar features.

Times carry no zone, so every timestamp is ``timestamp_ntz`` and no result
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted layout: 'YYYY-MM-DD HH:MM:SS', with 'T' allowed for the space.
TIMESTAMP_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text, fmt: str | None = None) -> Column:
    """Zone-less timestamp from text in the accepted layout, else null.

    The layout check rejects other shapes that a plain cast would accept
    (date only, single-digit fields, padding); ``try_cast`` then rejects
    impossible calendar values such as 2023-02-30 or hour 24.  With ``fmt``
    (a datetime pattern such as ``dd/MM/yyyy HH:mm``) the text is parsed with
    that pattern instead; text that does not match gives null.
    """
    t = _col(text)
    if fmt is not None:
        options = {"timestampNTZFormat": fmt, "sep": "\u0001", "mode": "PERMISSIVE"}
        return F.from_csv(t, "t timestamp_ntz", options)["t"]
    return F.when(
        t.rlike(TIMESTAMP_LAYOUT),
        F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"),
    )


def hour_of_day(ts) -> Column:
    return F.hour(_col(ts))


def work_shift(hour) -> Column:
    """Morning for hours 6-13, Afternoon for 14-21, otherwise Night."""
    h = _col(hour)
    return (
        F.when((h >= 6) & (h < 14), F.lit("Morning"))
        .when((h >= 14) & (h < 22), F.lit("Afternoon"))
        .otherwise(F.lit("Night"))
    )


def day_name(ts) -> Column:
    """Full English day name (Monday ... Sunday)."""
    return F.date_format(_col(ts), "EEEE")


def week_status(ts) -> Column:
    """'Weekday' for Monday to Friday, otherwise 'Weekend'."""
    return F.when(F.weekday(_col(ts)) < 5, F.lit("Weekday")).otherwise(F.lit("Weekend"))


def seconds_since_midnight(ts) -> Column:
    """hour * 3600 + minute * 60; seconds are ignored."""
    t = _col(ts)
    return F.hour(t) * 3600 + F.minute(t) * 60

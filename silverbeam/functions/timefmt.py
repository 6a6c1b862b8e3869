"""Time zone conversion and the short local-time text of run notices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of run notices: e.g. 2023-01-01 03:04:05 UTC -> 'Dec-31 22:04:05'.
NOTICE_ZONE = "America/Bogota"
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def utc_to_zone(ts: Column | str, zone: Column | str) -> Column:
    """Read a zone-less time as a UTC instant and return its wall clock in ``zone``.

    ``zone`` may be a literal zone name or a column of names; daylight rules
    of the zone apply. Independent of the session time zone.
    """
    ts_col = F.col(ts) if isinstance(ts, str) else ts
    zone_col = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), zone_col, ts_col.cast("timestamp_ntz"))


def format_local_time(ts: Column | str, zone: str = NOTICE_ZONE) -> Column:
    """Format a UTC time as text in the wall clock of ``zone``, like ``Dec-31 22:04:05``.

    The text is put together from the zone-less time itself. ``date_format``
    would read it in the session's zone, where that hour may not exist.
    """
    local = utc_to_zone(ts, zone)
    text = local.cast("string")
    month = F.element_at(F.array(*map(F.lit, MONTHS)), F.month(local))
    return F.concat(month, F.lit("-"), F.lpad(F.dayofmonth(local).cast("string"), 2, "0"),
                    F.lit(" "), F.regexp_extract(text, r"\d\d:\d\d:\d\d", 0))

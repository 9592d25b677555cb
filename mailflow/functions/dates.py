"""Send-time parsing for ``Date:`` header values.

A valid value reads ``WWW, D MON YYYY h:m:s +HHMM (ZONE)``.  The weekday and
the zone name must be present but are not interpreted (the archive has
weekdays that do not match their dates); the numeric offset decides the
instant.  The result does not depend on the session time zone: the instant is
computed as epoch seconds and the calendar day is the date as written.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailflow.functions.text import drop_line_breaks, strip_controls

# English month abbreviations accepted in Date headers, in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

DATE_SHAPE = (
    r"^[A-Za-z]{3}, [0-9]{1,2} (" + "|".join(MONTHS) + r") [0-9]{4} "
    r"[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [+-][0-9]{4} \([A-Za-z]+\)\z"
)


def send_time(value: Column) -> Column:
    """Parse a raw Date value into ``struct<created_at timestamp, local_date date>``.

    Both fields are null when the value is null, empty or invalid: wrong shape,
    an hour above 23, a minute or second above 59, or a day that does not exist
    in the calendar (such as 30 February).
    """
    text = strip_controls(drop_line_breaks(value))
    parts = F.split(text, "[ ,:]+")
    # get() and try_cast() return null instead of failing under ANSI mode, so
    # malformed values never raise before the shape check rejects them.
    day, month_name, year = F.get(parts, 1), F.get(parts, 2), F.get(parts, 3)
    hour = F.get(parts, 4).try_cast("long")
    minute = F.get(parts, 5).try_cast("long")
    second = F.get(parts, 6).try_cast("long")
    offset = F.get(parts, 7)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), month_name)
    shaped = F.coalesce(text.rlike(DATE_SHAPE), F.lit(False))
    local_date = F.try_to_date(F.concat_ws("-", year, month.cast("string"), day), "yyyy-M-d")
    offset_sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = offset_sign * (
        F.substring(offset, 2, 2).try_cast("long") * 3600
        + F.substring(offset, 4, 2).try_cast("long") * 60
    )
    epoch_seconds = (
        F.unix_date(local_date).cast("long") * 86400
        + hour * 3600
        + minute * 60
        + second
        - offset_seconds
    )
    valid = shaped & local_date.isNotNull() & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(
        valid,
        F.struct(
            F.timestamp_seconds(epoch_seconds).alias("created_at"),
            local_date.alias("local_date"),
        ),
    ).otherwise(
        F.struct(
            F.lit(None).cast("timestamp").alias("created_at"),
            F.lit(None).cast("date").alias("local_date"),
        )
    )

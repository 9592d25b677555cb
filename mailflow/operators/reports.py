"""The printed reports of the counting and response-time jobs.

Each count job prints one line per count update: for a key counted ``c``
times, the lines for 1, 2, ... ``c``.  Those are exactly the running counts,
so the lines are formatted from the running-count tables rather than by
expanding each count into a sequence, which would build one array of
``c`` elements for a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_count_lines(running_daily: DataFrame) -> DataFrame:
    """``== Count ==((RECIPIENT,DAY),N)`` per update of a daily count."""
    return running_daily.select(
        F.format_string("== Count ==((%s,%s),%d)", "recipient", "day", "running_count").alias("line")
    )


def direct_count_lines(running_direct: DataFrame) -> DataFrame:
    """``==Direct Emails Count== : DirectEmail(RECIPIENT,N)`` per update."""
    return running_direct.select(
        F.format_string("==Direct Emails Count== : DirectEmail(%s,%d)", "recipient", "running_count").alias("line")
    )


def broadcast_count_lines(running_broadcast: DataFrame) -> DataFrame:
    """``==BroadCast Email Count== (SENDER,N)`` per update."""
    return running_broadcast.select(
        F.format_string("==BroadCast Email Count== (%s,%d)", "sender", "running_count").alias("line")
    )


def response_lines(improvements: DataFrame) -> DataFrame:
    """One line each time a subject's fastest reply improves.

    ``==Response Email== ResponseCalculator(SENDER,TO,SUBJECT,SENT_MS) ==Time
    Delta== GAP``.  ``subject``, ``sent_ms``, ``source_path`` and ``recipient``
    come along so the report can be ordered.
    """
    pattern = "==Response Email== ResponseCalculator(%s,%s,%s,%d) ==Time Delta== %d"
    line = F.format_string(pattern, "sender", "recipient", "subject", "sent_ms", "nearest_delta_ms")
    return improvements.select("subject", "sent_ms", "source_path", "recipient", line.alias("line"))


def write_report(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as a text report, replacing an earlier run's."""
    lines.select("line").write.mode("overwrite").text(path)

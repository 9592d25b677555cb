"""Small text helpers shared by the header rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the header rules strip from both ends of
# a value (control characters and the space, as the JVM's String.trim does).
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))


def strip_controls(col: Column) -> Column:
    """Remove characters U+0000..U+0020 from both ends of ``col``."""
    return F.trim(col, F.lit(CONTROL_AND_SPACE))


def drop_line_breaks(col: Column) -> Column:
    """Remove every CR and LF, which joins folded header lines."""
    return F.replace(F.replace(col, F.lit("\r"), F.lit("")), F.lit("\n"), F.lit(""))

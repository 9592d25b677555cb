"""Column expressions that read raw header text.

Everything here is built from Spark's own SQL functions, so the parsing runs
inside the JVM, in whole-stage generated code where Spark supports it, and
needs no Python on the executors.
"""

from mailflow.functions.addresses import address_list
from mailflow.functions.dates import send_time
from mailflow.functions.headers import HeaderSlices, header_block, marker_positions
from mailflow.functions.subjects import subject_class
from mailflow.functions.text import drop_line_breaks, strip_controls

__all__ = [
    "HeaderSlices",
    "address_list",
    "drop_line_breaks",
    "header_block",
    "marker_positions",
    "send_time",
    "strip_controls",
    "subject_class",
]

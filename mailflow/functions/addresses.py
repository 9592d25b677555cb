"""Address lists for ``To:``, ``Cc:`` and ``Bcc:`` header values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailflow.functions.text import drop_line_breaks, strip_controls

# One comma-separated part that holds an ``@``, captured without the
# characters U+0000..U+0020 at its ends: the part starts at the start of the
# value or after a comma and runs to the next comma or the end.
ADDRESS_PART = r"(?:\A|,)[\x00-\x20]*([^,]*@[^,]*?)[\x00-\x20]*(?=,|\z)"


def address_list(value: Column) -> Column:
    """Read a raw address header value into a sorted, distinct address array.

    With a comma the value is split at every comma and only the parts holding
    an ``@`` are kept, each stripped; without a comma the whole stripped value
    is the one address, with no ``@`` check, even when empty.  Case, display
    names and angle brackets are kept, and the array is sorted by code point
    (UTF-8 byte order).  A null value gives null.

    One regular expression extracts the stripped parts, so the expression
    needs no lambda functions and stays inside whole-stage generated code.
    """
    text = drop_line_breaks(value)
    listed = F.regexp_extract_all(text, F.lit(ADDRESS_PART), 1)
    single = F.array(strip_controls(text))
    addresses = F.when(text.contains(","), listed).otherwise(single)
    return F.when(value.isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.sort_array(F.array_distinct(addresses))
    )

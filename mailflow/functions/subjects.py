"""Thread keys and reply flags for ``Subject:`` header values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailflow.functions.text import drop_line_breaks, strip_controls

# Lower-case prefixes that mark a forward and a reply.  They are matched
# anywhere in the lower-cased subject, not only at its start.
FORWARD_MARKER = "fw:"
REPLY_MARKER = "re:"


def subject_class(value: Column) -> Column:
    """Read a raw Subject value into ``struct<subject string, is_original boolean>``.

    The value is lower-cased (full Unicode, locale independent), then the
    first rule that applies decides: containing ``fw:`` makes an original
    keyed by the text between the first and the next ``fw:``; else containing
    ``re:`` makes a reply keyed by the text between the first and the next
    ``re:``; else it is an original keyed by the whole value.  The key is then
    stripped.  So ``Re: FW: x`` is an original and ``Fwd: x`` is not a
    forward.  A null value gives null fields.
    """
    text = F.lower(drop_line_breaks(value))
    forward = text.contains(FORWARD_MARKER)
    reply = text.contains(REPLY_MARKER)
    key = (
        F.when(forward, F.split_part(text, F.lit(FORWARD_MARKER), F.lit(2)))
        .when(reply, F.split_part(text, F.lit(REPLY_MARKER), F.lit(2)))
        .otherwise(text)
    )
    return F.struct(
        strip_controls(key).alias("subject"),
        (forward | ~reply).alias("is_original"),
    )

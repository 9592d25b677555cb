"""Header block extraction and marker-based field slicing.

A message file is a header block, a blank line and a body.  The parsing rules
only ever read the header block: the lines from the first through the first
line containing ``X-FileName:``, joined with nothing in between.  Fields are
then sliced out of that one string by the first occurrence of a start marker
and the first occurrence of an end marker, case-sensitively and without regard
to line starts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailflow.functions.text import drop_line_breaks

# Header markers the slicing rules look for, as they appear in the archive.
DATE = "Date:"
FROM = "From:"
TO = "To:"
SUBJECT = "Subject:"
CC = "Cc:"
BCC = "Bcc:"
MIME_VERSION = "Mime-Version:"
X_FROM = "X-From:"
X_TO = "X-To:"
X_FILENAME = "X-FileName:"


def header_block(content: Column) -> Column:
    """Cut a whole file down to its header block.

    Lines end at CR, LF or CR LF.  The block keeps every line up to and
    including the first line that contains ``X-FileName:`` (all lines when no
    line does), joined with nothing in between, so the result holds no CR or
    LF.  Only the start of the file is copied.

    The usual case uses byte-level searches: the text before the first
    marker, the marker, and the rest of its line (text after the marker up
    to the first CR or LF before any second marker).  When a second marker
    sits on that same line, the character-position form below gives the
    exact line end instead.
    """
    has_marker = content.contains(X_FILENAME)
    head = F.substring_index(content, X_FILENAME, 1)
    between = F.split_part(content, F.lit(X_FILENAME), F.lit(2))
    line_rest = F.substring_index(F.substring_index(between, "\n", 1), "\r", 1)
    line_ends_first = F.octet_length(line_rest) < F.octet_length(between)
    single_marker = F.octet_length(F.substring_index(content, X_FILENAME, 2)) == F.octet_length(content)
    block = (
        F.when(~has_marker, content)
        .when(line_ends_first | single_marker, F.concat(head, F.lit(X_FILENAME), line_rest))
        .otherwise(_block_by_position(content))
    )
    return drop_line_breaks(block)


def _block_by_position(content: Column) -> Column:
    """The file's prefix through the end of the first marker's line, by character positions."""
    marker_at = F.instr(content, X_FILENAME)
    cr_at = F.call_function("locate", F.lit("\r"), content, marker_at)
    lf_at = F.call_function("locate", F.lit("\n"), content, marker_at)
    line_end = (
        F.when((cr_at > 0) & (lf_at > 0), F.least(cr_at, lf_at))
        .when(cr_at > 0, cr_at)
        .when(lf_at > 0, lf_at)
        .otherwise(F.length(content) + 1)
    )
    return content.substr(F.lit(1), line_end - 1)


# Markers whose first positions the slicing and rejection rules need, keyed
# by the name of the position column ``at_<key>``.
POSITION_MARKERS = {
    "date": DATE,
    "from": FROM,
    "to": TO,
    "subject": SUBJECT,
    "cc": CC,
    "bcc": BCC,
    "mime_version": MIME_VERSION,
    "x_from": X_FROM,
    "x_to": X_TO,
}


def marker_positions(block: Column) -> list[Column]:
    """First 1-based position of every marker in ``block`` (0 when absent).

    Computed once per row as columns ``at_<key>`` so that the slicing rules
    read plain integers instead of searching the block again.
    """
    return [F.instr(block, marker).alias(f"at_{key}") for key, marker in POSITION_MARKERS.items()]


# Each field's start marker, its position column and its end position (a SQL
# expression over the position columns).  The subject ends at Cc: when the
# block has one, else at Mime-Version:.
FIELD_BOUNDS = {
    "date": (DATE, "at_date", "at_from"),
    "sender": (FROM, "at_from", "at_to"),
    "to": (TO, "at_to", "at_subject"),
    "subject": (SUBJECT, "at_subject", "CASE WHEN at_cc > 0 THEN at_cc ELSE at_mime_version END"),
    "cc": (CC, "at_cc", "at_mime_version"),
    "bcc": (BCC, "at_bcc", "at_x_from"),
}


def _slice_length(name: str) -> str:
    marker, start_at, end_at = FIELD_BOUNDS[name]
    return f"({end_at}) - ({start_at} + {len(marker)})"


@dataclass(frozen=True)
class HeaderSlices:
    """Field slices and rejection rules over a block and its position columns.

    Expects the columns produced by :func:`marker_positions` next to the
    block column ``block_col``.  Positions are 1-based, 0 when the marker is
    absent.  The rules are plain Spark SQL over those integer columns.
    """

    block_col: str = "header_block"

    @property
    def has_cc(self) -> Column:
        return F.col("at_cc") > 0

    @property
    def has_bcc(self) -> Column:
        return F.col("at_bcc") > 0

    def field(self, name: str) -> Column:
        """Raw text of field ``name`` (date, sender, to, subject, cc or bcc).

        It runs from just after the first start marker to the first end
        marker; the caller decides what an absent optional field means.
        """
        marker, start_at, _ = FIELD_BOUNDS[name]
        return F.expr(f"substring({self.block_col}, {start_at} + {len(marker)}, {_slice_length(name)})")

    @property
    def missing_party(self) -> Column:
        """The first To: (or From:) is only the tail of X-To: (X-From:)."""
        return F.expr("abs(at_x_to - at_to) = 2 OR abs(at_x_from - at_from) = 2")

    @property
    def malformed(self) -> Column:
        """A required marker is missing, a field is unclosed, inverted or empty."""
        required_missing = " OR ".join(
            f"at_{key} = 0" for key in ("date", "from", "to", "subject", "mime_version")
        )
        empty_required = " OR ".join(
            f"{_slice_length(name)} <= 0" for name in ("date", "sender", "to", "subject")
        )
        return F.expr(
            f"{required_missing} OR (at_bcc > 0 AND at_x_from = 0) OR {empty_required}"
            f" OR (at_cc > 0 AND {_slice_length('cc')} <= 0)"
            f" OR (at_bcc > 0 AND {_slice_length('bcc')} <= 0)"
        )

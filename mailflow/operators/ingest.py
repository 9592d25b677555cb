"""Message ingestion: raw files to a typed messages table plus a rejects table.

Parsing is one narrow projection over the files (no shuffle, no Python): the
header block is cut out first, so message bodies are dropped on the map side
and never reach a shuffle.  Choosing one copy per path (the latest copy in the
archive, the first delivery in the feed) is a partial aggregate over the
parsed, header-sized rows, which also collapses a path with very many copies
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailflow.functions import (
    HeaderSlices,
    address_list,
    header_block,
    marker_positions,
    send_time,
    strip_controls,
    subject_class,
)
from mailflow.sources.archive import is_scanned

MESSAGE_COLUMNS = (
    "source_path",
    "created_at",
    "local_date",
    "sender",
    "recipients",
    "subject",
    "is_original",
    "label",
)

LIST_COLUMNS = ("to_list", "cc_list", "bcc_list")

REJECT_REASONS = ("missing_party", "malformed_headers", "bad_date")


def _empty_list() -> Column:
    return F.array().cast("array<string>")


def label_for(recipients: Column) -> Column:
    """``broadcast`` above one distinct recipient, else ``direct`` (even with none)."""
    return F.when(F.size(recipients) > 1, F.lit("broadcast")).otherwise(F.lit("direct"))


def header_blocks(files: DataFrame) -> DataFrame:
    """``source_path, header_block`` for every input file, empty files included."""
    return files.select("source_path", header_block(F.col("content")).alias("header_block"))


def parse_files(files: DataFrame, passthrough: Sequence[str] = ()) -> DataFrame:
    """Parse every row of ``files`` (``source_path, content, ...``).

    One output row per input row with the message columns, the three address
    lists and ``reason``: null for a readable message, else the first of
    ``missing_party``, ``malformed_headers`` and ``bad_date`` that applies.
    Columns named in ``passthrough`` are carried along unchanged.
    """
    keep = [F.col(c) for c in passthrough]
    blocks = files.select(
        *keep, "source_path", header_block(F.col("content")).alias("header_block")
    )
    positioned = blocks.select("*", *marker_positions(F.col("header_block")))
    h = HeaderSlices("header_block")
    sliced = positioned.select(
        *keep,
        "source_path",
        F.when(h.missing_party, F.lit("missing_party"))
        .when(h.malformed, F.lit("malformed_headers"))
        .alias("structural_reason"),
        h.field("date").alias("date_text"),
        h.field("sender").alias("from_text"),
        h.field("to").alias("to_text"),
        h.field("subject").alias("subject_text"),
        F.when(h.has_cc, h.field("cc")).alias("cc_text"),
        F.when(h.has_bcc, h.field("bcc")).alias("bcc_text"),
    )
    fields = sliced.select(
        *keep,
        "source_path",
        "structural_reason",
        send_time(F.col("date_text")).alias("sent"),
        strip_controls(F.col("from_text")).alias("sender"),
        address_list(F.col("to_text")).alias("to_list"),
        F.coalesce(address_list(F.col("cc_text")), _empty_list()).alias("cc_list"),
        F.coalesce(address_list(F.col("bcc_text")), _empty_list()).alias("bcc_list"),
        subject_class(F.col("subject_text")).alias("subject_class"),
    )
    recipients = F.sort_array(
        F.array_union(F.array_union(F.col("to_list"), F.col("cc_list")), F.col("bcc_list"))
    )
    return fields.select(
        *keep,
        "source_path",
        F.col("sent.created_at").alias("created_at"),
        F.col("sent.local_date").alias("local_date"),
        "sender",
        recipients.alias("recipients"),
        F.col("subject_class.subject").alias("subject"),
        F.col("subject_class.is_original").alias("is_original"),
        label_for(recipients).alias("label"),
        *LIST_COLUMNS,
        F.coalesce(
            F.col("structural_reason"),
            F.when(F.col("sent.created_at").isNull(), F.lit("bad_date")),
        ).alias("reason"),
    )


def one_copy_per_path(
    parsed: DataFrame, columns: Sequence[str], order: Column, latest: bool, by: Sequence[str] = ()
) -> DataFrame:
    """Keep one parsed row per ``source_path`` and value of ``by``: the greatest (or least) ``order``.

    ``columns`` are the columns to keep besides these keys.  The pick is
    an aggregate with a map-side partial step, so copies of one path are
    reduced before the shuffle however many there are.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    pick = F.max_by(payload, order) if latest else F.min_by(payload, order)
    return (
        parsed.groupBy("source_path", *by)
        .agg(pick.alias("copy"))
        .select("source_path", *by, *[F.col(f"copy.{c}").alias(c) for c in columns])
    )


def current_archive_copies(archive: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Parse the scanned files of an archive and keep each path's latest copy, for each value of ``by``.

    Rows with the same path and ``landed_at`` are identical copies, so which
    one the aggregate keeps makes no difference.
    """
    parsed = parse_files(archive.where(is_scanned(F.col("source_path"))), passthrough=["landed_at", *by])
    return one_copy_per_path(parsed, columns, F.col("landed_at"), latest=True, by=by)


def accepted(parsed: DataFrame) -> DataFrame:
    """Rows that read as messages."""
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Rows that do not read as messages, with their reason."""
    return parsed.where(F.col("reason").isNotNull())


def archive_messages(archive: DataFrame, columns: Sequence[str] = MESSAGE_COLUMNS) -> DataFrame:
    """The typed messages of an archive: one row per accepted current file.

    Only the fields named in ``columns`` are parsed and shuffled.
    """
    carried = [c for c in columns if c != "source_path"] + ["reason"]
    return accepted(current_archive_copies(archive, carried)).select(*columns)


def archive_rejects(archive: DataFrame) -> DataFrame:
    """``source_path, reason`` for every scanned current file that is not a message."""
    return rejected(current_archive_copies(archive, ["reason"])).select("source_path", "reason")


def recipient_sets(messages_with_lists: DataFrame) -> DataFrame:
    """Per message, the To, Cc and Bcc lists and their sorted distinct union."""
    return messages_with_lists.select("source_path", *LIST_COLUMNS, "recipients")


def message_labels(messages: DataFrame) -> DataFrame:
    """Per message, its number of distinct recipients and its label."""
    return messages.select(
        "source_path", F.size("recipients").alias("recipient_count"), "label"
    )


def rejects_by_reason(rejects: DataFrame) -> DataFrame:
    """Number of rejected files per reason."""
    return rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("file_count"))

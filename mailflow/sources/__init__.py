"""Readers for the raw inputs: the archive table, a file tree, the feed and header values."""

from mailflow.sources.archive import (
    ARCHIVE_SCHEMA,
    current_scan,
    read_archive,
    redelivered_files,
    scan_reason,
    skipped_files,
)
from mailflow.sources.folder import read_archive_tree, stream_message_files
from mailflow.sources.header_values import HEADER_VALUES_SCHEMA, read_header_values

__all__ = [
    "ARCHIVE_SCHEMA",
    "HEADER_VALUES_SCHEMA",
    "current_scan",
    "read_archive",
    "read_archive_tree",
    "read_header_values",
    "redelivered_files",
    "scan_reason",
    "skipped_files",
    "stream_message_files",
]

"""Builders for raw message files used as test input.

All names, addresses and texts are made up for the tests; addresses use
reserved example domains.
"""

from __future__ import annotations

import datetime as dt

CRLF = "\r\n"


def render(
    *,
    date: str | None = "Mon, 2 Jul 2001 09:00:00 -0700 (PDT)",
    sender: str | None = "ann@example.com",
    to: str | None = "bob@example.com",
    subject: str | None = "Budget",
    cc: str | None = None,
    bcc: str | None = None,
    x_from: bool = True,
    x_to: bool = True,
    mime: bool = True,
    file_name: bool = True,
    cc_before_subject: bool = False,
    bare_subject: bool = False,
    body: str = "Body text.",
) -> str:
    """A message file in the archive layout, with CR LF line ends."""
    lines = ["Message-ID: <1.test@example.com>"]
    if date is not None:
        lines.append(f"Date: {date}")
    if sender is not None:
        lines.append(f"From: {sender}")
    if to is not None:
        lines.append(f"To: {to}")
    if cc_before_subject and cc is not None:
        lines.append(f"Cc: {cc}")
    if subject is not None:
        lines.append("Subject:" if bare_subject else f"Subject: {subject}")
    if cc is not None and not cc_before_subject:
        lines.append(f"Cc: {cc}")
    if mime:
        lines.append("Mime-Version: 1.0")
    lines.append("Content-Type: text/plain; charset=us-ascii")
    if bcc is not None:
        lines.append(f"Bcc: {bcc}")
    if x_from:
        lines.append("X-From: Sender Name")
    if x_to:
        lines.append("X-To: Receiver Name")
    if file_name:
        lines.append("X-FileName: box.nsf")
    return CRLF.join(lines) + CRLF + CRLF + body + CRLF


LANDED = dt.datetime(2003, 2, 1, tzinfo=dt.timezone.utc)


def archive_frame(spark, files: dict[str, str], landed_at: dt.datetime = LANDED):
    """An archive table (source_path, content, landed_at) from ``{path: text}``."""
    rows = [(path, text, landed_at) for path, text in files.items()]
    return spark.createDataFrame(rows, "source_path string, content string, landed_at timestamp")

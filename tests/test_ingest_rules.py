"""Scan, header block, slicing and rejection rules on small invented archives."""

import datetime as dt

from pyspark.sql import functions as F

from mailflow.operators import ingest
from mailflow.sources import archive as archive_source
from mailflow.sources.folder import read_archive_tree
from tests.messages import archive_frame, render
from tests.plans import formatted_plan

REJECT_CASES = {
    "1/ok.txt": (render(), None),
    "1/no_to.txt": (render(to=None), "missing_party"),
    "1/no_from.txt": (render(sender=None), "missing_party"),
    "1/no_to_no_xto.txt": (render(to=None, x_to=False), "malformed_headers"),
    "1/no_date.txt": (render(date=None), "malformed_headers"),
    "1/no_subject.txt": (render(subject=None), "malformed_headers"),
    "1/no_mime.txt": (render(mime=False), "malformed_headers"),
    "1/cc_first.txt": (render(cc="cy@example.com", cc_before_subject=True), "malformed_headers"),
    "1/bcc_no_xfrom.txt": (render(bcc="cy@example.com", x_from=False), "malformed_headers"),
    "1/bare_subject.txt": (render(bare_subject=True), "malformed_headers"),
    "1/feb30.txt": (render(date="Fri, 30 Feb 2001 10:00:00 -0800 (PST)"), "bad_date"),
    "1/no_xto.txt": (render(x_to=False), None),
    "1/quoted_body.txt": (render(body="From: x@example.com\r\nTo: y@example.com\r\nSubject: old"), None),
    "1/empty_subject.txt": (render(subject=""), None),
}


def test_reject_reasons(spark):
    raw = archive_frame(spark, {p: text for p, (text, _) in REJECT_CASES.items()})
    parsed = ingest.parse_files(raw)
    got = {r.source_path: r.reason for r in parsed.select("source_path", "reason").collect()}
    assert got == {p: reason for p, (_, reason) in REJECT_CASES.items()}


def test_accepted_message_fields(spark):
    text = render(
        to="bob@example.com, Cy <cy@example.com>,\r\n\tdee@example.com",
        cc="bob@example.com",
        bcc="eve@example.com",
        subject="RE: Budget Review",
    )
    raw = archive_frame(spark, {"1/m.txt": text})
    row = ingest.archive_messages(raw).first()
    assert row.sender == "ann@example.com"
    assert row.recipients == ["Cy <cy@example.com>", "bob@example.com", "dee@example.com", "eve@example.com"]
    assert row.subject == "budget review" and row.is_original is False
    assert row.label == "broadcast"
    assert row.local_date == dt.date(2001, 7, 2)


def test_duplicate_address_is_direct_and_empty_list_is_direct(spark):
    raw = archive_frame(
        spark,
        {
            "1/a.txt": render(to="bob@example.com", cc="bob@example.com"),
            "1/b.txt": render(to="sales, legal"),
        },
    )
    rows = {r.source_path: (r.recipients, r.label) for r in ingest.archive_messages(raw).collect()}
    assert rows == {"1/a.txt": (["bob@example.com"], "direct"), "1/b.txt": ([], "direct")}


def test_header_block_line_ends(spark):
    files = {
        "1/crlf.txt": "A: 1\r\nX-FileName: f\r\nbody",
        "1/lf.txt": "A: 1\nX-FileName: f\nbody",
        "1/cr.txt": "A: 1\rX-FileName: f\rbody",
        "1/none.txt": "A: 1\r\n\tB: 2\r\n",
        "1/empty.txt": "",
        "1/last.txt": "A: 1\r\nX-FileName: f",
        "1/twice.txt": "A: 1\r\nX-FileName: f X-FileName: g\r\nX-FileName: h\r\nbody",
        "1/later.txt": "A: 1\r\nX-FileName: f\r\nbody X-FileName: g",
        "1/é.txt": "Ä: é\r\nX-FileName: ü\nbody",
    }
    blocks = ingest.header_blocks(archive_frame(spark, files))
    got = {r.source_path: r.header_block for r in blocks.collect()}
    assert got == {
        "1/crlf.txt": "A: 1X-FileName: f",
        "1/lf.txt": "A: 1X-FileName: f",
        "1/cr.txt": "A: 1X-FileName: f",
        "1/none.txt": "A: 1\tB: 2",
        "1/empty.txt": "",
        "1/last.txt": "A: 1X-FileName: f",
        "1/twice.txt": "A: 1X-FileName: f X-FileName: g",
        "1/later.txt": "A: 1X-FileName: f",
        "1/é.txt": "Ä: éX-FileName: ü",
    }


def test_scan_rule(spark):
    paths = ["1/a.txt", "1/c.txt.bak", "2/e.txt", "top.txt", "1/b.cats", "1/deep/d.txt", "2/txtdir/f.txt", "1/n.eml", "1/TXT"]
    raw = archive_frame(spark, {p: "" for p in paths})
    scanned = {r.source_path for r in archive_source.current_scan(raw).collect()}
    skipped = {r.source_path: r.reason for r in archive_source.skipped_files(raw).collect()}
    assert scanned == {"1/a.txt", "1/c.txt.bak", "2/e.txt"}
    assert skipped == {
        "top.txt": "wrong_depth",
        "1/b.cats": "not_txt",
        "1/deep/d.txt": "wrong_depth",
        "2/txtdir/f.txt": "wrong_depth",
        "1/n.eml": "not_txt",
        "1/TXT": "not_txt",
    }


def test_latest_copy_wins(spark):
    early = dt.datetime(2003, 2, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2003, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        ("1/a.txt", render(subject="First"), early),
        ("1/a.txt", render(subject="Second"), late),
        ("1/a.txt", render(subject="Second"), late),
        ("1/b.txt", render(subject="Kept"), early),
        ("1/b.txt", render(to=None), late),
    ]
    raw = spark.createDataFrame(rows, "source_path string, content string, landed_at timestamp")
    subjects = {r.source_path: r.subject for r in ingest.archive_messages(raw).collect()}
    rejects = {r.source_path: r.reason for r in ingest.archive_rejects(raw).collect()}
    assert subjects == {"1/a.txt": "second"}
    assert rejects == {"1/b.txt": "missing_party"}
    redelivered = {r.source_path: (r.copies, r.versions) for r in archive_source.redelivered_files(raw).collect()}
    assert redelivered == {"1/a.txt": (3, 2), "1/b.txt": (2, 2)}


def test_parsing_keeps_bodies_out_of_the_shuffle(spark):
    raw = archive_frame(spark, {"1/a.txt": render()})
    plan = formatted_plan(ingest.archive_messages(raw))
    exchange = plan[plan.index(") Exchange"):]
    exchange_input = exchange[exchange.index("Input"):].splitlines()[0]
    assert "content" not in exchange_input
    assert "header_block" not in exchange_input


def test_tree_reader(spark, scratch):
    import os

    layout = {
        "1/a.txt": render(subject="Tree"),
        "1/c.txt.bak": render(),
        "top.txt": render(),
        "1/b.cats": "1,2,3",
        "1/deep/d.txt": render(),
        "2/txtdir/f.txt": render(),
    }
    for rel, text in layout.items():
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as handle:
            handle.write(text)
    tree = read_archive_tree(spark, scratch)
    scanned = {r.source_path for r in archive_source.current_scan(tree).collect()}
    assert scanned == {"1/a.txt", "1/c.txt.bak"}
    messages = ingest.archive_messages(tree).where(F.col("source_path") == "1/a.txt").collect()
    assert messages[0].subject == "tree"

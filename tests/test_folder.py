"""Archives and live ingest straight from folders of message files."""

import os

import pytest

from mailflow.operators import ingest
from mailflow.plans.ingest_job import ReconciliationError, run_ingest
from mailflow.sources import folder
from mailflow.streaming.drop_folder import ingested_files, start_folder_ingest
from tests.messages import archive_frame, render


def write_tree(root, files):
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as handle:
            handle.write(text)


def test_every_file_is_listed_and_read_through_its_last_header(spark, scratch, monkeypatch):
    long_list = ", ".join(f"person{i}@example.com" for i in range(3_000))  # longer than one read
    files = {
        "1/a.txt": render(subject="Tree", body="X-FileName: not a header " * 9),
        "1/empty.txt": "",
        "1/.hidden.txt": render(),
        "1/_under.txt": render(),
        "2/deep/b.txt": render(),
        "top.cats": "1,2,3\n",
        "3/long.txt": render(to=long_list),
        "3/é.txt": render(subject="é"),
        "4/none.txt": "no header\r\nat all",
    }
    write_tree(scratch, files)
    monkeypatch.setattr(folder, "FILES_AT_ONCE", 2)
    rows = {row.source_path: row.content for row in folder.read_archive_tree(spark, scratch).collect()}
    assert set(rows) == set(files)
    assert rows["1/empty.txt"] == "" and rows["4/none.txt"] == files["4/none.txt"]
    assert rows["1/a.txt"].endswith("X-FileName: box.nsf")
    columns = ["source_path", "reason", "subject", "recipients", "created_at"]
    from_tree = ingest.parse_files(folder.read_archive_tree(spark, scratch)).select(*columns)
    from_table = ingest.parse_files(archive_frame(spark, files)).select(*columns)
    assert sorted(from_tree.collect(), key=str) == sorted(from_table.collect(), key=str)
    assert folder.read_archive_tree(spark, f"{scratch}/missing").isEmpty()


def test_ingest_of_a_tree_accounts_for_every_file(spark, scratch, monkeypatch):
    write_tree(f"{scratch}/mail", {"1/a.txt": render(), "1/empty.txt": "", "1/b.txt": render(to=None), "1/b.cats": "1,2,3", "c.txt": render()})
    report = run_ingest(spark, f"{scratch}/mail", f"{scratch}/out", tree=True)
    assert (report.scanned, report.accepted, report.rejected) == (3, 1, 2)
    whole = ingest.current_archive_copies
    monkeypatch.setattr(ingest, "current_archive_copies", lambda *args: whole(*args).where("source_path != '1/empty.txt'"))
    with pytest.raises(ReconciliationError):
        run_ingest(spark, f"{scratch}/mail", f"{scratch}/out", tree=True)


def test_drop_folder_loses_and_repeats_nothing(spark, scratch):
    def run():
        start_folder_ingest(
            spark, f"{scratch}/drop", f"{scratch}/messages", f"{scratch}/rejects", f"{scratch}/ckpt", available_now=True
        ).awaitTermination()
        rows = ingested_files(spark, f"{scratch}/messages", f"{scratch}/rejects").collect()
        return sorted((row.file_path, row.reason, row.recipient_count) for row in rows)

    write_tree(f"{scratch}/drop", {"1/a.txt": render(), "1/.b.txt": render(), "2/empty.txt": ""})
    first = [("1/.b.txt", None, 1), ("1/a.txt", None, 1), ("2/empty.txt", "malformed_headers", None)]
    assert run() == first
    last = max(int(name) for name in os.listdir(f"{scratch}/ckpt/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{scratch}/ckpt/commits/{name}")  # as after a stop between writing and committing
    write_tree(f"{scratch}/drop", {"2/c.txt": render(to="x@example.com, y@example.com"), "0.txt": render(to=None)})
    both = sorted([*first, ("2/c.txt", None, 2), ("0.txt", "missing_party", None)])
    assert run() == first  # a bounded run first repeats the open batch, and no more
    assert run() == both
    assert run() == both

"""Live jobs: first deliveries, restarts, counts and watermarked reply matching."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mailflow.operators import ingest, people, replies, traffic
from mailflow.plans import archive, feed
from mailflow.streaming import contacts, jobs, lateness, overdue
from mailflow.streaming.lateness import with_watermarks
from tests.messages import render
from tests.plans import formatted_plan

UTC = dt.timezone.utc
FEED_SCHEMA = pa.schema(
    [("feed_seq", pa.int64()), ("arrived_at", pa.timestamp("us", tz="UTC")), ("source_path", pa.string()), ("content", pa.string())]
)


def _write_files(folder, batches, schema, stamp=1_000_000_000):
    """Write each batch of rows as its own parquet file, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:04d}-{time.time_ns()}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), path)
        os.utime(path, (stamp + i * 10, stamp + i * 10))


def _arrival(minute):
    return dt.datetime(2001, 10, 1, 12, minute, tzinfo=UTC)


def local(minute):
    """The arrival as PySpark returns it: naive local wall-clock time."""
    return dt.datetime.fromtimestamp(_arrival(minute).timestamp())


def _delivery(seq, minute, path, **message):
    return {"feed_seq": seq, "arrived_at": _arrival(minute), "source_path": path, "content": render(**message)}


# Made-up feed: 1/a is delivered twice (the copy two batches later is ignored),
# 1/b twice within one batch (the earlier arrival counts), 1/c is rejected.
FEED_BATCHES = [
    [_delivery(1, 0, "1/a.txt", subject="Alpha"), _delivery(2, 1, "1/c.txt", to=None)],
    [_delivery(4, 3, "1/b.txt", subject="Beta"), _delivery(3, 2, "1/b.txt", subject="Beta")],
    [_delivery(5, 4, "1/a.txt", subject="Alpha"), _delivery(6, 5, "1/d.txt", to="x@example.com, y@example.com")],
]


def _start_ingest(spark, drop, out):
    return jobs.start_ingest(
        spark, drop, f"{out}/messages", f"{out}/rejects", f"{out}/ckpt", available_now=True, max_files_per_trigger=1
    )


def _forget_last_commit(checkpoint):
    """Leave a checkpoint as a query leaves it that stops after writing its last batch but before committing it."""
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{checkpoint}/commits/{name}")


def test_live_ingest_restarts_after_a_stop_before_the_commit(spark, scratch):
    drop, out = f"{scratch}/drop", f"{scratch}/out"
    _write_files(drop, FEED_BATCHES[:2], FEED_SCHEMA)
    _start_ingest(spark, drop, out).awaitTermination()
    _forget_last_commit(f"{out}/ckpt")
    before = {name for name in os.listdir(f"{out}/messages/batch_id=1") if name.endswith(".parquet")}
    _write_files(drop, FEED_BATCHES[2:], FEED_SCHEMA, stamp=1_000_000_100)
    _start_ingest(spark, drop, out).awaitTermination()
    assert before == {name for name in os.listdir(f"{out}/messages/batch_id=1") if name.endswith(".parquet")}
    got = sorted((r.source_path, r.arrived_at.replace(tzinfo=None)) for r in spark.read.parquet(f"{out}/messages").collect())
    assert got == [("1/a.txt", local(0)), ("1/b.txt", local(2)), ("1/d.txt", local(5))]
    assert spark.read.parquet(f"{out}/rejects").count() == 1


def test_live_counts_survive_restart(spark, scratch):
    drop, out = f"{scratch}/drop", f"{scratch}/out"

    def run():
        _start_ingest(spark, drop, out).awaitTermination()
        jobs.start_counts(spark, f"{out}/messages", "daily", f"{out}/daily", f"{out}/ckpt-daily", available_now=True).awaitTermination()

    _write_files(drop, FEED_BATCHES[:2], FEED_SCHEMA)
    run()
    _forget_last_commit(f"{out}/ckpt-daily")
    more = [_delivery(7, 6, "1/e.txt", subject="Alpha"), _delivery(8, 7, "1/f.txt", to="x@example.com")]
    _write_files(drop, [*FEED_BATCHES[2:], more], FEED_SCHEMA, stamp=1_000_000_100)
    run()
    run()
    current = sorted(jobs.current_counts(spark, f"{out}/ckpt-daily").collect())
    assert current == sorted(traffic.daily_counts(spark.read.parquet(f"{out}/messages")).collect())
    assert max(row.message_count for row in current) == 3
    lines = jobs.count_update_lines(spark, {"daily": f"{out}/daily"}).collect()
    assert len(lines) == sum(row.message_count for row in current)


MESSAGE_SCHEMA = pa.schema(
    [
        ("source_path", pa.string()),
        ("created_at", pa.timestamp("us", tz="UTC")),
        ("local_date", pa.date32()),
        ("sender", pa.string()),
        ("recipients", pa.list_(pa.string())),
        ("subject", pa.string()),
        ("is_original", pa.bool_()),
        ("label", pa.string()),
        ("arrived_at", pa.timestamp("us", tz="UTC")),
        ("feed_seq", pa.int64()),
        ("ingested_at", pa.timestamp("us", tz="UTC")),
    ]
)


def _message(path, seconds, original, sender="a@x.test", recipient="b@x.test", arrival=0):
    if not original:
        sender, recipient = recipient, sender
    at = dt.datetime.fromtimestamp(seconds, UTC)
    return {
        "source_path": path,
        "created_at": at,
        "local_date": at.date(),
        "sender": sender,
        "recipients": [recipient],
        "subject": "thread",
        "is_original": original,
        "label": "direct",
        "arrived_at": dt.datetime.fromtimestamp(20_000 + arrival, UTC),
        "feed_seq": arrival,
        "ingested_at": dt.datetime.fromtimestamp(50_000 + 100 * arrival, UTC),
    }


# One subject, 150 s windows, 60 s lateness; times are epoch seconds.
SEQUENCE = [
    [_message("o1000", 1000, True, arrival=1), _message("r1040", 1040, False, arrival=2)],
    [_message("r1010", 1010, False, arrival=3), _message("r1051", 1051, False, arrival=4)],
    [_message("o9000", 9000, True, arrival=5), _message("r9050", 9050, False, arrival=6)],
    [_message("o9100", 9100, True, "c@x.test", "d@x.test", arrival=7)],
    [_message("r1001", 1001, False, arrival=8)],
]


def test_live_reply_pairs_follow_the_watermark(spark, scratch):
    for i, rows in enumerate(SEQUENCE):
        _write_files(f"{scratch}/messages/batch_id={i}", [rows], MESSAGE_SCHEMA, stamp=1_000_000_000 + i * 10)
    query = jobs.start_reply_pairs(
        spark,
        f"{scratch}/messages",
        f"{scratch}/pairs",
        f"{scratch}/ckpt",
        window_s=150,
        delay_s=60,
        available_now=True,
        max_files_per_trigger=1,
    )
    query.awaitTermination()
    dropped = sum(
        op["numRowsDroppedByWatermark"] for progress in query.recentProgress for op in progress["stateOperators"]
    )
    pairs = spark.read.parquet(f"{scratch}/pairs")
    got = sorted((p.source_path, p.original_path, p.delta_ms) for p in pairs.collect())
    assert got == [("r1010", "o1000", 10_000), ("r1040", "o1000", 40_000), ("r9050", "o9000", 50_000)]
    assert dropped >= 1

    # The per-delivery replay gives the same pairs.
    rows = [row for batch in SEQUENCE for row in batch]
    messages = spark.createDataFrame(
        [tuple(r.values()) for r in rows],
        "source_path string, created_at timestamp, local_date date, sender string, recipients array<string>, "
        "subject string, is_original boolean, label string, arrived_at timestamp, feed_seq long, ingested_at timestamp",
    )
    marked = with_watermarks(messages, 60)
    on_time = marked.where(F.col("watermark").isNull() | (F.col("created_at") >= F.col("watermark")))
    deliveries = traffic.deliveries(on_time)
    replay = replies.reply_pairs_windowed(replies.originals(deliveries), replies.replies(deliveries), 150)
    assert sorted((p.source_path, p.original_path, p.delta_ms) for p in replay.collect()) == got

    jobs.start_fastest_responses(
        spark, f"{scratch}/pairs", f"{scratch}/fastest", f"{scratch}/ckpt-fastest", available_now=True
    ).awaitTermination()
    fastest = jobs.current_fastest(spark, f"{scratch}/fastest").collect()
    assert [(f.subject, f.delta_ms, f.sender) for f in fastest] == [("thread", 10_000, "b@x.test")]


def test_fastest_responses_are_told_when_they_improve(spark, scratch):
    def pair(subject, delta_ms, sent_ms, sender="b@x.test"):
        return (sender, "a@x.test", subject, sent_ms, "r", "o", delta_ms, None)

    batches = [
        [pair("t", 10, 500), pair("t", 30, 100), pair("u", 7, 100)],
        [pair("t", 10, 500), pair("t", 10, 501), pair("t", 11, 1)],  # no better than before
        [pair("t", 10, 500, "a@x.test"), pair("u", 8, 1)],  # a tie that goes to the smaller sender
        [pair("t", 4, 900), pair("v", 1, 1)],
    ]
    for i, rows in enumerate(batches):
        table = spark.createDataFrame(rows, jobs.PAIRS_TABLE_SCHEMA.rsplit(",", 1)[0])
        table.coalesce(1).write.parquet(f"{scratch}/pairs/batch_id={i}")
        # Each run goes on from the checkpoint of the one before.
        jobs.start_fastest_responses(spark, f"{scratch}/pairs", f"{scratch}/fastest", f"{scratch}/ckpt", available_now=True).awaitTermination()
    log = spark.read.parquet(f"{scratch}/fastest")
    assert sorted((r.batch_id, r.subject, r.delta_ms, r.sent_ms, r.sender) for r in log.collect()) == [
        (0, "t", 10, 500, "b@x.test"),
        (0, "u", 7, 100, "b@x.test"),
        (2, "t", 10, 500, "a@x.test"),
        (3, "t", 4, 900, "b@x.test"),
        (3, "v", 1, 1, "b@x.test"),
    ]
    assert sorted((r.subject, r.delta_ms) for r in jobs.current_fastest(spark, f"{scratch}/fastest").collect()) == [("t", 4), ("u", 7), ("v", 1)]
    # A busy subject's pairs are reduced where they are read, without Python.
    live = jobs.live_fastest_responses(spark.readStream.schema(jobs.PAIRS_TABLE_SCHEMA).parquet(f"{scratch}/pairs"))
    assert "partial_min" in formatted_plan(live) and "Pandas" not in formatted_plan(live)


def test_lateness_does_not_depend_on_batches(spark, scratch):
    for i, rows in enumerate(SEQUENCE):
        _write_files(f"{scratch}/messages/batch_id={i}", [rows], MESSAGE_SCHEMA, stamp=1_000_000_000 + i * 10)
    results = []
    for files in (None, 1, 2):
        out = f"{scratch}/out-{files}"

        def start(out=out, files=files):
            lateness.start_lateness(
                spark, f"{scratch}/messages", f"{out}/marked", f"{out}/report", f"{out}/ckpt", 60, available_now=True, max_files_per_trigger=files
            ).awaitTermination()
            jobs.start_reply_pairs(
                spark, f"{out}/marked", f"{out}/pairs", f"{out}/ckpt-pairs", 150, 60, True, max_files_per_trigger=files, on_time_only=True
            ).awaitTermination()

        start()
        _forget_last_commit(f"{out}/ckpt")
        start()
        marked = lateness.read_marked(spark, f"{out}/marked").select("source_path", "watermark", "is_late")
        pairs = spark.read.parquet(f"{out}/pairs").select("source_path", "original_path", "delta_ms")
        results.append((sorted(marked.collect(), key=str), lateness.lateness_report(spark, f"{out}/report").collect(), sorted(pairs.collect())))
    assert results[0] == results[1] == results[2]
    assert [row.source_path for row in results[0][0] if row.is_late] == ["r1001"]
    assert [row.source_path for row in results[0][2]] == ["r1010", "r1040", "r9050"]


HOUR = 3600


# Waiting for two hours: o1 gets an answer in time, o2 one second too late, o3 had its answer before, o4 is
# answered by someone else, and o5 is not due when the mail ends.
WATCHED = [
    [_message("o1", 0, True, arrival=0), _message("r3", 0, False, "e@x.test", "f@x.test", arrival=10)],
    [_message("o2", 0, True, "c@x.test", "d@x.test", arrival=20), _message("r1", 0, False, arrival=2 * HOUR)],
    [_message("o3", 0, True, "e@x.test", "f@x.test", arrival=10 + 2 * HOUR), _message("r2", 0, False, "c@x.test", "d@x.test", arrival=21 + 2 * HOUR)],
    [_message("o4", 0, True, "g@x.test", "h@x.test", arrival=3 * HOUR), _message("r4", 0, False, "g@x.test", "i@x.test", arrival=3 * HOUR + 1)],
    [_message("o5", 0, True, "g@x.test", "j@x.test", arrival=3 * HOUR + 2)],
]


def test_overdue_alerts_come_once(spark, scratch):
    clock = pa.schema([("arrived_at", pa.timestamp("us", tz="UTC"))])

    def land(batches, newest):
        """Publish messages, then the newest arrival of all mail, as the ingest does."""
        number = len(os.listdir(f"{scratch}/clock")) if os.path.isdir(f"{scratch}/clock") else 0
        for i, rows in enumerate(batches):
            _write_files(f"{scratch}/messages/batch_id={number * 10 + i}", [rows], MESSAGE_SCHEMA)
        tick = [{"arrived_at": dt.datetime.fromtimestamp(20_000 + newest, UTC)}]
        _write_files(f"{scratch}/clock/batch_id={number}", [tick], clock)

    def alerts():
        overdue.start_overdue_alerts(
            spark, f"{scratch}/messages", f"{scratch}/clock", f"{scratch}/alerts", f"{scratch}/ckpt", 2 * HOUR, available_now=True
        ).awaitTermination()
        return sorted(row.source_path for row in overdue.read_alerts(spark, f"{scratch}/alerts").collect())

    land(WATCHED[:2], 10 + 2 * HOUR)
    assert alerts() == []
    land(WATCHED[2:3], 21 + 2 * HOUR)
    assert alerts() == ["o2"]
    land(WATCHED[3:], 5 * HOUR)
    _forget_last_commit(f"{scratch}/ckpt")
    assert alerts() == ["o2"]  # exactly two hours later o4 is not yet due
    land([], 5 * HOUR + 1)
    assert alerts() == ["o2", "o4"]
    assert alerts() == ["o2", "o4"]


def test_first_contacts_are_told_once(spark, scratch):
    # Ann and Bob wrote before; the archive has Cat's mail to Dan only after it arrived live.
    past = [_message("p1", 100, False, "ann@x.test", "bob@x.test"), _message("p2", 20_007, True, "cat@x.test", "dan@x.test")]
    rows = spark.createDataFrame([(m["sender"], m["recipients"], m["created_at"]) for m in past], "sender string, recipients array<string>, created_at timestamp")
    contacts.past_contacts(rows).write.parquet(f"{scratch}/contacts")

    def alerts(number, *rows):
        if rows:
            _write_files(f"{scratch}/messages/batch_id={number}", [rows], MESSAGE_SCHEMA)
        contacts.start_first_contact_alerts(
            spark, f"{scratch}/messages", f"{scratch}/contacts", f"{scratch}/alerts", f"{scratch}/ckpt", available_now=True
        ).awaitTermination()
        return sorted((r.source_path, r.sender, r.recipient) for r in contacts.read_alerts(spark, f"{scratch}/alerts").collect())

    first = [("m2", "cat@x.test", "dan@x.test"), ("m4", "eve@x.test", "ann@x.test")]
    assert first == alerts(
        0,
        _message("m5", 1, False, "Eve <EVE@x.test>", "ann@x.test", arrival=9),
        _message("m1", 1, True, "Ann@x.test", "bob@x.test", arrival=1),
        _message("m2", 1, True, "cat@x.test", "dan@x.test", arrival=7),
        _message("m3", 1, True, "eve@x.test", "Eve <eve@x.test>", arrival=3),
        _message("m4", 1, True, "eve@x.test", "ann@x.test", arrival=4),
    )
    _forget_last_commit(f"{scratch}/ckpt")
    assert alerts(1) == first
    new = _message("m7", 1, True, "dan@x.test", "eve@x.test", arrival=21)
    assert alerts(2, _message("m6", 1, True, "dan@x.test", "cat@x.test", arrival=20), new) == [*first, ("m7", "dan@x.test", "eve@x.test")]


def test_first_contacts_of_the_feed(spark, odd_tables):
    box = lambda rows: rows.withColumn("sender", people.mailbox(F.col("sender"))).withColumn("recipients", F.transform("recipients", people.mailbox))
    past = {}
    for m in box(archive.messages(spark, odd_tables)).collect():
        for reader in m.recipients:
            pair = frozenset((m.sender, reader))
            past[pair] = min(past.get(pair, m.created_at), m.created_at)
    expected, seen = set(), set()
    for m in sorted(box(feed.feed_messages(spark, odd_tables)).collect(), key=lambda m: (m.arrived_at, m.feed_seq)):
        for reader in set(m.recipients) - {m.sender, ""}:
            pair = frozenset((m.sender, reader))
            if m.sender and pair not in seen and not (pair in past and past[pair] < m.arrived_at):
                expected.add((m.source_path, m.sender, reader, m.arrived_at))
            seen.add(pair)
    got = [tuple(r) for r in feed.stream_first_contacts(spark, odd_tables).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected


def test_ingestion_time_windows_split_pairs(spark, scratch):
    # Messages of arrival n were ingested at 50,000 + 100 n seconds: o and r1 share a window of 150 s, r2 came later.
    rows = [_message("o", 1000, True, arrival=1), _message("r1", 1040, False, arrival=2), _message("r2", 1050, False, arrival=9)]
    _write_files(f"{scratch}/messages/batch_id=0", [rows], MESSAGE_SCHEMA)
    jobs.start_reply_pairs(
        spark, f"{scratch}/messages", f"{scratch}/pairs", f"{scratch}/ckpt", 150, 150, available_now=True, time_col="ingested_at"
    ).awaitTermination()
    assert [(p.source_path, p.original_path) for p in spark.read.parquet(f"{scratch}/pairs").collect()] == [("r1", "o")]


def test_ingest_stamps_messages_with_their_batch(spark, scratch):
    drop, out = f"{scratch}/drop", f"{scratch}/out"
    _write_files(drop, FEED_BATCHES, FEED_SCHEMA)
    _start_ingest(spark, drop, out).awaitTermination()
    stamps = {row.source_path: row.ingested_at for row in spark.read.parquet(f"{out}/messages").collect()}
    assert stamps["1/a.txt"] < stamps["1/b.txt"] < stamps["1/d.txt"]


def test_live_reply_pairs_restart_without_repeats(spark, scratch):
    def start():
        return jobs.start_reply_pairs(
            spark,
            f"{scratch}/messages",
            f"{scratch}/pairs",
            f"{scratch}/ckpt",
            window_s=150,
            delay_s=60,
            available_now=True,
            max_files_per_trigger=1,
        )

    for i, rows in enumerate(SEQUENCE[:2]):
        _write_files(f"{scratch}/messages/batch_id={i}", [rows], MESSAGE_SCHEMA, stamp=1_000_000_000 + i * 10)
    start().awaitTermination()
    for i, rows in enumerate(SEQUENCE[2:], start=2):
        _write_files(f"{scratch}/messages/batch_id={i}", [rows], MESSAGE_SCHEMA, stamp=1_000_000_000 + i * 10)
    start().awaitTermination()
    start().awaitTermination()
    pairs = spark.read.parquet(f"{scratch}/pairs")
    got = sorted((p.source_path, p.original_path) for p in pairs.collect())
    assert got == [("r1010", "o1000"), ("r1040", "o1000"), ("r9050", "o9000")]


def test_report_lines_of_a_busy_key_have_no_gap(spark, scratch):
    log = [("busy", 0, 1), ("busy", 1, 10_001), ("busy", 2, 25_000), ("rare", 1, 1)]
    spark.createDataFrame(log, "recipient string, batch_id long, message_count long").write.parquet(f"{scratch}/log")
    lines = jobs.count_update_lines(spark, {"direct": f"{scratch}/log"})
    assert lines.groupBy("batch_id").count().orderBy("batch_id").collect() == [(0, 1), (1, 10_001), (2, 14_999)]
    expected = {f"==Direct Emails Count== : DirectEmail(busy,{n})" for n in range(1, 25_001)}
    assert {row.line for row in lines.collect()} == expected | {"==Direct Emails Count== : DirectEmail(rare,1)"}

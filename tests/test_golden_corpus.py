"""A small invented corpus whose answers for the four main jobs are worked out by hand.

Names stand for ``<name>@example.com``; times are written at -0700 (PDT).
"""

import pytest
from pyspark.sql import functions as F

from mailflow.operators import ingest, replies, traffic
from tests.messages import archive_frame, render


def at(day: int, hh: int, mm: int) -> str:
    weekday = {2: "Mon", 3: "Tue"}[day]
    return f"{weekday}, {day} Jul 2001 {hh:02d}:{mm:02d}:00 -0700 (PDT)"


def who(name: str) -> str:
    return f"{name}@example.com"


CORPUS = {
    "1/m1.txt": render(date=at(2, 9, 0), sender=who("ann"), to=who("bob"), subject="Budget"),
    "1/m2.txt": render(date=at(2, 9, 1), sender=who("bob"), to=who("ann"), subject="RE: Budget"),
    "1/m3.txt": render(date=at(2, 9, 30), sender=who("bob"), to=who("ann"), cc=who("cy"), subject="Re: Budget"),
    "1/m4.txt": render(date=at(2, 19, 0), sender=who("ann"), to=f"{who('bob')}, {who('cy')}", subject="FW: Plan"),
    "1/m5.txt": render(date=at(2, 18, 50), sender=who("cy"), to=who("ann"), subject="Re: Plan"),
    "1/m6.txt": render(date=at(3, 8, 0), sender=who("ann"), to=who("bob"), cc=who("bob"), subject=""),
    "1/m7.txt": render(date=at(3, 8, 5), sender=who("ann"), to=None, subject="Note"),
    "1/m8.txt": render(date=at(3, 9, 0), sender=who("bob"), to=who("ann"), subject="Re: FW: Plan"),
}


@pytest.fixture(scope="module")
def messages(spark):
    return ingest.archive_messages(archive_frame(spark, CORPUS)).cache()


@pytest.fixture(scope="module")
def delivery_rows(messages):
    return traffic.deliveries(messages)


@pytest.fixture(scope="module")
def sides(delivery_rows):
    return replies.originals(delivery_rows), replies.replies(delivery_rows)


def test_daily_counts(messages):
    got = {(r.recipient, r.day): r.message_count for r in traffic.daily_counts(messages).collect()}
    assert got == {
        (who("ann"), "07/02/2001"): 3,
        (who("bob"), "07/02/2001"): 2,
        (who("cy"), "07/02/2001"): 2,
        (who("ann"), "07/03/2001"): 1,
        (who("bob"), "07/03/2001"): 1,
    }


def test_direct_and_broadcast_counts(messages):
    direct = {r.recipient: r.message_count for r in traffic.direct_counts(messages).collect()}
    broadcast = {r.sender: r.message_count for r in traffic.broadcast_counts(messages).collect()}
    assert direct == {who("ann"): 3, who("bob"): 2}
    assert broadcast == {who("ann"): 1, who("bob"): 1}


def test_reply_pairs(sides):
    o, r = sides
    got = {(p.source_path, p.original_path): p.delta_ms for p in replies.reply_pairs(o, r).collect()}
    assert got == {("1/m2.txt", "1/m1.txt"): 60_000, ("1/m3.txt", "1/m1.txt"): 1_800_000, ("1/m5.txt", "1/m4.txt"): 600_000}


def test_windowed_pairs(sides):
    o, r = sides
    got = [(p.source_path, p.original_path) for p in replies.reply_pairs_windowed(o, r, 150).collect()]
    assert got == [("1/m2.txt", "1/m1.txt")]


def test_fastest_responses_both_ways(sides, delivery_rows):
    o, r = sides
    expected = {"budget": (60_000, who("bob"), who("ann")), "plan": (600_000, who("cy"), who("ann"))}
    for result in (replies.fastest_responses(replies.reply_pairs(o, r)), replies.fastest_from_stats(replies.reply_stats(delivery_rows))):
        got = {f.subject: (f.delta_ms, f.sender, f.recipient) for f in result.collect()}
        assert got == expected


def test_rejects(spark):
    rejects = ingest.archive_rejects(archive_frame(spark, CORPUS)).collect()
    assert [(r.source_path, r.reason) for r in rejects] == [("1/m7.txt", "missing_party")]


def test_running_counts_end_at_totals(messages):
    running = traffic.running_broadcast_counts(messages)
    assert sorted((r.source_path, r.running_count) for r in running.collect()) == [("1/m3.txt", 1), ("1/m4.txt", 1)]
    daily = traffic.running_daily_counts(messages).where(F.col("recipient") == who("ann"))
    assert sorted(r.running_count for r in daily.where(F.col("day") == "07/02/2001").collect()) == [1, 2, 3]

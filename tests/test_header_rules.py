"""Table-driven cases for the header value rules, run through Spark."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mailflow.functions import address_list, drop_line_breaks, send_time, strip_controls, subject_class

SUBJECT_CASES = [
    ("RE: Budget Review", "budget review", False),
    ("Re: Lunch", "lunch", False),
    ("FW: Agenda", "agenda", True),
    ("Grid Update", "grid update", True),
    ("Re:", "", False),
    ("FW:", "", True),
    ("", "", True),
    ("Re: FW: Agenda", "agenda", True),
    ("FW: Re: Agenda", "re: agenda", True),
    ("Re: Re: Lunch", "", False),
    ("Fwd: Agenda", "fwd: agenda", True),
    ("Future: plans", "plans", False),
    ("Re: a re: b", "a", False),
    ("fw: one fw: two", "one", True),
    (" RE:\r\n\tfolded", "folded", False),
    ("Ünïcode ÄBC", "ünïcode äbc", True),
    ("\t  spaced  \x01", "spaced", True),
]

ADDRESS_CASES = [
    ("a@x.test", ["a@x.test"]),
    ("a@x.test,  b@x.test,", ["a@x.test", "b@x.test"]),
    ("a@x.test, a@x.test, A@x.test", ["A@x.test", "a@x.test"]),
    ("a..b@x.test, o'k@x.test", ["a..b@x.test", "o'k@x.test"]),
    ("Doe, Jo <jo@x.test>", ["Jo <jo@x.test>"]),
    ("everyone", ["everyone"]),
    ("sales, legal", []),
    (" ", [""]),
    ("", [""]),
    (" b@x.test,\r\n\ta@x.test", ["a@x.test", "b@x.test"]),
    ("z@x.test, Z@x.test, é@x.test, e@x.test", ["Z@x.test", "e@x.test", "z@x.test", "é@x.test"]),
    (None, None),
]

DATE_CASES = [
    ("Mon, 2 Jul 2001 09:00:00 -0700 (PDT)", dt.datetime(2001, 7, 2, 16, 0, 0), dt.date(2001, 7, 2)),
    ("Fri, 1 Sep 2000 18:54:00 -0700 (PDT)", dt.datetime(2000, 9, 2, 1, 54, 0), dt.date(2000, 9, 1)),
    ("Sun, 31 Dec 2000 16:00:00 -0800 (PST)", dt.datetime(2001, 1, 1, 0, 0, 0), dt.date(2000, 12, 31)),
    (" Tue, 02 Jan 1979 1:2:3 +0530 (IST) \r\n", dt.datetime(1979, 1, 1, 19, 32, 3), dt.date(1979, 1, 2)),
    ("Wed, 29 Feb 2000 23:59:59 +0000 (GMT)", dt.datetime(2000, 2, 29, 23, 59, 59), dt.date(2000, 2, 29)),
    ("Thu, 30 Feb 2001 10:00:00 -0800 (PST)", None, None),
    ("Thu, 1 Sept 2001 10:00:00 -0700 (PDT)", None, None),
    ("2001-07-02 09:00:00", None, None),
    ("Mon, 2 Jul 2001 24:00:00 -0700 (PDT)", None, None),
    ("Mon, 2 Jul 2001 09:60:00 -0700 (PDT)", None, None),
    ("Mon, 2 Jul 2001 09:00:00 -0700", None, None),
    ("Mon, 2 jul 2001 09:00:00 -0700 (PDT)", None, None),
    ("Mon,  2 Jul 2001 09:00:00 -0700 (PDT)", None, None),
    ("", None, None),
    (None, None, None),
]


def _utc(value):
    """Collected naive timestamps are local wall-clock times; compare as UTC."""
    if value is None:
        return None
    return dt.datetime.fromtimestamp(value.timestamp(), dt.timezone.utc).replace(tzinfo=None)


def test_subject_rule(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in SUBJECT_CASES], "value string")
    got = [tuple(r) for r in df.select(subject_class(F.col("value")).alias("s")).select("s.*").collect()]
    assert got == [(s, o) for _, s, o in SUBJECT_CASES]


def test_subject_rule_null(spark):
    df = spark.createDataFrame([(None,)], "value string")
    row = df.select(subject_class(F.col("value")).alias("s")).select("s.*").first()
    assert tuple(row) == (None, None)


@pytest.mark.parametrize("value,expected", ADDRESS_CASES)
def test_address_rule(spark, value, expected):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(address_list(F.col("value"))).first()[0] == expected


def test_date_rule(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in DATE_CASES], "value string")
    rows = df.select(send_time(F.col("value")).alias("t")).select("t.*").collect()
    assert [(_utc(r.created_at), r.local_date) for r in rows] == [(c, d) for _, c, d in DATE_CASES]


def test_date_rule_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in DATE_CASES], "value string")
    parsed = df.select(F.unix_seconds(send_time(F.col("value")).created_at), send_time(F.col("value")).local_date)
    before = parsed.collect()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = parsed.collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_sender_rule(spark):
    values = ["\tann@example.com \r\n", "Ann Doe <ANN@example.com>", " ", None]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r[0] for r in df.select(strip_controls(drop_line_breaks(F.col("value")))).collect()]
    assert got == ["ann@example.com", "Ann Doe <ANN@example.com>", "", None]

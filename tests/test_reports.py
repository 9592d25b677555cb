"""Report lines against brute-force statements of the same reports."""

from collections import defaultdict

from mailflow.plans import archive, feed


def test_response_lines_follow_each_improvement(spark, odd_tables):
    nearest = defaultdict(dict)
    for p in archive.reply_pairs(spark, odd_tables).collect():
        reply = (p.sent_ms, p.source_path, p.recipient, p.sender)
        nearest[p.subject][reply] = min(p.delta_ms, nearest[p.subject].get(reply, p.delta_ms))
    expected = []
    for subject, gaps in nearest.items():
        best = None
        for (sent_ms, _, recipient, sender), gap in sorted(gaps.items()):
            if best is None or gap < best:
                best = gap
                expected.append(f"==Response Email== ResponseCalculator({sender},{recipient},{subject},{sent_ms}) ==Time Delta== {gap}")
    got = [r.line for r in archive.response_lines(spark, odd_tables).collect()]
    assert sorted(got) == sorted(expected)


def test_count_lines_end_at_the_counts(spark, odd_tables):
    lines = feed.stream_count_lines(spark, odd_tables).collect()
    last = {}
    for row in lines:
        head, _, n = row.line.rpartition(",")
        key = (row.job, head)
        last[key] = max(last.get(key, 0), int(n.rstrip(")")))
    daily = {
        ("daily", f"== Count ==(({r.recipient},{r.day})"): r.message_count
        for r in feed.stream_daily_counts(spark, odd_tables).collect()
    }
    direct = {
        ("direct", f"==Direct Emails Count== : DirectEmail({r.recipient}"): r.message_count
        for r in feed.stream_direct_counts(spark, odd_tables).collect()
    }
    broadcast = {
        ("broadcast", f"==BroadCast Email Count== ({r.sender}"): r.message_count
        for r in feed.stream_broadcast_counts(spark, odd_tables).collect()
    }
    assert last == {**daily, **direct, **broadcast}


def test_recipient_domain_counts_by_brute_force(spark, odd_tables):
    import re

    from mailflow.operators.traffic import DOMAIN_PATTERN

    expected = defaultdict(lambda: [set(), 0])
    for m in archive.messages(spark, odd_tables).collect():
        day = m.local_date.strftime("%m/%d/%Y")
        for address in m.recipients:
            found = re.search(DOMAIN_PATTERN, address)
            if found:
                key = (found.group(1).lower(), day)
                expected[key][0].add(m.source_path)
                expected[key][1] += 1
    got = {(r.domain, r.day): (r.message_count, r.deliveries) for r in archive.recipient_domain_counts(spark, odd_tables).collect()}
    assert got == {k: (len(v[0]), v[1]) for k, v in expected.items()}


def test_live_count_lines_add_up_to_the_batch_report(spark, odd_tables):
    from mailflow.operators import reports, traffic

    live = [r.line for r in feed.stream_count_lines(spark, odd_tables).where("job = 'daily'").collect()]
    messages = feed.feed_messages(spark, odd_tables)
    batch = [r.line for r in reports.daily_count_lines(traffic.running_daily_counts(messages)).collect()]
    assert sorted(live) == sorted(batch)

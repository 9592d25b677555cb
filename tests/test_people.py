"""Conversations and ranks against direct statements of the same rules over collected messages."""

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from mailflow.operators import people
from mailflow.plans import archive
from tests.plans import formatted_plan


@pytest.fixture(scope="module")
def messages(spark, odd_tables):
    return archive.shared_messages(spark, odd_tables)


@pytest.mark.parametrize(
    "value, box",
    [
        ("Ann@x.test", "ann@x.test"),
        ('Lee" <ann@x.test>', "ann@x.test"),
        ("<old@x.test> < Ann@x.test >x>", "ann@x.test"),
        ("<a@x.test> b<", "<a@x.test> b<"),
        ("a><>", ""),
        ("", ""),
    ],
)
def test_mailbox_of_a_spelling(spark, value, box):
    assert spark.createDataFrame([(value,)], "v string").select(people.mailbox(F.col("v"))).first()[0] == box


def test_conversations_are_chains_of_shared_people(messages):
    rows = [r for r in messages.collect() if r.subject]
    group = {r.source_path: r.source_path for r in rows}

    def root(path):
        while group[path] != path:
            path = group[path]
        return path

    first = {}
    for r in rows:
        for person in {r.sender, *r.recipients} - {""}:
            a, b = root(r.source_path), root(first.setdefault((r.subject, person), r.source_path))
            group[max(a, b)] = min(a, b)
    expected = defaultdict(lambda: [0, 0, set(), []])
    for r in rows:
        entry = expected[root(r.source_path), r.subject]
        entry[0] += 1
        entry[1] += not r.is_original
        entry[2] |= {r.sender, *r.recipients} - {""}
        entry[3].append(r.created_at)
    got = people.conversations(people.conversation_messages(messages)).collect()
    assert sorted(map(tuple, got)) == sorted(
        (path, subject, n, replies, len(who), min(sent), max(sent)) for (path, subject), (n, replies, who, sent) in expected.items()
    )


def test_ranks_solve_their_equation(spark, messages):
    box = {r.spelling: r.mailbox for r in people.mailbox_spellings(messages).collect()}
    weight = Counter(
        (box[m.sender], r) for m in messages.collect() for r in {box[v] for v in m.recipients} if r != box[m.sender]
    )
    total = Counter()
    for (writer, _), n in weight.items():
        total[writer] += n
    score = {r.mailbox: r.score for r in people.correspondent_ranks(messages).collect()}
    assert set(score) == {name for pair in weight for name in pair}
    idle = sum(s for name, s in score.items() if not total[name])
    right = dict.fromkeys(score, (0.15 + 0.85 * idle) / len(score))
    for (writer, reader), n in weight.items():
        right[reader] += 0.85 * score[writer] * n / total[writer]
    assert all(abs(score[name] - right[name]) < 1e-5 * right[name] for name in score)
    assert abs(sum(score.values()) - 1) < 1e-9


def test_empty_archive(messages):
    none = messages.where("false")
    assert people.correspondent_ranks(none).count() == 0
    assert people.conversations(people.conversation_messages(none)).count() == 0
    assert people.mailbox_activity(none).count() == 0


def test_suggestions_from_long_recipient_lists(spark):
    team = [f"p{i:03}@x.test" for i in range(230)]
    rows = [(team,), (team[::-1],), (["P000@x.test", "p229@x.test", "<p229@X.test>", ""],), (["p001@x.test"],), ([],)]
    found = people.recipient_suggestions(spark.createDataFrame(rows, "recipients array<string>"), k=2).collect()
    best = {(r.mailbox, r["rank"]): (r.companion, r.together, r.share) for r in found}
    assert len(best) == len(found) == 2 * len(team)
    assert best[team[0], 1] == (team[229], 3, 1.0) and best[team[0], 2] == (team[1], 2, 2 / 3)
    assert best[team[1], 1] == (team[0], 2, 2 / 3) and best[team[150], 2] == (team[1], 2, 1.0)


def test_suggestions_from_many_groups_of_mailboxes(spark, monkeypatch):
    monkeypatch.setattr(people, "PAIRS_PER_TASK", 40)
    draw = random.Random(3)
    rows = [[f"p{draw.randrange(30):02}@x.test" for _ in range(draw.randrange(9))] for _ in range(60)]
    rows += [["p01@x.test", None, "P02@x.test"], [None], [""], rows[0], rows[0]]
    together, received = Counter(), Counter()
    for row in rows:
        boxes = {r.lower() for r in row if r}
        received.update(boxes)
        together.update(permutations(boxes, 2))
    expected = set()
    for box in received:
        best = sorted((-n, b) for (a, b), n in together.items() if a == box)[:3]
        expected |= {(box, rank, b, -n, -n / received[box]) for rank, (n, b) in enumerate(best, 1)}
    found = people.recipient_suggestions(spark.createDataFrame([(r,) for r in rows], "recipients array<string>"), k=3)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    # Each task counts its pairs to the end: none are dealt out again by both of their mailboxes.
    assert not re.search(r"hashpartitioning\(\w+#\d+, \w+#\d+", formatted_plan(found))

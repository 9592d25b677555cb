"""Suggested categories follow telling words, whatever else a message holds."""

import random

from mailflow.operators import filing
from mailflow.plans import archive

FILED = "source_path string, words array<string>, category_group int, category int"


def test_marker_words_decide_also_in_long_messages(spark):
    draw = random.Random(3)
    # Invented words; category (1, 1) is ten times as common as the others.
    noise = lambda most: list({f"w{int(5000 * draw.random() ** 2)}" for _ in range(draw.randrange(most))})
    pairs = {(1, 1): 1500, (1, 2): 150, (3, 7): 150}
    marker = lambda pair: "marks{}_{}".format(*pair)
    filed = [(f"f{p}{i}", [*noise(60), marker(p)], *p) for p, n in pairs.items() for i in range(n)]
    new = {f"n{p}{i}": (p, [*noise(1500), marker(p)]) for p in pairs for i in range(40)}
    rows = [(path, words) for path, (_, words) in new.items()] + [("empty", []), ("null", None)]
    filed = spark.createDataFrame(filed, FILED)
    got = {r.source_path: (r.category_group, r.category) for r in filing.suggest_categories(spark.createDataFrame(rows, "source_path string, words array<string>"), filed).collect()}
    assert got.keys() == new.keys() | {"empty", "null"}
    assert got["empty"] == got["null"] == (1, 1)
    assert sum(got[path] == pair for path, (pair, _) in new.items()) >= 0.95 * len(new)
    report = filing.suggestion_accuracy(filed).first()
    assert report.tested > 250 and report.accuracy > 0.95 and 0.7 < report.commonest_accuracy < 0.95


def test_equally_telling_words_point_to_the_largest_category(spark):
    filed = spark.createDataFrame([("a", ["x", "z"], 1, 1), ("b", ["y"], 1, 2), ("c", ["w"], 2, 1)], FILED)
    new = spark.createDataFrame([("n1", ["x", "y"]), ("n2", ["w", "x", "y"]), ("n3", ["z", "x"])], "source_path string, words array<string>")
    got = {r.source_path: (r.category_group, r.category) for r in filing.suggest_categories(new, filed).collect()}
    assert got == {"n1": (1, 2), "n2": (2, 1), "n3": (1, 1)}


def test_the_words_of_messages_are_not_sorted_to_find_the_best(spark):
    filed = spark.createDataFrame([("a", ["x"], 1, 1), ("b", ["y"], 1, 2)], FILED)
    suggested = filing.suggest_categories(spark.createDataFrame([("n", ["x", "y"])], "source_path string, words array<string>"), filed)
    plan = suggested._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_nothing_filed_suggests_nothing(spark):
    none = spark.createDataFrame([], FILED)
    assert filing.suggest_categories(spark.createDataFrame([("a", ["b"])], "source_path string, words array<string>"), none).count() == 0
    assert filing.suggestion_accuracy(none).first().tested == 0


def test_every_unfiled_message_gets_a_known_category(spark, odd_tables):
    messages = {r.source_path for r in archive.messages(spark, odd_tables, "source_path").collect()}
    filed = {(r.category_group, r.category) for r in archive.category_response_times(spark, odd_tables).collect()}
    got = archive.category_suggestions(spark, odd_tables).collect()
    paths = {r.source_path for r in got}
    assert len(got) == len(paths) and paths < messages
    assert {(r.category_group, r.category) for r in got} <= filed

"""Who the people behind the addresses are, and how mail ties them together."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailflow.functions import strip_controls
from mailflow.operators.components import connected_components
from mailflow.operators.traffic import marked_first
from mailflow.session import materialize

# A value's last "<", if a ">" follows it; the group is the text up to the first one.
ANGLE_ADDRESS = r"<([^<>]*)>[^<]*\z"

# Pairs of recipients that one task should count, repeats included.
PAIRS_PER_TASK = 250_000

DAMPING = 0.85
# Scores are final once no score changes by more than this share in one step.
SCORE_TOLERANCE = 1e-6
STEPS_PER_CHECKPOINT = 4


def mailbox(value: Column) -> Column:
    """The mailbox behind one spelling: the address in angle brackets, or else the whole value, in lower case."""
    address = F.when(value.rlike(ANGLE_ADDRESS), F.regexp_extract(value, ANGLE_ADDRESS, 1)).otherwise(value)
    return F.lower(strip_controls(address))


def mailbox_spellings(messages: DataFrame) -> DataFrame:
    """Each distinct sender or recipient value with its mailbox."""
    values = messages.select(F.explode(F.array_append("recipients", F.col("sender"))).alias("spelling")).distinct()
    return values.select("spelling", mailbox(F.col("spelling")).alias("mailbox"))


def mailbox_activity(messages: DataFrame) -> DataFrame:
    """Per mailbox: spellings, messages sent and received, first and last time seen.

    A message to several spellings of one mailbox is received once.
    """

    def seen(box: Column, spelling: Column, sent: Column, received: Column) -> Column:
        return F.struct(
            box.alias("mailbox"), spelling.alias("spelling"), sent.cast("long").alias("sent"), received.cast("long").alias("received")
        )

    boxes = F.transform("recipients", lambda r: F.struct(mailbox(r).alias("mailbox"), r.alias("spelling")))
    receivers = F.transform(
        marked_first(boxes, key=lambda v: v["mailbox"]),
        lambda m: seen(m["value"]["mailbox"], m["value"]["spelling"], F.lit(0), m["is_first"]),
    )
    sender = seen(mailbox(F.col("sender")), F.col("sender"), F.lit(1), F.lit(0))
    per_spelling = (
        messages.select("created_at", F.inline(F.array_append(receivers, sender)))
        .groupBy("mailbox", "spelling")
        .agg(
            F.sum("sent").alias("sent"),
            F.sum("received").alias("received"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
    return per_spelling.groupBy("mailbox").agg(
        F.count(F.lit(1)).alias("spellings"),
        F.sum("sent").alias("sent"),
        F.sum("received").alias("received"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def recipient_suggestions(messages: DataFrame, k: int) -> DataFrame:
    """Per mailbox, the ``k`` others that receive most messages together with it, ranked; ties go to the smaller name.

    ``share`` is the part of the mailbox's received messages that the companion
    got too. Messages to the same people are counted before any two of them are
    paired. Mailboxes are dealt into groups, and each task pairs the members of
    two groups, so it counts its pairs to the end and no pair is sent on before
    it is ranked. There are as many groups as the number of pairs asks for. A
    pair is counted once and ranked for both of its mailboxes.
    """
    boxes = F.array_remove(F.array_distinct(F.transform("recipients", mailbox)), "")
    lists = materialize(messages.groupBy(F.sort_array(boxes).alias("boxes")).agg(F.count(F.lit(1)).alias("n")).where("size(boxes) > 0"))
    received = lists.select("n", F.explode("boxes").alias("mailbox")).groupBy("mailbox").agg(F.sum("n").alias("received"))
    pairs = lists.select(F.sum(F.size("boxes").cast("double") ** 2 / 2)).first()[0] or 0
    groups = math.ceil(math.sqrt(2 * pairs / PAIRS_PER_TASK)) or 1
    tasks = groups * (groups + 1) // 2
    members = lambda g: F.filter("boxes", lambda b: F.pmod(F.xxhash64(b), F.lit(groups)) == g)
    dealt = F.transform(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: F.struct(g.alias("group"), members(g).alias("members")))
    met = (
        lists.where("size(boxes) > 1")
        .repartition(tasks, "boxes")
        .select("n", F.filter(dealt, lambda g: F.size(g["members"]) > 0).alias("groups"))
        # Before a plain explode, Spark would build the groups once more to look for empty arrays.
        .select("n", "groups", F.explode_outer("groups").alias("a"))
        .select("n", "a", F.explode_outer("groups").alias("b"))
        .where("a.group <= b.group")
        .select("n", "a", "b", F.expr("int(b.group * (b.group + 1) div 2 + a.group)").alias("task"))
        .repartitionById(tasks, "task")
    )
    counted = (
        met.select("n", "task", "a.group", "b", F.explode("a.members").alias("one"))
        .select("n", "task", "one", (F.col("group") < F.col("b.group")).alias("apart"), F.explode("b.members").alias("other"))
        .where("if(apart, one != other, one < other)")
        .groupBy("task", "one", "other")
        .agg(F.sum("n").alias("together"))
    )
    together = counted.selectExpr("stack(2, one, other, together, other, one, together) as (mailbox, companion, together)")
    best_first = Window.partitionBy("mailbox").orderBy(F.desc("together"), "companion")
    ranked = together.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    share = F.col("together") / F.col("received")
    return ranked.join(received, "mailbox").select("mailbox", "rank", "companion", "together", share.alias("share"))


def correspondent_ranks(messages: DataFrame) -> DataFrame:
    """Score mailboxes by who writes to them: mail from people who get much mail counts more.

    Each mailbox passes a share of its score to those it writes to, in
    proportion to its messages to them; the rest is spread evenly, as is the
    score of mailboxes that write to nobody.  Even spreading scales all
    scores alike, so the steps leave it out and the result is divided by its
    sum.  Mail to oneself does not count.
    """
    links = (
        messages.select(
            mailbox(F.col("sender")).alias("writer"),
            F.explode(F.array_distinct(F.transform("recipients", mailbox))).alias("reader"),
        )
        .where("writer != reader")
        .groupBy("writer", "reader")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    links = materialize(links)
    totals = links.groupBy("writer").agg(F.sum("n").alias("total"))
    shares = materialize(links.join(totals, "writer").select("writer", "reader", (DAMPING * F.col("n") / F.col("total")).alias("share")))
    boxes = links.select(F.explode(F.array("writer", "reader")).alias("mailbox")).distinct()
    scores = materialize(boxes.withColumn("score", F.lit(1.0)))
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            scores = _pass_scores(scores, shares)
        scores = materialize(scores)
        change, total = scores.agg(F.max(1 - F.col("before") / F.col("score")), F.sum("score")).first()
        if change is None or change <= SCORE_TOLERANCE:
            return scores.select("mailbox", (F.col("score") / F.lit(total)).alias("score"))


def _pass_scores(scores: DataFrame, shares: DataFrame) -> DataFrame:
    """One step: every mailbox starts from 1 and adds what its writers pass on."""
    own = scores.select("mailbox", F.lit(1.0).alias("part"), F.col("score").alias("before"))
    passed = scores.withColumnRenamed("mailbox", "writer").join(shares, "writer")
    passed = passed.select(
        F.col("reader").alias("mailbox"), (F.col("score") * F.col("share")).alias("part"), F.lit(None).cast("double").alias("before")
    )
    return own.unionByName(passed).groupBy("mailbox").agg(F.sum("part").alias("score"), F.max("before").alias("before"))


def conversation_messages(messages: DataFrame) -> DataFrame:
    """Messages with a subject, each with its conversation.

    Messages of one subject belong together if a chain of shared people links
    them.  The conversation is named after its smallest path.  Each message is
    linked to the first one of every person in it, so a busy person adds one
    link per message.
    """
    threaded = messages.where("subject != ''").withColumn(
        "people", F.array_remove(F.array_union("recipients", F.array("sender")), "")
    )
    members = threaded.select("source_path", "subject", F.explode("people").alias("person"))
    first = members.groupBy("subject", "person").agg(F.min("source_path").alias("first_path"))
    links = members.join(first, ["subject", "person"]).select("source_path", "first_path")
    groups = connected_components(links, "source_path", "first_path").withColumnRenamed("node", "source_path")
    return threaded.join(groups, "source_path", "left").select(
        F.coalesce("component", "source_path").alias("conversation_id"),
        "source_path",
        "subject",
        "is_original",
        "created_at",
        "people",
    )


def conversations(members: DataFrame) -> DataFrame:
    """Per conversation: messages, replies, distinct people, first and last send."""
    people = (
        members.select("conversation_id", F.explode("people").alias("person"))
        .distinct()
        .groupBy("conversation_id")
        .agg(F.count(F.lit(1)).alias("people"))
    )
    counts = members.groupBy("conversation_id", "subject").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~F.col("is_original")).alias("replies"),
        F.min("created_at").alias("first_sent"),
        F.max("created_at").alias("last_sent"),
    )
    return counts.join(people, "conversation_id", "left").select(
        "conversation_id",
        "subject",
        "messages",
        "replies",
        F.coalesce("people", F.lit(0).cast("long")).alias("people"),
        "first_sent",
        "last_sent",
    )

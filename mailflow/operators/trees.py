"""Exchanges as trees: which message each reply answers, and where it all began."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailflow.operators.running import running_aggregates
from mailflow.session import materialize


def reply_parents(messages: DataFrame) -> DataFrame:
    """``source_path, parent``: the message that each reply answers (``created_at, source_path``).

    That is the last message before it under the same subject which one of the
    reply's recipients sent to its sender. Each message is laid down under its
    sender and every recipient, and each reply asks under the same pairs the
    other way round, so a running maximum finds the answer, however long the
    exchange is.
    """
    place = F.struct("created_at", "source_path")
    other = F.explode("recipients").alias("other")
    named = messages.where(F.col("subject") != "").select("subject", "sender", "is_original", "created_at", "source_path", other)
    sent = named.select("subject", F.col("sender").alias("writer"), F.col("other").alias("reader"), "created_at", "source_path", place.alias("sent"))
    asked = named.where(~F.col("is_original")).select("subject", F.col("other").alias("writer"), F.col("sender").alias("reader"), "created_at", "source_path")
    ran = running_aggregates(
        sent.unionByName(asked, allowMissingColumns=True),
        keys=["subject", "writer", "reader"],
        # A reply asks before its own copy is laid down, which matters for mail to oneself.
        order=[F.col("created_at"), F.col("source_path"), F.col("sent").isNotNull()],
        aggregates=[("before", "max", F.col("sent"))],
        include_current=False,
    )
    answers = ran.where(F.col("sent").isNull() & F.col("before").isNotNull())
    return answers.groupBy("source_path").agg(F.max("before").alias("parent"))


def ancestors(parents: DataFrame) -> DataFrame:
    """``source_path, root_path, depth`` of every message with a parent (``source_path, parent_path``).

    Every round doubles the steps taken, so a chain of a million answers takes twenty.
    """
    links = materialize(parents.select("source_path", F.col("parent_path").alias("root_path"), F.lit(1).alias("depth")))
    while True:
        further = links.select(F.col("source_path").alias("root_path"), F.col("root_path").alias("next"), F.col("depth").alias("more"))
        joined = links.join(further, "root_path", "left")
        moved = materialize(
            joined.select(
                "source_path",
                F.coalesce("next", "root_path").alias("root_path"),
                (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                F.col("next").isNotNull().alias("moved"),
            )
        )
        links = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links


def reply_trees(messages: DataFrame) -> DataFrame:
    """``source_path, parent_path, root_path, depth, answer_ms`` of every message with a subject."""
    parents = materialize(reply_parents(messages).select("source_path", F.col("parent.source_path").alias("parent_path"), F.col("parent.created_at").alias("parent_at")))
    named = messages.where(F.col("subject") != "").select("source_path", "created_at")
    return (
        named.join(parents, "source_path", "left")
        .join(ancestors(parents), "source_path", "left")
        .select(
            "source_path",
            "parent_path",
            F.coalesce("root_path", "source_path").alias("root_path"),
            F.coalesce("depth", F.lit(0)).alias("depth"),
            (F.unix_millis("created_at") - F.unix_millis("parent_at")).alias("answer_ms"),
        )
    )

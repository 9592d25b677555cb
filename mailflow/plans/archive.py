"""Jobs over the mail archive (``mail_files``): ingestion, traffic and replies."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailflow.functions import header_block
from mailflow.operators import approx, categories, filing, ingest, people, replies, reports, traffic, trees
from mailflow.plans.ingest_job import read_messages
from mailflow.plans.refresh_job import refresh_store
from mailflow.plans.tables import archive
from mailflow.session import materialize, shared_dir
from mailflow.sources import archive as archive_source

logger = logging.getLogger(__name__)

# --- scan -----------------------------------------------------------------


def corpus_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files read as messages, with the landing time of their current copy."""
    return archive_source.current_scan(archive(spark, tables_dir))


def skipped_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the scan leaves out, with why."""
    return archive_source.skipped_files(archive(spark, tables_dir))


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths written more than once, with their number of distinct contents."""
    return archive_source.redelivered_files(archive(spark, tables_dir))


def header_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The header block of each scanned file's current copy."""
    files = archive(spark, tables_dir).where(archive_source.is_scanned(F.col("source_path")))
    blocks = files.select(
        "source_path", "landed_at", header_block(F.col("content")).alias("header_block")
    )
    return ingest.one_copy_per_path(blocks, ["header_block"], F.col("landed_at"), latest=True)


# --- ingestion ------------------------------------------------------------


# A session setting that names the output folder of an earlier ingestion run
# over the same archive. Jobs then read its messages table and parse nothing.
INGESTED = "mailflow.ingested.dir"


def messages(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """The archive's messages with the named columns, or all (see :func:`ingest_messages`)."""
    columns = columns or ingest.MESSAGE_COLUMNS
    ingested = spark.conf.get(INGESTED, None)
    if ingested:
        return read_messages(spark, ingested).select(*columns)
    return ingest.archive_messages(archive(spark, tables_dir), columns)


def shared_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages table computed once, for jobs that read it in several branches.

    Self-joins and reports that combine messages with reply statistics would
    otherwise scan and parse the archive once per branch; the parsed rows are
    a small fraction of the archive, so writing them once to the checkpoint
    folder is the cheaper plan.
    """
    return materialize(messages(spark, tables_dir))


def ingest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per accepted file: send time, day, sender, recipients, subject, label."""
    return messages(spark, tables_dir)


def rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanned files that do not read as messages, with the first reason."""
    return ingest.archive_rejects(archive(spark, tables_dir))


def rejects_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected files per reason: the ingestion validation report."""
    return ingest.rejects_by_reason(rejected_messages(spark, tables_dir))


def ingest_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row reconciliation: rows, files, scanned, skipped, accepted, rejected, labels.

    One aggregate by path gives each path's number of rows and the outcome of
    its current copy; a global sum then adds them up.
    """
    files = archive(spark, tables_dir)
    parsed = ingest.parse_files(files, passthrough=["landed_at"])
    per_path = parsed.groupBy("source_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max_by(F.struct("reason", "label"), "landed_at").alias("current"),
    )
    scanned = archive_source.is_scanned(F.col("source_path"))
    accepted = scanned & F.col("current.reason").isNull()

    def flag(condition):
        return F.when(condition, F.lit(1)).otherwise(F.lit(0))

    return per_path.agg(
        F.sum("rows").cast("long").alias("file_rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum(flag(scanned)).cast("long").alias("scanned"),
        F.sum(flag(~scanned)).cast("long").alias("skipped"),
        F.sum(flag(accepted)).cast("long").alias("accepted"),
        F.sum(flag(scanned & F.col("current.reason").isNotNull())).cast("long").alias("rejected"),
        F.sum(flag(accepted & (F.col("current.label") == "broadcast"))).cast("long").alias("broadcasts"),
        F.sum(flag(accepted & (F.col("current.label") == "direct"))).cast("long").alias("directs"),
    ).select(*[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in (
        "file_rows", "files", "scanned", "skipped", "accepted", "rejected", "broadcasts", "directs")])


def recipient_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, the To, Cc and Bcc lists and their union."""
    columns = ["source_path", *ingest.LIST_COLUMNS, "recipients"]
    return ingest.archive_messages(archive(spark, tables_dir), columns)


def message_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, its number of distinct recipients and direct/broadcast label."""
    return ingest.message_labels(messages(spark, tables_dir, "source_path", "recipients", "label"))


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message and recipient."""
    return traffic.deliveries(messages(spark, tables_dir))


def originals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original deliveries with a subject."""
    return replies.originals(deliveries(spark, tables_dir))


def reply_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply deliveries with a subject."""
    return replies.replies(deliveries(spark, tables_dir))


# --- counts ---------------------------------------------------------------


def daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages received per person per written day."""
    return traffic.daily_counts(messages(spark, tables_dir, "recipients", "local_date"))


def utc_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages received per person per UTC day."""
    return traffic.utc_daily_counts(messages(spark, tables_dir, "recipients", "created_at"))


def direct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages received as the only recipient."""
    return traffic.direct_counts(messages(spark, tables_dir, "recipients"))


def broadcast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-recipient messages sent per sender."""
    return traffic.broadcast_counts(messages(spark, tables_dir, "sender", "recipients"))


def daily_direct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Direct messages received per person per written day."""
    return traffic.daily_direct_counts(messages(spark, tables_dir, "recipients", "local_date"))


def daily_broadcast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broadcasts sent per person per written day."""
    return traffic.daily_broadcast_counts(messages(spark, tables_dir, "sender", "recipients", "local_date"))


def daily_sent_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages sent per person per written day, with or without recipients."""
    return traffic.daily_sent_counts(messages(spark, tables_dir, "sender", "local_date"))


def recipient_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries per recipient, split into mail addressed to them alone and to a group."""
    return traffic.recipient_label_counts(deliveries(spark, tables_dir))


def pair_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic per sender and recipient: deliveries, direct ones, first and last send time."""
    return traffic.pair_message_counts(deliveries(spark, tables_dir))


def recipient_domain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and deliveries received per recipient domain and written day."""
    return traffic.recipient_domain_counts(messages(spark, tables_dir, "recipients", "local_date"))


def daily_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written day: direct and broadcast messages sent and the deliveries they made."""
    return traffic.daily_label_counts(messages(spark, tables_dir, "recipients", "local_date", "label"))


def broadcast_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per broadcast sender: broadcasts, their deliveries and the largest audience."""
    return traffic.broadcast_sizes(messages(spark, tables_dir, "sender", "recipients"))


def top_daily_recipients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the person who received the most messages (ties to the smaller address)."""
    return traffic.top_daily_recipients(daily_counts(spark, tables_dir))


def top_direct_recipients(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k people who receive the most direct mail, ranked."""
    return traffic.top_k(direct_counts(spark, tables_dir), "recipient", k)


def top_broadcast_senders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k people who send the most broadcasts, ranked."""
    return traffic.top_k(broadcast_counts(spark, tables_dir), "sender", k)


def busiest_days(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k written days with the most messages sent, ranked."""
    return traffic.busiest_days(messages(spark, tables_dir, "local_date"), k)


def running_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivery with its recipient's count for that day so far, in send order."""
    return traffic.running_daily_counts(messages(spark, tables_dir, "source_path", "recipients", "local_date", "created_at"))


def running_direct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each direct message with its recipient's direct count so far, in send order."""
    return traffic.running_direct_counts(messages(spark, tables_dir, "source_path", "recipients", "created_at"))


def running_broadcast_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each broadcast with its sender's broadcast count so far, in send order."""
    return traffic.running_broadcast_counts(messages(spark, tables_dir, "source_path", "sender", "recipients", "created_at"))


# --- reports --------------------------------------------------------------


def daily_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily count report: one printed line per count update."""
    return reports.daily_count_lines(running_daily_counts(spark, tables_dir))


def direct_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The direct count report: one printed line per count update."""
    return reports.direct_count_lines(running_direct_counts(spark, tables_dir))


def broadcast_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broadcast count report: one printed line per count update."""
    return reports.broadcast_count_lines(running_broadcast_counts(spark, tables_dir))


def response_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One report line each time a subject's fastest reply improves."""
    return reports.response_lines(replies.fastest_improvements(reply_stats(spark, tables_dir)))


# --- replies --------------------------------------------------------------


def _sides(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = traffic.deliveries(shared_messages(spark, tables_dir))
    return replies.originals(rows), replies.replies(rows)


def reply_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply delivery matched with every original delivery it answers."""
    o, r = _sides(spark, tables_dir)
    return replies.reply_pairs(o, r)


def reply_pairs_windowed(spark: SparkSession, tables_dir: str, window_s: int = replies.WINDOW_S) -> DataFrame:
    """Reply pairs whose two messages share one tumbling send-time window."""
    o, r = _sides(spark, tables_dir)
    return replies.reply_pairs_windowed(o, r, window_s)


def reply_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reply delivery: matching originals, those after it, nearest gap and gap sum."""
    return replies.reply_stats(deliveries(spark, tables_dir))


def fastest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject the fastest reply, computed from nearest originals."""
    return replies.fastest_from_stats(reply_stats(spark, tables_dir))


def fastest_responses_windowed(spark: SparkSession, tables_dir: str, window_s: int = replies.WINDOW_S) -> DataFrame:
    """Fastest reply per subject among pairs that share one send-time window."""
    return replies.fastest_responses(reply_pairs_windowed(spark, tables_dir, window_s))


def nearest_original_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched reply delivery: the gap to its nearest original and the number of originals."""
    return replies.nearest_original_gaps(reply_stats(spark, tables_dir))


def running_fastest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reply pair with its subject's smallest gap so far, in reply send order."""
    return replies.running_fastest_responses(reply_pairs(spark, tables_dir)).select(
        "subject", "source_path", "recipient", "original_path", "sent_ms", "delta_ms", "running_min_ms"
    )


def response_times_by_replier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per replying sender: pairs, distinct subjects, fastest and mean gap."""
    return replies.response_times_by_replier(reply_stats(spark, tables_dir))


def thread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: originals, replies, senders, pairs, fastest gap and first and last send."""
    shared = shared_messages(spark, tables_dir)
    return replies.thread_stats(shared, replies.reply_stats(traffic.deliveries(shared)))


def unanswered_originals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Original deliveries that never got a matching reply."""
    o, r = _sides(spark, tables_dir)
    return replies.unanswered_originals(o, r)


def answer_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sender of originals: original deliveries, answered ones and the rate."""
    o, r = _sides(spark, tables_dir)
    return replies.answer_rates(o, r)


def daily_fastest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fastest reply gap and pair count per subject and reply day."""
    return replies.daily_fastest_responses(reply_stats(spark, tables_dir))


def reply_pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row totals: deliveries on each side, pairs, replies first, same-window pairs, subjects."""
    rows = traffic.deliveries(shared_messages(spark, tables_dir))
    o, r = replies.originals(rows), replies.replies(rows)
    return replies.reply_pair_summary(o, replies.reply_stats(rows), replies.reply_pairs_windowed(o, r))


def thread_response_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject, how many reply gaps last minutes, hours or days."""
    return replies.thread_response_histogram(deliveries(spark, tables_dir))


def category_response_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message category: messages, original deliveries, answered ones and the mean time to an answer."""
    shared = shared_messages(spark, tables_dir)
    files = categories.category_files(archive(spark, tables_dir))
    return categories.category_response_times(files, shared, traffic.deliveries(shared))


def invalid_category_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of category files that cannot be read, with their file."""
    return categories.invalid_category_lines(categories.category_files(archive(spark, tables_dir)))


def unmatched_category_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category files that describe no accepted message."""
    files = categories.category_files(archive(spark, tables_dir))
    return categories.unmatched_category_files(files, messages(spark, tables_dir, "source_path"))


def _filed_and_other(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """The words of accepted messages: one row per category of filed ones, and one per other message."""
    words = materialize(filing.message_words(archive(spark, tables_dir)))
    filed = materialize(
        categories.category_files(archive(spark, tables_dir)).select(F.col("message_path").alias("source_path"), F.inline("categories"))
    )
    return words.join(filed, "source_path"), words.join(filed, "source_path", "left_anti")


def category_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A category for each message that nobody has filed; the log tells how often such suggestions are right."""
    filed, other = _filed_and_other(spark, tables_dir)
    report = filing.suggestion_accuracy(filed).first()
    if report.tested:
        logger.info(
            "Right for %.1f%% of %d filed messages kept out of learning; always the commonest category: %.1f%%",
            100 * report.accuracy,
            report.tested,
            100 * report.commonest_accuracy,
        )
    return filing.suggest_categories(other, filed)


def category_suggestion_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often suggested categories are right for filed messages kept out of learning, beside the commonest category."""
    return filing.suggestion_accuracy(_filed_and_other(spark, tables_dir)[0])


# --- people ---------------------------------------------------------------


def mailbox_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each spelling of a sender or recipient with its mailbox."""
    return people.mailbox_spellings(messages(spark, tables_dir, "sender", "recipients"))


def mailbox_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per mailbox: spellings, messages sent and received, first and last time seen."""
    return people.mailbox_activity(messages(spark, tables_dir, "sender", "recipients", "created_at"))


def recipient_suggestions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per mailbox, the k mailboxes that most often receive the same messages."""
    return people.recipient_suggestions(messages(spark, tables_dir, "recipients"), k)


def correspondent_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mailboxes scored by the mail they get from people who get much mail themselves."""
    return people.correspondent_ranks(messages(spark, tables_dir, "sender", "recipients"))


def conversation_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message with a subject and the conversation it belongs to."""
    return people.conversation_messages(shared_messages(spark, tables_dir)).drop("people")


def conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations: messages of one subject that shared people tie together."""
    return people.conversations(materialize(people.conversation_messages(shared_messages(spark, tables_dir))))


# --- approximate ----------------------------------------------------------


def approx_distinct_correspondents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recipient: exact deliveries and an estimate of distinct senders."""
    return approx.approx_distinct_correspondents(deliveries(spark, tables_dir))


def approx_daily_active_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per written day: exact messages and an estimate of distinct people sending or receiving."""
    return approx.approx_daily_active_people(messages(spark, tables_dir, "sender", "recipients", "local_date"))


def approx_reply_gap_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: pairs and approximate median and 90th percentile reply gap."""
    return approx.approx_reply_gap_quantiles(deliveries(spark, tables_dir))


def approx_top_recipients(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k heaviest recipients by deliveries, ranked."""
    return approx.approx_top_recipients(deliveries(spark, tables_dir), k)


def monthly_top_recipients(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k heaviest receivers of mail in each month, from stored summaries of its days."""
    summaries = shared_dir(spark, "daily-summaries")
    traffic.daily_summaries(messages(spark, tables_dir, "local_date", "recipients")).write.partitionBy("local_date").parquet(summaries)
    stored = spark.read.schema("recipient string, message_count bigint, local_date date").parquet(summaries)
    month = F.trunc("local_date", "month")
    return traffic.top_of_summaries(stored, month, k).withColumnRenamed("period", "month")


def unusual_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which someone received far more mail than usual."""
    return traffic.unusual_days(messages(spark, tables_dir, "local_date", "recipients"))


def reply_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per message, what it answers, which message began the exchange, and how deep it lies."""
    return trees.reply_trees(shared_messages(spark, tables_dir))


# --- upkeep ---------------------------------------------------------------


def archive_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each landing date added, changed and removed in a store that is kept current day by day."""
    return refresh_store(spark, archive(spark, tables_dir), shared_dir(spark, "archive-store"))

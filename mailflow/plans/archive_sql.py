"""DuckDB SQL stating the expected rows of the archive and header-value jobs.

These statements restate the parsing, counting and matching rules directly
over the raw tables, registered as views named ``mail_files``, ``mail_feed``
and ``header_values``.  They share no code with the Spark jobs and list every
reply pair explicitly, so comparing the two checks the Spark plans (which
avoid listing pairs) against a brute-force statement of the same rules.
Timestamps are ``TIMESTAMPTZ`` (UTC instants), times in ms are ``BIGINT``.
"""

from __future__ import annotations

# Strip characters U+0000..U+0020 from both ends of a SQL expression.
_STRIP = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
# Remove every CR and LF.
_NO_BREAKS = "replace(replace({x}, chr(13), ''), chr(10), '')"

# Shape of a valid Date value, with groups for day, month, year, hour,
# minute, second, offset sign, offset hours and offset minutes.
_DATE_PATTERN = (
    r"^[A-Za-z]{3}, ([0-9]{1,2}) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) ([0-9]{4}) "
    r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2}) ([+-])([0-9]{2})([0-9]{2}) \([A-Za-z]+\)$"
)
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _no_breaks(x: str) -> str:
    return _NO_BREAKS.format(x=x)


def _date_stage(source: str, value: str, keep: str) -> str:
    """SELECT adding ``created_at`` and ``local_date`` for a date text column."""

    def g(n: int) -> str:
        return f"regexp_extract(dv, '{_DATE_PATTERN}', {n})"

    return f"""
SELECT {keep}, created_at, local_date FROM (
  SELECT {keep}, local_date,
    CASE WHEN local_date IS NOT NULL AND hh <= 23 AND mi <= 59 AND ss <= 59
      THEN to_timestamp((local_date - DATE '1970-01-01') * 86400 + hh * 3600 + mi * 60 + ss
                        - sgn * (oh * 3600 + om * 60)) END AS created_at
  FROM (
    SELECT {keep},
      CASE WHEN ok THEN TRY_CAST(printf('%04d-%02d-%02d', CAST({g(3)} AS INT),
             list_position({_MONTHS}, {g(2)}), CAST({g(1)} AS INT)) AS DATE) END AS local_date,
      CASE WHEN ok THEN CAST({g(4)} AS BIGINT) END AS hh,
      CASE WHEN ok THEN CAST({g(5)} AS BIGINT) END AS mi,
      CASE WHEN ok THEN CAST({g(6)} AS BIGINT) END AS ss,
      CASE WHEN {g(7)} = '-' THEN -1 ELSE 1 END AS sgn,
      CASE WHEN ok THEN CAST({g(8)} AS BIGINT) END AS oh,
      CASE WHEN ok THEN CAST({g(9)} AS BIGINT) END AS om
    FROM (SELECT *, coalesce(regexp_full_match(dv, '{_DATE_PATTERN}'), false) AS ok
          FROM (SELECT *, {_strip(_no_breaks(value))} AS dv FROM {source}))
  )
) AS dated"""


def _address_list(x: str) -> str:
    v = _no_breaks(x)
    return f"""CASE WHEN {x} IS NULL THEN NULL
      WHEN strpos({v}, ',') > 0 THEN list_sort(list_distinct(list_transform(
        list_filter(string_split({v}, ','), lambda p: strpos(p, '@') > 0), lambda p: {_strip('p')})))
      ELSE [{_strip(v)}] END"""


def _subject(x: str) -> tuple[str, str]:
    s = f"lower({_no_breaks(x)})"
    key = f"""CASE WHEN strpos({s}, 'fw:') > 0 THEN split_part({s}, 'fw:', 2)
      WHEN strpos({s}, 're:') > 0 THEN split_part({s}, 're:', 2) ELSE {s} END"""
    original = f"(strpos({s}, 'fw:') > 0 OR strpos({s}, 're:') = 0)"
    return _strip(key), original


_SCANNED = """
  length(source_path) - length(replace(source_path, '/', '')) = 1
  AND strpos(split_part(source_path, '/', 2), 'txt') > 0"""

_BLOCK = _no_breaks(
    r"""CASE WHEN strpos(content, 'X-FileName:') > 0
      THEN regexp_extract(content, '^[\s\S]*?X-FileName:[^\r\n]*') ELSE content END"""
)

_SUBJECT_KEY, _SUBJECT_ORIGINAL = _subject("subj_s")

# Current copy of every scanned file: the latest landing of the path.
ARCHIVE_FILES = f"""
current_files AS (
  SELECT source_path, landed_at, CAST(NULL AS BIGINT) AS feed_seq, content FROM (
    SELECT source_path, landed_at, content,
      row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC) AS copy_rank
    FROM mail_files WHERE {_SCANNED}) WHERE copy_rank = 1
)"""

# First delivery of every feed path, in delivery order; landed_at is its arrival.
FEED_FILES = """
current_files AS (
  SELECT source_path, arrived_at AS landed_at, feed_seq, content FROM (
    SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY arrived_at, feed_seq) AS delivery_rank
    FROM mail_feed) WHERE delivery_rank = 1
)"""

# Accepted feed messages that were not late: the newest earlier send time
# (delivery order) minus 60 seconds is the watermark a message must reach.
ON_TIME = """,
watermarked AS (
  SELECT *, max(created_at) OVER (ORDER BY landed_at, feed_seq
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 60 SECOND AS watermark
  FROM labelled
),
selected AS (SELECT * FROM watermarked WHERE watermark IS NULL OR created_at >= watermark)"""

ALL_ACCEPTED = """,
selected AS (SELECT * FROM labelled)"""


def pipeline(files: str, selection: str = ALL_ACCEPTED) -> str:
    """CTEs from a ``current_files`` definition to messages, deliveries and pairs.

    ``parsed`` has one row per file with its reject reason; ``labelled`` the
    accepted messages; ``selected`` the messages that deliveries and pairs
    are built from.
    """
    return files + f""",
blocks AS (SELECT source_path, landed_at, feed_seq, {_BLOCK} AS b FROM current_files),
positions AS (
  SELECT *, strpos(b, 'Date:') AS p_date, strpos(b, 'From:') AS p_from, strpos(b, 'To:') AS p_to,
    strpos(b, 'Subject:') AS p_subj, strpos(b, 'Cc:') AS p_cc, strpos(b, 'Bcc:') AS p_bcc,
    strpos(b, 'Mime-Version:') AS p_mime, strpos(b, 'X-From:') AS p_xfrom, strpos(b, 'X-To:') AS p_xto
  FROM blocks
),
slices AS (
  SELECT *,
    substring(b, p_date + 5, greatest(p_from - p_date - 5, 0)) AS date_s,
    substring(b, p_from + 5, greatest(p_to - p_from - 5, 0)) AS from_s,
    substring(b, p_to + 3, greatest(p_subj - p_to - 3, 0)) AS to_s,
    substring(b, p_subj + 8, greatest(subj_end - p_subj - 8, 0)) AS subj_s,
    CASE WHEN p_cc > 0 THEN substring(b, p_cc + 3, greatest(p_mime - p_cc - 3, 0)) END AS cc_s,
    CASE WHEN p_bcc > 0 THEN substring(b, p_bcc + 4, greatest(p_xfrom - p_bcc - 4, 0)) END AS bcc_s,
    CASE
      WHEN abs(p_xto - p_to) = 2 OR abs(p_xfrom - p_from) = 2 THEN 'missing_party'
      WHEN p_date = 0 OR p_from = 0 OR p_to = 0 OR p_subj = 0 OR p_mime = 0
        OR (p_bcc > 0 AND p_xfrom = 0)
        OR p_from - (p_date + 5) <= 0 OR p_to - (p_from + 5) <= 0 OR p_subj - (p_to + 3) <= 0
        OR subj_end - (p_subj + 8) <= 0
        OR (p_cc > 0 AND p_mime - (p_cc + 3) <= 0)
        OR (p_bcc > 0 AND p_xfrom - (p_bcc + 4) <= 0) THEN 'malformed_headers'
    END AS structural_reason
  FROM (SELECT *, CASE WHEN p_cc > 0 THEN p_cc ELSE p_mime END AS subj_end FROM positions)
),
dated AS ({_date_stage("slices", "date_s", "source_path, landed_at, feed_seq, structural_reason, from_s, to_s, subj_s, cc_s, bcc_s")}
),
parsed AS (
  SELECT source_path, landed_at, feed_seq, created_at, local_date,
    {_strip("from_s")} AS sender,
    {_address_list("to_s")} AS to_list,
    coalesce({_address_list("cc_s")}, []::VARCHAR[]) AS cc_list,
    coalesce({_address_list("bcc_s")}, []::VARCHAR[]) AS bcc_list,
    {_SUBJECT_KEY} AS subject,
    {_SUBJECT_ORIGINAL} AS is_original,
    coalesce(structural_reason, CASE WHEN created_at IS NULL THEN 'bad_date' END) AS reason
  FROM dated
),
messages AS (
  SELECT source_path, landed_at, feed_seq, created_at, local_date, sender,
    list_sort(list_distinct(list_concat(to_list, cc_list, bcc_list))) AS recipients,
    subject, is_original, to_list, cc_list, bcc_list
  FROM parsed WHERE reason IS NULL
),
labelled AS (
  SELECT *, CASE WHEN len(recipients) > 1 THEN 'broadcast' ELSE 'direct' END AS label,
    strftime(local_date, '%m/%d/%Y') AS day,
    CAST(epoch_ms(created_at) AS BIGINT) AS sent_ms
  FROM messages
){selection},
deliveries AS (
  SELECT source_path, sender, unnest(recipients) AS recipient, subject, is_original, label,
    local_date, sent_ms, created_at, day
  FROM selected
),
originals AS (SELECT * FROM deliveries WHERE is_original AND subject <> ''),
replies AS (SELECT * FROM deliveries WHERE NOT is_original AND subject <> ''),
pairs AS (
  SELECT r.sender, r.recipient, r.subject, r.sent_ms, r.source_path,
    o.source_path AS original_path, abs(r.sent_ms - o.sent_ms) AS delta_ms,
    o.sent_ms AS original_ms, r.local_date
  FROM originals o JOIN replies r
    ON r.sender = o.recipient AND r.recipient = o.sender AND r.subject = o.subject
),
windowed_pairs AS (
  SELECT *, to_timestamp(floor(sent_ms / 150000) * 150) AS window_start FROM pairs
  WHERE floor(original_ms / 150000) = floor(sent_ms / 150000)
)"""


PARSED_CTES = pipeline(ARCHIVE_FILES)


def _with(select: str) -> str:
    return f"WITH {PARSED_CTES}\n{select}"


def _with_feed(select: str, selection: str = ALL_ACCEPTED) -> str:
    return f"WITH {pipeline(FEED_FILES, selection)}\n{select}"


_FASTEST = """
SELECT subject, delta_ms, sender, recipient, sent_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY subject ORDER BY delta_ms, sent_ms, sender, recipient) AS k
  FROM {pairs}) WHERE k = 1"""

CORPUS_SCAN = f"""
SELECT source_path, max(landed_at) AS landed_at FROM mail_files WHERE {_SCANNED} GROUP BY source_path"""

SKIPPED_FILES = """
SELECT DISTINCT source_path,
  CASE WHEN length(source_path) - length(replace(source_path, '/', '')) <> 1 THEN 'wrong_depth'
       ELSE 'not_txt' END AS reason
FROM mail_files
WHERE NOT (length(source_path) - length(replace(source_path, '/', '')) = 1
           AND strpos(split_part(source_path, '/', 2), 'txt') > 0)"""

REDELIVERED_FILES = """
SELECT source_path, count(*) AS copies, count(DISTINCT content) AS versions,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM mail_files GROUP BY source_path HAVING count(*) > 1"""

HEADER_BLOCKS = _with("SELECT source_path, b AS header_block FROM blocks")

INGEST_MESSAGES = _with(
    "SELECT source_path, created_at, local_date, sender, recipients, subject, is_original, label FROM labelled"
)

REJECTED_MESSAGES = _with("SELECT source_path, reason FROM parsed WHERE reason IS NOT NULL")

REJECTS_BY_REASON = _with(
    "SELECT reason, count(*) AS file_count FROM parsed WHERE reason IS NOT NULL GROUP BY reason"
)

INGEST_AUDIT = _with(f"""
SELECT
  (SELECT count(*) FROM mail_files) AS file_rows,
  (SELECT count(DISTINCT source_path) FROM mail_files) AS files,
  (SELECT count(*) FROM parsed) AS scanned,
  (SELECT count(DISTINCT source_path) FROM mail_files WHERE NOT ({_SCANNED})) AS skipped,
  (SELECT count(*) FROM labelled) AS accepted,
  (SELECT count(*) FROM parsed WHERE reason IS NOT NULL) AS rejected,
  (SELECT count(*) FROM labelled WHERE label = 'broadcast') AS broadcasts,
  (SELECT count(*) FROM labelled WHERE label = 'direct') AS directs""")

RECIPIENT_SETS = _with("SELECT source_path, to_list, cc_list, bcc_list, recipients FROM labelled")

MESSAGE_LABELS = _with("SELECT source_path, CAST(len(recipients) AS INT) AS recipient_count, label FROM labelled")

DELIVERIES = _with(
    "SELECT source_path, sender, recipient, subject, is_original, label, local_date, sent_ms FROM deliveries"
)

ORIGINALS = _with("SELECT source_path, sender, recipient, subject, sent_ms FROM originals")

REPLIES = _with("SELECT source_path, sender, recipient, subject, sent_ms FROM replies")

DAILY_COUNTS = _with("SELECT recipient, day, count(*) AS message_count FROM deliveries GROUP BY recipient, day")

UTC_DAILY_COUNTS = _with("""
SELECT recipient, strftime(CAST(to_timestamp(floor(sent_ms / 1000)) AT TIME ZONE 'UTC' AS DATE), '%m/%d/%Y') AS day,
  count(*) AS message_count
FROM deliveries GROUP BY ALL""")

DIRECT_COUNTS = _with("""
SELECT recipients[1] AS recipient, count(*) AS message_count FROM labelled
WHERE len(recipients) = 1 GROUP BY recipients[1]""")

BROADCAST_COUNTS = _with(
    "SELECT sender, count(*) AS message_count FROM labelled WHERE len(recipients) >= 2 GROUP BY sender"
)

DAILY_DIRECT_COUNTS = _with("""
SELECT recipients[1] AS recipient, day, count(*) AS message_count FROM labelled
WHERE len(recipients) = 1 GROUP BY ALL""")

DAILY_BROADCAST_COUNTS = _with(
    "SELECT sender, day, count(*) AS message_count FROM labelled WHERE len(recipients) >= 2 GROUP BY ALL"
)

DAILY_SENT_COUNTS = _with("SELECT sender, day, count(*) AS message_count FROM labelled GROUP BY ALL")

RECIPIENT_LABEL_COUNTS = _with("""
SELECT recipient, count(*) FILTER (WHERE label = 'direct') AS direct_received,
  count(*) FILTER (WHERE label = 'broadcast') AS broadcast_received
FROM deliveries GROUP BY recipient""")

PAIR_MESSAGE_COUNTS = _with("""
SELECT sender, recipient, count(*) AS message_count, count(*) FILTER (WHERE label = 'direct') AS direct_count,
  min(sent_ms) AS first_sent_ms, max(sent_ms) AS last_sent_ms
FROM deliveries GROUP BY sender, recipient""")

DAILY_LABEL_COUNTS = _with("""
SELECT local_date, count(*) FILTER (WHERE label = 'direct') AS direct_messages,
  count(*) FILTER (WHERE label = 'broadcast') AS broadcast_messages,
  CAST(sum(len(recipients)) AS BIGINT) AS deliveries
FROM labelled GROUP BY local_date""")

BROADCAST_SIZES = _with("""
SELECT sender, count(*) AS broadcasts, CAST(sum(len(recipients)) AS BIGINT) AS deliveries,
  CAST(max(len(recipients)) AS INT) AS largest
FROM labelled WHERE label = 'broadcast' GROUP BY sender""")

TOP_DAILY_RECIPIENTS = _with("""
SELECT day, recipient, message_count FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY message_count DESC, recipient) AS k
  FROM (SELECT recipient, day, count(*) AS message_count FROM deliveries GROUP BY recipient, day))
WHERE k = 1""")

TOP_DIRECT_RECIPIENTS = _with("""
SELECT CAST(row_number() OVER (ORDER BY message_count DESC, recipient) AS INT) AS rank, recipient, message_count
FROM (SELECT recipients[1] AS recipient, count(*) AS message_count FROM labelled
      WHERE len(recipients) = 1 GROUP BY recipients[1])
ORDER BY message_count DESC, recipient LIMIT 10""")

TOP_BROADCAST_SENDERS = _with("""
SELECT CAST(row_number() OVER (ORDER BY message_count DESC, sender) AS INT) AS rank, sender, message_count
FROM (SELECT sender, count(*) AS message_count FROM labelled WHERE len(recipients) >= 2 GROUP BY sender)
ORDER BY message_count DESC, sender LIMIT 10""")

BUSIEST_DAYS = _with("""
SELECT CAST(row_number() OVER (ORDER BY message_count DESC, local_date) AS INT) AS rank, local_date, message_count
FROM (SELECT local_date, count(*) AS message_count FROM labelled GROUP BY local_date)
ORDER BY message_count DESC, local_date LIMIT 10""")

RUNNING_DAILY_COUNTS = _with("""
SELECT recipient, day, source_path,
  count(*) OVER (PARTITION BY recipient, day ORDER BY created_at, source_path
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM deliveries""")

RUNNING_DIRECT_COUNTS = _with("""
SELECT recipients[1] AS recipient, source_path,
  count(*) OVER (PARTITION BY recipients[1] ORDER BY created_at, source_path
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM labelled WHERE len(recipients) = 1""")

RUNNING_BROADCAST_COUNTS = _with("""
SELECT sender, source_path,
  count(*) OVER (PARTITION BY sender ORDER BY created_at, source_path
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM labelled WHERE len(recipients) >= 2""")

DAILY_COUNT_LINES = _with("""
SELECT '== Count ==((' || recipient || ',' || day || '),' || CAST(n AS VARCHAR) || ')' AS line
FROM (SELECT recipient, day, count(*) AS c FROM deliveries GROUP BY recipient, day),
  LATERAL (SELECT unnest(range(1, c + 1)) AS n)""")

DIRECT_COUNT_LINES = _with("""
SELECT '==Direct Emails Count== : DirectEmail(' || recipient || ',' || CAST(n AS VARCHAR) || ')' AS line
FROM (SELECT recipients[1] AS recipient, count(*) AS c FROM labelled WHERE len(recipients) = 1
      GROUP BY recipients[1]),
  LATERAL (SELECT unnest(range(1, c + 1)) AS n)""")

BROADCAST_COUNT_LINES = _with("""
SELECT '==BroadCast Email Count== (' || sender || ',' || CAST(n AS VARCHAR) || ')' AS line
FROM (SELECT sender, count(*) AS c FROM labelled WHERE len(recipients) >= 2 GROUP BY sender),
  LATERAL (SELECT unnest(range(1, c + 1)) AS n)""")

REPLY_PAIRS = _with("SELECT sender, recipient, subject, sent_ms, source_path, original_path, delta_ms FROM pairs")

REPLY_PAIRS_WINDOWED = _with("""
SELECT sender, recipient, subject, sent_ms, source_path, original_path, delta_ms, window_start
FROM windowed_pairs""")

FASTEST_RESPONSES = _with(_FASTEST.format(pairs="pairs"))

FASTEST_RESPONSES_WINDOWED = _with(_FASTEST.format(pairs="windowed_pairs"))

NEAREST_ORIGINAL_GAPS = _with("""
SELECT source_path, recipient, sender, subject, sent_ms, min(delta_ms) AS nearest_delta_ms,
  count(*) AS original_count
FROM pairs GROUP BY source_path, recipient, sender, subject, sent_ms""")

RUNNING_FASTEST_RESPONSES = _with("""
SELECT subject, source_path, recipient, original_path, sent_ms, delta_ms,
  min(delta_ms) OVER (PARTITION BY subject ORDER BY sent_ms, source_path, recipient, original_path
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_min_ms
FROM pairs""")

RESPONSE_TIMES_BY_REPLIER = _with("""
SELECT sender AS replier, count(*) AS pair_count, count(DISTINCT subject) AS subjects,
  min(delta_ms) AS fastest_ms, avg(delta_ms) AS mean_delta_ms
FROM pairs GROUP BY sender""")

THREAD_STATS = _with("""
SELECT t.subject, originals, replies, senders, coalesce(p.pair_count, 0) AS pair_count, p.fastest_ms,
  first_sent, last_sent
FROM (SELECT subject, count(*) FILTER (WHERE is_original) AS originals,
        count(*) FILTER (WHERE NOT is_original) AS replies, count(DISTINCT sender) AS senders,
        min(created_at) AS first_sent, max(created_at) AS last_sent
      FROM labelled WHERE subject <> '' GROUP BY subject) t
LEFT JOIN (SELECT subject, count(*) AS pair_count, min(delta_ms) AS fastest_ms FROM pairs GROUP BY subject) p
  ON t.subject = p.subject""")

UNANSWERED_ORIGINALS = _with("""
SELECT o.source_path, o.sender, o.recipient, o.subject, o.sent_ms FROM originals o
WHERE NOT EXISTS (SELECT 1 FROM replies r
  WHERE r.sender = o.recipient AND r.recipient = o.sender AND r.subject = o.subject)""")

ANSWER_RATES = _with("""
SELECT sender, count(*) AS original_deliveries, count(*) FILTER (WHERE answered) AS answered,
  CAST(count(*) FILTER (WHERE answered) AS DOUBLE) / count(*) AS answer_rate
FROM (SELECT o.sender, EXISTS (SELECT 1 FROM replies r
        WHERE r.sender = o.recipient AND r.recipient = o.sender AND r.subject = o.subject) AS answered
      FROM originals o)
GROUP BY sender""")

DAILY_FASTEST_RESPONSES = _with("""
SELECT subject, local_date, min(delta_ms) AS fastest_ms, count(*) AS pair_count
FROM pairs GROUP BY subject, local_date""")

REPLY_PAIR_SUMMARY = _with("""
SELECT (SELECT count(*) FROM originals) AS original_deliveries,
  (SELECT count(*) FROM replies) AS reply_deliveries,
  (SELECT count(*) FROM pairs) AS pairs,
  (SELECT count(*) FROM pairs WHERE sent_ms < original_ms) AS reply_first,
  (SELECT count(*) FROM windowed_pairs) AS same_window,
  (SELECT count(DISTINCT subject) FROM pairs) AS subjects""")

# --- single header values ---------------------------------------------------

MESSAGE_TIMES = f"""
SELECT value_id, created_at, local_date FROM (
{_date_stage("(SELECT value_id, value FROM header_values WHERE field = 'date')", "value", "value_id")})"""

SENDER_VALUES = f"""
SELECT value_id, {_strip(_no_breaks("value"))} AS sender FROM header_values WHERE field = 'from'"""

ADDRESS_LISTS = f"""
SELECT value_id, field, {_address_list("value")} AS addresses
FROM header_values WHERE field IN ('to', 'cc', 'bcc')"""

_VALUE_KEY, _VALUE_ORIGINAL = _subject("value")

SUBJECT_CLASSES = f"""
SELECT value_id, {_VALUE_KEY} AS subject, CASE WHEN value IS NULL THEN NULL ELSE {_VALUE_ORIGINAL} END AS is_original
FROM header_values WHERE field = 'subject'"""


# --- live feed ----------------------------------------------------------------

STREAM_MESSAGES = _with_feed("""
SELECT source_path, created_at, local_date, sender, recipients, subject, is_original, label,
  landed_at AS arrived_at
FROM labelled""")

STREAM_REJECTED_MESSAGES = _with_feed(
    "SELECT source_path, reason, landed_at AS arrived_at FROM parsed WHERE reason IS NOT NULL"
)

STREAM_DAILY_COUNTS = _with_feed(
    "SELECT recipient, day, count(*) AS message_count FROM deliveries GROUP BY recipient, day"
)

STREAM_DIRECT_COUNTS = _with_feed("""
SELECT recipients[1] AS recipient, count(*) AS message_count FROM labelled
WHERE len(recipients) = 1 GROUP BY recipients[1]""")

STREAM_BROADCAST_COUNTS = _with_feed(
    "SELECT sender, count(*) AS message_count FROM labelled WHERE len(recipients) >= 2 GROUP BY sender"
)

LATE_MESSAGES = _with_feed(
    """
SELECT source_path, feed_seq, created_at, watermark FROM watermarked
WHERE created_at < watermark""",
    ON_TIME,
)

STREAM_REPLY_PAIRS = _with_feed(
    """
SELECT sender, recipient, subject, sent_ms, source_path, original_path, delta_ms, window_start
FROM windowed_pairs""",
    ON_TIME,
)

STREAM_FASTEST_RESPONSES = _with_feed(_FASTEST.format(pairs="windowed_pairs"), ON_TIME)

REPLY_STATS = _with("""
SELECT r.source_path, r.sender, r.recipient, r.subject, r.sent_ms, r.local_date,
  count(o.source_path) AS original_count,
  count(o.source_path) FILTER (WHERE o.sent_ms > r.sent_ms) AS originals_after,
  min(abs(r.sent_ms - o.sent_ms)) AS nearest_delta_ms,
  CAST(coalesce(sum(abs(r.sent_ms - o.sent_ms)), 0) AS DECIMAL(38, 0)) AS total_delta_ms
FROM replies r LEFT JOIN originals o
  ON r.sender = o.recipient AND r.recipient = o.sender AND r.subject = o.subject
GROUP BY r.source_path, r.sender, r.recipient, r.subject, r.sent_ms, r.local_date""")

RECIPIENT_DOMAIN_COUNTS = _with(r"""
SELECT domain, day, count(DISTINCT source_path) AS message_count, count(*) AS deliveries
FROM (SELECT source_path, day, lower(regexp_extract(recipient, '@([^@<>\s]+)>?\s*$', 1)) AS domain FROM deliveries)
WHERE domain <> ''
GROUP BY domain, day""")

THREAD_RESPONSE_HISTOGRAM = _with("""
SELECT subject, count(*) FILTER (WHERE delta_ms < 3600000) AS minutes,
  count(*) FILTER (WHERE delta_ms >= 3600000 AND delta_ms < 86400000) AS hours,
  count(*) FILTER (WHERE delta_ms >= 86400000) AS days
FROM pairs GROUP BY subject""")

_MAILBOX = "lower(" + _strip(r"""CASE WHEN regexp_matches({x}, '<[^<>]*>[^<]*$')
  THEN string_split(string_split({x}, '<')[-1], '>')[1] ELSE {x} END""") + ")"

MAILBOX_ACTIVITY = _with(f"""
SELECT mailbox, count(DISTINCT v) AS spellings,
  count(DISTINCT source_path) FILTER (WHERE sends) AS sent,
  count(DISTINCT source_path) FILTER (WHERE NOT sends) AS received,
  min(created_at) AS first_seen, max(created_at) AS last_seen
FROM (SELECT *, {_MAILBOX.format(x="v")} AS mailbox FROM (
  SELECT source_path, created_at, sender AS v, true AS sends FROM labelled
  UNION ALL SELECT source_path, created_at, recipient, false FROM deliveries))
GROUP BY mailbox""")

RECIPIENT_SUGGESTIONS = _with(f""",
received AS (
  SELECT DISTINCT source_path, {_MAILBOX.format(x="recipient")} AS mailbox FROM deliveries
  WHERE {_MAILBOX.format(x="recipient")} <> ''
),
together AS (
  SELECT a.mailbox, b.mailbox AS companion, count(*) AS together
  FROM received a JOIN received b ON a.source_path = b.source_path AND a.mailbox <> b.mailbox
  GROUP BY ALL
)
SELECT *, together / (SELECT count(*) FROM received r WHERE r.mailbox = t.mailbox) AS share
FROM (SELECT *, row_number() OVER (PARTITION BY mailbox ORDER BY together DESC, companion) AS rank FROM together) t
WHERE rank <= 5""")

CATEGORY_RESPONSE_TIMES = _with(r""",
category_lines AS (
  SELECT replace(source_path || '|', '.cats|', '.txt') AS source_path,
    unnest(regexp_split_to_array(content, '\r\n|\r|\n')) AS line
  FROM (SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY landed_at DESC) AS k
        FROM mail_files WHERE ends_with(source_path, '.cats')) WHERE k = 1
),
described AS (
  SELECT DISTINCT source_path, CAST(split_part(line, ',', 1) AS INT) AS category_group,
    CAST(split_part(line, ',', 2) AS INT) AS category
  FROM category_lines JOIN labelled USING (source_path)
  WHERE regexp_full_match(line, '[0-9]{1,9},[0-9]{1,9},[0-9]{1,9}')
),
answers AS (
  SELECT o.source_path, o.recipient, min(p.delta_ms) AS gap
  FROM originals o LEFT JOIN pairs p
    ON p.original_path = o.source_path AND p.sender = o.recipient
  GROUP BY ALL
)
SELECT category_group, category, count(DISTINCT d.source_path) AS messages, count(a.recipient) AS original_deliveries,
  count(a.gap) AS answered, avg(a.gap) AS mean_answer_ms
FROM described d LEFT JOIN answers a USING (source_path) GROUP BY ALL""".lstrip())

STREAM_WATERMARK_DROPS = _with_feed(
    """
SELECT w.batch_date, count(*) AS messages, count(*) FILTER (WHERE created_at < in_force) AS dropped,
  count(*) FILTER (WHERE created_at < watermark) AS late, in_force AS watermark
FROM (SELECT *, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS batch_date FROM watermarked) w
JOIN (SELECT batch_date, max(newest) OVER (ORDER BY batch_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 60 SECOND AS in_force
      FROM (SELECT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS batch_date, max(created_at) AS newest
            FROM labelled GROUP BY 1)) b ON b.batch_date = w.batch_date
GROUP BY w.batch_date, in_force""",
    ON_TIME,
)

STREAM_OVERDUE_REPLIES = _with_feed("""
SELECT o.source_path, o.sender, o.recipients[1] AS recipient, o.subject, o.landed_at AS arrived_at,
  o.landed_at + INTERVAL 24 HOUR AS due_at
FROM labelled o
WHERE o.is_original AND len(o.recipients) = 1 AND o.subject <> ''
  AND o.landed_at + INTERVAL 24 HOUR < (SELECT max(arrived_at) FROM mail_feed)
  AND NOT EXISTS (
    SELECT 1 FROM labelled r
    WHERE NOT r.is_original AND r.subject = o.subject AND r.sender = o.recipients[1] AND list_contains(r.recipients, o.sender)
      AND r.landed_at BETWEEN o.landed_at - INTERVAL 24 HOUR AND o.landed_at + INTERVAL 24 HOUR)""")

# The current copy of every scanned file after each landing date; the date leads the path.
_FILES_BY_DATE = f"""
dates AS (SELECT DISTINCT CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS landed_date FROM mail_files),
current_files AS (
  SELECT landed_date || ' ' || source_path AS source_path, landed_at, CAST(NULL AS BIGINT) AS feed_seq, content FROM (
    SELECT *, row_number() OVER (PARTITION BY landed_date, source_path ORDER BY landed_at DESC) AS copy_rank
    FROM mail_files JOIN dates ON CAST(landed_at AT TIME ZONE 'UTC' AS DATE) <= landed_date
    WHERE {_SCANNED}) WHERE copy_rank = 1
)"""

ARCHIVE_REFRESH = f"""WITH {pipeline(_FILES_BY_DATE)},
ordered AS (SELECT landed_date, lag(landed_date) OVER (ORDER BY landed_date) AS before FROM dates),
tables AS (
  SELECT CAST(left(source_path, 10) AS DATE) AS landed_date, substr(source_path, 12) AS path,
    struct_pack(created_at, local_date, sender, recipients, subject, is_original, label) AS message
  FROM labelled)
SELECT o.landed_date, count(*) FILTER (WHERE old.path IS NULL AND new.path IS NOT NULL) AS added,
  count(*) FILTER (WHERE old.path IS NOT NULL AND new.path IS NOT NULL AND old.message IS DISTINCT FROM new.message) AS changed,
  count(*) FILTER (WHERE old.path IS NOT NULL AND new.path IS NULL) AS removed, count(new.path) AS messages
FROM ordered o
LEFT JOIN (SELECT DISTINCT path FROM tables) p ON true
LEFT JOIN tables new ON new.landed_date = o.landed_date AND new.path = p.path
LEFT JOIN tables old ON old.landed_date = o.before AND old.path = p.path
GROUP BY o.landed_date"""

UNUSUAL_DAYS = _with("""
, counts AS (SELECT recipient, local_date AS d, count(*) AS n FROM deliveries GROUP BY ALL),
usual AS (
  SELECT c.recipient, c.d, c.n, coalesce(sum(b.n), 0) AS s, coalesce(sum(b.n * b.n), 0) AS q
  FROM counts c LEFT JOIN counts b ON b.recipient = c.recipient AND b.d BETWEEN c.d - 28 AND c.d - 1
  WHERE c.d - (SELECT min(f.d) FROM counts f WHERE f.recipient = c.recipient) >= 28
  GROUP BY ALL)
SELECT recipient, strftime(d, '%m/%d/%Y') AS day, n AS message_count, CAST(s AS DOUBLE) / 28 AS usual_count,
  greatest(1.0, sqrt(CAST(28 * q - s * s AS DOUBLE)) / 28) AS deviation
FROM usual WHERE 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * greatest(784, 28 * q - s * s)""".lstrip())

REPLY_TREES = _with("""
, named AS (SELECT *, row_number() OVER (ORDER BY created_at, source_path) AS place FROM labelled WHERE subject <> ''),
parents AS (
  SELECT r.source_path, max(m.place) AS parent
  FROM named r JOIN named m ON m.subject = r.subject AND m.place < r.place
    AND list_contains(r.recipients, m.sender) AND list_contains(m.recipients, r.sender)
  WHERE NOT r.is_original GROUP BY r.source_path),
steps AS (
  SELECT n.source_path, n.created_at, m.source_path AS parent_path, m.created_at AS parent_at
  FROM named n LEFT JOIN parents p ON p.source_path = n.source_path LEFT JOIN named m ON m.place = p.parent),
walked AS (
  SELECT source_path, source_path AS root_path, 0 AS depth FROM steps WHERE parent_path IS NULL
  UNION ALL
  SELECT s.source_path, w.root_path, w.depth + 1 FROM steps s JOIN walked w ON w.source_path = s.parent_path)
SELECT s.source_path, s.parent_path, w.root_path, w.depth, epoch_ms(s.created_at) - epoch_ms(s.parent_at) AS answer_ms
FROM steps s JOIN walked w ON w.source_path = s.source_path""".lstrip()).replace("WITH ", "WITH RECURSIVE ", 1)

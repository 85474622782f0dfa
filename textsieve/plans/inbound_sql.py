r"""DuckDB statements stating what some inbound-traffic, feedback, contribution and
stream queries return, over views named like the tables. Timestamps are
turned into UTC wall-clock values to compare with Spark's UTC session."""

from textsieve.plans.corpus_sql import CLEAN_TEXT_SQL, CORPUS_SQL, STRIP_SQL

WS = r"[ \t\n\x0B\f\r]"

NORMALIZE_TEXT_SQL = f"""
SELECT message_id, {CLEAN_TEXT_SQL.format(col="body")} AS body_clean,
       CAST(length({CLEAN_TEXT_SQL.format(col="body")}) AS INTEGER) AS clean_length
FROM inbound_messages
"""

_LEGACY = f"regexp_replace(lower(trim(regexp_replace(body, '[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r]', ' ', 'g'))), '{WS}+', ' ', 'g')"

NORMALIZE_TEXT_LEGACY_SQL = f"""
SELECT message_id, {_LEGACY} AS body_legacy, length({_LEGACY}) > 10 AS kept FROM inbound_messages
"""

DEDUP_DELIVERIES_SQL = """
SELECT message_id, received_at AT TIME ZONE 'UTC' AS received_at, sent_at AT TIME ZONE 'UTC' AS sent_at,
       sender, recipient, subject, body, channel, deliveries
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY message_id
           ORDER BY received_at, sent_at NULLS FIRST, sender NULLS FIRST, recipient NULLS FIRST,
                    subject NULLS FIRST, body NULLS FIRST, channel NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY message_id) AS deliveries
  FROM inbound_messages
) AS d WHERE rn = 1
"""

_VERDICT = f"replace(lower({STRIP_SQL.format(col='verdict')}), ' ', '_')"

APPLY_USER_REPORTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (report_id) report_id, message_id, reported_at, verdict FROM user_reports),
u AS (
  SELECT report_id, message_id, reported_at,
         CASE {_VERDICT} WHEN 'spam' THEN 1 WHEN 'phishing' THEN 1 WHEN 'not_spam' THEN 0 WHEN 'ham' THEN 0 END AS label
  FROM r
),
first AS (
  SELECT message_id, concat_ws(' ', subject, body) AS text
  FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, sender NULLS FIRST, subject NULLS FIRST, body NULLS FIRST) AS rn
        FROM inbound_messages) AS x
  WHERE rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY reported_at DESC, report_id DESC) AS rn,
         count(*) OVER (PARTITION BY message_id) AS reports,
         max(reported_at) OVER (PARTITION BY message_id) AS last_reported_at
  FROM u WHERE label IS NOT NULL
)
SELECT k.message_id, f.text, CAST(k.label AS INTEGER) AS label, k.reports, k.last_reported_at AT TIME ZONE 'UTC' AS last_reported_at
FROM ranked k JOIN first f ON f.message_id = k.message_id WHERE k.rn = 1
"""

INGEST_CONTRIBUTIONS_SQL = f"""
WITH corpus AS ({CORPUS_SQL}),
c AS (
  SELECT {CLEAN_TEXT_SQL.format(col="text")} AS text,
         CASE lower({STRIP_SQL.format(col="label")})
           WHEN 'spam' THEN 1 WHEN '1' THEN 1 WHEN 'phish' THEN 1 WHEN 'ham' THEN 0 WHEN '0' THEN 0 WHEN 'not spam' THEN 0
         END AS label
  FROM contributed_samples WHERE review_state = 'approved'
),
u AS (SELECT text, max(label) AS label FROM c WHERE label IS NOT NULL AND length(text) > 10 GROUP BY text)
SELECT coalesce(k.text, u.text) AS text,
       CAST(CASE WHEN k.label IS NULL THEN u.label WHEN u.label IS NULL THEN k.label ELSE greatest(k.label, u.label) END AS INTEGER) AS label,
       CASE WHEN k.text IS NOT NULL THEN 'corpus' ELSE 'contributed' END AS origin
FROM corpus k FULL OUTER JOIN u ON k.text = u.text
"""

STREAM_REPORT_COUNTS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (report_id) report_id, message_id, reported_at, verdict FROM user_reports)
SELECT CAST(reported_at AT TIME ZONE 'UTC' AS DATE) AS day, {_VERDICT} AS verdict,
       count(*) AS reports, count(DISTINCT message_id) AS messages
FROM r GROUP BY 1, 2
"""

REPORTER_AGREEMENT_SQL = f"""
WITH r AS (SELECT DISTINCT ON (report_id) report_id, message_id, reported_at, verdict, reporter FROM user_reports),
u AS (
  SELECT report_id, message_id, reporter,
         CASE {_VERDICT} WHEN 'spam' THEN 1 WHEN 'phishing' THEN 1 WHEN 'not_spam' THEN 0 WHEN 'ham' THEN 0 END AS label
  FROM r WHERE message_id IN (SELECT message_id FROM inbound_messages)
),
known AS (SELECT * FROM u WHERE label IS NOT NULL),
majority AS (
  SELECT message_id,
         CASE WHEN count(*) FILTER (WHERE label = 1) > count(*) FILTER (WHERE label = 0) THEN 1
              WHEN count(*) FILTER (WHERE label = 0) > count(*) FILTER (WHERE label = 1) THEN 0 END AS majority
  FROM known GROUP BY message_id
)
SELECT k.reporter, count(*) AS reports, count(m.majority) AS decided,
       count(*) FILTER (WHERE k.label = m.majority) AS agreeing,
       count(*) FILTER (WHERE k.label = m.majority) / nullif(count(m.majority), 0) AS agreement
FROM known k JOIN majority m ON m.message_id = k.message_id
WHERE k.reporter IS NOT NULL GROUP BY k.reporter
"""

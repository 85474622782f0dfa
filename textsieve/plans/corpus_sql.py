r"""DuckDB statements stating what the corpus queries return.

They run over views named like the source tables and serve as independent
checks of the Spark jobs in ``textsieve.plans.corpus``. White space is
spelled out as ``[ \t\n\x0B\f\r]`` because DuckDB's ``\s`` lacks the vertical tab.
"""

# Mapped rows of the four labelled sources (the mail archive has no label and is skipped).
SOURCE_ROWS_SQL = """
SELECT 'opinion_reviews' AS source, text AS text, deceptive AS label FROM opinion_reviews
UNION ALL SELECT 'sms_messages', v2, v1 FROM sms_messages
UNION ALL SELECT 'labelled_mails', text, label_num FROM labelled_mails
UNION ALL SELECT 'filter_bodies', body, label FROM filter_bodies
"""

CLEAN_TEXT_SQL = "lower(trim(regexp_replace({col}, '[^a-zA-Z0-9]+', ' ', 'g')))"
SPAM_RULE_SQL = "CASE WHEN regexp_matches(CAST({col} AS VARCHAR), 'spam|1') THEN 1 ELSE 0 END"
STRIP_SQL = r"regexp_replace({col}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"

CLEANED_ROWS_SQL = f"""
SELECT source, {CLEAN_TEXT_SQL.format(col="text")} AS text, {SPAM_RULE_SQL.format(col="label")} AS label
FROM ({SOURCE_ROWS_SQL}) AS r
"""

KEPT_ROWS_SQL = f"SELECT * FROM ({CLEANED_ROWS_SQL}) AS c WHERE length(text) > 10"

CORPUS_SQL = f"SELECT text, CAST(max(label) AS INTEGER) AS label FROM ({KEPT_ROWS_SQL}) AS k GROUP BY text"

UNION_SOURCES_SQL = SOURCE_ROWS_SQL

MAP_SOURCE_COLUMNS_SQL = f"SELECT text, label FROM ({SOURCE_ROWS_SQL}) AS r"

CONSTANT_LABEL_CORPUS_SQL = f"""
WITH rows AS (
  {SOURCE_ROWS_SQL}
  UNION ALL SELECT 'mail_archive', message, '0' FROM mail_archive
), cleaned AS (
  SELECT {CLEAN_TEXT_SQL.format(col="text")} AS text, {SPAM_RULE_SQL.format(col="label")} AS label FROM rows
)
SELECT text, CAST(max(label) AS INTEGER) AS label FROM cleaned WHERE length(text) > 10 GROUP BY text
"""

BINARIZE_LABEL_SQL = f"""
SELECT source, label AS raw_label, count(*) AS rows, {SPAM_RULE_SQL.format(col="label")} AS label
FROM ({SOURCE_ROWS_SQL}) AS r GROUP BY source, label
"""

MAP_LABEL_VALUES_SQL = f"""
WITH r AS (SELECT source, label, lower({STRIP_SQL.format(col="label")}) AS v FROM ({SOURCE_ROWS_SQL}) AS s)
SELECT source, label AS raw_label, count(*) AS rows,
  CAST(CASE
    WHEN source = 'sms_messages' AND v = 'spam' THEN 1 WHEN source = 'sms_messages' AND v = 'ham' THEN 0
    WHEN source IN ('labelled_mails', 'filter_bodies') AND v = '1' THEN 1
    WHEN source IN ('labelled_mails', 'filter_bodies') AND v = '0' THEN 0
    WHEN source = 'opinion_reviews' AND v = 'deceptive' THEN 1 WHEN source = 'opinion_reviews' AND v = 'truthful' THEN 0
  END AS INTEGER) AS label
FROM r GROUP BY source, label, v
"""

CLEANING_COUNTS_SQL = f"""
WITH raw AS (SELECT count(*) AS n FROM ({SOURCE_ROWS_SQL}) AS r),
     c AS (SELECT count(*) AS n FROM ({CORPUS_SQL}) AS k)
SELECT raw.n AS raw_rows, c.n AS cleaned_rows, raw.n - c.n AS removed_rows FROM raw, c
"""

CLASS_DISTRIBUTION_SQL = f"SELECT label, count(*) AS count FROM ({CORPUS_SQL}) AS c GROUP BY label"

CLASS_DISTRIBUTION_BY_SOURCE_SQL = f"""
SELECT source, CAST(label AS INTEGER) AS label, count(*) AS rows, count(DISTINCT text) AS distinct_texts
FROM ({KEPT_ROWS_SQL}) AS k GROUP BY source, label
"""

LABEL_CONFLICTS_SQL = f"""
SELECT text, count(*) FILTER (WHERE label = 1) AS spam_rows, count(*) FILTER (WHERE label = 0) AS ham_rows,
       list_sort(list(DISTINCT source)) AS sources
FROM ({KEPT_ROWS_SQL}) AS k GROUP BY text
HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
"""

CROSS_SOURCE_OVERLAP_SQL = f"""
WITH k AS (SELECT DISTINCT source, text FROM ({KEPT_ROWS_SQL}) AS x),
names AS (SELECT DISTINCT source FROM ({SOURCE_ROWS_SQL}) AS r),
pairs AS (SELECT a.source AS source_a, b.source AS source_b FROM names a JOIN names b ON a.source < b.source),
per AS (SELECT source, count(*) AS n FROM k GROUP BY source),
shared AS (
  SELECT a.source AS source_a, b.source AS source_b, count(*) AS n
  FROM k a JOIN k b ON a.text = b.text AND a.source < b.source GROUP BY 1, 2
)
SELECT p.source_a, p.source_b, coalesce(s.n, 0) AS shared_texts, coalesce(pa.n, 0) AS a_texts, coalesce(pb.n, 0) AS b_texts
FROM pairs p
LEFT JOIN shared s ON s.source_a = p.source_a AND s.source_b = p.source_b
LEFT JOIN per pa ON pa.source = p.source_a
LEFT JOIN per pb ON pb.source = p.source_b
"""

SOURCE_COUNTS_SQL = f"""
WITH c AS (SELECT source, {CLEAN_TEXT_SQL.format(col="text")} AS clean FROM ({SOURCE_ROWS_SQL}) AS r)
SELECT source, count(*) AS raw_rows, count(*) FILTER (WHERE length(clean) > 10) AS kept_rows,
       count(DISTINCT clean) FILTER (WHERE length(clean) > 10) AS distinct_texts
FROM c GROUP BY source
UNION ALL SELECT 'mail_archive', 0, 0, 0
"""

LOAD_SOURCES_SQL = f"""
SELECT source, 'loaded' AS status, CAST(NULL AS VARCHAR) AS reason, count(*) AS rows
FROM ({SOURCE_ROWS_SQL}) AS r GROUP BY source
UNION ALL SELECT 'mail_archive', 'skipped', 'missing columns: label', 0
"""

VALIDATE_SOURCES_SQL = f"""
WITH r AS (
  SELECT source, text, {CLEAN_TEXT_SQL.format(col="text")} AS clean, {SPAM_RULE_SQL.format(col="label")} AS bin,
         lower({STRIP_SQL.format(col="label")}) AS v
  FROM ({SOURCE_ROWS_SQL}) AS s
), flagged AS (
  SELECT *, coalesce(CASE source
      WHEN 'opinion_reviews' THEN v IN ('truthful', 'deceptive')
      WHEN 'sms_messages' THEN v IN ('ham', 'spam')
      ELSE v IN ('0', '1') END, false) AS known
  FROM r
), per_text AS (
  SELECT source, clean, max(bin) <> min(bin) AS conflict FROM flagged WHERE length(clean) > 10 GROUP BY source, clean
), conflicts AS (
  SELECT source, count(*) FILTER (WHERE conflict) AS conflicting_texts, count(*) AS distinct_kept FROM per_text GROUP BY source
)
SELECT f.source, count(*) AS rows,
       count(*) FILTER (WHERE text IS NULL) AS null_text,
       count(*) FILTER (WHERE clean IS NOT NULL AND length(clean) <= 10) AS short_text,
       count(*) FILTER (WHERE length(clean) > 10) - coalesce(any_value(c.distinct_kept), 0) AS duplicate_rows,
       count(*) FILTER (WHERE NOT known) AS unknown_label,
       coalesce(any_value(c.conflicting_texts), 0) AS conflicting_texts
FROM flagged f LEFT JOIN conflicts c ON c.source = f.source GROUP BY f.source
"""

TRAIN_TEST_SPLIT_SQL = f"""
SELECT text, label,
       CASE WHEN CAST(('0x' || substr(md5('42:' || text), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM ({CORPUS_SQL}) AS c
"""

# With the configured limit 0 the archive is not capped, so sampling returns every row.
SAMPLE_SOURCE_SQL = "SELECT file, message FROM mail_archive"

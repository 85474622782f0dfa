"""DuckDB statements that recompute the spam model and its scores independently of MLlib.

Tokens are split at spaces and filtered with MLlib's English stop words;
buckets are MurmurHash3 x86 32-bit (seed 42) of each token's UTF-8 bytes,
read as a signed integer, non-negative remainder modulo 10,000. IDF, priors and log
likelihoods follow the formulas of ``textsieve.operators.model``.
"""

from textsieve.plans.corpus_sql import CLEAN_TEXT_SQL, CORPUS_SQL, STRIP_SQL, TRAIN_TEST_SPLIT_SQL
from textsieve.plans.inbound_sql import APPLY_USER_REPORTS_SQL, INGEST_CONTRIBUTIONS_SQL

# MLlib's default English stop words (StopWordsRemover, "english"), in MLlib's order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers "
    "herself it its itself they them their theirs themselves what which who whom this that these those am is "
    "are was were be been being have has had having do does did doing a an the and but if or because as until "
    "while of at by for with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how all any both each few "
    "more most other some such no nor not only own same so than too very s t can will just don should now i'll "
    "you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're "
    "i've we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't "
    "wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's "
    "what's when's where's who's why's would"
).split()

NUM_BUCKETS = 10_000
_STOP = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_M32 = "4294967296::UBIGINT"


def filtered_tokens_sql(col: str) -> str:
    return f"list_filter(string_split({col}, ' '), lambda x: x <> '' AND NOT list_contains({_STOP}, x))"


def _mul(x: str, c: int) -> str:
    return f"((({x}) * {c}::UBIGINT) % {_M32})"


def _rotl(x: str, r: int) -> str:
    return f"(((({x}) << {r}) | (({x}) >> {32 - r})) & 4294967295::UBIGINT)"


def _mixk(k: str) -> str:
    return _mul(_rotl(_mul(k, 0xCC9E2D51), 15), 0x1B873593)


def _mixh(h: str, k: str) -> str:
    return f"((({_rotl(f'xor({h}, {_mixk(k)})', 13)}) * 5::UBIGINT + 3864292196::UBIGINT) % {_M32})"


def _byte(pos: str) -> str:
    """Byte ``pos`` (1-based) of the token's UTF-8 encoding, read from its hex form ``hx``."""
    return f"CAST(('0x' || substr(hx, 2 * ({pos}) - 1, 2)) AS UBIGINT)"


_BLOCK = (
    f"({_byte('4 * i + 1')} | ({_byte('4 * i + 2')} << 8) | ({_byte('4 * i + 3')} << 16) | ({_byte('4 * i + 4')} << 24))"
)
_TAIL = (
    f"(CASE WHEN n % 4 >= 1 THEN {_byte('4 * (n // 4) + 1')} ELSE 0::UBIGINT END"
    f" | CASE WHEN n % 4 >= 2 THEN {_byte('4 * (n // 4) + 2')} << 8 ELSE 0::UBIGINT END"
    f" | CASE WHEN n % 4 >= 3 THEN {_byte('4 * (n // 4) + 3')} << 16 ELSE 0::UBIGINT END)"
)


def bucket_ctes(tokens_relation: str) -> str:
    """CTEs ending in ``buckets(token, bucket)`` for the distinct tokens of ``tokens_relation(token)``."""
    return f"""
h0 AS (SELECT token, hex(encode(token)) AS hx, octet_length(encode(token)) AS n FROM (SELECT DISTINCT token FROM {tokens_relation}) AS d),
h1 AS (
  SELECT token, hx, n,
         list_reduce(list_transform(range(n // 4), lambda i: {_BLOCK}), lambda h, k: {_mixh('h', 'k')}, 42::UBIGINT) AS h
  FROM h0
),
h2 AS (SELECT token, xor(CASE WHEN n % 4 = 0 THEN h ELSE xor(h, {_mixk(_TAIL)}) END, CAST(n AS UBIGINT)) AS h FROM h1),
h3 AS (SELECT token, xor(h, h >> 16) AS h FROM h2),
h4 AS (SELECT token, (h * 2246822507::UBIGINT) % {_M32} AS h FROM h3),
h5 AS (SELECT token, xor(h, h >> 13) AS h FROM h4),
h6 AS (SELECT token, (h * 3266489909::UBIGINT) % {_M32} AS h FROM h5),
h7 AS (SELECT token, xor(h, h >> 16) AS h FROM h6),
buckets AS (
  SELECT token, CAST(((CASE WHEN h >= 2147483648 THEN CAST(h AS BIGINT) - 4294967296 ELSE CAST(h AS BIGINT) END)
                      % {NUM_BUCKETS} + {NUM_BUCKETS}) % {NUM_BUCKETS} AS INTEGER) AS bucket
  FROM h7
)"""


TOKENIZE_MESSAGES_SQL = f"""
SELECT text, string_split(text, ' ') AS tokens, {filtered_tokens_sql('text')} AS filtered_tokens
FROM ({CORPUS_SQL}) AS c
"""

TOP_TERMS_PER_CLASS_SQL = f"""
WITH t AS (SELECT label, {filtered_tokens_sql('text')} AS f FROM ({CORPUS_SQL}) AS c),
sizes AS (SELECT label, count(*) AS n FROM t GROUP BY label),
df AS (SELECT label, token, count(*) AS doc_freq FROM (SELECT label, unnest(list_distinct(f)) AS token FROM t) GROUP BY label, token),
ranked AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY doc_freq DESC, token ASC) AS rank FROM df)
SELECT CAST(r.label AS INTEGER) AS label, CAST(rank AS INTEGER) AS rank, token, doc_freq, doc_freq / s.n AS share
FROM ranked r JOIN sizes s ON s.label = r.label WHERE rank <= 20
"""


def model_ctes(
    corpus_sql: str = CORPUS_SQL,
    split_sql: str = TRAIN_TEST_SPLIT_SQL,
    scored_sql: str | None = None,
    scored_tokens: str | None = None,
) -> str:
    """CTEs of the model trained on the 'train' rows of ``split_sql``.

    Defines ``split(text, label, split)``, ``counts(text, bucket, tf)`` for the corpus,
    ``idf(bucket, doc_freq, idf)``, ``params(label, bucket, log_prior, log_likelihood)``
    and ``weights(bucket, idf, w)`` with ``w = idf * (ll_1 - ll_0)``, ``prior_gap``.
    When ``scored_sql(id, text)`` is given, its cleaned texts' tokens are bucketed too
    and ``scored(id, margin)`` holds their margins; ``scored_tokens`` replaces the
    token expression over the scored relation.
    """
    token_expr = scored_tokens or filtered_tokens_sql("text")
    extra_tokens = ""
    scored = ""
    if scored_sql:
        extra_tokens = f"UNION ALL SELECT unnest({token_expr}) AS token FROM ({scored_sql}) AS s"
        scored = f""",
scored_counts AS (
  SELECT s.id, b.bucket, count(*) AS tf
  FROM (SELECT id, unnest({token_expr}) AS token FROM ({scored_sql}) AS q) AS s
  JOIN buckets b ON b.token = s.token GROUP BY s.id, b.bucket
),
scored AS (
  SELECT q.id, (SELECT gap FROM prior_gap) + coalesce(sum(c.tf * w.w), 0) AS margin
  FROM ({scored_sql}) AS q LEFT JOIN scored_counts c ON c.id = q.id LEFT JOIN weights w ON w.bucket = c.bucket
  GROUP BY q.id
)"""
    return f"""
split AS ({split_sql}),
all_tokens AS (
  SELECT unnest({filtered_tokens_sql('text')}) AS token FROM split
  {extra_tokens}
),
{bucket_ctes('all_tokens')},
counts AS (
  SELECT s.text, b.bucket, CAST(count(*) AS DOUBLE) AS tf
  FROM (SELECT text, unnest({filtered_tokens_sql('text')}) AS token FROM split) AS s
  JOIN buckets b ON b.token = s.token GROUP BY s.text, b.bucket
),
train AS (SELECT * FROM split WHERE split = 'train'),
n_train AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM train),
all_buckets AS (SELECT CAST(range AS INTEGER) AS bucket FROM range({NUM_BUCKETS})),
doc_freq AS (SELECT c.bucket, count(*) AS df FROM counts c JOIN train t ON t.text = c.text GROUP BY c.bucket),
idf AS (
  SELECT a.bucket, coalesce(d.df, 0) AS doc_freq, ln(((SELECT n FROM n_train) + 1.0) / (coalesce(d.df, 0) + 1.0)) AS idf
  FROM all_buckets a LEFT JOIN doc_freq d ON d.bucket = a.bucket
),
class_sums AS (
  SELECT t.label, c.bucket, sum(c.tf * i.idf) AS s
  FROM counts c JOIN train t ON t.text = c.text JOIN idf i ON i.bucket = c.bucket GROUP BY t.label, c.bucket
),
grid AS (SELECT l.label, a.bucket FROM (VALUES (0), (1)) AS l(label) CROSS JOIN all_buckets a),
full_sums AS (
  SELECT g.label, g.bucket, coalesce(s.s, 0.0) AS s
  FROM grid g LEFT JOIN class_sums s ON s.label = g.label AND s.bucket = g.bucket
),
totals AS (SELECT label, sum(s) AS total FROM full_sums GROUP BY label),
params AS (
  SELECT CAST(f.label AS INTEGER) AS label, f.bucket,
         ln(((CASE WHEN f.label = 0 THEN n.n0 ELSE n.n1 END) + 1.0) / (n.n + 2.0)) AS log_prior,
         ln((f.s + 1.0) / (t.total + {NUM_BUCKETS})) AS log_likelihood
  FROM full_sums f JOIN totals t ON t.label = f.label CROSS JOIN n_train n
),
weights AS (
  SELECT p1.bucket, i.idf, i.idf * (p1.log_likelihood - p0.log_likelihood) AS w
  FROM params p1 JOIN params p0 ON p0.bucket = p1.bucket AND p0.label = 0 JOIN idf i ON i.bucket = p1.bucket
  WHERE p1.label = 1
),
prior_gap AS (SELECT max(log_prior) FILTER (WHERE label = 1) - max(log_prior) FILTER (WHERE label = 0) AS gap FROM params){scored}"""


_TEST_SCORED = "SELECT text AS id, text FROM split WHERE split = 'test'"

HASHED_TERM_COUNTS_SQL = f"WITH {model_ctes()} SELECT text, bucket, tf FROM counts"

IDF_WEIGHTS_SQL = f"WITH {model_ctes()} SELECT bucket, doc_freq, idf FROM idf"

TFIDF_FEATURES_SQL = f"""
WITH {model_ctes()}
SELECT c.text, s.split, c.bucket, c.tf * i.idf AS weight
FROM counts c JOIN split s ON s.text = c.text JOIN idf i ON i.bucket = c.bucket
"""

NAIVE_BAYES_PARAMS_SQL = f"WITH {model_ctes()} SELECT label, bucket, log_prior, log_likelihood FROM params"

BUCKET_COLLISIONS_SQL = f"""
WITH {model_ctes()},
corpus_tokens AS (SELECT DISTINCT unnest({filtered_tokens_sql('text')}) AS token FROM split),
shared AS (
  SELECT b.bucket, count(*) AS n_tokens, list_sort(list(b.token)) AS tokens
  FROM corpus_tokens t JOIN buckets b ON b.token = t.token GROUP BY b.bucket HAVING count(*) >= 2
)
SELECT s.bucket, s.n_tokens, s.tokens, (SELECT count(*) FROM counts c WHERE c.bucket = s.bucket) AS doc_freq FROM shared s
"""

_SCORE_BATCH_BODY = f"""
WITH {model_ctes(scored_sql=_TEST_SCORED)},
scores AS (
  SELECT s.text, CAST(s.label AS INTEGER) AS label, q.margin, 1.0 / (1.0 + exp(-q.margin)) AS spam_probability,
         CAST(q.margin > 0 AS INTEGER) AS prediction
  FROM split s JOIN scored q ON q.id = s.text WHERE s.split = 'test'
)"""

SCORE_BATCH_SQL = _SCORE_BATCH_BODY + " SELECT text, label, margin, spam_probability, prediction FROM scores"

CONFUSION_COUNTS_SQL = _SCORE_BATCH_BODY + """
SELECT label, CAST(prediction AS DOUBLE) AS prediction, count(*) AS count FROM scores GROUP BY label, prediction
"""

CONFUSION_MATRIX_SQL = _SCORE_BATCH_BODY + """
SELECT l.label, count(*) FILTER (WHERE s.prediction = 0) AS predicted_0, count(*) FILTER (WHERE s.prediction = 1) AS predicted_1
FROM (VALUES (0), (1)) AS l(label) LEFT JOIN scores s ON s.label = l.label GROUP BY l.label
"""

_METRICS = """
cells AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn, count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn, count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
  FROM scores
),
by_margin AS (SELECT margin, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM scores GROUP BY margin),
ranked AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM by_margin),
area AS (
  SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc FROM ranked
),
quality AS (
  SELECT n AS test_rows,
         CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
         CASE WHEN n > 0 THEN
           (tn + fp) / n * coalesce(2.0 * tn / nullif(2 * tn + fn + fp, 0), 0)
           + (tp + fn) / n * coalesce(2.0 * tp / nullif(2 * tp + fp + fn, 0), 0) END AS weighted_f1
  FROM cells
)"""

HOLDOUT_METRICS_SQL = _SCORE_BATCH_BODY + "," + _METRICS + " SELECT test_rows, accuracy, weighted_f1, auc FROM quality, area"

TRAIN_AND_EVALUATE_SQL = _SCORE_BATCH_BODY + "," + _METRICS + """
SELECT (SELECT count(*) FROM split) AS corpus_rows, (SELECT count(*) FROM split WHERE split = 'train') AS train_rows,
       test_rows, accuracy, weighted_f1, auc FROM quality, area
"""

PRECISION_RECALL_SQL = _SCORE_BATCH_BODY + "," + _METRICS + """,
per_class AS (
  SELECT 0 AS label, tn AS hit, tn + fn AS predicted, tn + fp AS support FROM cells
  UNION ALL SELECT 1, tp, tp + fp, tp + fn FROM cells
),
ratios AS (SELECT label, hit / nullif(predicted, 0) AS precision, hit / nullif(support, 0) AS recall, support FROM per_class)
SELECT label, precision, recall,
       CASE WHEN precision IS NULL OR recall IS NULL THEN NULL WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1, support
FROM ratios
"""

ROC_CURVE_SQL = _SCORE_BATCH_BODY + """,
by_margin AS (SELECT margin, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM scores GROUP BY margin),
class_totals AS (SELECT sum(pos) AS p, sum(neg) AS n FROM by_margin),
up AS (SELECT margin, sum(pos) OVER (ORDER BY margin DESC) AS tp, sum(neg) OVER (ORDER BY margin DESC) AS fp FROM by_margin)
SELECT margin AS threshold, tp, fp, tp / nullif(p, 0) AS tpr, fp / nullif(n, 0) AS fpr FROM up, class_totals
"""

MODEL_ROUND_TRIP_SQL = SCORE_BATCH_SQL

_FIRST_DELIVERY = """
SELECT message_id, received_at, sender, concat_ws(' ', subject, body) AS text
FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, sender NULLS FIRST, subject NULLS FIRST, body NULLS FIRST) AS rn
      FROM inbound_messages) AS d
WHERE rn = 1
"""

_INBOUND_SCORED = f"SELECT message_id AS id, {CLEAN_TEXT_SQL.format(col='text')} AS text FROM ({_FIRST_DELIVERY}) AS f"


_ARCHIVE_SCORED = f"SELECT file AS id, {CLEAN_TEXT_SQL.format(col='message')} AS text FROM (SELECT DISTINCT file, message FROM mail_archive) AS a"

SCORE_MAIL_ARCHIVE_SQL = f"""
WITH {model_ctes(scored_sql=_ARCHIVE_SCORED)},
per_file AS (SELECT split_part(id, '/', 1) AS mailbox, margin, 1.0 / (1.0 + exp(-margin)) AS p FROM scored)
SELECT mailbox, count(*) AS messages, count(*) FILTER (WHERE margin > 0) AS spam_messages,
       count(*) FILTER (WHERE margin > 0) / count(*) AS spam_share, avg(p) AS mean_probability
FROM per_file GROUP BY mailbox
"""

_ROWS_SCORED = f"""
SELECT DISTINCT {CLEAN_TEXT_SQL.format(col="concat_ws(' ', subject, body)")} AS id,
       {CLEAN_TEXT_SQL.format(col="concat_ws(' ', subject, body)")} AS text
FROM inbound_messages
"""

SCORE_STREAM_SQL = f"""
WITH {model_ctes(scored_sql=_ROWS_SCORED)}
SELECT m.message_id, m.received_at AT TIME ZONE 'UTC' AS received_at, q.margin,
       1.0 / (1.0 + exp(-q.margin)) AS spam_probability, CAST(q.margin > 0 AS INTEGER) AS prediction
FROM inbound_messages m JOIN scored q ON q.id = {CLEAN_TEXT_SQL.format(col="concat_ws(' ', m.subject, m.body)")}
"""

# Every delivery scored, then the earliest kept per id (ties by sender, subject, margin).
_EARLIEST_SCORES = f"""
SELECT message_id, received_at, sender, margin, spam_probability, prediction
FROM (
  SELECT m.message_id, m.received_at, m.sender, q.margin, 1.0 / (1.0 + exp(-q.margin)) AS spam_probability,
         CAST(q.margin > 0 AS INTEGER) AS prediction,
         row_number() OVER (PARTITION BY m.message_id
                            ORDER BY m.received_at, m.sender NULLS FIRST, m.subject NULLS FIRST, q.margin) AS rn
  FROM inbound_messages m JOIN scored q ON q.id = {CLEAN_TEXT_SQL.format(col="concat_ws(' ', m.subject, m.body)")}
) AS e WHERE rn = 1
"""

_INBOUND_SCORES = f"""
WITH {model_ctes(scored_sql=_ROWS_SCORED)},
inbound_scores AS ({_EARLIEST_SCORES}),
feedback AS ({APPLY_USER_REPORTS_SQL})"""

SCORE_INBOUND_BATCH_SQL = _INBOUND_SCORES + """
SELECT message_id, received_at AT TIME ZONE 'UTC' AS received_at, margin, spam_probability, prediction FROM inbound_scores
"""

SPAM_RATE_BY_SENDER_DOMAIN_SQL = _INBOUND_SCORES + f""",
domains AS (
  SELECT s.message_id, s.prediction, lower({STRIP_SQL.format(col="regexp_extract(s.sender, '@([^@]*)$', 1)")}) AS domain
  FROM inbound_scores s WHERE s.sender LIKE '%@%'
)
SELECT d.domain, count(*) AS messages, count(*) FILTER (WHERE d.prediction = 1) AS predicted_spam,
       count(*) FILTER (WHERE f.label = 1) AS reported_spam, count(*) FILTER (WHERE d.prediction = 1) / count(*) AS spam_share
FROM domains d LEFT JOIN feedback f ON f.message_id = d.message_id GROUP BY d.domain
"""

METRICS_OVER_TIME_SQL = _INBOUND_SCORES + """
SELECT CAST(date_trunc('week', s.received_at AT TIME ZONE 'UTC') AS DATE) AS week_start, count(*) AS messages,
       count(*) FILTER (WHERE s.prediction = f.label) / count(*) AS accuracy,
       count(*) FILTER (WHERE s.prediction = 1 AND f.label = 1) / nullif(count(*) FILTER (WHERE s.prediction = 1), 0) AS precision,
       count(*) FILTER (WHERE s.prediction = 1 AND f.label = 1) / nullif(count(*) FILTER (WHERE f.label = 1), 0) AS recall
FROM feedback f JOIN inbound_scores s ON s.message_id = f.message_id GROUP BY 1
"""

_CONTRIBUTIONS = f"""
SELECT sample_id, batch, review_state, contributor, {CLEAN_TEXT_SQL.format(col="text")} AS text,
       CASE lower({STRIP_SQL.format(col="label")})
         WHEN 'spam' THEN 1 WHEN '1' THEN 1 WHEN 'phish' THEN 1 WHEN 'ham' THEN 0 WHEN '0' THEN 0 WHEN 'not spam' THEN 0
       END AS stated
FROM contributed_samples
"""

_USABLE_CONTRIBUTIONS = f"SELECT * FROM ({_CONTRIBUTIONS}) AS c WHERE stated IS NOT NULL AND length(text) > 10"
_CONTRIBUTIONS_SCORED = f"SELECT sample_id AS id, text FROM ({_USABLE_CONTRIBUTIONS}) AS u"

_CONTRIBUTION_SCORES = f"""
WITH {model_ctes(scored_sql=_CONTRIBUTIONS_SCORED)},
judged AS (
  SELECT u.*, CAST(q.margin > 0 AS INTEGER) AS prediction, 1.0 / (1.0 + exp(-q.margin)) AS spam_probability
  FROM ({_USABLE_CONTRIBUTIONS}) AS u JOIN scored q ON q.id = u.sample_id
)"""

FLAG_SUSPECT_CONTRIBUTIONS_SQL = _CONTRIBUTION_SCORES + """
SELECT sample_id, batch, review_state, CAST(stated AS INTEGER) AS stated_label, prediction, spam_probability
FROM judged WHERE stated <> prediction
"""

CONTRIBUTOR_AGREEMENT_SQL = _CONTRIBUTION_SCORES + """
SELECT contributor, count(*) AS samples, count(DISTINCT batch) AS batches,
       count(*) FILTER (WHERE stated = prediction) AS agreeing, count(*) FILTER (WHERE stated = prediction) / count(*) AS agreement
FROM judged GROUP BY contributor
"""

EMERGING_SPAM_TERMS_SQL = f"""
WITH feedback AS ({APPLY_USER_REPORTS_SQL}),
first_arrival AS (SELECT message_id, min(received_at) AS received_at FROM inbound_messages GROUP BY message_id),
latest AS (SELECT max(received_at) AS t FROM inbound_messages),
current_rows AS (
  SELECT {filtered_tokens_sql(CLEAN_TEXT_SQL.format(col="f.text"))} AS tokens
  FROM feedback f JOIN first_arrival a ON a.message_id = f.message_id
  WHERE f.label = 1 AND a.received_at >= (SELECT t FROM latest) - INTERVAL 28 DAYS
),
baseline_rows AS (SELECT {filtered_tokens_sql('text')} AS tokens FROM ({CORPUS_SQL}) AS c WHERE label = 1),
df_c AS (SELECT token, count(*) AS current_df FROM (SELECT unnest(list_distinct(tokens)) AS token FROM current_rows) GROUP BY token),
df_b AS (SELECT token, count(*) AS baseline_df FROM (SELECT unnest(list_distinct(tokens)) AS token FROM baseline_rows) GROUP BY token),
scored AS (
  SELECT c.token, c.current_df, coalesce(b.baseline_df, 0) AS baseline_df,
         ln((c.current_df + 1.0) / ((SELECT count(*) FROM current_rows) + 2.0))
         - ln((coalesce(b.baseline_df, 0) + 1.0) / ((SELECT count(*) FROM baseline_rows) + 2.0)) AS score
  FROM df_c c LEFT JOIN df_b b ON b.token = c.token
),
ranked AS (SELECT *, row_number() OVER (ORDER BY score DESC, token ASC) AS rank FROM scored)
SELECT CAST(rank AS INTEGER) AS rank, token, current_df, baseline_df, score FROM ranked WHERE rank <= 20
"""

_MONTH_SCORED = f"""
SELECT message_id AS id, CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS month,
       {CLEAN_TEXT_SQL.format(col="text")} AS text
FROM ({_FIRST_DELIVERY}) AS f
"""

FEATURE_DRIFT_SQL = f"""
WITH {model_ctes(scored_sql=_MONTH_SCORED)},
months AS (SELECT month, count(*) AS messages FROM ({_MONTH_SCORED}) AS m GROUP BY month),
month_counts AS (
  SELECT m.month, c.bucket, sum(c.tf) AS c FROM scored_counts c JOIN ({_MONTH_SCORED}) AS m ON m.id = c.id GROUP BY m.month, c.bucket
),
month_totals AS (SELECT m.month, coalesce(sum(c.c), 0) AS total FROM months m LEFT JOIN month_counts c ON c.month = m.month GROUP BY m.month),
base AS (SELECT bucket, sum(tf) AS b FROM counts GROUP BY bucket),
base_total AS (SELECT sum(b) AS total FROM base),
month_grid AS (SELECT m.month, a.bucket FROM months m CROSS JOIN all_buckets a),
shares AS (
  SELECT g.month,
         (coalesce(c.c, 0) + 1.0) / (t.total + {NUM_BUCKETS}) AS p,
         (coalesce(b.b, 0) + 1.0) / ((SELECT total FROM base_total) + {NUM_BUCKETS}) AS q
  FROM month_grid g JOIN month_totals t ON t.month = g.month
  LEFT JOIN month_counts c ON c.month = g.month AND c.bucket = g.bucket
  LEFT JOIN base b ON b.bucket = g.bucket
)
SELECT s.month, m.messages, sum((p - q) * ln(p / q)) AS psi
FROM shares s JOIN months m ON m.month = s.month GROUP BY s.month, m.messages
"""

_WEEK_US = 7 * 86_400_000_000

SENDER_REPUTATION_SQL = f"""
WITH feedback AS ({APPLY_USER_REPORTS_SQL}),
first AS (
  SELECT message_id, received_at, sender
  FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, sender NULLS FIRST) AS rn FROM inbound_messages) AS x
  WHERE rn = 1
),
d AS (
  SELECT message_id, received_at, lower({STRIP_SQL.format(col="regexp_extract(sender, '@([^@]*)$', 1)")}) AS domain
  FROM first WHERE sender LIKE '%@%'
),
w AS (SELECT d.*, epoch_us(received_at) // {_WEEK_US} - i AS k FROM d, (SELECT unnest(range(4)) AS i) AS steps)
SELECT make_timestamp(k * {_WEEK_US}) AS window_start, make_timestamp(k * {_WEEK_US} + {4 * _WEEK_US}) AS window_end,
       domain, count(*) AS messages, count(f.label) AS reported, count(*) FILTER (WHERE f.label = 1) AS reported_spam,
       (count(*) FILTER (WHERE f.label = 1) + 1.0) / (count(f.label) + 2.0) AS spam_rate
FROM w LEFT JOIN feedback f ON f.message_id = w.message_id GROUP BY k, domain
"""


def _split_of(corpus_sql: str) -> str:
    return f"""
SELECT text, label,
       CASE WHEN CAST(('0x' || substr(md5('42:' || text), 1, 8)) AS UBIGINT) % 100 < 80 THEN 'train' ELSE 'test' END AS split
FROM ({corpus_sql}) AS c
"""


def _evaluation_sql(corpus_sql: str, leading: str = "") -> str:
    body = f"""
WITH {model_ctes(corpus_sql, _split_of(corpus_sql), _TEST_SCORED)},
scores AS (
  SELECT s.text, s.label, q.margin, CAST(q.margin > 0 AS INTEGER) AS prediction
  FROM split s JOIN scored q ON q.id = s.text WHERE s.split = 'test'
),{_METRICS}
SELECT {leading}(SELECT count(*) FROM split) AS corpus_rows, (SELECT count(*) FROM split WHERE split = 'train') AS train_rows,
       test_rows, accuracy, weighted_f1, auc FROM quality, area
"""
    return body


_MERGED_CORPUS = f"SELECT text, label FROM ({INGEST_CONTRIBUTIONS_SQL}) AS merged"

RETRAIN_VERSIONED_SQL = _evaluation_sql(_MERGED_CORPUS, "'v2' AS version, ")

_FEEDBACK_ROWS = f"""
SELECT {CLEAN_TEXT_SQL.format(col="text")} AS text, label FROM ({APPLY_USER_REPORTS_SQL}) AS f
"""

_COMBINED_CORPUS = f"""
SELECT text, CAST(max(label) AS INTEGER) AS label FROM (
  SELECT text, label FROM ({CORPUS_SQL}) AS c
  UNION ALL SELECT text, label FROM ({_FEEDBACK_ROWS}) AS f WHERE length(text) > 10
) AS u GROUP BY text
"""

_NEW_FEEDBACK_TEXTS = f"""
SELECT count(DISTINCT f.text) FROM ({_FEEDBACK_ROWS}) AS f
WHERE length(f.text) > 10 AND f.text NOT IN (SELECT text FROM ({CORPUS_SQL}) AS c)
"""

RETRAIN_WITH_FEEDBACK_SQL = _evaluation_sql(_COMBINED_CORPUS, f"({_NEW_FEEDBACK_TEXTS}) AS feedback_rows, ")


_WHITE = r"[ \t\n\x0B\f\r]"

# Raw text split like Java's String.split on one white-space character: empty pieces before or
# between separators stay, trailing empty pieces are dropped, and an empty text is one empty piece.
_RAW_SCORED = f"""
SELECT id, id AS text,
       list_filter(
         CASE WHEN id = '' THEN [''] ELSE list_slice(parts, 1, coalesce(list_max(list_transform(
              range(1, len(parts) + 1), lambda i: CASE WHEN parts[i] <> '' THEN i END)), 0)) END,
         lambda x: NOT list_contains({_STOP}, x)) AS tokens
FROM (SELECT DISTINCT body AS id, regexp_split_to_array(lower(body), '{_WHITE}') AS parts FROM inbound_messages) AS b
"""

SCORE_RAW_TEXT_LEGACY_SQL = f"""
WITH {model_ctes(scored_sql=_RAW_SCORED, scored_tokens="tokens")}
SELECT m.message_id, q.margin, CAST(q.margin > 0 AS INTEGER) AS prediction
FROM inbound_messages m JOIN scored q ON q.id = m.body
"""


def _samples_scored(messages) -> str:
    rows = ", ".join(
        "(" + str(i) + ", " + ("NULL" if m is None else "'" + m.replace("'", "''") + "'") + ")" for i, m in enumerate(messages)
    )
    return f"""
SELECT i AS id, raw, {CLEAN_TEXT_SQL.format(col="coalesce(raw, '')")} AS text FROM (VALUES {rows}) AS v(i, raw)
"""


def score_samples_sql(messages) -> str:
    """Scores of given raw messages with the standard model; one row per message."""
    return f"""
WITH {model_ctes(scored_sql=_samples_scored(messages))}
SELECT v.raw AS text, q.margin, 1.0 / (1.0 + exp(-q.margin)) AS spam_probability,
       CASE WHEN q.margin > 0 THEN 1.0 ELSE 0.0 END AS prediction
FROM ({_samples_scored(messages)}) AS v JOIN scored q ON q.id = v.id
"""


PREDICTION_PREVIEW_SQL = f"""
WITH {model_ctes(scored_sql=_INBOUND_SCORED)}
SELECT substr(f.text, 1, 50) AS text, CAST(q.margin > 0 AS INTEGER) AS prediction
FROM ({_FIRST_DELIVERY}) AS f JOIN scored q ON q.id = f.message_id
ORDER BY f.message_id LIMIT 20
"""

STREAM_SPAM_RATE_WINDOWS_SQL = f"""
WITH {model_ctes(scored_sql=_INBOUND_SCORED)}
SELECT date_trunc('hour', f.received_at AT TIME ZONE 'UTC') AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE q.margin > 0) AS predicted_spam, avg(1.0 / (1.0 + exp(-q.margin))) AS mean_probability
FROM ({_FIRST_DELIVERY}) AS f JOIN scored q ON q.id = f.message_id GROUP BY 1
"""


# Week-by-week retraining, stated directly: for every week, its own training set and model.
WEEKLY_RETRAIN_BACKTEST_SQL = f"""
WITH r AS (SELECT DISTINCT ON (report_id) report_id, message_id, reported_at, verdict FROM user_reports),
usable AS (
  SELECT r.report_id, r.message_id, r.reported_at,
         CASE replace(lower({STRIP_SQL.format(col='r.verdict')}), ' ', '_')
           WHEN 'spam' THEN 1 WHEN 'phishing' THEN 1 WHEN 'not_spam' THEN 0 WHEN 'ham' THEN 0 END AS label,
         CAST(date_trunc('week', r.reported_at AT TIME ZONE 'UTC') AS DATE) AS week
  FROM r WHERE r.message_id IN (SELECT message_id FROM inbound_messages)
),
known AS (SELECT * FROM usable WHERE label IS NOT NULL),
message_text AS (
  SELECT message_id, {CLEAN_TEXT_SQL.format(col="concat_ws(' ', subject, body)")} AS text
  FROM (SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY received_at, sender NULLS FIRST, subject NULLS FIRST, body NULLS FIRST) AS rn
        FROM inbound_messages) AS x WHERE rn = 1
),
first_week AS (SELECT message_id, min(week) AS week FROM known GROUP BY message_id),
weeks AS (SELECT DISTINCT week FROM first_week),
feedback AS (
  SELECT w.week, k.message_id, arg_max(k.label, (k.reported_at, k.report_id)) AS label
  FROM weeks w JOIN known k ON k.reported_at < CAST(w.week AS TIMESTAMP) AT TIME ZONE 'UTC'
  GROUP BY w.week, k.message_id
),
train AS (
  SELECT week, text, max(label) AS label FROM (
    SELECT w.week, c.text, c.label FROM weeks w CROSS JOIN ({CORPUS_SQL}) AS c
    UNION ALL
    SELECT f.week, t.text, f.label FROM feedback f JOIN message_text t ON t.message_id = f.message_id WHERE length(t.text) > 10
  ) AS u GROUP BY week, text
),
tests AS (
  SELECT fw.week, k.message_id, arg_max(k.label, (k.reported_at, k.report_id)) AS label
  FROM first_week fw JOIN known k ON k.message_id = fw.message_id AND k.week = fw.week
  GROUP BY fw.week, k.message_id
),
test_texts AS (SELECT t.week, t.message_id, t.label, m.text FROM tests t JOIN message_text m ON m.message_id = t.message_id),
all_tokens AS (
  SELECT unnest({filtered_tokens_sql('text')}) AS token FROM train
  UNION ALL SELECT unnest({filtered_tokens_sql('text')}) AS token FROM test_texts
),
{bucket_ctes('all_tokens')},
text_counts AS (
  SELECT s.text, b.bucket, CAST(count(*) AS DOUBLE) AS tf
  FROM (SELECT DISTINCT text FROM train) AS d, LATERAL (SELECT d.text, unnest({filtered_tokens_sql('d.text')}) AS token) AS s
  JOIN buckets b ON b.token = s.token GROUP BY s.text, b.bucket
),
sizes AS (
  SELECT week, count(*) AS n, count(*) FILTER (WHERE label = 0) AS n0, count(*) FILTER (WHERE label = 1) AS n1 FROM train GROUP BY week
),
all_buckets AS (SELECT CAST(range AS INTEGER) AS bucket FROM range({NUM_BUCKETS})),
doc_freq AS (SELECT t.week, c.bucket, count(*) AS df FROM train t JOIN text_counts c ON c.text = t.text GROUP BY t.week, c.bucket),
idf AS (
  SELECT s.week, a.bucket, ln((s.n + 1.0) / (coalesce(d.df, 0) + 1.0)) AS idf
  FROM sizes s CROSS JOIN all_buckets a LEFT JOIN doc_freq d ON d.week = s.week AND d.bucket = a.bucket
),
class_sums AS (
  SELECT t.week, t.label, c.bucket, sum(c.tf * i.idf) AS s
  FROM train t JOIN text_counts c ON c.text = t.text JOIN idf i ON i.week = t.week AND i.bucket = c.bucket
  GROUP BY t.week, t.label, c.bucket
),
totals AS (SELECT week, label, sum(s) AS total FROM class_sums GROUP BY week, label),
weights AS (
  SELECT i.week, i.bucket,
         i.idf * (ln((coalesce(s1.s, 0) + 1.0) / (t1.total + {NUM_BUCKETS})) - ln((coalesce(s0.s, 0) + 1.0) / (t0.total + {NUM_BUCKETS}))) AS w
  FROM idf i
  JOIN totals t0 ON t0.week = i.week AND t0.label = 0
  JOIN totals t1 ON t1.week = i.week AND t1.label = 1
  LEFT JOIN class_sums s0 ON s0.week = i.week AND s0.bucket = i.bucket AND s0.label = 0
  LEFT JOIN class_sums s1 ON s1.week = i.week AND s1.bucket = i.bucket AND s1.label = 1
),
priors AS (SELECT week, ln((n1 + 1.0) / (n + 2.0)) - ln((n0 + 1.0) / (n + 2.0)) AS gap FROM sizes),
test_counts AS (
  SELECT s.week, s.message_id, b.bucket, count(*) AS tf
  FROM (SELECT week, message_id, unnest({filtered_tokens_sql('text')}) AS token FROM test_texts) AS s
  JOIN buckets b ON b.token = s.token GROUP BY s.week, s.message_id, b.bucket
),
scores AS (
  SELECT t.week, t.message_id, t.label, p.gap + coalesce(sum(c.tf * w.w), 0) AS margin
  FROM test_texts t JOIN priors p ON p.week = t.week
  LEFT JOIN test_counts c ON c.week = t.week AND c.message_id = t.message_id
  LEFT JOIN weights w ON w.week = c.week AND w.bucket = c.bucket
  GROUP BY t.week, t.message_id, t.label, p.gap
),
by_margin AS (
  SELECT week, margin, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM scores GROUP BY week, margin
),
ranked AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY week ORDER BY margin ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
  FROM by_margin
),
area AS (
  SELECT week, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM ranked GROUP BY week
)
SELECT s.week AS week_start, z.n AS train_rows, count(*) AS test_rows,
       count(*) FILTER (WHERE CAST(s.margin > 0 AS INTEGER) = s.label) / count(*) AS accuracy, any_value(a.auc) AS auc
FROM scores s JOIN sizes z ON z.week = s.week JOIN area a ON a.week = s.week GROUP BY s.week, z.n
"""

"""Text jobs: masking, reopened context, tokens, bigrams, sentiment, scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from servicelens.operators import text as TX
from servicelens.plans.sqlparts import CAT, HOURS, SLA, TICKETS
from servicelens.sources.tables import read_table, tickets


def word_lists(spark: SparkSession, table_dir: str) -> TX.WordLists:
    return TX.WordLists(read_table(spark, table_dir, "stop_words"), read_table(spark, table_dir, "lemma_exceptions"))


def lexicon(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "sentiment_lexicon")


def mask_sensitive_text(spark: SparkSession, table_dir: str) -> DataFrame:
    return TX.mask_sensitive_text(tickets(spark, table_dir))


def reopened_subset(spark: SparkSession, table_dir: str) -> DataFrame:
    return TX.reopened_subset(tickets(spark, table_dir))


def clean_tokens(spark: SparkSession, table_dir: str) -> DataFrame:
    return TX.clean_tokens(tickets(spark, table_dir), word_lists(spark, table_dir))


def bigram_counts(spark: SparkSession, table_dir: str, top: int = 200) -> DataFrame:
    return TX.bigram_counts(tickets(spark, table_dir), word_lists(spark, table_dir), top)


def sentiment_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    return TX.sentiment_scores(tickets(spark, table_dir), lexicon(spark, table_dir))


def sentiment_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    return TX.sentiment_summary(tickets(spark, table_dir), lexicon(spark, table_dir))


def category_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    return TX.category_scorecard(tickets(spark, table_dir), lexicon(spark, table_dir))


# ------------------------------------------------------------------ equivalent SQL

# Unicode white space for RE2 (Java's (?U)\s).
_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _mask_sql(x: str) -> str:
    """The five masking rules in DuckDB; RE2 has no Unicode \\b, so boundaries are explicit classes."""
    out = x
    out = f"regexp_replace({out}, '(^|[^\\p{{L}}\\p{{N}}_])\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}\\.\\d{{1,3}}($|[^\\p{{L}}\\p{{N}}_])', '\\1XXX.XXX.XXX.XXX\\2', 'g')"
    out = f"regexp_replace({out}, '[\\p{{L}}\\p{{N}}_.-]+@[\\p{{L}}\\p{{N}}_.-]+', 'user@domain.com', 'g')"
    out = f"regexp_replace({out}, 'INC\\d+', 'INCXXXXX', 'g')"
    out = f"regexp_replace({out}, 'RITM\\d+', 'RITMXXXXX', 'g')"
    out = f"regexp_replace({out}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}', '2025-XX-XX XX:XX:XX', 'g')"
    return out


MASK_SENSITIVE_TEXT_SQL = f"""
WITH {TICKETS}
SELECT number, {_mask_sql('work_notes')} AS work_notes, {_mask_sql('comments_and_work_notes')} AS comments_and_work_notes FROM t
"""


def _ts(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')"


REOPENED_SUBSET_SQL = f"""
WITH {TICKETS}
SELECT number, {_mask_sql('short_description')} AS short_description, {_mask_sql(_ts('created'))} AS created,
  {_mask_sql('additional_comments')} AS additional_comments, {_mask_sql('work_notes')} AS work_notes,
  {_mask_sql('channel')} AS channel, {_mask_sql(_ts('closed'))} AS closed,
  {_mask_sql('comments_and_work_notes')} AS comments_and_work_notes,
  {_mask_sql('configuration_item')} AS configuration_item, {_mask_sql(_ts('last_reopened_at'))} AS last_reopened_at,
  {_mask_sql(_ts('opened'))} AS opened, {_mask_sql(_ts('resolved'))} AS resolved
FROM t WHERE last_reopened_at IS NOT NULL
"""

_LEMMA = """coalesce(le.lemma, CASE
    WHEN length(w) > 4 AND suffix(w, 'ies') THEN w[1:length(w) - 3] || 'y'
    WHEN suffix(w, 'sses') OR suffix(w, 'xes') OR suffix(w, 'ches') OR suffix(w, 'shes') THEN w[1:length(w) - 2]
    WHEN suffix(w, 's') AND NOT (suffix(w, 'ss') OR suffix(w, 'us') OR suffix(w, 'is')) THEN w[1:length(w) - 1]
    ELSE w END)"""

CLEAN_TOKENS_SQL = f"""
WITH {TICKETS},
x AS (SELECT number, regexp_split_to_array(lower(concat_ws(' ', short_description, additional_comments, work_notes,
        comments_and_work_notes, description)), '{_WS}') AS arr FROM t),
u AS (SELECT number, unnest(arr) AS w, unnest(generate_series(1, len(arr))) AS i FROM x),
k AS (SELECT u.number, u.i, {_LEMMA} AS tok FROM u LEFT JOIN lemma_exceptions le ON le.word = u.w
      WHERE length(u.w) >= 3 AND u.w NOT IN (SELECT word FROM stop_words WHERE list_name = 'general')),
g AS (SELECT number, list(tok ORDER BY i) AS tokens FROM k GROUP BY 1)
SELECT x.number, coalesce(g.tokens, []::VARCHAR[]) AS tokens FROM x LEFT JOIN g USING (number)
"""

BIGRAM_COUNTS_SQL = f"""
WITH {TICKETS},
x AS (SELECT number, {CAT} AS category,
        regexp_split_to_array(trim(regexp_replace(lower(short_description), '[^a-z]', ' ', 'g')), '\\s+') AS arr
      FROM t WHERE category IS NOT NULL AND short_description IS NOT NULL),
u AS (SELECT number, category, unnest(arr) AS w, unnest(generate_series(1, len(arr))) AS i FROM x),
k AS (SELECT u.number, u.category, u.i, {_LEMMA} AS tok FROM u LEFT JOIN lemma_exceptions le ON le.word = u.w
      WHERE length(u.w) >= 3 AND u.w NOT IN (SELECT word FROM stop_words WHERE list_name = 'general')),
k2 AS (SELECT number, category, tok, row_number() OVER (PARTITION BY number ORDER BY i) AS j FROM k
       WHERE tok NOT IN (SELECT word FROM stop_words WHERE list_name = 'bigram')),
p AS (SELECT a.category, a.tok || ' ' || b.tok AS bigram FROM k2 a JOIN k2 b ON a.number = b.number AND b.j = a.j + 1),
c AS (SELECT category, bigram, count(*) AS n FROM p GROUP BY 1, 2)
SELECT category, bigram, n::BIGINT AS n FROM c
QUALIFY row_number() OVER (PARTITION BY category ORDER BY n DESC, bigram COLLATE "C") <= 200
"""

_SENT = f"""lex0 AS (SELECT lower(word) AS w, kind, polarity, subjectivity, multiplier,
                   row_number() OVER (PARTITION BY lower(word) ORDER BY (word = lower(word)) DESC, word) AS r
            FROM sentiment_lexicon),
lex AS (SELECT * FROM lex0 WHERE r = 1),
x AS (SELECT number, {CAT} AS category, is_critical, made_sla, last_reopened_at, {HOURS} AS hours,
        regexp_extract_all(lower(concat_ws(' ', short_description, additional_comments, work_notes,
          comments_and_work_notes, description)), '[\\p{{L}}'']+') AS ws FROM t),
u AS (SELECT number, unnest(ws) AS w, unnest(generate_series(1, len(ws))) AS i FROM x),
h AS (SELECT u.number, u.i, lp.polarity AS pol, lp.subjectivity AS sub FROM u JOIN lex lp ON lp.w = u.w AND lp.kind = 'polarity'),
h1 AS (SELECT h.*, p1.w AS w1, p2.w AS w2 FROM h
       LEFT JOIN u p1 ON p1.number = h.number AND p1.i = h.i - 1
       LEFT JOIN u p2 ON p2.number = h.number AND p2.i = h.i - 2),
h2 AS (SELECT h1.*, li.multiplier AS mult, CASE WHEN li.w IS NOT NULL THEN w2 ELSE w1 END AS negw
       FROM h1 LEFT JOIN lex li ON li.kind = 'intensifier' AND li.w = h1.w1),
v AS (SELECT number, pol * coalesce(mult, 100) *
               CASE WHEN (negw IS NOT NULL AND (negw IN (SELECT w FROM lex WHERE kind = 'negation') OR suffix(negw, 'n''t')))
                    THEN -50 ELSE 100 END AS p,
             sub * coalesce(mult, 100) AS s FROM h2),
sc AS (SELECT number, greatest(-1.0, least(1.0, sum(p) / count(*) / 1e6)) AS polarity,
              greatest(0.0, least(1.0, sum(s) / count(*) / 1e4)) AS subjectivity FROM v GROUP BY 1),
scored AS (SELECT x.*, coalesce(sc.polarity, 0.0)::DOUBLE AS polarity, coalesce(sc.subjectivity, 0.0)::DOUBLE AS subjectivity
           FROM x LEFT JOIN sc USING (number))"""

SENTIMENT_SCORES_SQL = f"WITH {TICKETS}, {_SENT} SELECT number, polarity, subjectivity FROM scored"

SENTIMENT_SUMMARY_SQL = f"""
WITH {TICKETS}, {_SENT}
SELECT 'all' AS scope, NULL::VARCHAR AS category, count(*)::BIGINT AS tickets, avg(polarity) AS avg_polarity,
       avg(subjectivity) AS avg_subjectivity, 100.0 * count_if(polarity > 0) / count(*) AS positive_pct,
       100.0 * count_if(polarity < 0) / count(*) AS negative_pct, 100.0 * count_if(polarity = 0) / count(*) AS neutral_pct
FROM scored
UNION ALL
SELECT 'category', category, count(*)::BIGINT, avg(polarity), avg(subjectivity), 100.0 * count_if(polarity > 0) / count(*),
       100.0 * count_if(polarity < 0) / count(*), 100.0 * count_if(polarity = 0) / count(*)
FROM scored WHERE category IS NOT NULL GROUP BY category
"""

CATEGORY_SCORECARD_SQL = f"""
WITH {TICKETS}, {_SENT}
SELECT category, count(*)::BIGINT AS tickets, count_if(coalesce(is_critical, false))::BIGINT AS critical,
       avg(hours)::DOUBLE AS mttr_hours, (100.0 * count_if({SLA}) / count(*))::DOUBLE AS sla_pct,
       (100.0 * count(last_reopened_at) / count(*))::DOUBLE AS reopen_pct, avg(polarity)::DOUBLE AS avg_polarity
FROM scored WHERE category IS NOT NULL GROUP BY category
"""

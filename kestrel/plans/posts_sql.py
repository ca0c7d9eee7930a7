"""DuckDB statements of the post jobs, used as test oracles.  Times are
returned as UTC timestamps without a zone."""

from kestrel.plans.text_sql import SLOT

FIRSTS = """SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS r
  FROM posts WHERE text IS NOT NULL) WHERE r = 1"""

TAGS = """SELECT p.post_id, p.received_at, p.created_at, (t.pos - 1)::INTEGER AS pos, t.tag
  FROM ({posts}) p, LATERAL (SELECT unnest(string_split(p.text, ' ')) AS tag,
                                    generate_subscripts(string_split(p.text, ' '), 1) AS pos) t
  WHERE starts_with(t.tag, '#')"""

HASHTAG_EXTRACTION_SQL = """SELECT post_id, received_at AT TIME ZONE 'UTC' AS received_at,
  created_at AT TIME ZONE 'UTC' AS created_at, pos, tag FROM (""" + TAGS.format(posts="SELECT * FROM posts") + ")"

TOP_HASHTAGS_SQL = """SELECT row_number() OVER (ORDER BY n DESC, tag)::INTEGER AS rank, tag, n FROM (
  SELECT tag, count(*) AS n FROM (""" + TAGS.format(posts=FIRSTS) + """) GROUP BY tag ORDER BY n DESC, tag LIMIT 10)"""

KEYWORD_POST_FILTER_SQL = """SELECT post_id, created_at AT TIME ZONE 'UTC' AS created_at,
  received_at AT TIME ZONE 'UTC' AS received_at, author, text FROM posts
  WHERE text IS NOT NULL AND len(list_filter(string_split(text, ' '),
        lambda p: lower(p) IN ('boufuzi', '#naika'))) > 0"""

# Tag counts per 60 s window sliding by 2 s over {time} of {posts}.
WINDOWS = """SELECT make_timestamp(start) AS window_start, make_timestamp(start + 60000000) AS window_end, tag, count(*) AS n
  FROM (SELECT (epoch_us({time}) // 2000000) * 2000000 - i * 2000000 AS start, tag
        FROM ({tags}), range(0, 30) k(i))
  GROUP BY ALL"""

RANKED = """SELECT window_start, window_end, rank::INTEGER AS rank, tag, n, n_tags::BIGINT AS n_tags FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag) AS rank,
         count(*) OVER (PARTITION BY window_start) AS n_tags FROM ({counts})) WHERE rank <= 10"""

WINDOWED_TAG_COUNTS_SQL = "SELECT window_start, window_end, tag, n FROM (" + WINDOWS.format(
    time="created_at", tags=TAGS.format(posts=FIRSTS)) + ")"

TRENDING_TAGS_SQL = RANKED.format(counts=WINDOWS.format(time="created_at", tags=TAGS.format(posts=FIRSTS)))

ARRIVAL_WINDOW_TAG_COUNTS_SQL = RANKED.format(counts=WINDOWS.format(
    time="received_at", tags=TAGS.format(posts="SELECT * FROM posts")))

KEYWORD_TRENDING_TAGS_SQL = RANKED.format(counts=WINDOWS.format(time="created_at", tags=TAGS.format(
    posts=FIRSTS.replace("WHERE text IS NOT NULL", """WHERE text IS NOT NULL AND len(list_filter(
        string_split(text, ' '), lambda p: lower(p) IN ('boufuzi', '#naika'))) > 0"""))))

POST_FEED_INGEST_SQL = """SELECT post_id, created_at AT TIME ZONE 'UTC' AS created_at,
  received_at AT TIME ZONE 'UTC' AS received_at, author, lang, reply_to, text FROM (""" + FIRSTS + ")"

_POST_TF = ("SELECT post_id, " + SLOT.format(t="tok", n=1048576) + """ AS slot, count(*)::DOUBLE AS tf
  FROM (SELECT post_id, unnest(string_split(regexp_replace(text, ' +$', ''), ' ')) AS tok FROM (
        SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY received_at) AS r FROM posts)
        WHERE r = 1 AND text IS NOT NULL)) GROUP BY ALL""")

POST_TFIDF_FEATURES_SQL = """WITH tf AS (""" + _POST_TF + """),
n AS (SELECT count(DISTINCT post_id) AS docs FROM tf),
idf AS (SELECT slot, ln(((SELECT docs FROM n) + 1) / (count(*) + 1)) AS idf FROM tf GROUP BY slot)
SELECT post_id, slot::INTEGER AS slot, tf, idf, tf * idf AS weight FROM tf JOIN idf USING (slot)"""

# Per 2 s arrival interval: tf of each post row's cleaned words and
# tf * ln((rows + 1) / (rows holding the term + 1)) within the interval.
POST_BATCH_TFIDF_STREAM_SQL = """WITH rows AS (
  SELECT row_number() OVER () AS rid, post_id, received_at, text,
         (epoch_us(received_at) // 2000000) * 2000000 AS b FROM posts),
n AS (SELECT b, count(*) AS n_rows FROM rows GROUP BY b),
stops AS (SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS w FROM stopwords),
toks AS (SELECT r.rid, r.b, r.post_id, r.received_at, lower(t.tok) AS term
  FROM rows r, LATERAL (SELECT unnest(string_split(r.text, ' ')) AS tok) t
  WHERE r.text IS NOT NULL AND regexp_matches(t.tok, '^\\p{L}+$') AND length(t.tok) > 2
    AND lower(t.tok) NOT IN (SELECT w FROM stops)),
tf AS (SELECT rid, b, post_id, received_at, term, count(*) AS tf FROM toks GROUP BY ALL),
df AS (SELECT b, term, count(DISTINCT rid) AS df FROM tf GROUP BY ALL)
SELECT make_timestamp(tf.b) AS batch_start, tf.post_id, tf.received_at AT TIME ZONE 'UTC' AS received_at,
  tf.term, tf.tf, tf.tf * ln((n.n_rows + 1) / (df.df + 1)) AS weight
FROM tf JOIN df USING (b, term) JOIN n USING (b)"""

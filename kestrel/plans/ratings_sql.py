"""DuckDB statements of the rating jobs, used as test oracles."""

CLEAN = """SELECT user_id, item_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, rating DESC) AS r
  FROM ratings
  WHERE rating IS NOT NULL AND ts IS NOT NULL AND rating BETWEEN 0.5 AND 5
    AND rating * 2 = floor(rating * 2) AND item_id IN (SELECT item_id FROM movies)) WHERE r = 1"""

RATINGS_CLEAN_SQL = CLEAN

_TRIMMED = """SELECT submission_id,
  regexp_replace(user_id, '^\\s+|\\s+$', '', 'g') AS u, regexp_replace(movie_id, '^\\s+|\\s+$', '', 'g') AS m,
  regexp_replace(rating, '^\\s+|\\s+$', '', 'g') AS r, regexp_replace(time_stamp, '^\\s+|\\s+$', '', 'g') AS t,
  movie_title FROM rating_feed"""

FEED = """SELECT submission_id, u::BIGINT AS user_id, m::BIGINT AS item_id, r::DOUBLE AS rating,
  CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS ts, movie_title AS title
  FROM (""" + _TRIMMED + """)
  WHERE regexp_full_match(u, '[0-9]+') AND TRY_CAST(u AS BIGINT) IS NOT NULL
    AND regexp_full_match(m, '[0-9]+') AND TRY_CAST(m AS BIGINT) IS NOT NULL
    AND regexp_full_match(r, '[0-9]+(\\.[0-9]*)?|\\.[0-9]+') AND TRY_CAST(r AS DOUBLE) BETWEEN 0 AND 5"""

RATING_FEED_PARSE_SQL = FEED

RATING_SUMMARY_SQL = """SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
  count(DISTINCT item_id) AS n_items FROM ratings"""

SPLIT = "CASE WHEN ts % 10 <= 5 THEN 'train' WHEN ts % 10 <= 7 THEN 'validation' ELSE 'test' END"

RATING_SPLIT_COUNTS_SQL = ("SELECT " + SPLIT + " AS split, count(*) AS n FROM ratings WHERE ts IS NOT NULL "
                           "GROUP BY ALL")

PERSONAL_POSITIVE_RATINGS_SQL = ("SELECT submission_id, user_id, item_id, rating, ts FROM (" + FEED
                                 + ") WHERE rating > 0")

TRAINING_WITH_PERSONAL_RATINGS_SQL = ("SELECT user_id, item_id, rating, 'history' AS source FROM (" + CLEAN
                                      + ") WHERE ts % 10 <= 5 UNION ALL SELECT user_id, item_id, rating, "
                                      "'personal' AS source FROM (" + FEED + ") WHERE rating > 0")

RATED = ("SELECT user_id, item_id FROM ratings UNION SELECT user_id, item_id FROM (" + FEED + ")")

UNRATED_CANDIDATES_SQL = ("SELECT u.user_id, m.item_id FROM (SELECT DISTINCT user_id FROM (" + FEED
                          + ")) u CROSS JOIN (SELECT DISTINCT item_id FROM movies) m "
                          "WHERE (u.user_id, m.item_id) NOT IN (" + RATED + ")")

POPULAR_UNSEEN_TOP_ITEMS_SQL = """WITH likes AS (SELECT item_id, count(DISTINCT user_id) AS score FROM (""" + CLEAN + """)
  WHERE rating >= 4 GROUP BY item_id),
cands AS (""" + UNRATED_CANDIDATES_SQL + """),
scored AS (SELECT c.user_id, c.item_id, coalesce(l.score, 0) AS score FROM cands c LEFT JOIN likes l USING (item_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS rank FROM scored)
SELECT r.user_id, r.rank::INTEGER AS rank, r.item_id, m.title, r.score::BIGINT AS score
FROM ranked r JOIN movies m USING (item_id) WHERE r.rank <= 50"""

RATINGS_UPSERT_SQL = """WITH base AS (""" + CLEAN + """),
upd AS (SELECT user_id, item_id, rating, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, submission_id DESC) AS r
  FROM (""" + FEED + """) WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) AND ts IS NOT NULL
    AND item_id IN (SELECT item_id FROM movies)) WHERE r = 1)
SELECT coalesce(b.user_id, u.user_id) AS user_id, coalesce(b.item_id, u.item_id) AS item_id,
  CASE WHEN u.ts IS NOT NULL AND (b.ts IS NULL OR u.ts >= b.ts) THEN u.rating ELSE b.rating END AS rating,
  CASE WHEN u.ts IS NOT NULL AND (b.ts IS NULL OR u.ts >= b.ts) THEN u.ts ELSE b.ts END AS ts,
  CASE WHEN u.ts IS NOT NULL AND (b.ts IS NULL OR u.ts >= b.ts) THEN 'update' ELSE 'base' END AS source
FROM base b FULL OUTER JOIN upd u ON b.user_id = u.user_id AND b.item_id = u.item_id"""

_SPLIT_CLEAN = "SELECT *, " + SPLIT + " AS split FROM (" + CLEAN + ")"

RATING_ERROR_ITEM_MEAN_SQL = """WITH c AS (""" + _SPLIT_CLEAN + """),
means AS (SELECT item_id, avg(rating) AS prediction FROM c WHERE split = 'train' GROUP BY item_id),
test AS (SELECT * FROM c WHERE split = 'test'),
scored AS (SELECT t.rating, m.prediction FROM test t JOIN means m USING (item_id))
SELECT avg((rating - prediction) ^ 2) AS mse, sqrt(avg((rating - prediction) ^ 2)) AS rmse,
  count(*) AS n_scored, (SELECT count(*) FROM test) AS n_total FROM scored"""

STAR_ROWS = """SELECT c.rating, floor(c.rating + 0.5)::INTEGER AS label,
  floor(m.s / m.n + 0.5)::INTEGER AS prediction, m.s / m.n AS score
  FROM (""" + CLEAN + """) c JOIN (SELECT item_id, sum(rating) AS s, count(*) AS n FROM (""" + CLEAN + """)
  GROUP BY item_id) m USING (item_id)"""

RATING_CLASS_CONFUSION_SQL = """SELECT l.label::INTEGER AS label, p.prediction::INTEGER AS prediction,
  (SELECT count(*) FROM (""" + STAR_ROWS + """) s WHERE s.label = l.label AND s.prediction = p.prediction) AS n
  FROM range(1, 6) l(label) CROSS JOIN range(1, 6) p(prediction)"""

RATING_CLASS_ACCURACY_SQL = ("SELECT avg((label = prediction)::INTEGER)::DOUBLE AS accuracy, count(*) AS n FROM ("
                             + STAR_ROWS + ")")

RATING_CLASS_RATES_SQL = """WITH s AS (""" + STAR_ROWS + """)
SELECT c.label::INTEGER AS label,
  CASE WHEN count(*) FILTER (WHERE s.label = c.label) > 0 THEN
    (count(*) FILTER (WHERE s.label = c.label AND s.prediction = c.label))::DOUBLE
    / count(*) FILTER (WHERE s.label = c.label) END AS tpr,
  CASE WHEN count(*) FILTER (WHERE s.label <> c.label) > 0 THEN
    (count(*) FILTER (WHERE s.label <> c.label AND s.prediction = c.label))::DOUBLE
    / count(*) FILTER (WHERE s.label <> c.label) END AS fpr
FROM range(1, 6) c(label) CROSS JOIN s GROUP BY c.label"""

_PER_SCORE = """SELECT score, sum((rating >= 4)::INTEGER) AS pos, sum((rating < 4)::INTEGER) AS neg
  FROM (""" + STAR_ROWS + ") GROUP BY score"

LIKE_ROC_AUC_SQL = """WITH p AS (""" + _PER_SCORE + """),
c AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS below FROM p)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END
  AS auc, coalesce(sum(pos), 0)::BIGINT AS n_pos, coalesce(sum(neg), 0)::BIGINT AS n_neg FROM c"""

LIKE_PR_AUC_SQL = """WITH p AS (""" + _PER_SCORE + """),
c AS (SELECT score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER () AS total
      FROM p WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pts AS (SELECT score, tp / total AS recall, tp / (tp + fp) AS precision, total FROM c),
seq AS (SELECT *, coalesce(lag(recall) OVER (ORDER BY score DESC), 0) AS r0,
               coalesce(lag(precision) OVER (ORDER BY score DESC), first(precision) OVER (ORDER BY score DESC)) AS p0
        FROM pts)
SELECT CASE WHEN max(total) > 0 THEN sum((recall - r0) * (precision + p0) / 2) END AS auc FROM seq"""

SIMILAR_MOVIES_SQL = """WITH likes AS (SELECT user_id, item_id FROM (""" + CLEAN + """) WHERE rating >= 4),
fans AS (SELECT item_id, count(*) AS n FROM likes GROUP BY item_id),
common AS (SELECT a.item_id, b.item_id AS similar_id, count(*) AS n
  FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
scored AS (SELECT c.item_id, c.similar_id, c.n / (x.n + y.n - c.n) AS similarity
  FROM common c JOIN fans x ON x.item_id = c.item_id JOIN fans y ON y.item_id = c.similar_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, similar_id)::INTEGER AS rank FROM scored),
titles AS (SELECT item_id, min(title) AS title FROM movies GROUP BY item_id)
SELECT r.item_id, rank, similar_id, title, similarity
FROM ranked r JOIN titles t ON t.item_id = r.similar_id WHERE rank <= 50"""

POPULAR_HIT_RATE_SQL = """WITH rows AS (""" + _SPLIT_CLEAN + """),
personal AS (SELECT user_id, item_id FROM (""" + PERSONAL_POSITIVE_RATINGS_SQL + """)),
seen AS (SELECT user_id, item_id FROM rows WHERE split <> 'test' UNION SELECT * FROM personal),
trained AS (SELECT user_id FROM rows WHERE split = 'train' UNION SELECT user_id FROM personal),
targets AS (SELECT user_id, item_id FROM rows WHERE split = 'test' AND rating >= 4 AND user_id IN (FROM trained)
  AND (user_id, item_id) NOT IN (SELECT (user_id, item_id) FROM seen)),
likes AS (SELECT item_id, count(*) AS n FROM rows WHERE split = 'train' AND rating >= 4 GROUP BY item_id),
catalogue AS (SELECT item_id, coalesce(n, 0) AS n FROM (SELECT DISTINCT item_id FROM movies) LEFT JOIN likes USING (item_id)),
lists AS (SELECT user_id, item_id FROM (SELECT DISTINCT user_id FROM targets) u CROSS JOIN catalogue c
  ANTI JOIN seen USING (user_id, item_id)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, item_id) <= 50),
hits AS (SELECT count(*) AS n FROM targets JOIN lists USING (user_id, item_id))
SELECT 'popular' AS method, count(DISTINCT user_id) AS n_users, count(*) AS n_targets, any_value(hits.n) AS n_hits,
  any_value(hits.n) / count(*) AS hit_rate FROM targets CROSS JOIN hits"""

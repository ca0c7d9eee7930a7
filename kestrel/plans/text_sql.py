"""DuckDB statements of the corpus and review jobs, used as test oracles.

Each constant is one SELECT over the tables registered as views under their
names.  They restate the jobs' definitions independently of the Spark code.
"""

# Java String.hashCode of {t} over UTF-16 units, as a signed 32-bit value.
JAVA_HASH = """(CASE WHEN {t} = '' THEN 0 ELSE (SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END
  FROM (SELECT list_reduce(list_transform(string_split({t}, ''), lambda c: unicode(c)),
        lambda h, cp: CASE WHEN cp < 65536 THEN (h * 31 + cp) % 4294967296
                      ELSE ((h * 31 + (55296 + ((cp - 65536) >> 10))) % 4294967296 * 31
                            + (56320 + ((cp - 65536) & 1023))) % 4294967296 END, 0::BIGINT) AS h)) END)"""

# Non-negative slot of {t} among {n} slots.
SLOT = "(((" + JAVA_HASH + ") % {n}) + {n}) % {n}"

STOPS = """SELECT DISTINCT lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) AS w FROM stopwords
           WHERE lower(regexp_replace(word, '^\\s+|\\s+$', '', 'g')) <> ''"""

LEMMAS = "SELECT form, min(lemma) AS lemma FROM lemmas GROUP BY form"

# Cleaned, lemmatised word tokens of documents (path, text) in {docs}: path, pos, tok.
TOKENS = """SELECT d.path, t.pos, coalesce(l.lemma, lower(t.tok)) AS tok
  FROM ({docs}) d,
       LATERAL (SELECT unnest(string_split(d.text, ' ')) AS tok,
                       generate_subscripts(string_split(d.text, ' '), 1) AS pos) t
  LEFT JOIN (""" + LEMMAS + """) l ON l.form = lower(t.tok)
  WHERE regexp_matches(t.tok, '^\\p{{L}}+$') AND length(t.tok) > 2
    AND lower(t.tok) NOT IN (""" + STOPS + ")"

ARTICLE_DOCS = """SELECT path, text, split_part(path, '/', 1) AS split,
  string_split(path, '/')[-2] AS label_name, string_split(path, '/')[-1] AS doc_id FROM articles"""

CORPUS_SCAN_SQL = "SELECT split, label_name, doc_id, text FROM (" + ARTICLE_DOCS + ")"

LABEL_INDEX_SQL = """SELECT label_name, (row_number() OVER (ORDER BY label_name) - 1)::DOUBLE AS label
  FROM (SELECT DISTINCT string_split(path, '/')[-2] AS label_name FROM articles
        WHERE split_part(path, '/', 1) = 'train')"""

STOP_WORD_LIST_SQL = "SELECT w AS word FROM (" + STOPS + ")"

_FILTERED = """SELECT d.path, t.pos, lower(t.tok) AS tok
  FROM articles d,
       LATERAL (SELECT unnest(string_split(d.text, ' ')) AS tok,
                       generate_subscripts(string_split(d.text, ' '), 1) AS pos) t
  WHERE regexp_matches(t.tok, '^\\p{L}+$') AND length(t.tok) > 2
    AND lower(t.tok) NOT IN (""" + STOPS + ")"

TOKEN_FILTER_SQL = """SELECT a.path, coalesce(k.tokens, []::VARCHAR[]) AS tokens FROM articles a
  LEFT JOIN (SELECT path, list(tok ORDER BY pos) AS tokens FROM (""" + _FILTERED + """) GROUP BY path) k
  USING (path)"""

LEMMATIZE_TOKENS_SQL = """SELECT a.path, coalesce(k.tokens, []::VARCHAR[]) AS tokens FROM articles a
  LEFT JOIN (SELECT path, list(tok ORDER BY pos) AS tokens FROM ("""
LEMMATIZE_TOKENS_SQL += TOKENS.format(docs="SELECT path, text FROM articles")
LEMMATIZE_TOKENS_SQL += ") GROUP BY path) k USING (path)"

ARTICLE_COUNTS = ("SELECT path, " + SLOT.format(t="tok", n=1048576) + " AS slot, count(*)::DOUBLE AS cnt FROM ("
                  + TOKENS.format(docs="SELECT path, text FROM articles") + ") GROUP BY ALL")

HASHED_TERM_COUNTS_SQL = "SELECT path, slot::INTEGER AS slot, cnt AS count FROM (" + ARTICLE_COUNTS + ")"

ARTICLE_IDF = """SELECT c.slot, count(*) AS df,
  ln(((SELECT count(*) FROM articles WHERE split_part(path, '/', 1) = 'train') + 1) / (count(*) + 1)) AS idf
  FROM (""" + ARTICLE_COUNTS + """) c WHERE split_part(c.path, '/', 1) = 'train' GROUP BY c.slot"""

IDF_WEIGHTS_SQL = "SELECT slot::INTEGER AS slot, df, idf FROM (" + ARTICLE_IDF + ")"

ARTICLE_WEIGHTS = ("SELECT c.path, c.slot, c.cnt * i.idf AS weight FROM (" + ARTICLE_COUNTS + ") c JOIN ("
                   + ARTICLE_IDF + ") i USING (slot) WHERE c.cnt * i.idf <> 0")

NORMALIZED_TFIDF_SQL = """SELECT path, slot::INTEGER AS slot, weight,
  weight / sqrt(sum(weight * weight) OVER (PARTITION BY path)) AS norm_weight
  FROM (""" + ARTICLE_WEIGHTS + ")"

# Multinomial naive Bayes (smoothing 1, 2^20 slots) over {features}(path, slot, x)
# of {docs}(path, split, label_name, doc_id): scores of every test document.
NAIVE_BAYES_SCORES = """WITH docs AS ({docs}), feats AS ({features}),
train AS (SELECT f.path, d.label_name, f.slot, f.x FROM feats f JOIN docs d USING (path) WHERE d.split = 'train'),
classes AS (SELECT label_name AS cls, count(*) AS n_c FROM docs WHERE split = 'train' GROUP BY label_name),
totals AS (SELECT sum(n_c) AS n_all, count(*) AS n_cls FROM classes),
sums AS (SELECT label_name AS cls, slot, sum(x) AS s FROM train GROUP BY ALL),
class_sums AS (SELECT cls, sum(s) AS s_c FROM sums GROUP BY cls),
tests AS (SELECT path, doc_id, label_name FROM docs WHERE split = 'test'),
seen AS (SELECT f.path, s.cls, sum(f.x * ln(s.s + 1)) AS seen FROM feats f JOIN sums s USING (slot)
         WHERE f.path IN (SELECT path FROM tests) GROUP BY ALL),
totals_x AS (SELECT path, sum(x) AS total FROM feats GROUP BY path)
SELECT t.path, t.doc_id, t.label_name, c.cls,
       ln((c.n_c + 1) / (k.n_all + k.n_cls)) - coalesce(x.total, 0) * ln(coalesce(cs.s_c, 0) + 1048576)
       + coalesce(s.seen, 0) AS score
FROM tests t CROSS JOIN classes c CROSS JOIN totals k
LEFT JOIN class_sums cs ON cs.cls = c.cls
LEFT JOIN totals_x x ON x.path = t.path
LEFT JOIN seen s ON s.path = t.path AND s.cls = c.cls"""

NEWSGROUP_TOPIC_CLASSIFICATION_SQL = """SELECT doc_id, label_name, cls AS predicted, cls = label_name AS correct
  FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, cls) AS r FROM ("""
NEWSGROUP_TOPIC_CLASSIFICATION_SQL += NAIVE_BAYES_SCORES.format(
    docs=ARTICLE_DOCS, features="SELECT path, slot, weight AS x FROM (" + ARTICLE_WEIGHTS + ")")
NEWSGROUP_TOPIC_CLASSIFICATION_SQL += ")) WHERE r = 1"

# Review text: trailing white space removed, then one final tab and digit.
REVIEW_DOCS = """SELECT path, regexp_replace(regexp_replace(line, '\\s+$', ''), '\\t[0-9]$', '') AS text,
  split_part(path, '/', 1) AS split, string_split(path, '/')[-2] AS label_name,
  string_split(path, '/')[-1] AS doc_id FROM reviews"""

REVIEW_COUNTS = ("SELECT path, " + SLOT.format(t="tok", n=1048576) + " AS slot, count(*)::DOUBLE AS cnt FROM ("
                 + TOKENS.format(docs="SELECT path, text FROM (" + REVIEW_DOCS + ")") + ") GROUP BY ALL")

REVIEW_IDF = """SELECT c.slot, ln(((SELECT count(*) FROM reviews WHERE split_part(path, '/', 1) = 'train') + 1)
  / (count(*) + 1)) AS idf FROM (""" + REVIEW_COUNTS + """) c
  WHERE split_part(c.path, '/', 1) = 'train' GROUP BY c.slot"""

REVIEW_POLARITY_CLASSIFICATION_SQL = """SELECT doc_id, label_name, cls AS predicted, cls = label_name AS correct
  FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, cls) AS r FROM ("""
REVIEW_POLARITY_CLASSIFICATION_SQL += NAIVE_BAYES_SCORES.format(
    docs=REVIEW_DOCS,
    features="SELECT c.path, c.slot, c.cnt * i.idf AS x FROM (" + REVIEW_COUNTS + ") c JOIN (" + REVIEW_IDF
    + ") i USING (slot) WHERE c.cnt * i.idf <> 0")
REVIEW_POLARITY_CLASSIFICATION_SQL += ")) WHERE r = 1"

REVIEW_POLARITY_SAVED_MODEL_SQL = """SELECT doc_id, label_name, cls AS predicted
  FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY score DESC, cls) AS r FROM ("""
REVIEW_POLARITY_SAVED_MODEL_SQL += NAIVE_BAYES_SCORES.format(
    docs=REVIEW_DOCS, features="SELECT path, slot, cnt AS x FROM (" + REVIEW_COUNTS + ")")
REVIEW_POLARITY_SAVED_MODEL_SQL += ")) WHERE r = 1"

REVIEW_LABELS_FROM_SUFFIX_SQL = """SELECT path, regexp_replace(line, '\\t?[01]$', '') AS text,
  CASE right(line, 1) WHEN '1' THEN 'positive' ELSE 'negative' END AS label_name
  FROM reviews WHERE right(line, 1) IN ('0', '1')"""

REVIEW_CORPUS_BY_LABEL_SQL = """SELECT split_part(path, '/', 1) AS split, string_split(path, '/')[-1] AS doc_id,
  string_split(path, '/')[-2] AS dir_label,
  CASE right(s, 1) WHEN '1' THEN 'positive' ELSE 'negative' END AS label_name,
  left(s, length(s) - 2) AS text
  FROM (SELECT path, regexp_replace(line, '\\s+$', '') AS s FROM reviews)
  WHERE regexp_matches(s, '\\t[01]$')"""

_SENTENCES = """SELECT path, list_filter(list_transform(
    regexp_extract_all(text, '[^.!?]*[.!?]+|[^.!?]+'),
    lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')), lambda p: p <> '') AS sents
  FROM (""" + REVIEW_DOCS + ")"

SENTENCE_SPLIT_SQL = """SELECT path, (pos - 1)::INTEGER AS sent_pos, sentence,
  regexp_split_to_array(sentence, '\\s+') AS tokens
  FROM (SELECT path, unnest(sents) AS sentence, generate_subscripts(sents, 1) AS pos FROM (""" + _SENTENCES + "))"

DOCUMENT_SENTIMENT_LONGEST_SENTENCE_SQL = """SELECT path, sentiment::INTEGER AS sentiment,
  CASE sentiment WHEN 0 THEN 'very negative' WHEN 1 THEN 'negative' WHEN 3 THEN 'positive'
                 WHEN 4 THEN 'very positive' END AS sentiment_label
  FROM (SELECT path, CASE WHEN len(sents) > 0 THEN len(regexp_split_to_array(
          list_sort(list_transform(sents, lambda s, i: {'n': -length(s), 'i': i, 's': s}))[1].s, '\\s+')) % 5
        END AS sentiment FROM (""" + _SENTENCES + "))"

TOKEN_SPLIT_SQL = """SELECT path, line_no, string_split(regexp_replace(line, ' +$', ''), ' ') AS tokens
  FROM mail_lines"""

SPAM_HAM_UNION_SQL = """SELECT path, line_no, line AS text,
  CASE WHEN starts_with(path, 'spam/') THEN 1.0 ELSE 0.0 END AS label
  FROM mail_lines WHERE starts_with(path, 'spam/') OR starts_with(path, 'ham/')"""

"""DuckDB statements of the vector, image and row-numbering jobs, used as test oracles."""

DECIMAL = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)"

DENSE = """SELECT path, line_no, regexp_extract(string_split(path, '/')[-1], '^dense-([a-z]+)-', 1) AS role,
  list_transform(string_split(trim(line), ' '), lambda x: x::DOUBLE) AS features
  FROM file_lines WHERE starts_with(path, 'vectors/dense-') AND len(string_split(trim(line), ' ')) = 8
    AND len(list_filter(string_split(trim(line), ' '), lambda x: NOT regexp_full_match(x, '""" + DECIMAL + """'))) = 0"""

DENSE_VECTOR_PARSE_SQL = DENSE

LABELED = """SELECT path, line_no, regexp_extract(line, '^([^,]*),', 1)::DOUBLE AS label,
  list_transform(string_split(regexp_extract(line, ', *(.*)$', 1), ' '), lambda x: x::DOUBLE) AS features
  FROM file_lines WHERE starts_with(path, 'vectors/labeled-')
    AND regexp_full_match(line, '""" + DECIMAL + ", *" + DECIMAL + " " + DECIMAL + " " + DECIMAL + "')"

LABELED_VECTOR_PARSE_SQL = LABELED

_PAIRS = """SELECT path, line_no, string_split(line, ' ')[1]::DOUBLE AS label,
  list_transform(string_split(line, ' ')[2:], lambda p: split_part(p, ':', 1)::INTEGER) AS idx,
  list_transform(string_split(line, ' ')[2:], lambda p: split_part(p, ':', 2)::DOUBLE) AS vals
  FROM file_lines WHERE starts_with(path, 'vectors/sparse-')
    AND regexp_full_match(line, '""" + DECIMAL + "( [0-9]+:" + DECIMAL + ")*')"

LIBSVM_PARSE_SQL = """SELECT path, line_no, label, 692 AS size,
  list_transform(idx, lambda i: (i - 1)::INTEGER) AS indices, vals AS "values"
  FROM (""" + _PAIRS + """)
  WHERE idx = list_sort(list_distinct(idx)) AND len(list_filter(idx, lambda i: i < 1 OR i > 692)) = 0"""

NEAREST_VECTOR_MATCH_SQL = """WITH d AS (""" + DENSE + """),
pairs AS (SELECT q.path AS query_path, q.line_no AS query_line, c.path AS match_path, c.line_no AS match_line,
  list_sum(list_transform(list_zip(q.features, c.features), lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS d2
  FROM d q, d c WHERE q.role = 'query' AND c.role = 'corpus')
SELECT query_path, query_line, match_path, match_line, sqrt(d2) AS distance FROM (
  SELECT *, row_number() OVER (PARTITION BY query_path, query_line ORDER BY d2, match_path, match_line) AS r
  FROM pairs) WHERE r = 1"""

LABEL_CENTROID_COST_SQL = """WITH rows AS (""" + LABELED + """),
centres AS (SELECT label, [avg(features[1]), avg(features[2]), avg(features[3])] AS c FROM rows GROUP BY label),
costs AS (SELECT r.path, r.line_no, min(list_sum(list_transform(list_zip(r.features, c.c),
            lambda z: (z[1] - z[2]) * (z[1] - z[2])))) AS d2 FROM rows r, centres c GROUP BY ALL)
SELECT sum(d2) AS wssse, count(*) AS n, (SELECT count(*) FROM centres) AS k FROM costs"""

DOCUMENT_ROW_INDEX_SQL = "SELECT path, (row_number() OVER (ORDER BY path) - 1)::BIGINT AS row_id FROM articles"

IMAGE_SCAN_SQL = """SELECT path,
  CASE WHEN regexp_matches(path, '/images/[^/]+/[^/]+/[^/]+$') THEN 'texture'
       WHEN regexp_matches(path, '/faces/[^/]+$') THEN 'face' END AS kind,
  CASE WHEN regexp_matches(path, '/images/[^/]+/[^/]+/[^/]+$') THEN string_split(path, '/')[-3] END AS split,
  CASE WHEN regexp_matches(path, '/images/[^/]+/[^/]+/[^/]+$') THEN string_split(path, '/')[-2]
       WHEN regexp_matches(path, '/faces/[^/]+$') THEN split_part(string_split(path, '/')[-1], '-', 1) END
    AS label_name,
  image.height AS height, image.width AS width, image.nChannels AS n_channels
  FROM images WHERE image.height > 0 AND image.width > 0
    AND octet_length(image.data) = image.height * image.width * image.nChannels"""

PAYLOAD_DECODE_SQL = """SELECT path, line_no, from_base64(line) AS content FROM file_lines
  WHERE starts_with(path, 'incoming/') AND length(line) > 0 AND length(line) % 4 = 0
    AND regexp_full_match(line, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
    AND octet_length(from_base64(line)) > 0"""

"""DuckDB SQL stating what the point queries return.

Used by the test suite to check the Spark jobs.  The split's uniform number
is the first 32 bits of md5('42:<row_id>') over 2^32, as in the Spark code.
"""

_WS = r"[\t\n\x0B\f\r ]"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

POINTS_CTE = f"""
WITH staged AS (
  SELECT row_id, line,
         regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') = '' AS is_empty,
         list_transform(string_split(regexp_replace(regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g'), ',$', ''), ','),
                        lambda f: regexp_replace(f, '^{_WS}+|{_WS}+$', '', 'g')) AS fields
  FROM point_lines),
typed AS (
  SELECT *, list_transform(fields, lambda f: TRY_CAST(f AS DOUBLE)) AS vals FROM staged),
classified0 AS (
  SELECT *, NOT is_empty
            AND list_bool_and(list_transform(fields, lambda f: regexp_matches(f, '{_DECIMAL}')))
            AND list_bool_and(list_transform(vals, lambda v: v IS NOT NULL AND isfinite(v))) AS numeric,
         CAST(len(vals) - 1 AS INTEGER) AS n_features
  FROM typed),
width AS (SELECT n_features AS d FROM classified0 WHERE numeric ORDER BY row_id LIMIT 1),
classified AS (
  SELECT c.*, w.d,
         CASE WHEN is_empty THEN 'empty' WHEN NOT numeric THEN 'not_numeric'
              WHEN n_features <> w.d THEN 'wrong_width' ELSE 'valid' END AS reason
  FROM classified0 c LEFT JOIN width w ON true),
points AS (
  SELECT row_id, vals[1] AS label, list_slice(vals, 2, len(vals)) AS features
  FROM classified WHERE reason = 'valid'),
shifted AS (
  SELECT row_id, label - (SELECT min(label) FROM points) AS label, features FROM points),
split AS (
  SELECT *, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS split
  FROM (SELECT *, ('0x' || substr(md5('42:' || row_id), 1, 8))::BIGINT / 4294967296 AS u FROM shifted))
"""

PARSE_LABELED_POINTS_SQL = POINTS_CTE + "SELECT row_id, label, features FROM points"

POINT_LINE_AUDIT_SQL = POINTS_CTE + """
SELECT r.reason, count(c.row_id) AS lines, CAST((SELECT d FROM width) AS INTEGER) AS d
FROM (VALUES ('empty'), ('not_numeric'), ('wrong_width'), ('valid')) r(reason)
LEFT JOIN classified c ON c.reason = r.reason GROUP BY r.reason"""

FIRST_POINT_SQL = POINTS_CTE + """
SELECT row_id, label, features, CAST(len(features) AS INTEGER) AS n_features
FROM points ORDER BY row_id LIMIT 1"""

LABEL_RANGE_SQL = POINTS_CTE + """
SELECT min(label) AS min_label, max(label) AS max_label, 0.0 AS shifted_min,
       max(label) - min(label) AS shifted_max FROM points"""

SHIFT_LABELS_SQL = POINTS_CTE + "SELECT row_id, label, features FROM shifted"

WEIGHTED_SPLIT_SQL = POINTS_CTE + "SELECT row_id, split, label, features FROM split"

SPLIT_SIZES_SQL = POINTS_CTE + """
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows,
       count(*) FILTER (WHERE split = 'validation') AS validation_rows,
       count(*) FILTER (WHERE split = 'test') AS test_rows,
       count(*) AS total_rows, (SELECT count(*) FROM points) AS input_rows
FROM split"""

PENULTIMATE_FEATURE_SQL = POINTS_CTE + """
SELECT row_id, CASE WHEN len(features) >= 2 THEN features[-2] END AS penultimate FROM points"""

QUADRATIC_FEATURES_SQL = POINTS_CTE + """
SELECT row_id, label, flatten(list_transform(features, lambda a: list_transform(features, lambda b: a * b))) AS features
FROM shifted"""

MEAN_BASELINE_SQL = POINTS_CTE + """
SELECT row_id, split, (SELECT avg(label) FROM split WHERE split = 'train') AS prediction, label
FROM split"""

BASELINE_RMSE_BY_SPLIT_SQL = POINTS_CTE + """
SELECT split, count(*) AS rows,
       sqrt(avg(pow((SELECT avg(label) FROM split WHERE split = 'train') - label, 2))) AS rmse
FROM split GROUP BY split"""

LINEAR_SCORE_SQL = POINTS_CTE + """
SELECT row_id, list_reduce(list_prepend(0.0, features), lambda a, b: a + b) AS prediction, label FROM shifted"""

GRADIENT_SUM_SQL = POINTS_CTE + """
SELECT CAST(j AS INTEGER) AS j, sum(-label * x) AS gradient FROM (
  SELECT label, unnest(features) AS x, unnest(generate_series(1, len(features))) AS j FROM shifted)
GROUP BY j"""

WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split, TARGET, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test', NULL, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_test),
o AS (SELECT SK_ID_CURR, 'train' AS split, avg(lightGBM_prediction) AS p FROM (SELECT DISTINCT * FROM outside_preds_valid) GROUP BY SK_ID_CURR
      UNION ALL
      SELECT SK_ID_CURR, 'test', avg(lightGBM_prediction) FROM (SELECT DISTINCT * FROM outside_preds_test) GROUP BY SK_ID_CURR),
sc AS (
  SELECT 'EXT_SOURCE_1' AS score, SK_ID_CURR, split, TARGET, EXT_SOURCE_1 AS v FROM apps
  UNION ALL SELECT 'EXT_SOURCE_2', SK_ID_CURR, split, TARGET, EXT_SOURCE_2 FROM apps
  UNION ALL SELECT 'EXT_SOURCE_3', SK_ID_CURR, split, TARGET, EXT_SOURCE_3 FROM apps
  UNION ALL SELECT 'outside', a.SK_ID_CURR, a.split, a.TARGET, o.p FROM apps a JOIN o ON a.SK_ID_CURR = o.SK_ID_CURR AND a.split = o.split),
nn AS (SELECT * FROM sc WHERE v IS NOT NULL),
r AS (SELECT score, TARGET, rank() OVER (PARTITION BY score ORDER BY v) AS lo,
             count(*) OVER (PARTITION BY score, v) AS ties FROM nn WHERE split = 'train'),
g AS (SELECT score, count(*) AS n, sum(TARGET) AS p,
             sum(CASE WHEN TARGET = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs FROM r GROUP BY score),
s AS (SELECT score, count(*) FILTER (WHERE split = 'train') AS valid_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
             avg(v) FILTER (WHERE split = 'train') AS valid_mean, avg(v) FILTER (WHERE split = 'test') AS test_mean
      FROM nn GROUP BY score)
SELECT s.score, valid_rows, test_rows,
  CASE WHEN p > 0 AND n - p > 0 THEN (rs - p * (p + 1) / 2.0) / (p * (n - p)) END AS auc, valid_mean, test_mean
FROM s LEFT JOIN g ON s.score = g.score

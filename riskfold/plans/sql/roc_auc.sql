WITH sc AS (
  SELECT 'EXT_SOURCE_1' AS score, SK_ID_CURR, EXT_SOURCE_1 AS v, TARGET FROM application_train
  UNION ALL SELECT 'EXT_SOURCE_2', SK_ID_CURR, EXT_SOURCE_2, TARGET FROM application_train
  UNION ALL SELECT 'EXT_SOURCE_3', SK_ID_CURR, EXT_SOURCE_3, TARGET FROM application_train
  UNION ALL SELECT 'outside', o.SK_ID_CURR, o.p, a.TARGET FROM
    (SELECT SK_ID_CURR, avg(lightGBM_prediction) AS p FROM (SELECT DISTINCT * FROM outside_preds_valid) GROUP BY SK_ID_CURR) o
    JOIN application_train a ON a.SK_ID_CURR = o.SK_ID_CURR),
r AS (SELECT score, TARGET, rank() OVER (PARTITION BY score ORDER BY v) AS lo,
             count(*) OVER (PARTITION BY score, v) AS ties FROM sc WHERE v IS NOT NULL),
g AS (SELECT score, count(*) AS n, sum(TARGET) AS p,
             sum(CASE WHEN TARGET = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs FROM r GROUP BY score)
SELECT score, n AS rows, p::BIGINT AS positives,
  CASE WHEN p > 0 AND n - p > 0 THEN (rs - p * (p + 1) / 2.0) / (p * (n - p)) END AS auc FROM g

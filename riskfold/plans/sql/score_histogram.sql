WITH p AS (
  SELECT 'valid' AS split, SK_ID_CURR, avg(lightGBM_prediction) AS v FROM (SELECT DISTINCT * FROM outside_preds_valid) GROUP BY SK_ID_CURR
  UNION ALL
  SELECT 'test', SK_ID_CURR, avg(lightGBM_prediction) FROM (SELECT DISTINCT * FROM outside_preds_test) GROUP BY SK_ID_CURR),
b AS (SELECT split, CASE WHEN v = 0.5 THEN 50 ELSE (SELECT max(i) FROM range(1, 51) t(i) WHERE (i - 1) / 100 <= v) END AS bin
      FROM p WHERE v >= 0 AND v <= 0.5),
grid AS (SELECT s.split, i::INTEGER AS bin FROM (VALUES ('valid'), ('test')) s(split), range(1, 51) t(i)),
c AS (SELECT split, bin, count(*) AS n FROM b GROUP BY split, bin),
tot AS (SELECT split, count(*) AS t FROM b GROUP BY split)
SELECT g.split, g.bin, (g.bin - 1) / 100 AS lower, g.bin / 100 AS upper, coalesce(c.n, 0) AS count,
  coalesce(c.n, 0) / (tot.t * 0.01) AS density
FROM grid g LEFT JOIN c ON g.split = c.split AND g.bin = c.bin LEFT JOIN tot ON g.split = tot.split

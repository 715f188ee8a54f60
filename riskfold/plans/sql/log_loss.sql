WITH o AS (SELECT SK_ID_CURR, avg(lightGBM_prediction) AS p FROM (SELECT DISTINCT * FROM outside_preds_valid) GROUP BY SK_ID_CURR),
j AS (SELECT a.TARGET AS y, least(greatest(o.p, 1e-7), 1 - 1e-7) AS p FROM o JOIN application_train a ON a.SK_ID_CURR = o.SK_ID_CURR
      WHERE o.p IS NOT NULL)
SELECT count(*) AS rows, avg(-(y * ln(p) + (1 - y) * ln(1 - p))) AS log_loss FROM j

WITH v AS (SELECT DISTINCT * FROM outside_preds_valid), t AS (SELECT DISTINCT * FROM outside_preds_test)
SELECT SK_ID_CURR, 'valid' AS split, avg(lightGBM_prediction) AS prediction,
  count(DISTINCT CASE WHEN lightGBM_prediction IS NOT NULL THEN fold_id END)::INTEGER AS folds FROM v GROUP BY SK_ID_CURR
UNION ALL
SELECT SK_ID_CURR, 'test', avg(lightGBM_prediction),
  count(DISTINCT CASE WHEN lightGBM_prediction IS NOT NULL THEN fold_id END)::INTEGER FROM t GROUP BY SK_ID_CURR

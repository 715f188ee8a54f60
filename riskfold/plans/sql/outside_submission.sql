WITH t AS (SELECT DISTINCT * FROM outside_preds_test),
s AS (SELECT SK_ID_CURR, avg(lightGBM_prediction) AS p FROM t GROUP BY SK_ID_CURR)
SELECT ss.SK_ID_CURR, s.p AS TARGET FROM sample_submission ss LEFT JOIN s ON ss.SK_ID_CURR = s.SK_ID_CURR

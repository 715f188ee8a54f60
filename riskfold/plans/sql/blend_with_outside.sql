WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test', EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_test),
o AS (SELECT SK_ID_CURR, 'train' AS split, avg(lightGBM_prediction) AS p FROM (SELECT DISTINCT * FROM outside_preds_valid) GROUP BY SK_ID_CURR
      UNION ALL
      SELECT SK_ID_CURR, 'test', avg(lightGBM_prediction) FROM (SELECT DISTINCT * FROM outside_preds_test) GROUP BY SK_ID_CURR),
s AS (SELECT a.SK_ID_CURR, a.split,
        list_aggregate([1 - EXT_SOURCE_1, 1 - EXT_SOURCE_2, 1 - EXT_SOURCE_3], 'avg') AS own_score, o.p AS outside_score
      FROM apps a LEFT JOIN o ON a.SK_ID_CURR = o.SK_ID_CURR AND a.split = o.split)
SELECT SK_ID_CURR, split, own_score, outside_score, (own_score + outside_score) / 2 AS blended FROM s

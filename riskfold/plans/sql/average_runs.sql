WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test', EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3 FROM application_test)
SELECT SK_ID_CURR, split, ((1 - EXT_SOURCE_1) + (1 - EXT_SOURCE_2) + (1 - EXT_SOURCE_3)) / 3 AS prediction, 3 AS runs
FROM apps

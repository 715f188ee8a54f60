WITH apps AS (
  SELECT 'train' AS split, TARGET, * EXCLUDE (TARGET) FROM application_train
  UNION ALL SELECT 'test', NULL::INTEGER, * FROM application_test)
SELECT SK_ID_CURR, split, TARGET,
  coalesce(AMT_INCOME_TOTAL, -1000000.0) AS AMT_INCOME_TOTAL, coalesce(AMT_CREDIT, -1000000.0) AS AMT_CREDIT,
  coalesce(AMT_ANNUITY, -1000000.0) AS AMT_ANNUITY, coalesce(AMT_GOODS_PRICE, -1000000.0) AS AMT_GOODS_PRICE,
  coalesce(EXT_SOURCE_1, -1000000.0) AS EXT_SOURCE_1, coalesce(EXT_SOURCE_2, -1000000.0) AS EXT_SOURCE_2,
  coalesce(EXT_SOURCE_3, -1000000.0) AS EXT_SOURCE_3, coalesce(OWN_CAR_AGE, -1000000.0) AS OWN_CAR_AGE,
  coalesce(DAYS_BIRTH::DOUBLE, -1000000.0) AS DAYS_BIRTH,
  coalesce(nullif(DAYS_EMPLOYED, 365243)::DOUBLE, -1000000.0) AS DAYS_EMPLOYED,
  coalesce(CNT_FAM_MEMBERS, -1000000.0) AS CNT_FAM_MEMBERS,
  coalesce(DAYS_LAST_PHONE_CHANGE, -1000000.0) AS DAYS_LAST_PHONE_CHANGE
FROM apps

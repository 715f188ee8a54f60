WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, EXT_SOURCE_1,
    EXT_SOURCE_2, EXT_SOURCE_3, OWN_CAR_AGE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH,
    nullif(DAYS_EMPLOYED, 365243)::DOUBLE AS DAYS_EMPLOYED, CNT_FAM_MEMBERS, DAYS_LAST_PHONE_CHANGE FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, 'test', AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, EXT_SOURCE_1,
    EXT_SOURCE_2, EXT_SOURCE_3, OWN_CAR_AGE, DAYS_BIRTH::DOUBLE, nullif(DAYS_EMPLOYED, 365243)::DOUBLE,
    CNT_FAM_MEMBERS, DAYS_LAST_PHONE_CHANGE FROM application_test),
m AS (SELECT avg(COLUMNS(* EXCLUDE (SK_ID_CURR, split))) FROM apps)
SELECT SK_ID_CURR, split,
  coalesce(a.AMT_INCOME_TOTAL, m.AMT_INCOME_TOTAL) AS AMT_INCOME_TOTAL, coalesce(a.AMT_CREDIT, m.AMT_CREDIT) AS AMT_CREDIT,
  coalesce(a.AMT_ANNUITY, m.AMT_ANNUITY) AS AMT_ANNUITY, coalesce(a.AMT_GOODS_PRICE, m.AMT_GOODS_PRICE) AS AMT_GOODS_PRICE,
  coalesce(a.EXT_SOURCE_1, m.EXT_SOURCE_1) AS EXT_SOURCE_1, coalesce(a.EXT_SOURCE_2, m.EXT_SOURCE_2) AS EXT_SOURCE_2,
  coalesce(a.EXT_SOURCE_3, m.EXT_SOURCE_3) AS EXT_SOURCE_3, coalesce(a.OWN_CAR_AGE, m.OWN_CAR_AGE) AS OWN_CAR_AGE,
  coalesce(a.DAYS_BIRTH, m.DAYS_BIRTH) AS DAYS_BIRTH, coalesce(a.DAYS_EMPLOYED, m.DAYS_EMPLOYED) AS DAYS_EMPLOYED,
  coalesce(a.CNT_FAM_MEMBERS, m.CNT_FAM_MEMBERS) AS CNT_FAM_MEMBERS,
  coalesce(a.DAYS_LAST_PHONE_CHANGE, m.DAYS_LAST_PHONE_CHANGE) AS DAYS_LAST_PHONE_CHANGE
FROM apps a, m

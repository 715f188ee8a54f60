WITH apps AS (
  SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, EXT_SOURCE_1, EXT_SOURCE_2,
    EXT_SOURCE_3, OWN_CAR_AGE, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH, DAYS_EMPLOYED::DOUBLE AS DAYS_EMPLOYED,
    CNT_FAM_MEMBERS, DAYS_LAST_PHONE_CHANGE FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE, EXT_SOURCE_1, EXT_SOURCE_2,
    EXT_SOURCE_3, OWN_CAR_AGE, DAYS_BIRTH::DOUBLE, DAYS_EMPLOYED::DOUBLE, CNT_FAM_MEMBERS, DAYS_LAST_PHONE_CHANGE
  FROM application_test),
l AS (SELECT * FROM apps UNPIVOT INCLUDE NULLS (v FOR column_name IN (AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY,
  AMT_GOODS_PRICE, EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3, OWN_CAR_AGE, DAYS_BIRTH, DAYS_EMPLOYED, CNT_FAM_MEMBERS,
  DAYS_LAST_PHONE_CHANGE)))
SELECT SK_ID_CURR, column_name,
  (row_number() OVER (PARTITION BY column_name ORDER BY v ASC NULLS LAST, SK_ID_CURR) - 1)::BIGINT AS rank
FROM l

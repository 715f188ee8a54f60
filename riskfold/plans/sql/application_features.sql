WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split, * EXCLUDE (SK_ID_CURR, TARGET, DAYS_EMPLOYED),
         nullif(DAYS_EMPLOYED, 365243)::DOUBLE AS DAYS_EMPLOYED FROM application_train
  UNION ALL
  SELECT SK_ID_CURR, 'test', * EXCLUDE (SK_ID_CURR, DAYS_EMPLOYED), nullif(DAYS_EMPLOYED, 365243)::DOUBLE
  FROM application_test),
f AS (SELECT *,
  (CASE WHEN EXT_SOURCE_1 IS NULL THEN 0 ELSE 1 END + CASE WHEN EXT_SOURCE_2 IS NULL THEN 0 ELSE 1 END
   + CASE WHEN EXT_SOURCE_3 IS NULL THEN 0 ELSE 1 END) AS n_ext,
  list_aggregate([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], 'avg') AS ext_mean,
  list_aggregate([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], 'var_samp') AS ext_var,
  list_aggregate([EXT_SOURCE_1, EXT_SOURCE_2, EXT_SOURCE_3], 'stddev_samp') AS ext_std
  FROM apps),
sm AS (SELECT split, avg(ext_std) AS std_mean FROM f GROUP BY split),
med AS (SELECT split, ORGANIZATION_TYPE, median(AMT_INCOME_TOTAL) AS m FROM apps
        WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY split, ORGANIZATION_TYPE)
SELECT f.SK_ID_CURR, f.split,
  CASE WHEN AMT_ANNUITY = 0 THEN (CASE WHEN AMT_CREDIT > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT / AMT_ANNUITY END AS ANNUITY_LENGTH,
  CASE WHEN CNT_FAM_MEMBERS = 0 THEN (CASE WHEN AMT_INCOME_TOTAL > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL / CNT_FAM_MEMBERS END AS INCOME_PER_FAM,
  CASE WHEN DAYS_BIRTH = 0 THEN (CASE WHEN DAYS_EMPLOYED > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_EMPLOYED < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_EMPLOYED / DAYS_BIRTH END AS DAYS_EMPLOYED_PERC,
  CASE WHEN AMT_INCOME_TOTAL = 0 THEN (CASE WHEN AMT_ANNUITY > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY / AMT_INCOME_TOTAL END AS ANNUITY_INCOME_PERC,
  CASE WHEN AMT_GOODS_PRICE = 0 THEN (CASE WHEN AMT_CREDIT > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT / AMT_GOODS_PRICE END AS NEW_CREDIT_TO_GOODS_RATIO,
  CASE WHEN 1 + CNT_CHILDREN = 0 THEN (CASE WHEN AMT_INCOME_TOTAL > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL / (1 + CNT_CHILDREN) END AS NEW_INC_PER_CHLD,
  med.m AS NEW_INC_BY_ORG,
  CASE WHEN 1 + AMT_INCOME_TOTAL = 0 THEN (CASE WHEN AMT_ANNUITY > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY / (1 + AMT_INCOME_TOTAL) END AS NEW_ANNUITY_TO_INCOME_RATIO,
  EXT_SOURCE_1 * EXT_SOURCE_2 * EXT_SOURCE_3 AS NEW_SOURCES_PROD,
  ext_mean AS NEW_EXT_SOURCES_MEAN,
  coalesce(CASE WHEN n_ext >= 2 THEN ext_std END, sm.std_mean) AS NEW_SCORES_STD,
  CASE WHEN n_ext >= 2 THEN ext_var END AS EXT_SOURCE_VAR,
  CASE WHEN DAYS_BIRTH = 0 THEN (CASE WHEN OWN_CAR_AGE > 0 THEN 'Infinity'::DOUBLE WHEN OWN_CAR_AGE < 0 THEN '-Infinity'::DOUBLE END) ELSE OWN_CAR_AGE / DAYS_BIRTH END AS NEW_CAR_TO_BIRTH_RATIO,
  CASE WHEN DAYS_EMPLOYED = 0 THEN (CASE WHEN OWN_CAR_AGE > 0 THEN 'Infinity'::DOUBLE WHEN OWN_CAR_AGE < 0 THEN '-Infinity'::DOUBLE END) ELSE OWN_CAR_AGE / DAYS_EMPLOYED END AS NEW_CAR_TO_EMPLOY_RATIO,
  CASE WHEN DAYS_BIRTH = 0 THEN (CASE WHEN DAYS_LAST_PHONE_CHANGE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_LAST_PHONE_CHANGE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_LAST_PHONE_CHANGE / DAYS_BIRTH END AS NEW_PHONE_TO_BIRTH_RATIO,
  CASE WHEN DAYS_EMPLOYED = 0 THEN (CASE WHEN DAYS_LAST_PHONE_CHANGE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_LAST_PHONE_CHANGE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_LAST_PHONE_CHANGE / DAYS_EMPLOYED END AS NEW_PHONE_TO_BIRTH_RATIO_EMPLOYER,
  CASE WHEN AMT_INCOME_TOTAL = 0 THEN (CASE WHEN AMT_CREDIT > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT / AMT_INCOME_TOTAL END AS NEW_CREDIT_TO_INCOME_RATIO
FROM f JOIN sm ON f.split = sm.split
LEFT JOIN med ON f.split = med.split AND f.ORGANIZATION_TYPE = med.ORGANIZATION_TYPE

SELECT 'CNT_CHILDREN' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(CNT_CHILDREN)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(CNT_CHILDREN)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(CNT_CHILDREN) FROM application_train) AS train_mean, (SELECT avg(CNT_CHILDREN) FROM application_test) AS test_mean,
  (SELECT stddev_samp(CNT_CHILDREN) FROM application_train) AS train_std, (SELECT stddev_samp(CNT_CHILDREN) FROM application_test) AS test_std
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(AMT_INCOME_TOTAL)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(AMT_INCOME_TOTAL)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(AMT_INCOME_TOTAL) FROM application_train) AS train_mean, (SELECT avg(AMT_INCOME_TOTAL) FROM application_test) AS test_mean,
  (SELECT stddev_samp(AMT_INCOME_TOTAL) FROM application_train) AS train_std, (SELECT stddev_samp(AMT_INCOME_TOTAL) FROM application_test) AS test_std
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(AMT_CREDIT)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(AMT_CREDIT)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(AMT_CREDIT) FROM application_train) AS train_mean, (SELECT avg(AMT_CREDIT) FROM application_test) AS test_mean,
  (SELECT stddev_samp(AMT_CREDIT) FROM application_train) AS train_std, (SELECT stddev_samp(AMT_CREDIT) FROM application_test) AS test_std
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(AMT_ANNUITY)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(AMT_ANNUITY)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(AMT_ANNUITY) FROM application_train) AS train_mean, (SELECT avg(AMT_ANNUITY) FROM application_test) AS test_mean,
  (SELECT stddev_samp(AMT_ANNUITY) FROM application_train) AS train_std, (SELECT stddev_samp(AMT_ANNUITY) FROM application_test) AS test_std
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(AMT_GOODS_PRICE)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(AMT_GOODS_PRICE)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(AMT_GOODS_PRICE) FROM application_train) AS train_mean, (SELECT avg(AMT_GOODS_PRICE) FROM application_test) AS test_mean,
  (SELECT stddev_samp(AMT_GOODS_PRICE) FROM application_train) AS train_std, (SELECT stddev_samp(AMT_GOODS_PRICE) FROM application_test) AS test_std
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(REGION_POPULATION_RELATIVE)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(REGION_POPULATION_RELATIVE)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(REGION_POPULATION_RELATIVE) FROM application_train) AS train_mean, (SELECT avg(REGION_POPULATION_RELATIVE) FROM application_test) AS test_mean,
  (SELECT stddev_samp(REGION_POPULATION_RELATIVE) FROM application_train) AS train_std, (SELECT stddev_samp(REGION_POPULATION_RELATIVE) FROM application_test) AS test_std
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(DAYS_BIRTH)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(DAYS_BIRTH)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(DAYS_BIRTH) FROM application_train) AS train_mean, (SELECT avg(DAYS_BIRTH) FROM application_test) AS test_mean,
  (SELECT stddev_samp(DAYS_BIRTH) FROM application_train) AS train_std, (SELECT stddev_samp(DAYS_BIRTH) FROM application_test) AS test_std
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(DAYS_EMPLOYED)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(DAYS_EMPLOYED)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(DAYS_EMPLOYED) FROM application_train) AS train_mean, (SELECT avg(DAYS_EMPLOYED) FROM application_test) AS test_mean,
  (SELECT stddev_samp(DAYS_EMPLOYED) FROM application_train) AS train_std, (SELECT stddev_samp(DAYS_EMPLOYED) FROM application_test) AS test_std
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(DAYS_REGISTRATION)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(DAYS_REGISTRATION)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(DAYS_REGISTRATION) FROM application_train) AS train_mean, (SELECT avg(DAYS_REGISTRATION) FROM application_test) AS test_mean,
  (SELECT stddev_samp(DAYS_REGISTRATION) FROM application_train) AS train_std, (SELECT stddev_samp(DAYS_REGISTRATION) FROM application_test) AS test_std
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(DAYS_ID_PUBLISH)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(DAYS_ID_PUBLISH)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(DAYS_ID_PUBLISH) FROM application_train) AS train_mean, (SELECT avg(DAYS_ID_PUBLISH) FROM application_test) AS test_mean,
  (SELECT stddev_samp(DAYS_ID_PUBLISH) FROM application_train) AS train_std, (SELECT stddev_samp(DAYS_ID_PUBLISH) FROM application_test) AS test_std
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(OWN_CAR_AGE)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(OWN_CAR_AGE)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(OWN_CAR_AGE) FROM application_train) AS train_mean, (SELECT avg(OWN_CAR_AGE) FROM application_test) AS test_mean,
  (SELECT stddev_samp(OWN_CAR_AGE) FROM application_train) AS train_std, (SELECT stddev_samp(OWN_CAR_AGE) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_MOBIL' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_MOBIL)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_MOBIL)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_MOBIL) FROM application_train) AS train_mean, (SELECT avg(FLAG_MOBIL) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_MOBIL) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_MOBIL) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_EMP_PHONE' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_EMP_PHONE)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_EMP_PHONE)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_EMP_PHONE) FROM application_train) AS train_mean, (SELECT avg(FLAG_EMP_PHONE) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_EMP_PHONE) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_EMP_PHONE) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_WORK_PHONE' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_WORK_PHONE)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_WORK_PHONE)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_WORK_PHONE) FROM application_train) AS train_mean, (SELECT avg(FLAG_WORK_PHONE) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_WORK_PHONE) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_WORK_PHONE) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_CONT_MOBILE' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_CONT_MOBILE)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_CONT_MOBILE)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_CONT_MOBILE) FROM application_train) AS train_mean, (SELECT avg(FLAG_CONT_MOBILE) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_CONT_MOBILE) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_CONT_MOBILE) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_PHONE' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_PHONE)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_PHONE)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_PHONE) FROM application_train) AS train_mean, (SELECT avg(FLAG_PHONE) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_PHONE) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_PHONE) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_EMAIL' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_EMAIL)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_EMAIL)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_EMAIL) FROM application_train) AS train_mean, (SELECT avg(FLAG_EMAIL) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_EMAIL) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_EMAIL) FROM application_test) AS test_std
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(CNT_FAM_MEMBERS)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(CNT_FAM_MEMBERS)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(CNT_FAM_MEMBERS) FROM application_train) AS train_mean, (SELECT avg(CNT_FAM_MEMBERS) FROM application_test) AS test_mean,
  (SELECT stddev_samp(CNT_FAM_MEMBERS) FROM application_train) AS train_std, (SELECT stddev_samp(CNT_FAM_MEMBERS) FROM application_test) AS test_std
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(REGION_RATING_CLIENT)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(REGION_RATING_CLIENT)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(REGION_RATING_CLIENT) FROM application_train) AS train_mean, (SELECT avg(REGION_RATING_CLIENT) FROM application_test) AS test_mean,
  (SELECT stddev_samp(REGION_RATING_CLIENT) FROM application_train) AS train_std, (SELECT stddev_samp(REGION_RATING_CLIENT) FROM application_test) AS test_std
UNION ALL
SELECT 'HOUR_APPR_PROCESS_START' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(HOUR_APPR_PROCESS_START)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(HOUR_APPR_PROCESS_START)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(HOUR_APPR_PROCESS_START) FROM application_train) AS train_mean, (SELECT avg(HOUR_APPR_PROCESS_START) FROM application_test) AS test_mean,
  (SELECT stddev_samp(HOUR_APPR_PROCESS_START) FROM application_train) AS train_std, (SELECT stddev_samp(HOUR_APPR_PROCESS_START) FROM application_test) AS test_std
UNION ALL
SELECT 'REG_REGION_NOT_LIVE_REGION' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(REG_REGION_NOT_LIVE_REGION)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(REG_REGION_NOT_LIVE_REGION)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(REG_REGION_NOT_LIVE_REGION) FROM application_train) AS train_mean, (SELECT avg(REG_REGION_NOT_LIVE_REGION) FROM application_test) AS test_mean,
  (SELECT stddev_samp(REG_REGION_NOT_LIVE_REGION) FROM application_train) AS train_std, (SELECT stddev_samp(REG_REGION_NOT_LIVE_REGION) FROM application_test) AS test_std
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(EXT_SOURCE_1)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(EXT_SOURCE_1)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(EXT_SOURCE_1) FROM application_train) AS train_mean, (SELECT avg(EXT_SOURCE_1) FROM application_test) AS test_mean,
  (SELECT stddev_samp(EXT_SOURCE_1) FROM application_train) AS train_std, (SELECT stddev_samp(EXT_SOURCE_1) FROM application_test) AS test_std
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(EXT_SOURCE_2)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(EXT_SOURCE_2)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(EXT_SOURCE_2) FROM application_train) AS train_mean, (SELECT avg(EXT_SOURCE_2) FROM application_test) AS test_mean,
  (SELECT stddev_samp(EXT_SOURCE_2) FROM application_train) AS train_std, (SELECT stddev_samp(EXT_SOURCE_2) FROM application_test) AS test_std
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(EXT_SOURCE_3)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(EXT_SOURCE_3)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(EXT_SOURCE_3) FROM application_train) AS train_mean, (SELECT avg(EXT_SOURCE_3) FROM application_test) AS test_mean,
  (SELECT stddev_samp(EXT_SOURCE_3) FROM application_train) AS train_std, (SELECT stddev_samp(EXT_SOURCE_3) FROM application_test) AS test_std
UNION ALL
SELECT 'NONLIVINGAPARTMENTS_AVG' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(NONLIVINGAPARTMENTS_AVG)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(NONLIVINGAPARTMENTS_AVG)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(NONLIVINGAPARTMENTS_AVG) FROM application_train) AS train_mean, (SELECT avg(NONLIVINGAPARTMENTS_AVG) FROM application_test) AS test_mean,
  (SELECT stddev_samp(NONLIVINGAPARTMENTS_AVG) FROM application_train) AS train_std, (SELECT stddev_samp(NONLIVINGAPARTMENTS_AVG) FROM application_test) AS test_std
UNION ALL
SELECT 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(OBS_30_CNT_SOCIAL_CIRCLE)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(OBS_30_CNT_SOCIAL_CIRCLE)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(OBS_30_CNT_SOCIAL_CIRCLE) FROM application_train) AS train_mean, (SELECT avg(OBS_30_CNT_SOCIAL_CIRCLE) FROM application_test) AS test_mean,
  (SELECT stddev_samp(OBS_30_CNT_SOCIAL_CIRCLE) FROM application_train) AS train_std, (SELECT stddev_samp(OBS_30_CNT_SOCIAL_CIRCLE) FROM application_test) AS test_std
UNION ALL
SELECT 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(DEF_30_CNT_SOCIAL_CIRCLE)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(DEF_30_CNT_SOCIAL_CIRCLE)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(DEF_30_CNT_SOCIAL_CIRCLE) FROM application_train) AS train_mean, (SELECT avg(DEF_30_CNT_SOCIAL_CIRCLE) FROM application_test) AS test_mean,
  (SELECT stddev_samp(DEF_30_CNT_SOCIAL_CIRCLE) FROM application_train) AS train_std, (SELECT stddev_samp(DEF_30_CNT_SOCIAL_CIRCLE) FROM application_test) AS test_std
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(DAYS_LAST_PHONE_CHANGE)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(DAYS_LAST_PHONE_CHANGE)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(DAYS_LAST_PHONE_CHANGE) FROM application_train) AS train_mean, (SELECT avg(DAYS_LAST_PHONE_CHANGE) FROM application_test) AS test_mean,
  (SELECT stddev_samp(DAYS_LAST_PHONE_CHANGE) FROM application_train) AS train_std, (SELECT stddev_samp(DAYS_LAST_PHONE_CHANGE) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_DOCUMENT_2' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_DOCUMENT_2)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_DOCUMENT_2)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_DOCUMENT_2) FROM application_train) AS train_mean, (SELECT avg(FLAG_DOCUMENT_2) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_DOCUMENT_2) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_DOCUMENT_2) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_DOCUMENT_3' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_DOCUMENT_3)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_DOCUMENT_3)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_DOCUMENT_3) FROM application_train) AS train_mean, (SELECT avg(FLAG_DOCUMENT_3) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_DOCUMENT_3) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_DOCUMENT_3) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_DOCUMENT_4' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_DOCUMENT_4)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_DOCUMENT_4)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_DOCUMENT_4) FROM application_train) AS train_mean, (SELECT avg(FLAG_DOCUMENT_4) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_DOCUMENT_4) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_DOCUMENT_4) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_DOCUMENT_5' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_DOCUMENT_5)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_DOCUMENT_5)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_DOCUMENT_5) FROM application_train) AS train_mean, (SELECT avg(FLAG_DOCUMENT_5) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_DOCUMENT_5) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_DOCUMENT_5) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_DOCUMENT_6' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_DOCUMENT_6)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_DOCUMENT_6)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_DOCUMENT_6) FROM application_train) AS train_mean, (SELECT avg(FLAG_DOCUMENT_6) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_DOCUMENT_6) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_DOCUMENT_6) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_DOCUMENT_7' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_DOCUMENT_7)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_DOCUMENT_7)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_DOCUMENT_7) FROM application_train) AS train_mean, (SELECT avg(FLAG_DOCUMENT_7) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_DOCUMENT_7) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_DOCUMENT_7) FROM application_test) AS test_std
UNION ALL
SELECT 'FLAG_DOCUMENT_8' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(FLAG_DOCUMENT_8)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(FLAG_DOCUMENT_8)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(FLAG_DOCUMENT_8) FROM application_train) AS train_mean, (SELECT avg(FLAG_DOCUMENT_8) FROM application_test) AS test_mean,
  (SELECT stddev_samp(FLAG_DOCUMENT_8) FROM application_train) AS train_std, (SELECT stddev_samp(FLAG_DOCUMENT_8) FROM application_test) AS test_std
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_HOUR' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_HOUR)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_HOUR)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(AMT_REQ_CREDIT_BUREAU_HOUR) FROM application_train) AS train_mean, (SELECT avg(AMT_REQ_CREDIT_BUREAU_HOUR) FROM application_test) AS test_mean,
  (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_HOUR) FROM application_train) AS train_std, (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_HOUR) FROM application_test) AS test_std
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_DAY' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_DAY)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_DAY)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(AMT_REQ_CREDIT_BUREAU_DAY) FROM application_train) AS train_mean, (SELECT avg(AMT_REQ_CREDIT_BUREAU_DAY) FROM application_test) AS test_mean,
  (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_DAY) FROM application_train) AS train_std, (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_DAY) FROM application_test) AS test_std
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_WEEK' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_WEEK)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_WEEK)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(AMT_REQ_CREDIT_BUREAU_WEEK) FROM application_train) AS train_mean, (SELECT avg(AMT_REQ_CREDIT_BUREAU_WEEK) FROM application_test) AS test_mean,
  (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_WEEK) FROM application_train) AS train_std, (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_WEEK) FROM application_test) AS test_std
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_MON' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_MON)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_MON)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(AMT_REQ_CREDIT_BUREAU_MON) FROM application_train) AS train_mean, (SELECT avg(AMT_REQ_CREDIT_BUREAU_MON) FROM application_test) AS test_mean,
  (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_MON) FROM application_train) AS train_std, (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_MON) FROM application_test) AS test_std
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_QRT' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_QRT)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_QRT)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(AMT_REQ_CREDIT_BUREAU_QRT) FROM application_train) AS train_mean, (SELECT avg(AMT_REQ_CREDIT_BUREAU_QRT) FROM application_test) AS test_mean,
  (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_QRT) FROM application_train) AS train_std, (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_QRT) FROM application_test) AS test_std
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, (SELECT count(*) FROM application_train) AS train_rows, (SELECT count(*) FROM application_test) AS test_rows,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_YEAR)) / count(*) FROM application_train) AS train_null_share,
  (SELECT (count(*) - count(AMT_REQ_CREDIT_BUREAU_YEAR)) / count(*) FROM application_test) AS test_null_share,
  (SELECT avg(AMT_REQ_CREDIT_BUREAU_YEAR) FROM application_train) AS train_mean, (SELECT avg(AMT_REQ_CREDIT_BUREAU_YEAR) FROM application_test) AS test_mean,
  (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_YEAR) FROM application_train) AS train_std, (SELECT stddev_samp(AMT_REQ_CREDIT_BUREAU_YEAR) FROM application_test) AS test_std

SELECT 'application_train' AS table_name, 'SK_ID_CURR' AS column_name, count(*) AS rows, count(*) - count("SK_ID_CURR") AS nulls, (count(*) - count("SK_ID_CURR")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'TARGET' AS column_name, count(*) AS rows, count(*) - count("TARGET") AS nulls, (count(*) - count("TARGET")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_CONTRACT_TYPE") AS nulls, (count(*) - count("NAME_CONTRACT_TYPE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CODE_GENDER' AS column_name, count(*) AS rows, count(*) - count("CODE_GENDER") AS nulls, (count(*) - count("CODE_GENDER")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_CAR' AS column_name, count(*) AS rows, count(*) - count("FLAG_OWN_CAR") AS nulls, (count(*) - count("FLAG_OWN_CAR")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_OWN_REALTY' AS column_name, count(*) AS rows, count(*) - count("FLAG_OWN_REALTY") AS nulls, (count(*) - count("FLAG_OWN_REALTY")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_CHILDREN' AS column_name, count(*) AS rows, count(*) - count("CNT_CHILDREN") AS nulls, (count(*) - count("CNT_CHILDREN")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, count(*) AS rows, count(*) - count("AMT_INCOME_TOTAL") AS nulls, (count(*) - count("AMT_INCOME_TOTAL")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_CREDIT' AS column_name, count(*) AS rows, count(*) - count("AMT_CREDIT") AS nulls, (count(*) - count("AMT_CREDIT")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_ANNUITY' AS column_name, count(*) AS rows, count(*) - count("AMT_ANNUITY") AS nulls, (count(*) - count("AMT_ANNUITY")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_GOODS_PRICE' AS column_name, count(*) AS rows, count(*) - count("AMT_GOODS_PRICE") AS nulls, (count(*) - count("AMT_GOODS_PRICE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(*) AS rows, count(*) - count("NAME_TYPE_SUITE") AS nulls, (count(*) - count("NAME_TYPE_SUITE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_INCOME_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_INCOME_TYPE") AS nulls, (count(*) - count("NAME_INCOME_TYPE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_EDUCATION_TYPE") AS nulls, (count(*) - count("NAME_EDUCATION_TYPE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, count(*) AS rows, count(*) - count("NAME_FAMILY_STATUS") AS nulls, (count(*) - count("NAME_FAMILY_STATUS")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_HOUSING_TYPE") AS nulls, (count(*) - count("NAME_HOUSING_TYPE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, count(*) AS rows, count(*) - count("REGION_POPULATION_RELATIVE") AS nulls, (count(*) - count("REGION_POPULATION_RELATIVE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_BIRTH' AS column_name, count(*) AS rows, count(*) - count("DAYS_BIRTH") AS nulls, (count(*) - count("DAYS_BIRTH")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_EMPLOYED' AS column_name, count(*) AS rows, count(*) - count("DAYS_EMPLOYED") AS nulls, (count(*) - count("DAYS_EMPLOYED")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_REGISTRATION' AS column_name, count(*) AS rows, count(*) - count("DAYS_REGISTRATION") AS nulls, (count(*) - count("DAYS_REGISTRATION")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, count(*) AS rows, count(*) - count("DAYS_ID_PUBLISH") AS nulls, (count(*) - count("DAYS_ID_PUBLISH")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OWN_CAR_AGE' AS column_name, count(*) AS rows, count(*) - count("OWN_CAR_AGE") AS nulls, (count(*) - count("OWN_CAR_AGE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_MOBIL' AS column_name, count(*) AS rows, count(*) - count("FLAG_MOBIL") AS nulls, (count(*) - count("FLAG_MOBIL")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMP_PHONE' AS column_name, count(*) AS rows, count(*) - count("FLAG_EMP_PHONE") AS nulls, (count(*) - count("FLAG_EMP_PHONE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_WORK_PHONE' AS column_name, count(*) AS rows, count(*) - count("FLAG_WORK_PHONE") AS nulls, (count(*) - count("FLAG_WORK_PHONE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_CONT_MOBILE' AS column_name, count(*) AS rows, count(*) - count("FLAG_CONT_MOBILE") AS nulls, (count(*) - count("FLAG_CONT_MOBILE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_PHONE' AS column_name, count(*) AS rows, count(*) - count("FLAG_PHONE") AS nulls, (count(*) - count("FLAG_PHONE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_EMAIL' AS column_name, count(*) AS rows, count(*) - count("FLAG_EMAIL") AS nulls, (count(*) - count("FLAG_EMAIL")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OCCUPATION_TYPE' AS column_name, count(*) AS rows, count(*) - count("OCCUPATION_TYPE") AS nulls, (count(*) - count("OCCUPATION_TYPE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, count(*) AS rows, count(*) - count("CNT_FAM_MEMBERS") AS nulls, (count(*) - count("CNT_FAM_MEMBERS")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REGION_RATING_CLIENT' AS column_name, count(*) AS rows, count(*) - count("REGION_RATING_CLIENT") AS nulls, (count(*) - count("REGION_RATING_CLIENT")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(*) AS rows, count(*) - count("WEEKDAY_APPR_PROCESS_START") AS nulls, (count(*) - count("WEEKDAY_APPR_PROCESS_START")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, count(*) AS rows, count(*) - count("HOUR_APPR_PROCESS_START") AS nulls, (count(*) - count("HOUR_APPR_PROCESS_START")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'REG_REGION_NOT_LIVE_REGION' AS column_name, count(*) AS rows, count(*) - count("REG_REGION_NOT_LIVE_REGION") AS nulls, (count(*) - count("REG_REGION_NOT_LIVE_REGION")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'ORGANIZATION_TYPE' AS column_name, count(*) AS rows, count(*) - count("ORGANIZATION_TYPE") AS nulls, (count(*) - count("ORGANIZATION_TYPE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_1' AS column_name, count(*) AS rows, count(*) - count("EXT_SOURCE_1") AS nulls, (count(*) - count("EXT_SOURCE_1")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_2' AS column_name, count(*) AS rows, count(*) - count("EXT_SOURCE_2") AS nulls, (count(*) - count("EXT_SOURCE_2")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EXT_SOURCE_3' AS column_name, count(*) AS rows, count(*) - count("EXT_SOURCE_3") AS nulls, (count(*) - count("EXT_SOURCE_3")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'NONLIVINGAPARTMENTS_AVG' AS column_name, count(*) AS rows, count(*) - count("NONLIVINGAPARTMENTS_AVG") AS nulls, (count(*) - count("NONLIVINGAPARTMENTS_AVG")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FONDKAPREMONT_MODE' AS column_name, count(*) AS rows, count(*) - count("FONDKAPREMONT_MODE") AS nulls, (count(*) - count("FONDKAPREMONT_MODE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'HOUSETYPE_MODE' AS column_name, count(*) AS rows, count(*) - count("HOUSETYPE_MODE") AS nulls, (count(*) - count("HOUSETYPE_MODE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'WALLSMATERIAL_MODE' AS column_name, count(*) AS rows, count(*) - count("WALLSMATERIAL_MODE") AS nulls, (count(*) - count("WALLSMATERIAL_MODE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'EMERGENCYSTATE_MODE' AS column_name, count(*) AS rows, count(*) - count("EMERGENCYSTATE_MODE") AS nulls, (count(*) - count("EMERGENCYSTATE_MODE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, count(*) AS rows, count(*) - count("OBS_30_CNT_SOCIAL_CIRCLE") AS nulls, (count(*) - count("OBS_30_CNT_SOCIAL_CIRCLE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, count(*) AS rows, count(*) - count("DEF_30_CNT_SOCIAL_CIRCLE") AS nulls, (count(*) - count("DEF_30_CNT_SOCIAL_CIRCLE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, count(*) AS rows, count(*) - count("DAYS_LAST_PHONE_CHANGE") AS nulls, (count(*) - count("DAYS_LAST_PHONE_CHANGE")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_2") AS nulls, (count(*) - count("FLAG_DOCUMENT_2")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_3") AS nulls, (count(*) - count("FLAG_DOCUMENT_3")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_4' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_4") AS nulls, (count(*) - count("FLAG_DOCUMENT_4")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_5' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_5") AS nulls, (count(*) - count("FLAG_DOCUMENT_5")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_6' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_6") AS nulls, (count(*) - count("FLAG_DOCUMENT_6")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_7' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_7") AS nulls, (count(*) - count("FLAG_DOCUMENT_7")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'FLAG_DOCUMENT_8' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_8") AS nulls, (count(*) - count("FLAG_DOCUMENT_8")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_HOUR' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_HOUR") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_HOUR")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_DAY' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_DAY") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_DAY")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_WEEK' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_WEEK") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_WEEK")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_MON' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_MON") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_MON")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_QRT' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_QRT") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_QRT")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_train' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_YEAR") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_YEAR")) / count(*) AS null_share FROM application_train
UNION ALL
SELECT 'application_test' AS table_name, 'SK_ID_CURR' AS column_name, count(*) AS rows, count(*) - count("SK_ID_CURR") AS nulls, (count(*) - count("SK_ID_CURR")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_CONTRACT_TYPE") AS nulls, (count(*) - count("NAME_CONTRACT_TYPE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CODE_GENDER' AS column_name, count(*) AS rows, count(*) - count("CODE_GENDER") AS nulls, (count(*) - count("CODE_GENDER")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_CAR' AS column_name, count(*) AS rows, count(*) - count("FLAG_OWN_CAR") AS nulls, (count(*) - count("FLAG_OWN_CAR")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_OWN_REALTY' AS column_name, count(*) AS rows, count(*) - count("FLAG_OWN_REALTY") AS nulls, (count(*) - count("FLAG_OWN_REALTY")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_CHILDREN' AS column_name, count(*) AS rows, count(*) - count("CNT_CHILDREN") AS nulls, (count(*) - count("CNT_CHILDREN")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_INCOME_TOTAL' AS column_name, count(*) AS rows, count(*) - count("AMT_INCOME_TOTAL") AS nulls, (count(*) - count("AMT_INCOME_TOTAL")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_CREDIT' AS column_name, count(*) AS rows, count(*) - count("AMT_CREDIT") AS nulls, (count(*) - count("AMT_CREDIT")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_ANNUITY' AS column_name, count(*) AS rows, count(*) - count("AMT_ANNUITY") AS nulls, (count(*) - count("AMT_ANNUITY")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_GOODS_PRICE' AS column_name, count(*) AS rows, count(*) - count("AMT_GOODS_PRICE") AS nulls, (count(*) - count("AMT_GOODS_PRICE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(*) AS rows, count(*) - count("NAME_TYPE_SUITE") AS nulls, (count(*) - count("NAME_TYPE_SUITE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_INCOME_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_INCOME_TYPE") AS nulls, (count(*) - count("NAME_INCOME_TYPE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_EDUCATION_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_EDUCATION_TYPE") AS nulls, (count(*) - count("NAME_EDUCATION_TYPE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_FAMILY_STATUS' AS column_name, count(*) AS rows, count(*) - count("NAME_FAMILY_STATUS") AS nulls, (count(*) - count("NAME_FAMILY_STATUS")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NAME_HOUSING_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_HOUSING_TYPE") AS nulls, (count(*) - count("NAME_HOUSING_TYPE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_POPULATION_RELATIVE' AS column_name, count(*) AS rows, count(*) - count("REGION_POPULATION_RELATIVE") AS nulls, (count(*) - count("REGION_POPULATION_RELATIVE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_BIRTH' AS column_name, count(*) AS rows, count(*) - count("DAYS_BIRTH") AS nulls, (count(*) - count("DAYS_BIRTH")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_EMPLOYED' AS column_name, count(*) AS rows, count(*) - count("DAYS_EMPLOYED") AS nulls, (count(*) - count("DAYS_EMPLOYED")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_REGISTRATION' AS column_name, count(*) AS rows, count(*) - count("DAYS_REGISTRATION") AS nulls, (count(*) - count("DAYS_REGISTRATION")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_ID_PUBLISH' AS column_name, count(*) AS rows, count(*) - count("DAYS_ID_PUBLISH") AS nulls, (count(*) - count("DAYS_ID_PUBLISH")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OWN_CAR_AGE' AS column_name, count(*) AS rows, count(*) - count("OWN_CAR_AGE") AS nulls, (count(*) - count("OWN_CAR_AGE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_MOBIL' AS column_name, count(*) AS rows, count(*) - count("FLAG_MOBIL") AS nulls, (count(*) - count("FLAG_MOBIL")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMP_PHONE' AS column_name, count(*) AS rows, count(*) - count("FLAG_EMP_PHONE") AS nulls, (count(*) - count("FLAG_EMP_PHONE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_WORK_PHONE' AS column_name, count(*) AS rows, count(*) - count("FLAG_WORK_PHONE") AS nulls, (count(*) - count("FLAG_WORK_PHONE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_CONT_MOBILE' AS column_name, count(*) AS rows, count(*) - count("FLAG_CONT_MOBILE") AS nulls, (count(*) - count("FLAG_CONT_MOBILE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_PHONE' AS column_name, count(*) AS rows, count(*) - count("FLAG_PHONE") AS nulls, (count(*) - count("FLAG_PHONE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_EMAIL' AS column_name, count(*) AS rows, count(*) - count("FLAG_EMAIL") AS nulls, (count(*) - count("FLAG_EMAIL")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OCCUPATION_TYPE' AS column_name, count(*) AS rows, count(*) - count("OCCUPATION_TYPE") AS nulls, (count(*) - count("OCCUPATION_TYPE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'CNT_FAM_MEMBERS' AS column_name, count(*) AS rows, count(*) - count("CNT_FAM_MEMBERS") AS nulls, (count(*) - count("CNT_FAM_MEMBERS")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REGION_RATING_CLIENT' AS column_name, count(*) AS rows, count(*) - count("REGION_RATING_CLIENT") AS nulls, (count(*) - count("REGION_RATING_CLIENT")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(*) AS rows, count(*) - count("WEEKDAY_APPR_PROCESS_START") AS nulls, (count(*) - count("WEEKDAY_APPR_PROCESS_START")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, count(*) AS rows, count(*) - count("HOUR_APPR_PROCESS_START") AS nulls, (count(*) - count("HOUR_APPR_PROCESS_START")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'REG_REGION_NOT_LIVE_REGION' AS column_name, count(*) AS rows, count(*) - count("REG_REGION_NOT_LIVE_REGION") AS nulls, (count(*) - count("REG_REGION_NOT_LIVE_REGION")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'ORGANIZATION_TYPE' AS column_name, count(*) AS rows, count(*) - count("ORGANIZATION_TYPE") AS nulls, (count(*) - count("ORGANIZATION_TYPE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_1' AS column_name, count(*) AS rows, count(*) - count("EXT_SOURCE_1") AS nulls, (count(*) - count("EXT_SOURCE_1")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_2' AS column_name, count(*) AS rows, count(*) - count("EXT_SOURCE_2") AS nulls, (count(*) - count("EXT_SOURCE_2")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EXT_SOURCE_3' AS column_name, count(*) AS rows, count(*) - count("EXT_SOURCE_3") AS nulls, (count(*) - count("EXT_SOURCE_3")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'NONLIVINGAPARTMENTS_AVG' AS column_name, count(*) AS rows, count(*) - count("NONLIVINGAPARTMENTS_AVG") AS nulls, (count(*) - count("NONLIVINGAPARTMENTS_AVG")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FONDKAPREMONT_MODE' AS column_name, count(*) AS rows, count(*) - count("FONDKAPREMONT_MODE") AS nulls, (count(*) - count("FONDKAPREMONT_MODE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'HOUSETYPE_MODE' AS column_name, count(*) AS rows, count(*) - count("HOUSETYPE_MODE") AS nulls, (count(*) - count("HOUSETYPE_MODE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'WALLSMATERIAL_MODE' AS column_name, count(*) AS rows, count(*) - count("WALLSMATERIAL_MODE") AS nulls, (count(*) - count("WALLSMATERIAL_MODE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'EMERGENCYSTATE_MODE' AS column_name, count(*) AS rows, count(*) - count("EMERGENCYSTATE_MODE") AS nulls, (count(*) - count("EMERGENCYSTATE_MODE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'OBS_30_CNT_SOCIAL_CIRCLE' AS column_name, count(*) AS rows, count(*) - count("OBS_30_CNT_SOCIAL_CIRCLE") AS nulls, (count(*) - count("OBS_30_CNT_SOCIAL_CIRCLE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DEF_30_CNT_SOCIAL_CIRCLE' AS column_name, count(*) AS rows, count(*) - count("DEF_30_CNT_SOCIAL_CIRCLE") AS nulls, (count(*) - count("DEF_30_CNT_SOCIAL_CIRCLE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'DAYS_LAST_PHONE_CHANGE' AS column_name, count(*) AS rows, count(*) - count("DAYS_LAST_PHONE_CHANGE") AS nulls, (count(*) - count("DAYS_LAST_PHONE_CHANGE")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_2' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_2") AS nulls, (count(*) - count("FLAG_DOCUMENT_2")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_3' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_3") AS nulls, (count(*) - count("FLAG_DOCUMENT_3")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_4' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_4") AS nulls, (count(*) - count("FLAG_DOCUMENT_4")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_5' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_5") AS nulls, (count(*) - count("FLAG_DOCUMENT_5")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_6' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_6") AS nulls, (count(*) - count("FLAG_DOCUMENT_6")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_7' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_7") AS nulls, (count(*) - count("FLAG_DOCUMENT_7")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'FLAG_DOCUMENT_8' AS column_name, count(*) AS rows, count(*) - count("FLAG_DOCUMENT_8") AS nulls, (count(*) - count("FLAG_DOCUMENT_8")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_HOUR' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_HOUR") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_HOUR")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_DAY' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_DAY") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_DAY")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_WEEK' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_WEEK") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_WEEK")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_MON' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_MON") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_MON")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_QRT' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_QRT") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_QRT")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'application_test' AS table_name, 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, count(*) AS rows, count(*) - count("AMT_REQ_CREDIT_BUREAU_YEAR") AS nulls, (count(*) - count("AMT_REQ_CREDIT_BUREAU_YEAR")) / count(*) AS null_share FROM application_test
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_BUREAU' AS column_name, count(*) AS rows, count(*) - count("SK_ID_BUREAU") AS nulls, (count(*) - count("SK_ID_BUREAU")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'SK_ID_CURR' AS column_name, count(*) AS rows, count(*) - count("SK_ID_CURR") AS nulls, (count(*) - count("SK_ID_CURR")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_ACTIVE' AS column_name, count(*) AS rows, count(*) - count("CREDIT_ACTIVE") AS nulls, (count(*) - count("CREDIT_ACTIVE")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_CURRENCY' AS column_name, count(*) AS rows, count(*) - count("CREDIT_CURRENCY") AS nulls, (count(*) - count("CREDIT_CURRENCY")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT' AS column_name, count(*) AS rows, count(*) - count("DAYS_CREDIT") AS nulls, (count(*) - count("DAYS_CREDIT")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_DAY_OVERDUE' AS column_name, count(*) AS rows, count(*) - count("CREDIT_DAY_OVERDUE") AS nulls, (count(*) - count("CREDIT_DAY_OVERDUE")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_ENDDATE' AS column_name, count(*) AS rows, count(*) - count("DAYS_CREDIT_ENDDATE") AS nulls, (count(*) - count("DAYS_CREDIT_ENDDATE")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_ENDDATE_FACT' AS column_name, count(*) AS rows, count(*) - count("DAYS_ENDDATE_FACT") AS nulls, (count(*) - count("DAYS_ENDDATE_FACT")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_MAX_OVERDUE' AS column_name, count(*) AS rows, count(*) - count("AMT_CREDIT_MAX_OVERDUE") AS nulls, (count(*) - count("AMT_CREDIT_MAX_OVERDUE")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CNT_CREDIT_PROLONG' AS column_name, count(*) AS rows, count(*) - count("CNT_CREDIT_PROLONG") AS nulls, (count(*) - count("CNT_CREDIT_PROLONG")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM' AS column_name, count(*) AS rows, count(*) - count("AMT_CREDIT_SUM") AS nulls, (count(*) - count("AMT_CREDIT_SUM")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_DEBT' AS column_name, count(*) AS rows, count(*) - count("AMT_CREDIT_SUM_DEBT") AS nulls, (count(*) - count("AMT_CREDIT_SUM_DEBT")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_LIMIT' AS column_name, count(*) AS rows, count(*) - count("AMT_CREDIT_SUM_LIMIT") AS nulls, (count(*) - count("AMT_CREDIT_SUM_LIMIT")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_CREDIT_SUM_OVERDUE' AS column_name, count(*) AS rows, count(*) - count("AMT_CREDIT_SUM_OVERDUE") AS nulls, (count(*) - count("AMT_CREDIT_SUM_OVERDUE")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'CREDIT_TYPE' AS column_name, count(*) AS rows, count(*) - count("CREDIT_TYPE") AS nulls, (count(*) - count("CREDIT_TYPE")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'DAYS_CREDIT_UPDATE' AS column_name, count(*) AS rows, count(*) - count("DAYS_CREDIT_UPDATE") AS nulls, (count(*) - count("DAYS_CREDIT_UPDATE")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau' AS table_name, 'AMT_ANNUITY' AS column_name, count(*) AS rows, count(*) - count("AMT_ANNUITY") AS nulls, (count(*) - count("AMT_ANNUITY")) / count(*) AS null_share FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, 'SK_ID_BUREAU' AS column_name, count(*) AS rows, count(*) - count("SK_ID_BUREAU") AS nulls, (count(*) - count("SK_ID_BUREAU")) / count(*) AS null_share FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, count(*) AS rows, count(*) - count("MONTHS_BALANCE") AS nulls, (count(*) - count("MONTHS_BALANCE")) / count(*) AS null_share FROM bureau_balance
UNION ALL
SELECT 'bureau_balance' AS table_name, 'STATUS' AS column_name, count(*) AS rows, count(*) - count("STATUS") AS nulls, (count(*) - count("STATUS")) / count(*) AS null_share FROM bureau_balance
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_PREV' AS column_name, count(*) AS rows, count(*) - count("SK_ID_PREV") AS nulls, (count(*) - count("SK_ID_PREV")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'SK_ID_CURR' AS column_name, count(*) AS rows, count(*) - count("SK_ID_CURR") AS nulls, (count(*) - count("SK_ID_CURR")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_CONTRACT_TYPE") AS nulls, (count(*) - count("NAME_CONTRACT_TYPE")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_ANNUITY' AS column_name, count(*) AS rows, count(*) - count("AMT_ANNUITY") AS nulls, (count(*) - count("AMT_ANNUITY")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_APPLICATION' AS column_name, count(*) AS rows, count(*) - count("AMT_APPLICATION") AS nulls, (count(*) - count("AMT_APPLICATION")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_CREDIT' AS column_name, count(*) AS rows, count(*) - count("AMT_CREDIT") AS nulls, (count(*) - count("AMT_CREDIT")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_DOWN_PAYMENT' AS column_name, count(*) AS rows, count(*) - count("AMT_DOWN_PAYMENT") AS nulls, (count(*) - count("AMT_DOWN_PAYMENT")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'AMT_GOODS_PRICE' AS column_name, count(*) AS rows, count(*) - count("AMT_GOODS_PRICE") AS nulls, (count(*) - count("AMT_GOODS_PRICE")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'WEEKDAY_APPR_PROCESS_START' AS column_name, count(*) AS rows, count(*) - count("WEEKDAY_APPR_PROCESS_START") AS nulls, (count(*) - count("WEEKDAY_APPR_PROCESS_START")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'HOUR_APPR_PROCESS_START' AS column_name, count(*) AS rows, count(*) - count("HOUR_APPR_PROCESS_START") AS nulls, (count(*) - count("HOUR_APPR_PROCESS_START")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'FLAG_LAST_APPL_PER_CONTRACT' AS column_name, count(*) AS rows, count(*) - count("FLAG_LAST_APPL_PER_CONTRACT") AS nulls, (count(*) - count("FLAG_LAST_APPL_PER_CONTRACT")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_LAST_APPL_IN_DAY' AS column_name, count(*) AS rows, count(*) - count("NFLAG_LAST_APPL_IN_DAY") AS nulls, (count(*) - count("NFLAG_LAST_APPL_IN_DAY")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_DOWN_PAYMENT' AS column_name, count(*) AS rows, count(*) - count("RATE_DOWN_PAYMENT") AS nulls, (count(*) - count("RATE_DOWN_PAYMENT")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_INTEREST_PRIMARY' AS column_name, count(*) AS rows, count(*) - count("RATE_INTEREST_PRIMARY") AS nulls, (count(*) - count("RATE_INTEREST_PRIMARY")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'RATE_INTEREST_PRIVILEGED' AS column_name, count(*) AS rows, count(*) - count("RATE_INTEREST_PRIVILEGED") AS nulls, (count(*) - count("RATE_INTEREST_PRIVILEGED")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CASH_LOAN_PURPOSE' AS column_name, count(*) AS rows, count(*) - count("NAME_CASH_LOAN_PURPOSE") AS nulls, (count(*) - count("NAME_CASH_LOAN_PURPOSE")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, count(*) AS rows, count(*) - count("NAME_CONTRACT_STATUS") AS nulls, (count(*) - count("NAME_CONTRACT_STATUS")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_DECISION' AS column_name, count(*) AS rows, count(*) - count("DAYS_DECISION") AS nulls, (count(*) - count("DAYS_DECISION")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_PAYMENT_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_PAYMENT_TYPE") AS nulls, (count(*) - count("NAME_PAYMENT_TYPE")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CODE_REJECT_REASON' AS column_name, count(*) AS rows, count(*) - count("CODE_REJECT_REASON") AS nulls, (count(*) - count("CODE_REJECT_REASON")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_TYPE_SUITE' AS column_name, count(*) AS rows, count(*) - count("NAME_TYPE_SUITE") AS nulls, (count(*) - count("NAME_TYPE_SUITE")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_CLIENT_TYPE' AS column_name, count(*) AS rows, count(*) - count("NAME_CLIENT_TYPE") AS nulls, (count(*) - count("NAME_CLIENT_TYPE")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_GOODS_CATEGORY' AS column_name, count(*) AS rows, count(*) - count("NAME_GOODS_CATEGORY") AS nulls, (count(*) - count("NAME_GOODS_CATEGORY")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NAME_SELLER_INDUSTRY' AS column_name, count(*) AS rows, count(*) - count("NAME_SELLER_INDUSTRY") AS nulls, (count(*) - count("NAME_SELLER_INDUSTRY")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'CNT_PAYMENT' AS column_name, count(*) AS rows, count(*) - count("CNT_PAYMENT") AS nulls, (count(*) - count("CNT_PAYMENT")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'PRODUCT_COMBINATION' AS column_name, count(*) AS rows, count(*) - count("PRODUCT_COMBINATION") AS nulls, (count(*) - count("PRODUCT_COMBINATION")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DRAWING' AS column_name, count(*) AS rows, count(*) - count("DAYS_FIRST_DRAWING") AS nulls, (count(*) - count("DAYS_FIRST_DRAWING")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_FIRST_DUE' AS column_name, count(*) AS rows, count(*) - count("DAYS_FIRST_DUE") AS nulls, (count(*) - count("DAYS_FIRST_DUE")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE_1ST_VERSION' AS column_name, count(*) AS rows, count(*) - count("DAYS_LAST_DUE_1ST_VERSION") AS nulls, (count(*) - count("DAYS_LAST_DUE_1ST_VERSION")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_LAST_DUE' AS column_name, count(*) AS rows, count(*) - count("DAYS_LAST_DUE") AS nulls, (count(*) - count("DAYS_LAST_DUE")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'DAYS_TERMINATION' AS column_name, count(*) AS rows, count(*) - count("DAYS_TERMINATION") AS nulls, (count(*) - count("DAYS_TERMINATION")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'previous_application' AS table_name, 'NFLAG_INSURED_ON_APPROVAL' AS column_name, count(*) AS rows, count(*) - count("NFLAG_INSURED_ON_APPROVAL") AS nulls, (count(*) - count("NFLAG_INSURED_ON_APPROVAL")) / count(*) AS null_share FROM previous_application
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_PREV' AS column_name, count(*) AS rows, count(*) - count("SK_ID_PREV") AS nulls, (count(*) - count("SK_ID_PREV")) / count(*) AS null_share FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_ID_CURR' AS column_name, count(*) AS rows, count(*) - count("SK_ID_CURR") AS nulls, (count(*) - count("SK_ID_CURR")) / count(*) AS null_share FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, count(*) AS rows, count(*) - count("MONTHS_BALANCE") AS nulls, (count(*) - count("MONTHS_BALANCE")) / count(*) AS null_share FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT' AS column_name, count(*) AS rows, count(*) - count("CNT_INSTALMENT") AS nulls, (count(*) - count("CNT_INSTALMENT")) / count(*) AS null_share FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'CNT_INSTALMENT_FUTURE' AS column_name, count(*) AS rows, count(*) - count("CNT_INSTALMENT_FUTURE") AS nulls, (count(*) - count("CNT_INSTALMENT_FUTURE")) / count(*) AS null_share FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, count(*) AS rows, count(*) - count("NAME_CONTRACT_STATUS") AS nulls, (count(*) - count("NAME_CONTRACT_STATUS")) / count(*) AS null_share FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD' AS column_name, count(*) AS rows, count(*) - count("SK_DPD") AS nulls, (count(*) - count("SK_DPD")) / count(*) AS null_share FROM pos_cash_balance
UNION ALL
SELECT 'pos_cash_balance' AS table_name, 'SK_DPD_DEF' AS column_name, count(*) AS rows, count(*) - count("SK_DPD_DEF") AS nulls, (count(*) - count("SK_DPD_DEF")) / count(*) AS null_share FROM pos_cash_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_PREV' AS column_name, count(*) AS rows, count(*) - count("SK_ID_PREV") AS nulls, (count(*) - count("SK_ID_PREV")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_ID_CURR' AS column_name, count(*) AS rows, count(*) - count("SK_ID_CURR") AS nulls, (count(*) - count("SK_ID_CURR")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'MONTHS_BALANCE' AS column_name, count(*) AS rows, count(*) - count("MONTHS_BALANCE") AS nulls, (count(*) - count("MONTHS_BALANCE")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_BALANCE' AS column_name, count(*) AS rows, count(*) - count("AMT_BALANCE") AS nulls, (count(*) - count("AMT_BALANCE")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_CREDIT_LIMIT_ACTUAL' AS column_name, count(*) AS rows, count(*) - count("AMT_CREDIT_LIMIT_ACTUAL") AS nulls, (count(*) - count("AMT_CREDIT_LIMIT_ACTUAL")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_ATM_CURRENT' AS column_name, count(*) AS rows, count(*) - count("AMT_DRAWINGS_ATM_CURRENT") AS nulls, (count(*) - count("AMT_DRAWINGS_ATM_CURRENT")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_CURRENT' AS column_name, count(*) AS rows, count(*) - count("AMT_DRAWINGS_CURRENT") AS nulls, (count(*) - count("AMT_DRAWINGS_CURRENT")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_OTHER_CURRENT' AS column_name, count(*) AS rows, count(*) - count("AMT_DRAWINGS_OTHER_CURRENT") AS nulls, (count(*) - count("AMT_DRAWINGS_OTHER_CURRENT")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_DRAWINGS_POS_CURRENT' AS column_name, count(*) AS rows, count(*) - count("AMT_DRAWINGS_POS_CURRENT") AS nulls, (count(*) - count("AMT_DRAWINGS_POS_CURRENT")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_INST_MIN_REGULARITY' AS column_name, count(*) AS rows, count(*) - count("AMT_INST_MIN_REGULARITY") AS nulls, (count(*) - count("AMT_INST_MIN_REGULARITY")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_CURRENT' AS column_name, count(*) AS rows, count(*) - count("AMT_PAYMENT_CURRENT") AS nulls, (count(*) - count("AMT_PAYMENT_CURRENT")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_PAYMENT_TOTAL_CURRENT' AS column_name, count(*) AS rows, count(*) - count("AMT_PAYMENT_TOTAL_CURRENT") AS nulls, (count(*) - count("AMT_PAYMENT_TOTAL_CURRENT")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_RECEIVABLE_PRINCIPAL' AS column_name, count(*) AS rows, count(*) - count("AMT_RECEIVABLE_PRINCIPAL") AS nulls, (count(*) - count("AMT_RECEIVABLE_PRINCIPAL")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_RECIVABLE' AS column_name, count(*) AS rows, count(*) - count("AMT_RECIVABLE") AS nulls, (count(*) - count("AMT_RECIVABLE")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'AMT_TOTAL_RECEIVABLE' AS column_name, count(*) AS rows, count(*) - count("AMT_TOTAL_RECEIVABLE") AS nulls, (count(*) - count("AMT_TOTAL_RECEIVABLE")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_ATM_CURRENT' AS column_name, count(*) AS rows, count(*) - count("CNT_DRAWINGS_ATM_CURRENT") AS nulls, (count(*) - count("CNT_DRAWINGS_ATM_CURRENT")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_CURRENT' AS column_name, count(*) AS rows, count(*) - count("CNT_DRAWINGS_CURRENT") AS nulls, (count(*) - count("CNT_DRAWINGS_CURRENT")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_OTHER_CURRENT' AS column_name, count(*) AS rows, count(*) - count("CNT_DRAWINGS_OTHER_CURRENT") AS nulls, (count(*) - count("CNT_DRAWINGS_OTHER_CURRENT")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_DRAWINGS_POS_CURRENT' AS column_name, count(*) AS rows, count(*) - count("CNT_DRAWINGS_POS_CURRENT") AS nulls, (count(*) - count("CNT_DRAWINGS_POS_CURRENT")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'CNT_INSTALMENT_MATURE_CUM' AS column_name, count(*) AS rows, count(*) - count("CNT_INSTALMENT_MATURE_CUM") AS nulls, (count(*) - count("CNT_INSTALMENT_MATURE_CUM")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'NAME_CONTRACT_STATUS' AS column_name, count(*) AS rows, count(*) - count("NAME_CONTRACT_STATUS") AS nulls, (count(*) - count("NAME_CONTRACT_STATUS")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD' AS column_name, count(*) AS rows, count(*) - count("SK_DPD") AS nulls, (count(*) - count("SK_DPD")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'credit_card_balance' AS table_name, 'SK_DPD_DEF' AS column_name, count(*) AS rows, count(*) - count("SK_DPD_DEF") AS nulls, (count(*) - count("SK_DPD_DEF")) / count(*) AS null_share FROM credit_card_balance
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_PREV' AS column_name, count(*) AS rows, count(*) - count("SK_ID_PREV") AS nulls, (count(*) - count("SK_ID_PREV")) / count(*) AS null_share FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'SK_ID_CURR' AS column_name, count(*) AS rows, count(*) - count("SK_ID_CURR") AS nulls, (count(*) - count("SK_ID_CURR")) / count(*) AS null_share FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_VERSION' AS column_name, count(*) AS rows, count(*) - count("NUM_INSTALMENT_VERSION") AS nulls, (count(*) - count("NUM_INSTALMENT_VERSION")) / count(*) AS null_share FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'NUM_INSTALMENT_NUMBER' AS column_name, count(*) AS rows, count(*) - count("NUM_INSTALMENT_NUMBER") AS nulls, (count(*) - count("NUM_INSTALMENT_NUMBER")) / count(*) AS null_share FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_INSTALMENT' AS column_name, count(*) AS rows, count(*) - count("DAYS_INSTALMENT") AS nulls, (count(*) - count("DAYS_INSTALMENT")) / count(*) AS null_share FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'DAYS_ENTRY_PAYMENT' AS column_name, count(*) AS rows, count(*) - count("DAYS_ENTRY_PAYMENT") AS nulls, (count(*) - count("DAYS_ENTRY_PAYMENT")) / count(*) AS null_share FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_INSTALMENT' AS column_name, count(*) AS rows, count(*) - count("AMT_INSTALMENT") AS nulls, (count(*) - count("AMT_INSTALMENT")) / count(*) AS null_share FROM installments_payments
UNION ALL
SELECT 'installments_payments' AS table_name, 'AMT_PAYMENT' AS column_name, count(*) AS rows, count(*) - count("AMT_PAYMENT") AS nulls, (count(*) - count("AMT_PAYMENT")) / count(*) AS null_share FROM installments_payments
UNION ALL
SELECT 'outside_preds_valid' AS table_name, 'SK_ID_CURR' AS column_name, count(*) AS rows, count(*) - count("SK_ID_CURR") AS nulls, (count(*) - count("SK_ID_CURR")) / count(*) AS null_share FROM outside_preds_valid
UNION ALL
SELECT 'outside_preds_valid' AS table_name, 'fold_id' AS column_name, count(*) AS rows, count(*) - count("fold_id") AS nulls, (count(*) - count("fold_id")) / count(*) AS null_share FROM outside_preds_valid
UNION ALL
SELECT 'outside_preds_valid' AS table_name, 'lightGBM_prediction' AS column_name, count(*) AS rows, count(*) - count("lightGBM_prediction") AS nulls, (count(*) - count("lightGBM_prediction")) / count(*) AS null_share FROM outside_preds_valid
UNION ALL
SELECT 'outside_preds_test' AS table_name, 'SK_ID_CURR' AS column_name, count(*) AS rows, count(*) - count("SK_ID_CURR") AS nulls, (count(*) - count("SK_ID_CURR")) / count(*) AS null_share FROM outside_preds_test
UNION ALL
SELECT 'outside_preds_test' AS table_name, 'fold_id' AS column_name, count(*) AS rows, count(*) - count("fold_id") AS nulls, (count(*) - count("fold_id")) / count(*) AS null_share FROM outside_preds_test
UNION ALL
SELECT 'outside_preds_test' AS table_name, 'lightGBM_prediction' AS column_name, count(*) AS rows, count(*) - count("lightGBM_prediction") AS nulls, (count(*) - count("lightGBM_prediction")) / count(*) AS null_share FROM outside_preds_test
UNION ALL
SELECT 'sample_submission' AS table_name, 'SK_ID_CURR' AS column_name, count(*) AS rows, count(*) - count("SK_ID_CURR") AS nulls, (count(*) - count("SK_ID_CURR")) / count(*) AS null_share FROM sample_submission
UNION ALL
SELECT 'sample_submission' AS table_name, 'TARGET' AS column_name, count(*) AS rows, count(*) - count("TARGET") AS nulls, (count(*) - count("TARGET")) / count(*) AS null_share FROM sample_submission

SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN::INTEGER AS CNT_CHILDREN, AMT_INCOME_TOTAL::FLOAT AS AMT_INCOME_TOTAL, AMT_CREDIT::FLOAT AS AMT_CREDIT, AMT_ANNUITY::FLOAT AS AMT_ANNUITY, AMT_GOODS_PRICE::FLOAT AS AMT_GOODS_PRICE, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, REGION_POPULATION_RELATIVE::FLOAT AS REGION_POPULATION_RELATIVE, DAYS_BIRTH::INTEGER AS DAYS_BIRTH, DAYS_EMPLOYED::INTEGER AS DAYS_EMPLOYED, DAYS_REGISTRATION::FLOAT AS DAYS_REGISTRATION, DAYS_ID_PUBLISH::INTEGER AS DAYS_ID_PUBLISH, OWN_CAR_AGE::FLOAT AS OWN_CAR_AGE, FLAG_MOBIL::INTEGER AS FLAG_MOBIL, FLAG_EMP_PHONE::INTEGER AS FLAG_EMP_PHONE, FLAG_WORK_PHONE::INTEGER AS FLAG_WORK_PHONE, FLAG_CONT_MOBILE::INTEGER AS FLAG_CONT_MOBILE, FLAG_PHONE::INTEGER AS FLAG_PHONE, FLAG_EMAIL::INTEGER AS FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS::FLOAT AS CNT_FAM_MEMBERS, REGION_RATING_CLIENT::INTEGER AS REGION_RATING_CLIENT, WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START::INTEGER AS HOUR_APPR_PROCESS_START, REG_REGION_NOT_LIVE_REGION::INTEGER AS REG_REGION_NOT_LIVE_REGION, ORGANIZATION_TYPE, EXT_SOURCE_1::FLOAT AS EXT_SOURCE_1, EXT_SOURCE_2::FLOAT AS EXT_SOURCE_2, EXT_SOURCE_3::FLOAT AS EXT_SOURCE_3, NONLIVINGAPARTMENTS_AVG::FLOAT AS NONLIVINGAPARTMENTS_AVG, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE, OBS_30_CNT_SOCIAL_CIRCLE::FLOAT AS OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE::FLOAT AS DEF_30_CNT_SOCIAL_CIRCLE, DAYS_LAST_PHONE_CHANGE::FLOAT AS DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2::INTEGER AS FLAG_DOCUMENT_2, FLAG_DOCUMENT_3::INTEGER AS FLAG_DOCUMENT_3, FLAG_DOCUMENT_4::INTEGER AS FLAG_DOCUMENT_4, FLAG_DOCUMENT_5::INTEGER AS FLAG_DOCUMENT_5, FLAG_DOCUMENT_6::INTEGER AS FLAG_DOCUMENT_6, FLAG_DOCUMENT_7::INTEGER AS FLAG_DOCUMENT_7, FLAG_DOCUMENT_8::INTEGER AS FLAG_DOCUMENT_8, AMT_REQ_CREDIT_BUREAU_HOUR::FLOAT AS AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY::FLOAT AS AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK::FLOAT AS AMT_REQ_CREDIT_BUREAU_WEEK, AMT_REQ_CREDIT_BUREAU_MON::FLOAT AS AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT::FLOAT AS AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR::FLOAT AS AMT_REQ_CREDIT_BUREAU_YEAR, 'train' AS split, TARGET FROM application_train
UNION ALL
SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN::INTEGER AS CNT_CHILDREN, AMT_INCOME_TOTAL::FLOAT AS AMT_INCOME_TOTAL, AMT_CREDIT::FLOAT AS AMT_CREDIT, AMT_ANNUITY::FLOAT AS AMT_ANNUITY, AMT_GOODS_PRICE::FLOAT AS AMT_GOODS_PRICE, NAME_TYPE_SUITE, NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, REGION_POPULATION_RELATIVE::FLOAT AS REGION_POPULATION_RELATIVE, DAYS_BIRTH::INTEGER AS DAYS_BIRTH, DAYS_EMPLOYED::INTEGER AS DAYS_EMPLOYED, DAYS_REGISTRATION::FLOAT AS DAYS_REGISTRATION, DAYS_ID_PUBLISH::INTEGER AS DAYS_ID_PUBLISH, OWN_CAR_AGE::FLOAT AS OWN_CAR_AGE, FLAG_MOBIL::INTEGER AS FLAG_MOBIL, FLAG_EMP_PHONE::INTEGER AS FLAG_EMP_PHONE, FLAG_WORK_PHONE::INTEGER AS FLAG_WORK_PHONE, FLAG_CONT_MOBILE::INTEGER AS FLAG_CONT_MOBILE, FLAG_PHONE::INTEGER AS FLAG_PHONE, FLAG_EMAIL::INTEGER AS FLAG_EMAIL, OCCUPATION_TYPE, CNT_FAM_MEMBERS::FLOAT AS CNT_FAM_MEMBERS, REGION_RATING_CLIENT::INTEGER AS REGION_RATING_CLIENT, WEEKDAY_APPR_PROCESS_START, HOUR_APPR_PROCESS_START::INTEGER AS HOUR_APPR_PROCESS_START, REG_REGION_NOT_LIVE_REGION::INTEGER AS REG_REGION_NOT_LIVE_REGION, ORGANIZATION_TYPE, EXT_SOURCE_1::FLOAT AS EXT_SOURCE_1, EXT_SOURCE_2::FLOAT AS EXT_SOURCE_2, EXT_SOURCE_3::FLOAT AS EXT_SOURCE_3, NONLIVINGAPARTMENTS_AVG::FLOAT AS NONLIVINGAPARTMENTS_AVG, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE, EMERGENCYSTATE_MODE, OBS_30_CNT_SOCIAL_CIRCLE::FLOAT AS OBS_30_CNT_SOCIAL_CIRCLE, DEF_30_CNT_SOCIAL_CIRCLE::FLOAT AS DEF_30_CNT_SOCIAL_CIRCLE, DAYS_LAST_PHONE_CHANGE::FLOAT AS DAYS_LAST_PHONE_CHANGE, FLAG_DOCUMENT_2::INTEGER AS FLAG_DOCUMENT_2, FLAG_DOCUMENT_3::INTEGER AS FLAG_DOCUMENT_3, FLAG_DOCUMENT_4::INTEGER AS FLAG_DOCUMENT_4, FLAG_DOCUMENT_5::INTEGER AS FLAG_DOCUMENT_5, FLAG_DOCUMENT_6::INTEGER AS FLAG_DOCUMENT_6, FLAG_DOCUMENT_7::INTEGER AS FLAG_DOCUMENT_7, FLAG_DOCUMENT_8::INTEGER AS FLAG_DOCUMENT_8, AMT_REQ_CREDIT_BUREAU_HOUR::FLOAT AS AMT_REQ_CREDIT_BUREAU_HOUR, AMT_REQ_CREDIT_BUREAU_DAY::FLOAT AS AMT_REQ_CREDIT_BUREAU_DAY, AMT_REQ_CREDIT_BUREAU_WEEK::FLOAT AS AMT_REQ_CREDIT_BUREAU_WEEK, AMT_REQ_CREDIT_BUREAU_MON::FLOAT AS AMT_REQ_CREDIT_BUREAU_MON, AMT_REQ_CREDIT_BUREAU_QRT::FLOAT AS AMT_REQ_CREDIT_BUREAU_QRT, AMT_REQ_CREDIT_BUREAU_YEAR::FLOAT AS AMT_REQ_CREDIT_BUREAU_YEAR, 'test', NULL::INTEGER FROM application_test

WITH apps AS (SELECT 'train' AS split, * EXCLUDE (TARGET) FROM application_train UNION ALL SELECT 'test', * FROM application_test)
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'AMT_INCOME_TOTAL' AS denominator, CASE WHEN AMT_INCOME_TOTAL::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / AMT_INCOME_TOTAL::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'AMT_CREDIT' AS denominator, CASE WHEN AMT_CREDIT::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / AMT_CREDIT::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'AMT_ANNUITY' AS denominator, CASE WHEN AMT_ANNUITY::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / AMT_ANNUITY::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'AMT_GOODS_PRICE' AS denominator, CASE WHEN AMT_GOODS_PRICE::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / AMT_GOODS_PRICE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'DAYS_BIRTH' AS denominator, CASE WHEN DAYS_BIRTH::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / DAYS_BIRTH::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'DAYS_EMPLOYED' AS denominator, CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / nullif(DAYS_EMPLOYED, 365243)::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'DAYS_REGISTRATION' AS denominator, CASE WHEN DAYS_REGISTRATION::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / DAYS_REGISTRATION::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'OWN_CAR_AGE' AS denominator, CASE WHEN OWN_CAR_AGE::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / OWN_CAR_AGE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'EXT_SOURCE_1' AS denominator, CASE WHEN EXT_SOURCE_1::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / EXT_SOURCE_1::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'EXT_SOURCE_2' AS denominator, CASE WHEN EXT_SOURCE_2::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / EXT_SOURCE_2::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'CNT_CHILDREN' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN CNT_CHILDREN::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN CNT_CHILDREN::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE CNT_CHILDREN::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'AMT_CREDIT' AS denominator, CASE WHEN AMT_CREDIT::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / AMT_CREDIT::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'AMT_ANNUITY' AS denominator, CASE WHEN AMT_ANNUITY::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / AMT_ANNUITY::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'AMT_GOODS_PRICE' AS denominator, CASE WHEN AMT_GOODS_PRICE::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / AMT_GOODS_PRICE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'DAYS_BIRTH' AS denominator, CASE WHEN DAYS_BIRTH::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / DAYS_BIRTH::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'DAYS_EMPLOYED' AS denominator, CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / nullif(DAYS_EMPLOYED, 365243)::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'DAYS_REGISTRATION' AS denominator, CASE WHEN DAYS_REGISTRATION::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / DAYS_REGISTRATION::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'OWN_CAR_AGE' AS denominator, CASE WHEN OWN_CAR_AGE::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / OWN_CAR_AGE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'EXT_SOURCE_1' AS denominator, CASE WHEN EXT_SOURCE_1::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / EXT_SOURCE_1::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'EXT_SOURCE_2' AS denominator, CASE WHEN EXT_SOURCE_2::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / EXT_SOURCE_2::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_INCOME_TOTAL' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN AMT_INCOME_TOTAL::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_INCOME_TOTAL::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_INCOME_TOTAL::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'AMT_ANNUITY' AS denominator, CASE WHEN AMT_ANNUITY::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / AMT_ANNUITY::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'AMT_GOODS_PRICE' AS denominator, CASE WHEN AMT_GOODS_PRICE::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / AMT_GOODS_PRICE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'DAYS_BIRTH' AS denominator, CASE WHEN DAYS_BIRTH::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / DAYS_BIRTH::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'DAYS_EMPLOYED' AS denominator, CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / nullif(DAYS_EMPLOYED, 365243)::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'DAYS_REGISTRATION' AS denominator, CASE WHEN DAYS_REGISTRATION::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / DAYS_REGISTRATION::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'OWN_CAR_AGE' AS denominator, CASE WHEN OWN_CAR_AGE::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / OWN_CAR_AGE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'EXT_SOURCE_1' AS denominator, CASE WHEN EXT_SOURCE_1::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / EXT_SOURCE_1::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'EXT_SOURCE_2' AS denominator, CASE WHEN EXT_SOURCE_2::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / EXT_SOURCE_2::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_CREDIT' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN AMT_CREDIT::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_CREDIT::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_CREDIT::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_ANNUITY' AS numerator, 'AMT_GOODS_PRICE' AS denominator, CASE WHEN AMT_GOODS_PRICE::DOUBLE = 0 THEN (CASE WHEN AMT_ANNUITY::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY::DOUBLE / AMT_GOODS_PRICE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_ANNUITY' AS numerator, 'DAYS_BIRTH' AS denominator, CASE WHEN DAYS_BIRTH::DOUBLE = 0 THEN (CASE WHEN AMT_ANNUITY::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY::DOUBLE / DAYS_BIRTH::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_ANNUITY' AS numerator, 'DAYS_EMPLOYED' AS denominator, CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE = 0 THEN (CASE WHEN AMT_ANNUITY::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY::DOUBLE / nullif(DAYS_EMPLOYED, 365243)::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_ANNUITY' AS numerator, 'DAYS_REGISTRATION' AS denominator, CASE WHEN DAYS_REGISTRATION::DOUBLE = 0 THEN (CASE WHEN AMT_ANNUITY::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY::DOUBLE / DAYS_REGISTRATION::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_ANNUITY' AS numerator, 'OWN_CAR_AGE' AS denominator, CASE WHEN OWN_CAR_AGE::DOUBLE = 0 THEN (CASE WHEN AMT_ANNUITY::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY::DOUBLE / OWN_CAR_AGE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_ANNUITY' AS numerator, 'EXT_SOURCE_1' AS denominator, CASE WHEN EXT_SOURCE_1::DOUBLE = 0 THEN (CASE WHEN AMT_ANNUITY::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY::DOUBLE / EXT_SOURCE_1::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_ANNUITY' AS numerator, 'EXT_SOURCE_2' AS denominator, CASE WHEN EXT_SOURCE_2::DOUBLE = 0 THEN (CASE WHEN AMT_ANNUITY::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY::DOUBLE / EXT_SOURCE_2::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_ANNUITY' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN AMT_ANNUITY::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_ANNUITY' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN AMT_ANNUITY::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_ANNUITY' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN AMT_ANNUITY::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_ANNUITY::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_ANNUITY::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_GOODS_PRICE' AS numerator, 'DAYS_BIRTH' AS denominator, CASE WHEN DAYS_BIRTH::DOUBLE = 0 THEN (CASE WHEN AMT_GOODS_PRICE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_GOODS_PRICE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_GOODS_PRICE::DOUBLE / DAYS_BIRTH::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_GOODS_PRICE' AS numerator, 'DAYS_EMPLOYED' AS denominator, CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE = 0 THEN (CASE WHEN AMT_GOODS_PRICE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_GOODS_PRICE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_GOODS_PRICE::DOUBLE / nullif(DAYS_EMPLOYED, 365243)::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_GOODS_PRICE' AS numerator, 'DAYS_REGISTRATION' AS denominator, CASE WHEN DAYS_REGISTRATION::DOUBLE = 0 THEN (CASE WHEN AMT_GOODS_PRICE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_GOODS_PRICE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_GOODS_PRICE::DOUBLE / DAYS_REGISTRATION::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_GOODS_PRICE' AS numerator, 'OWN_CAR_AGE' AS denominator, CASE WHEN OWN_CAR_AGE::DOUBLE = 0 THEN (CASE WHEN AMT_GOODS_PRICE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_GOODS_PRICE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_GOODS_PRICE::DOUBLE / OWN_CAR_AGE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_GOODS_PRICE' AS numerator, 'EXT_SOURCE_1' AS denominator, CASE WHEN EXT_SOURCE_1::DOUBLE = 0 THEN (CASE WHEN AMT_GOODS_PRICE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_GOODS_PRICE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_GOODS_PRICE::DOUBLE / EXT_SOURCE_1::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_GOODS_PRICE' AS numerator, 'EXT_SOURCE_2' AS denominator, CASE WHEN EXT_SOURCE_2::DOUBLE = 0 THEN (CASE WHEN AMT_GOODS_PRICE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_GOODS_PRICE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_GOODS_PRICE::DOUBLE / EXT_SOURCE_2::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_GOODS_PRICE' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN AMT_GOODS_PRICE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_GOODS_PRICE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_GOODS_PRICE::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_GOODS_PRICE' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN AMT_GOODS_PRICE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_GOODS_PRICE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_GOODS_PRICE::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'AMT_GOODS_PRICE' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN AMT_GOODS_PRICE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN AMT_GOODS_PRICE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_GOODS_PRICE::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_BIRTH' AS numerator, 'DAYS_EMPLOYED' AS denominator, CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE = 0 THEN (CASE WHEN DAYS_BIRTH::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_BIRTH::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_BIRTH::DOUBLE / nullif(DAYS_EMPLOYED, 365243)::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_BIRTH' AS numerator, 'DAYS_REGISTRATION' AS denominator, CASE WHEN DAYS_REGISTRATION::DOUBLE = 0 THEN (CASE WHEN DAYS_BIRTH::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_BIRTH::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_BIRTH::DOUBLE / DAYS_REGISTRATION::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_BIRTH' AS numerator, 'OWN_CAR_AGE' AS denominator, CASE WHEN OWN_CAR_AGE::DOUBLE = 0 THEN (CASE WHEN DAYS_BIRTH::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_BIRTH::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_BIRTH::DOUBLE / OWN_CAR_AGE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_BIRTH' AS numerator, 'EXT_SOURCE_1' AS denominator, CASE WHEN EXT_SOURCE_1::DOUBLE = 0 THEN (CASE WHEN DAYS_BIRTH::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_BIRTH::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_BIRTH::DOUBLE / EXT_SOURCE_1::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_BIRTH' AS numerator, 'EXT_SOURCE_2' AS denominator, CASE WHEN EXT_SOURCE_2::DOUBLE = 0 THEN (CASE WHEN DAYS_BIRTH::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_BIRTH::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_BIRTH::DOUBLE / EXT_SOURCE_2::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_BIRTH' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN DAYS_BIRTH::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_BIRTH::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_BIRTH::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_BIRTH' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN DAYS_BIRTH::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_BIRTH::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_BIRTH::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_BIRTH' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN DAYS_BIRTH::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_BIRTH::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_BIRTH::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_EMPLOYED' AS numerator, 'DAYS_REGISTRATION' AS denominator, CASE WHEN DAYS_REGISTRATION::DOUBLE = 0 THEN (CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE nullif(DAYS_EMPLOYED, 365243)::DOUBLE / DAYS_REGISTRATION::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_EMPLOYED' AS numerator, 'OWN_CAR_AGE' AS denominator, CASE WHEN OWN_CAR_AGE::DOUBLE = 0 THEN (CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE nullif(DAYS_EMPLOYED, 365243)::DOUBLE / OWN_CAR_AGE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_EMPLOYED' AS numerator, 'EXT_SOURCE_1' AS denominator, CASE WHEN EXT_SOURCE_1::DOUBLE = 0 THEN (CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE nullif(DAYS_EMPLOYED, 365243)::DOUBLE / EXT_SOURCE_1::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_EMPLOYED' AS numerator, 'EXT_SOURCE_2' AS denominator, CASE WHEN EXT_SOURCE_2::DOUBLE = 0 THEN (CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE nullif(DAYS_EMPLOYED, 365243)::DOUBLE / EXT_SOURCE_2::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_EMPLOYED' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE nullif(DAYS_EMPLOYED, 365243)::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_EMPLOYED' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE nullif(DAYS_EMPLOYED, 365243)::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_EMPLOYED' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN nullif(DAYS_EMPLOYED, 365243)::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE nullif(DAYS_EMPLOYED, 365243)::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_REGISTRATION' AS numerator, 'OWN_CAR_AGE' AS denominator, CASE WHEN OWN_CAR_AGE::DOUBLE = 0 THEN (CASE WHEN DAYS_REGISTRATION::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_REGISTRATION::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_REGISTRATION::DOUBLE / OWN_CAR_AGE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_REGISTRATION' AS numerator, 'EXT_SOURCE_1' AS denominator, CASE WHEN EXT_SOURCE_1::DOUBLE = 0 THEN (CASE WHEN DAYS_REGISTRATION::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_REGISTRATION::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_REGISTRATION::DOUBLE / EXT_SOURCE_1::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_REGISTRATION' AS numerator, 'EXT_SOURCE_2' AS denominator, CASE WHEN EXT_SOURCE_2::DOUBLE = 0 THEN (CASE WHEN DAYS_REGISTRATION::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_REGISTRATION::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_REGISTRATION::DOUBLE / EXT_SOURCE_2::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_REGISTRATION' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN DAYS_REGISTRATION::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_REGISTRATION::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_REGISTRATION::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_REGISTRATION' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN DAYS_REGISTRATION::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_REGISTRATION::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_REGISTRATION::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'DAYS_REGISTRATION' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN DAYS_REGISTRATION::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN DAYS_REGISTRATION::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE DAYS_REGISTRATION::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'OWN_CAR_AGE' AS numerator, 'EXT_SOURCE_1' AS denominator, CASE WHEN EXT_SOURCE_1::DOUBLE = 0 THEN (CASE WHEN OWN_CAR_AGE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN OWN_CAR_AGE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE OWN_CAR_AGE::DOUBLE / EXT_SOURCE_1::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'OWN_CAR_AGE' AS numerator, 'EXT_SOURCE_2' AS denominator, CASE WHEN EXT_SOURCE_2::DOUBLE = 0 THEN (CASE WHEN OWN_CAR_AGE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN OWN_CAR_AGE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE OWN_CAR_AGE::DOUBLE / EXT_SOURCE_2::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'OWN_CAR_AGE' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN OWN_CAR_AGE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN OWN_CAR_AGE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE OWN_CAR_AGE::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'OWN_CAR_AGE' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN OWN_CAR_AGE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN OWN_CAR_AGE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE OWN_CAR_AGE::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'OWN_CAR_AGE' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN OWN_CAR_AGE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN OWN_CAR_AGE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE OWN_CAR_AGE::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'EXT_SOURCE_1' AS numerator, 'EXT_SOURCE_2' AS denominator, CASE WHEN EXT_SOURCE_2::DOUBLE = 0 THEN (CASE WHEN EXT_SOURCE_1::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN EXT_SOURCE_1::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE EXT_SOURCE_1::DOUBLE / EXT_SOURCE_2::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'EXT_SOURCE_1' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN EXT_SOURCE_1::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN EXT_SOURCE_1::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE EXT_SOURCE_1::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'EXT_SOURCE_1' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN EXT_SOURCE_1::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN EXT_SOURCE_1::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE EXT_SOURCE_1::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'EXT_SOURCE_1' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN EXT_SOURCE_1::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN EXT_SOURCE_1::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE EXT_SOURCE_1::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'EXT_SOURCE_2' AS numerator, 'EXT_SOURCE_3' AS denominator, CASE WHEN EXT_SOURCE_3::DOUBLE = 0 THEN (CASE WHEN EXT_SOURCE_2::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN EXT_SOURCE_2::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE EXT_SOURCE_2::DOUBLE / EXT_SOURCE_3::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'EXT_SOURCE_2' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN EXT_SOURCE_2::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN EXT_SOURCE_2::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE EXT_SOURCE_2::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'EXT_SOURCE_2' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN EXT_SOURCE_2::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN EXT_SOURCE_2::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE EXT_SOURCE_2::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'EXT_SOURCE_3' AS numerator, 'OBS_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN EXT_SOURCE_3::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN EXT_SOURCE_3::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE EXT_SOURCE_3::DOUBLE / OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'EXT_SOURCE_3' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN EXT_SOURCE_3::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN EXT_SOURCE_3::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE EXT_SOURCE_3::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps
UNION ALL
SELECT SK_ID_CURR, split, 'OBS_30_CNT_SOCIAL_CIRCLE' AS numerator, 'DEF_30_CNT_SOCIAL_CIRCLE' AS denominator, CASE WHEN DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE = 0 THEN (CASE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE > 0 THEN 'Infinity'::DOUBLE WHEN OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE < 0 THEN '-Infinity'::DOUBLE END) ELSE OBS_30_CNT_SOCIAL_CIRCLE::DOUBLE / DEF_30_CNT_SOCIAL_CIRCLE::DOUBLE END AS ratio FROM apps

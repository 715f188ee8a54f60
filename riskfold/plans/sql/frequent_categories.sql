WITH l AS (UNPIVOT (SELECT SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE,
    NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE,
    WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE,
    EMERGENCYSTATE_MODE FROM application_train)
  ON COLUMNS(* EXCLUDE (SK_ID_CURR)) INTO NAME column_name VALUE category)
SELECT column_name, category, count(*) AS applicants FROM l
GROUP BY column_name, category HAVING count(*) > 500

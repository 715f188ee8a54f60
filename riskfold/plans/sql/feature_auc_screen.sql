WITH l AS (
  UNPIVOT (SELECT * EXCLUDE (NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, NAME_TYPE_SUITE,
      NAME_INCOME_TYPE, NAME_EDUCATION_TYPE, NAME_FAMILY_STATUS, NAME_HOUSING_TYPE, OCCUPATION_TYPE,
      WEEKDAY_APPR_PROCESS_START, ORGANIZATION_TYPE, FONDKAPREMONT_MODE, HOUSETYPE_MODE, WALLSMATERIAL_MODE,
      EMERGENCYSTATE_MODE) FROM application_train)
  ON COLUMNS(* EXCLUDE (SK_ID_CURR, TARGET)) INTO NAME column_name VALUE v),
r AS (SELECT column_name, TARGET, rank() OVER (PARTITION BY column_name ORDER BY v) AS lo,
             count(*) OVER (PARTITION BY column_name, v) AS ties FROM l),
g AS (SELECT column_name, count(*) AS n, sum(TARGET) AS p,
             sum(CASE WHEN TARGET = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rs FROM r GROUP BY column_name)
SELECT column_name, n AS rows,
  CASE WHEN p > 0 AND n - p > 0 THEN (rs - p * (p + 1) / 2.0) / (p * (n - p)) END AS auc FROM g

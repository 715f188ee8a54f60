WITH apps AS (
  SELECT 'train' AS split, ORGANIZATION_TYPE, AMT_INCOME_TOTAL FROM application_train
  UNION ALL SELECT 'test', ORGANIZATION_TYPE, AMT_INCOME_TOTAL FROM application_test)
SELECT split, ORGANIZATION_TYPE, count(*) AS applicants, median(AMT_INCOME_TOTAL) AS median_income
FROM apps WHERE ORGANIZATION_TYPE IS NOT NULL GROUP BY split, ORGANIZATION_TYPE

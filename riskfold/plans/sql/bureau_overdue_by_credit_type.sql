SELECT CREDIT_TYPE, count(*) AS credits, count(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) AS overdue_credits,
  coalesce(sum(AMT_CREDIT_SUM_OVERDUE), 0.0) AS overdue_amount,
  count(*) FILTER (WHERE CREDIT_DAY_OVERDUE > 0) / count(*) AS overdue_share, count(DISTINCT SK_ID_CURR) AS applicants
FROM bureau GROUP BY CREDIT_TYPE

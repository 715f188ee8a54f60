SELECT MONTHS_BALANCE, count(*) AS rows, count(DISTINCT SK_ID_PREV) AS cards,
  sum(AMT_BALANCE) FILTER (WHERE AMT_BALANCE IS NOT NULL AND AMT_CREDIT_LIMIT_ACTUAL > 0) AS balance_sum,
  sum(AMT_CREDIT_LIMIT_ACTUAL) FILTER (WHERE AMT_BALANCE IS NOT NULL AND AMT_CREDIT_LIMIT_ACTUAL > 0) AS limit_sum,
  sum(AMT_BALANCE) FILTER (WHERE AMT_BALANCE IS NOT NULL AND AMT_CREDIT_LIMIT_ACTUAL > 0)
    / sum(AMT_CREDIT_LIMIT_ACTUAL) FILTER (WHERE AMT_BALANCE IS NOT NULL AND AMT_CREDIT_LIMIT_ACTUAL > 0) AS utilisation
FROM credit_card_balance GROUP BY MONTHS_BALANCE

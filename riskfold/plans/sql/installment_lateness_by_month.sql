SELECT floor(DAYS_INSTALMENT / 30)::BIGINT AS period, count(*) AS rows,
  count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) AS late,
  count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT IS NULL) AS unpaid,
  count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) / count(*) AS late_share,
  count(DISTINCT SK_ID_CURR) AS applicants
FROM installments_payments GROUP BY 1

WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
b AS (SELECT SK_ID_CURR, count(*) AS bureau_credits, count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS bureau_active,
        coalesce(sum(AMT_CREDIT_SUM_DEBT), 0.0) AS bureau_debt_sum FROM bureau GROUP BY SK_ID_CURR),
p AS (SELECT SK_ID_CURR, count(*) AS prev_count,
        count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') / count(*) AS prev_refused_share
      FROM previous_application GROUP BY SK_ID_CURR),
i AS (SELECT SK_ID_CURR, count(*) AS inst_rows,
        count(*) FILTER (WHERE DAYS_ENTRY_PAYMENT > DAYS_INSTALMENT) / count(*) AS inst_late_share
      FROM installments_payments GROUP BY SK_ID_CURR),
ps AS (SELECT SK_ID_CURR, max(SK_DPD) AS pos_max_dpd FROM pos_cash_balance GROUP BY SK_ID_CURR),
c AS (SELECT SK_ID_CURR, max(SK_DPD) AS card_max_dpd,
        max(CASE WHEN AMT_BALANCE IS NOT NULL AND AMT_CREDIT_LIMIT_ACTUAL > 0 THEN AMT_BALANCE / AMT_CREDIT_LIMIT_ACTUAL END)
          AS card_max_utilisation FROM credit_card_balance GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, a.split, bureau_credits, bureau_active, bureau_debt_sum, prev_count, prev_refused_share,
  inst_rows, inst_late_share, pos_max_dpd, card_max_dpd, card_max_utilisation
FROM apps a LEFT JOIN b USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR)
  LEFT JOIN ps USING (SK_ID_CURR) LEFT JOIN c USING (SK_ID_CURR)

WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
blk AS (
  SELECT SK_ID_CURR, count(*) AS inst_count, avg(NUM_INSTALMENT_VERSION) AS avg_inst_NUM_INSTALMENT_VERSION,
    avg(NUM_INSTALMENT_NUMBER) AS avg_inst_NUM_INSTALMENT_NUMBER, avg(DAYS_INSTALMENT) AS avg_inst_DAYS_INSTALMENT,
    avg(DAYS_ENTRY_PAYMENT) AS avg_inst_DAYS_ENTRY_PAYMENT, avg(AMT_INSTALMENT) AS avg_inst_AMT_INSTALMENT,
    avg(AMT_PAYMENT) AS avg_inst_AMT_PAYMENT
  FROM installments_payments GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, a.split, blk.* EXCLUDE (SK_ID_CURR),
  CASE WHEN inst_count IS NULL THEN 1 ELSE 0 END AS inst_flag_missing
FROM apps a LEFT JOIN blk ON a.SK_ID_CURR = blk.SK_ID_CURR

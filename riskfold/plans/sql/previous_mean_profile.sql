WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
blk AS (
  SELECT SK_ID_CURR, count(*) AS prev_count,
    avg(AMT_ANNUITY) AS avg_prev_AMT_ANNUITY, avg(AMT_APPLICATION) AS avg_prev_AMT_APPLICATION,
    avg(AMT_CREDIT) AS avg_prev_AMT_CREDIT, avg(AMT_DOWN_PAYMENT) AS avg_prev_AMT_DOWN_PAYMENT,
    avg(AMT_GOODS_PRICE) AS avg_prev_AMT_GOODS_PRICE, avg(HOUR_APPR_PROCESS_START) AS avg_prev_HOUR_APPR_PROCESS_START,
    avg(NFLAG_LAST_APPL_IN_DAY) AS avg_prev_NFLAG_LAST_APPL_IN_DAY, avg(RATE_DOWN_PAYMENT) AS avg_prev_RATE_DOWN_PAYMENT,
    avg(RATE_INTEREST_PRIMARY) AS avg_prev_RATE_INTEREST_PRIMARY, avg(RATE_INTEREST_PRIVILEGED) AS avg_prev_RATE_INTEREST_PRIVILEGED,
    avg(DAYS_DECISION) AS avg_prev_DAYS_DECISION, avg(CNT_PAYMENT) AS avg_prev_CNT_PAYMENT,
    avg(DAYS_FIRST_DRAWING) AS avg_prev_DAYS_FIRST_DRAWING, avg(DAYS_FIRST_DUE) AS avg_prev_DAYS_FIRST_DUE,
    avg(DAYS_LAST_DUE_1ST_VERSION) AS avg_prev_DAYS_LAST_DUE_1ST_VERSION, avg(DAYS_LAST_DUE) AS avg_prev_DAYS_LAST_DUE,
    avg(DAYS_TERMINATION) AS avg_prev_DAYS_TERMINATION, avg(NFLAG_INSURED_ON_APPROVAL) AS avg_prev_NFLAG_INSURED_ON_APPROVAL
  FROM previous_application GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, a.split, blk.* EXCLUDE (SK_ID_CURR),
  CASE WHEN prev_count IS NULL THEN 1 ELSE 0 END AS prev_flag_missing
FROM apps a LEFT JOIN blk ON a.SK_ID_CURR = blk.SK_ID_CURR

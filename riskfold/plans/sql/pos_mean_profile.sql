WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
blk AS (
  SELECT SK_ID_CURR, count(*) AS pos_count, avg(MONTHS_BALANCE) AS avg_pos_MONTHS_BALANCE,
    avg(CNT_INSTALMENT) AS avg_pos_CNT_INSTALMENT, avg(CNT_INSTALMENT_FUTURE) AS avg_pos_CNT_INSTALMENT_FUTURE,
    avg(SK_DPD) AS avg_pos_SK_DPD, avg(SK_DPD_DEF) AS avg_pos_SK_DPD_DEF
  FROM pos_cash_balance GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, a.split, blk.* EXCLUDE (SK_ID_CURR)
FROM apps a LEFT JOIN blk ON a.SK_ID_CURR = blk.SK_ID_CURR

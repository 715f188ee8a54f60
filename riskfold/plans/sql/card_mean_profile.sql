WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
blk AS (
  SELECT SK_ID_CURR, count(*) AS card_count,
    avg(COLUMNS(* EXCLUDE (SK_ID_CURR, SK_ID_PREV, NAME_CONTRACT_STATUS))) AS "avg_cc_bal_\0"
  FROM credit_card_balance GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, a.split, blk.* EXCLUDE (SK_ID_CURR),
  CASE WHEN card_count IS NULL THEN 1 ELSE 0 END AS cc_flag_missing
FROM apps a LEFT JOIN blk ON a.SK_ID_CURR = blk.SK_ID_CURR

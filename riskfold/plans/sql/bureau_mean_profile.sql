WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
prof AS (
  SELECT SK_ID_BUREAU, count(MONTHS_BALANCE) AS months_count, avg(MONTHS_BALANCE) AS months_balance_mean,
    sum(CASE WHEN STATUS = 'C' THEN 1 ELSE 0 END) / count(*) AS status_C,
    sum(CASE WHEN STATUS = 'X' THEN 1 ELSE 0 END) / count(*) AS status_X,
    sum(CASE WHEN STATUS = '0' THEN 1 ELSE 0 END) / count(*) AS status_0,
    sum(CASE WHEN STATUS = '1' THEN 1 ELSE 0 END) / count(*) AS status_1,
    sum(CASE WHEN STATUS = '2' THEN 1 ELSE 0 END) / count(*) AS status_2,
    sum(CASE WHEN STATUS = '3' THEN 1 ELSE 0 END) / count(*) AS status_3,
    sum(CASE WHEN STATUS = '4' THEN 1 ELSE 0 END) / count(*) AS status_4,
    sum(CASE WHEN STATUS = '5' THEN 1 ELSE 0 END) / count(*) AS status_5
  FROM bureau_balance GROUP BY SK_ID_BUREAU),
blk AS (
  SELECT b.SK_ID_CURR, count(*) AS credit_count,
    avg(DAYS_CREDIT) AS avg_buro_DAYS_CREDIT, avg(CREDIT_DAY_OVERDUE) AS avg_buro_CREDIT_DAY_OVERDUE,
    avg(DAYS_CREDIT_ENDDATE) AS avg_buro_DAYS_CREDIT_ENDDATE, avg(DAYS_ENDDATE_FACT) AS avg_buro_DAYS_ENDDATE_FACT,
    avg(AMT_CREDIT_MAX_OVERDUE) AS avg_buro_AMT_CREDIT_MAX_OVERDUE, avg(CNT_CREDIT_PROLONG) AS avg_buro_CNT_CREDIT_PROLONG,
    avg(AMT_CREDIT_SUM) AS avg_buro_AMT_CREDIT_SUM, avg(AMT_CREDIT_SUM_DEBT) AS avg_buro_AMT_CREDIT_SUM_DEBT,
    avg(AMT_CREDIT_SUM_LIMIT) AS avg_buro_AMT_CREDIT_SUM_LIMIT, avg(AMT_CREDIT_SUM_OVERDUE) AS avg_buro_AMT_CREDIT_SUM_OVERDUE,
    avg(DAYS_CREDIT_UPDATE) AS avg_buro_DAYS_CREDIT_UPDATE, avg(AMT_ANNUITY) AS avg_buro_AMT_ANNUITY,
    avg(p.months_count) AS avg_buro_bal_months_count, avg(p.months_balance_mean) AS avg_buro_bal_months_balance_mean,
    avg(p.status_C) AS avg_buro_bal_status_C, avg(p.status_X) AS avg_buro_bal_status_X,
    avg(p.status_0) AS avg_buro_bal_status_0, avg(p.status_1) AS avg_buro_bal_status_1,
    avg(p.status_2) AS avg_buro_bal_status_2, avg(p.status_3) AS avg_buro_bal_status_3,
    avg(p.status_4) AS avg_buro_bal_status_4, avg(p.status_5) AS avg_buro_bal_status_5,
    count(p.SK_ID_BUREAU) AS histories
  FROM bureau b LEFT JOIN prof p ON b.SK_ID_BUREAU = p.SK_ID_BUREAU GROUP BY b.SK_ID_CURR)
SELECT a.SK_ID_CURR, a.split, credit_count, avg_buro_DAYS_CREDIT, avg_buro_CREDIT_DAY_OVERDUE, avg_buro_DAYS_CREDIT_ENDDATE,
  avg_buro_DAYS_ENDDATE_FACT, avg_buro_AMT_CREDIT_MAX_OVERDUE, avg_buro_CNT_CREDIT_PROLONG, avg_buro_AMT_CREDIT_SUM,
  avg_buro_AMT_CREDIT_SUM_DEBT, avg_buro_AMT_CREDIT_SUM_LIMIT, avg_buro_AMT_CREDIT_SUM_OVERDUE, avg_buro_DAYS_CREDIT_UPDATE,
  avg_buro_AMT_ANNUITY, avg_buro_bal_months_count, avg_buro_bal_months_balance_mean, avg_buro_bal_status_C,
  avg_buro_bal_status_X, avg_buro_bal_status_0, avg_buro_bal_status_1, avg_buro_bal_status_2, avg_buro_bal_status_3,
  avg_buro_bal_status_4, avg_buro_bal_status_5,
  CASE WHEN credit_count IS NULL THEN 1 ELSE 0 END AS buro_flag_missing,
  CASE WHEN coalesce(histories, 0) > 0 THEN 0 ELSE 1 END AS bal_flag_missing
FROM apps a LEFT JOIN blk ON a.SK_ID_CURR = blk.SK_ID_CURR

WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
segs AS (SELECT * FROM (VALUES ('BURO'), ('ACT'), ('CLS')) s(segment)),
bb AS (SELECT SK_ID_BUREAU, min(MONTHS_BALANCE)::DOUBLE AS mn, max(MONTHS_BALANCE)::DOUBLE AS mx,
              count(*)::DOUBLE AS sz FROM bureau_balance GROUP BY SK_ID_BUREAU),
rows_ AS (
  SELECT s.segment, b.*, bb.mn, bb.mx, bb.sz FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
  JOIN segs s ON s.segment = 'BURO' OR (s.segment = 'ACT' AND b.CREDIT_ACTIVE = 'Active')
                 OR (s.segment = 'CLS' AND b.CREDIT_ACTIVE = 'Closed')),
agg AS (
  SELECT SK_ID_CURR, segment,
    min(DAYS_CREDIT) AS DAYS_CREDIT_MIN, max(DAYS_CREDIT) AS DAYS_CREDIT_MAX, avg(DAYS_CREDIT) AS DAYS_CREDIT_MEAN,
    var_samp(DAYS_CREDIT) AS DAYS_CREDIT_VAR, max(CREDIT_DAY_OVERDUE) AS CREDIT_DAY_OVERDUE_MAX,
    avg(CREDIT_DAY_OVERDUE) AS CREDIT_DAY_OVERDUE_MEAN, min(DAYS_CREDIT_ENDDATE) AS DAYS_CREDIT_ENDDATE_MIN,
    max(DAYS_CREDIT_ENDDATE) AS DAYS_CREDIT_ENDDATE_MAX, avg(DAYS_CREDIT_ENDDATE) AS DAYS_CREDIT_ENDDATE_MEAN,
    avg(AMT_CREDIT_MAX_OVERDUE) AS AMT_CREDIT_MAX_OVERDUE_MEAN, coalesce(sum(CNT_CREDIT_PROLONG), 0) AS CNT_CREDIT_PROLONG_SUM,
    max(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MAX, avg(AMT_CREDIT_SUM) AS AMT_CREDIT_SUM_MEAN,
    coalesce(sum(AMT_CREDIT_SUM), 0) AS AMT_CREDIT_SUM_SUM, max(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MAX,
    avg(AMT_CREDIT_SUM_DEBT) AS AMT_CREDIT_SUM_DEBT_MEAN, coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS AMT_CREDIT_SUM_DEBT_SUM,
    avg(AMT_CREDIT_SUM_OVERDUE) AS AMT_CREDIT_SUM_OVERDUE_MEAN, avg(AMT_CREDIT_SUM_LIMIT) AS AMT_CREDIT_SUM_LIMIT_MEAN,
    coalesce(sum(AMT_CREDIT_SUM_LIMIT), 0) AS AMT_CREDIT_SUM_LIMIT_SUM, min(DAYS_CREDIT_UPDATE) AS DAYS_CREDIT_UPDATE_MIN,
    max(DAYS_CREDIT_UPDATE) AS DAYS_CREDIT_UPDATE_MAX, avg(DAYS_CREDIT_UPDATE) AS DAYS_CREDIT_UPDATE_MEAN,
    max(AMT_ANNUITY) AS AMT_ANNUITY_MAX, avg(AMT_ANNUITY) AS AMT_ANNUITY_MEAN,
    min(mn) AS MONTHS_BALANCE_MIN_MIN, max(mx) AS MONTHS_BALANCE_MAX_MAX, avg(sz) AS MONTHS_BALANCE_SIZE_MEAN,
    coalesce(sum(sz), 0) AS MONTHS_BALANCE_SIZE_SUM
  FROM rows_ GROUP BY SK_ID_CURR, segment)
SELECT a.SK_ID_CURR, a.split, s.segment, agg.* EXCLUDE (SK_ID_CURR, segment)
FROM apps a CROSS JOIN segs s LEFT JOIN agg ON agg.SK_ID_CURR = a.SK_ID_CURR AND agg.segment = s.segment

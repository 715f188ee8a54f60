WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
segs AS (SELECT * FROM (VALUES ('PREV'), ('APR'), ('REF')) s(segment)),
p AS (SELECT *, CASE WHEN AMT_CREDIT = 0 THEN (CASE WHEN AMT_APPLICATION > 0 THEN 'Infinity'::DOUBLE
                 WHEN AMT_APPLICATION < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_APPLICATION / AMT_CREDIT END AS pc
      FROM previous_application),
rows_ AS (SELECT s.segment, p.* FROM p JOIN segs s ON s.segment = 'PREV'
          OR (s.segment = 'APR' AND p.NAME_CONTRACT_STATUS = 'Approved')
          OR (s.segment = 'REF' AND p.NAME_CONTRACT_STATUS = 'Refused')),
agg AS (
  SELECT SK_ID_CURR, segment, min(AMT_ANNUITY) AS AMT_ANNUITY_MIN, max(AMT_ANNUITY) AS AMT_ANNUITY_MAX,
    min(AMT_APPLICATION) AS AMT_APPLICATION_MIN, max(AMT_APPLICATION) AS AMT_APPLICATION_MAX,
    min(AMT_CREDIT) AS AMT_CREDIT_MIN, max(AMT_CREDIT) AS AMT_CREDIT_MAX,
    min(pc) AS APP_CREDIT_PERC_MIN, max(pc) AS APP_CREDIT_PERC_MAX,
    CASE WHEN bool_or(isinf(pc)) THEN NULL ELSE var_samp(pc) END AS APP_CREDIT_PERC_VAR,
    min(AMT_DOWN_PAYMENT) AS AMT_DOWN_PAYMENT_MIN, max(AMT_DOWN_PAYMENT) AS AMT_DOWN_PAYMENT_MAX,
    min(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE_MIN, max(AMT_GOODS_PRICE) AS AMT_GOODS_PRICE_MAX,
    min(HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START_MIN, max(HOUR_APPR_PROCESS_START) AS HOUR_APPR_PROCESS_START_MAX,
    min(RATE_DOWN_PAYMENT) AS RATE_DOWN_PAYMENT_MIN, max(RATE_DOWN_PAYMENT) AS RATE_DOWN_PAYMENT_MAX,
    min(DAYS_DECISION) AS DAYS_DECISION_MIN, max(DAYS_DECISION) AS DAYS_DECISION_MAX,
    coalesce(sum(CNT_PAYMENT), 0) AS CNT_PAYMENT_SUM
  FROM rows_ GROUP BY SK_ID_CURR, segment)
SELECT a.SK_ID_CURR, a.split, s.segment, agg.* EXCLUDE (SK_ID_CURR, segment)
FROM apps a CROSS JOIN segs s LEFT JOIN agg ON agg.SK_ID_CURR = a.SK_ID_CURR AND agg.segment = s.segment

WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test' FROM application_test),
r AS (SELECT *,
  CASE WHEN AMT_INSTALMENT = 0 THEN (CASE WHEN AMT_PAYMENT > 0 THEN 'Infinity'::DOUBLE
       WHEN AMT_PAYMENT < 0 THEN '-Infinity'::DOUBLE END) ELSE AMT_PAYMENT / AMT_INSTALMENT END AS perc,
  AMT_INSTALMENT - AMT_PAYMENT AS diff,
  CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0 END AS dpd,
  CASE WHEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT > 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0 END AS dbd
  FROM installments_payments),
agg AS (SELECT SK_ID_CURR, count(DISTINCT NUM_INSTALMENT_VERSION) AS INSTAL_NUM_INSTALMENT_VERSION_NUNIQUE,
  max(dpd) AS INSTAL_DPD_MAX, sum(dpd) AS INSTAL_DPD_SUM, max(dbd) AS INSTAL_DBD_MAX, sum(dbd) AS INSTAL_DBD_SUM,
  max(perc) AS INSTAL_PAYMENT_PERC_MAX,
  CASE WHEN isnan(coalesce(sum(perc), 0)) THEN NULL ELSE coalesce(sum(perc), 0) END AS INSTAL_PAYMENT_PERC_SUM,
  CASE WHEN bool_or(isinf(perc)) THEN NULL ELSE var_samp(perc) END AS INSTAL_PAYMENT_PERC_VAR,
  max(diff) AS INSTAL_PAYMENT_DIFF_MAX, coalesce(sum(diff), 0) AS INSTAL_PAYMENT_DIFF_SUM,
  var_samp(diff) AS INSTAL_PAYMENT_DIFF_VAR, max(AMT_INSTALMENT) AS INSTAL_AMT_INSTALMENT_MAX,
  coalesce(sum(AMT_INSTALMENT), 0) AS INSTAL_AMT_INSTALMENT_SUM, min(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MIN,
  max(AMT_PAYMENT) AS INSTAL_AMT_PAYMENT_MAX, coalesce(sum(AMT_PAYMENT), 0) AS INSTAL_AMT_PAYMENT_SUM,
  max(DAYS_ENTRY_PAYMENT) AS INSTAL_DAYS_ENTRY_PAYMENT_MAX, coalesce(sum(DAYS_ENTRY_PAYMENT), 0) AS INSTAL_DAYS_ENTRY_PAYMENT_SUM,
  count(*) AS INSTAL_COUNT
  FROM r GROUP BY SK_ID_CURR)
SELECT a.SK_ID_CURR, a.split, agg.* EXCLUDE (SK_ID_CURR) FROM apps a LEFT JOIN agg ON a.SK_ID_CURR = agg.SK_ID_CURR

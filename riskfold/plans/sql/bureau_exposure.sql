WITH apps AS (
  SELECT SK_ID_CURR, 'train' AS split, AMT_INCOME_TOTAL FROM application_train
  UNION ALL SELECT SK_ID_CURR, 'test', AMT_INCOME_TOTAL FROM application_test),
blk AS (
  SELECT SK_ID_CURR, sum(AMT_ANNUITY) AS s,
    count(*) FILTER (WHERE CREDIT_ACTIVE = 'Active') AS count_active,
    count(*) FILTER (WHERE CREDIT_ACTIVE = 'Closed') AS count_closed,
    count(*) FILTER (WHERE CREDIT_ACTIVE = 'Sold') AS count_sold,
    count(*) FILTER (WHERE CREDIT_ACTIVE = 'Bad debt') AS count_bad_debt
  FROM bureau GROUP BY SK_ID_CURR),
j AS (SELECT a.SK_ID_CURR, a.split, coalesce(s, 0.0) AS bureau_sum_annuity, AMT_INCOME_TOTAL,
        count_active, count_closed, count_sold, count_bad_debt
      FROM apps a LEFT JOIN blk ON a.SK_ID_CURR = blk.SK_ID_CURR)
SELECT SK_ID_CURR, split, bureau_sum_annuity,
  CASE WHEN AMT_INCOME_TOTAL = 0 THEN (CASE WHEN bureau_sum_annuity > 0 THEN 'Infinity'::DOUBLE
       WHEN bureau_sum_annuity < 0 THEN '-Infinity'::DOUBLE END) ELSE bureau_sum_annuity / AMT_INCOME_TOTAL END
    AS sum_annuity_div_income,
  count_active, count_closed, count_sold, count_bad_debt,
  CASE WHEN count_bad_debt + count_closed + count_sold = 0 THEN (CASE WHEN count_active > 0 THEN 'Infinity'::DOUBLE END)
       ELSE count_active / (count_bad_debt + count_closed + count_sold) END AS credit_active_frac_active
FROM j

WITH s AS (
  SELECT SK_ID_CURR, TARGET, avg(lightGBM_prediction) AS score
  FROM (SELECT DISTINCT * FROM outside_preds_valid) JOIN application_train USING (SK_ID_CURR) GROUP BY 1, 2 HAVING score IS NOT NULL),
p AS (SELECT *, row_number() OVER (ORDER BY score DESC, SK_ID_CURR) - 1 AS place, count(*) OVER () AS n FROM s),
b AS (SELECT (1 + 10 * place // n)::INT AS band, count(*) AS applicants, count(*) FILTER (TARGET = 1) AS defaults, min(score) AS min_score, max(score) AS max_score
      FROM p GROUP BY 1)
SELECT *, defaults / applicants AS default_rate,
       defaults / applicants / nullif(sum(defaults) OVER () / sum(applicants) OVER (), 0) AS lift,
       sum(defaults) OVER (ORDER BY band) / nullif(sum(defaults) OVER (), 0) AS captured
FROM b
